"""Model hyperparameters and the presets used by the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any, TypeVar

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with logistic loss.

    ``rounds`` is the maximum number of trees. With a validation set, training stops early after
    ``patience`` consecutive rounds without an AUC improvement. ``feature_share`` is the fraction of
    features sampled per split. ``skip_weight`` is the class weight of skips relative to other
    plays; None balances the two classes.
    """

    rounds: int
    max_depth: int
    learning_rate: float
    row_share: float
    feature_share: float
    min_leaf_rows: int
    patience: int = 200
    skip_weight: float | None = None
    min_gain: float = 0.0
    max_bins: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rounds < 1 or self.patience < 1:
            raise ValueError("rounds and patience must be at least 1")


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest.

    ``features_per_split`` accepts MLlib's feature subset strategies, such as ``"sqrt"`` or 3.

    Fully grown trees scale with the training data, but the forest must fit in each executor's
    memory. For large datasets, lower ``max_depth``, raise ``min_leaf_rows``, or set ``max_rows`` to
    train on a deterministic sample of that many labelled plays.
    """

    trees: int
    max_depth: int = MAX_TREE_DEPTH
    features_per_split: str | float = "sqrt"
    min_leaf_rows: int = 1
    max_rows: int | None = None
    bootstrap: bool = True
    max_bins: int = 256
    seed: int = 42


Settings = TypeVar("Settings", BoostingSettings, ForestSettings)

BASELINE_FOREST = ForestSettings(trees=100, features_per_split=2)
HOLDOUT_FOREST = ForestSettings(trees=500, features_per_split=3)
HOLDOUT_BOOSTING = BoostingSettings(
    rounds=700,
    max_depth=6,
    learning_rate=0.06,
    row_share=0.8,
    feature_share=0.8,
    min_leaf_rows=16,
    skip_weight=1.0,
)
GROUPED_BOOSTING = BoostingSettings(
    rounds=5_000,
    max_depth=7,
    learning_rate=0.03,
    row_share=0.9,
    feature_share=0.7,
    min_leaf_rows=4,
    patience=150,
)
SESSION_BOOSTING = BoostingSettings(
    rounds=5_000,
    max_depth=7,
    learning_rate=0.05,
    row_share=0.85,
    feature_share=0.7,
    min_leaf_rows=16,
    patience=200,
)


def override_settings(
    settings: Settings, overrides: Mapping[str, Any] | None
) -> Settings:
    """Return a copy of ``settings`` with ``overrides`` applied. Unknown keys raise ValueError."""
    known = [field.name for field in fields(settings)]
    if unknown := sorted(set(overrides or ()).difference(known)):
        raise ValueError(
            f"Unknown settings: {', '.join(unknown)}. Known are: {', '.join(known)}"
        )
    return replace(settings, **(overrides or {}))
