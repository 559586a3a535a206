"""Brute-force reference implementations to test against."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

import numpy as np


def auc(targets: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every positive (skip) with every negative."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    positives = scores[targets == 1][:, None]
    negatives = scores[targets == 0][None, :]
    if not positives.size or not negatives.size:
        return None
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def out_of_fold_rates(
    plays: Sequence[tuple[str | None, int | None, int | None]],
    smoothing: float,
    test_prior: bool,
) -> list[float]:
    """Target-encode each ``(key, fold, target)`` using the labelled plays in other folds."""
    labelled = [play for play in plays if play[2] is not None]
    prior = fmean(target for _, _, target in labelled)
    rates = []
    for key, fold, _ in plays:
        oof_targets = [t for k, f, t in labelled if k == key and f != fold]
        if key is None or not oof_targets or (fold is None and test_prior):
            rates.append(prior)
        else:
            rates.append(
                (sum(oof_targets) + smoothing * prior) / (len(oof_targets) + smoothing)
            )
    return rates


def ks_statistic(left: Sequence[float], right: Sequence[float]) -> float | None:
    """Compute the two-sample KS statistic by comparing the empirical CDFs at every value."""
    left, right = np.asarray(left), np.asarray(right)
    if not left.size or not right.size:
        return None
    return max(
        abs((left <= value).mean() - (right <= value).mean())
        for value in {*left, *right}
    )
