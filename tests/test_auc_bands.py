"""Tests for computing the exact AUC of large groups by summing over contiguous score bands."""

import math
import random

import pytest

from skipcast.operators.metrics import roc_auc
from skipcast.runtime.session import create_small_table
from tests import brute_force
from tests.support import (
    force_large_data_strategies,
    assert_same_table,
    column,
    get_physical_plan,
)

SCORED_SCHEMA = "fold int, target int, pred_proba double"


def test_auc_is_exact_for_large_and_small_groups_without_a_join(spark):
    rng = random.Random(8)
    rows = [
        (fold, target, round(rng.gauss(target + 5 * fold, 1), 2))
        for fold, num_plays in enumerate([900, 300, 12])
        for target in rng.choices([0, 1], k=num_plays)
    ]
    expected = [
        brute_force.auc(*zip(*(row[1:] for row in rows if row[0] == fold), strict=True))
        for fold in range(3)
    ]
    with force_large_data_strategies(spark):
        auc_df = roc_auc(create_small_table(spark, rows, SCORED_SCHEMA), ["fold"])
        assert column(auc_df, "auc", order="fold") == pytest.approx(expected, abs=1e-12)
        assert "Join" not in get_physical_plan(auc_df)


@pytest.mark.parametrize("by", [[], ["fold"]])
def test_bands_preserve_order_of_missing_and_infinite_scores(spark, by):
    rng = random.Random(9)
    edge_case_scores = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e-300]
    scores = [*edge_case_scores * 20, *(rng.gauss(0, 1) for _ in range(200))]
    rows = [(rng.choice([None, 0]), rng.randrange(2), score) for score in scores]
    scored_df = create_small_table(spark, rows, SCORED_SCHEMA)
    expected = roc_auc(scored_df, by).toArrow()
    with force_large_data_strategies(spark):
        assert_same_table(roc_auc(scored_df, by), expected)
