"""Tests that feature vector assembly uses codegen-compatible expressions."""

import math

from skipcast.models.matrix import MISSING, VECTOR, with_vector
from skipcast.runtime.session import create_small_table
from tests.support import column, get_physical_plan


def test_vectors_encode_missing_values_without_interpreted_lambda(spark):
    rows = [
        (1, -1.5, 0.25, 2**40, True),
        (2, None, None, None, None),
        (3, math.nan, math.inf, 0, False),
        (4, -math.inf, math.nan, -7, True),
    ]
    schema = "obs_id bigint, gap double, rate float, plays bigint, flag boolean"
    df = create_small_table(spark, rows, schema).repartition(2)
    vectors_df = with_vector(df, ["gap", "rate", "plays", "flag"])
    assert [list(vector) for vector in column(vectors_df, VECTOR)] == [
        [-1.5, 0.25, 2**40, 1],
        [MISSING] * 4,
        [MISSING, MISSING, 0, 0],
        [MISSING, MISSING, -7, 1],
    ]
    assert "lambdafunction" not in get_physical_plan(vectors_df)
