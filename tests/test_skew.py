"""Check that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from skipcast.operators.lookup import lookup
from skipcast.operators.medians import exact_median
from skipcast.operators.ordered_groups import OrderedGroups, scan_table
from skipcast.runtime import limits
from skipcast.runtime.session import create_small_table
from tests.support import (
    force_large_data_strategies,
    assert_same_table,
    column,
    get_physical_plan,
    settings,
)

NUM_ROWS = 60_000
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def skewed(spark):
    """A DataFrame where a third of the rows have key 0 and another third have a null key."""
    obs_id = F.col("obs_id")
    key = F.when(obs_id % 3 == 0, 0).when(obs_id % 3 == 1, obs_id % 1_000)
    return spark.range(NUM_ROWS).toDF("obs_id").withColumn("key", key)


def largest_task_share(df, required_col):
    sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(required_col)
    )
    return max(size.rows for size in sizes.collect()) / NUM_ROWS


def every_question(scan):
    value = F.col("value")
    return {
        "position": scan.position(),
        "previous": scan.previous(value),
        "following": scan.following(value),
        "sum_before": scan.sum_before(value),
        "total": scan.total(value),
        "max_before": scan.max_before(value),
        "next_known": scan.next_known("value"),
        "sum_of_previous": scan.sum_of_previous(value, 5),
    }


def expected_window_values(values, index):
    def drop_nulls(items):
        return [value for value in items if value is not None]

    before = values[:index]
    after = values[index + 1 :]
    return {
        "position": index + 1,
        "previous": before[-1] if before else None,
        "following": after[0] if after else None,
        "sum_before": sum(drop_nulls(before)),
        "total": sum(drop_nulls(values)) if drop_nulls(values) else None,
        "max_before": max(drop_nulls(before), default=None),
        "next_known": next(iter(drop_nulls(after)), None),
        "sum_of_previous": sum(drop_nulls(before[-5:])),
    }


@pytest.mark.parametrize("group_rows", [1, 12, 130, 10_000])
def test_window_functions_match_brute_force_for_any_segment_size(spark, group_rows):
    rng = random.Random(1)
    sizes = {"hot": 400, None: 150, "cold": 3, "single": 1}
    values = {
        key: rng.choices([None, None, -3, 0, 5, 9], k=size)
        for key, size in sizes.items()
    }
    values["all null"] = [None] * 40
    rows = [
        (key, i, value)
        for key, group in values.items()
        for i, value in enumerate(group)
    ]
    rng.shuffle(rows)
    df = create_small_table(spark, rows, "key string, place int, value int")

    with force_large_data_strategies(spark, group_rows):
        groups = OrderedGroups.of(df, ["key"], ["place"])
        result = groups.with_columns(every_question).rows.collect()

    assert len(result) == len(rows)
    for row in result:
        expected = expected_window_values(values[row.key], row.place)
        assert {name: row[name] for name in expected} == expected


def test_window_splits_hot_groups_across_tasks(spark, skewed):
    with force_large_data_strategies(spark, group_rows=1_000), settings(
        spark, FIXED_PARTITIONS_CONF
    ):
        groups = OrderedGroups.of(skewed, ["key"], ["obs_id"])
        numbered_df = groups.with_columns(
            lambda scan: {"position": scan.position()}
        ).rows
        assert largest_task_share(numbered_df, "position") < 0.15


def test_unskewed_window_uses_one_shuffle_and_no_join(spark):
    uniform_df = spark.range(NUM_ROWS).withColumn("key", F.col("id") % 1_000)
    with force_large_data_strategies(spark, group_rows=5_000):
        groups = OrderedGroups.of(uniform_df, ["key"], ["id"])
        plan = get_physical_plan(
            groups.with_columns(lambda scan: {"position": scan.position()}).rows
        )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_regroup_reshuffles_only_hot_groups(spark, skewed):
    df = skewed.withColumn("parity", F.col("obs_id") % 2)
    with force_large_data_strategies(spark, group_rows=1_000), settings(
        spark, FIXED_PARTITIONS_CONF
    ):
        groups = (
            OrderedGroups.of(df, ["key"], ["obs_id"])
            .with_columns(lambda scan: {"position": scan.position()})
            .regroup(["key", "parity"], ["obs_id"])
            .with_columns(lambda scan: {"position_by_parity": scan.position()})
        )
        shuffle_counts = [
            get_physical_plan(part.rows).count("Exchange hashpartitioning")
            for part in groups.parts
        ]
        assert shuffle_counts == [1, 2]
        assert largest_task_share(groups.rows, "position_by_parity") < 0.15


def test_salted_join_splits_hot_keys_across_tasks(spark, skewed):
    lookup_rows = [
        (None, "none"),
        *((key, f"name {key}") for key in range(0, 1_000, 2)),
    ]
    lookup_df = create_small_table(spark, lookup_rows, "key bigint, name string")
    broadcast_result = lookup(skewed, lookup_df, ["key"])
    assert "SortMergeJoin" not in get_physical_plan(broadcast_result)
    with force_large_data_strategies(spark, group_rows=1_000), settings(
        spark, FIXED_PARTITIONS_CONF
    ):
        salted_result = lookup(skewed, lookup_df, ["key"])
        assert largest_task_share(salted_result, "name") < 0.15
        assert_same_table(salted_result, broadcast_result)


def test_global_ranks_span_segments(spark):
    with force_large_data_strategies(spark, group_rows=50):
        ranked_df = scan_table(
            spark.range(500), [], ["id"], lambda scan: {"rank": scan.position()}
        )
        assert column(ranked_df, "rank", order="id") == list(range(1, 501))
        assert "SinglePartition" not in get_physical_plan(ranked_df)


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([None], None),
        ([3], 3),
        ([4, 1, None], 2.5),
        ([1, 1, 1, 9], 1),
        ([1, 1, 5, 9, 9], 5),
    ],
)
def test_exact_median(spark, values, median):
    assert (
        exact_median(create_small_table(spark, zip(values), "value int"), "value")
        == median
    )


def test_hot_group_count_is_bounded_for_any_table_size(spark):
    for row_count in (10**3, 10**7, 10**12, 10**15):
        assert row_count // limits.group_rows(spark, row_count) <= limits.MAX_HOT_GROUPS


@pytest.mark.parametrize("keys", [1, 1_000])
def test_sort_tasks_stay_small_with_few_shuffle_partitions(spark, monkeypatch, keys):
    monkeypatch.setattr(limits, "SMALL_GROUP_ROWS", 2_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    df = spark.range(NUM_ROWS).withColumn("key", F.col("id") % keys)
    with force_large_data_strategies(spark, group_rows=2_000), settings(
        spark, {"spark.sql.shuffle.partitions": 2}
    ):
        groups = OrderedGroups.of(df, ["key"], ["id"])
        numbered_groups = groups.with_columns(
            lambda scan: {"position": scan.position()}
        )
        for part in numbered_groups.parts:
            assert get_physical_plan(part.rows).count("Exchange hashpartitioning") == 1
        assert largest_task_share(numbered_groups.rows, "position") < 0.15
        assert (
            numbered_groups.rows.filter(f"position = id div {keys} + 1").count()
            == NUM_ROWS
        )
