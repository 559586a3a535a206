"""Tests that joining large item lookup tables shuffles the plays only once."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skipcast.operators.encoder import Encoder, ItemTable
from skipcast.operators.encoding_kinds import Ordinal, SkipRate
from skipcast.plans.feature_sets import RECENCY
from skipcast.plans.feature_tables import build_features
from skipcast.runtime.session import create_small_table
from skipcast.runtime.storage import materialize
from skipcast.schema import ARTIST_NAME, SOURCE_ORDER, TRACK
from skipcast.sources.side_tables import NO_SIDE_TABLES
from tests.support import (
    force_large_data_strategies,
    assert_same_table,
    column,
    get_physical_plan,
)

ENCODERS = {
    "rate": SkipRate(TRACK, fold="fold"),
    **{name: Ordinal(name) for name in (TRACK, ARTIST_NAME, "episode_name")},
}


def make_varied_plays(plays):
    """Duplicate every play and add a fold and an episode name that is independent of the track."""
    obs_id = F.col("obs_id")
    extra_cols = {
        "fold": (obs_id % 5).cast("int"),
        "episode_name": (obs_id % 3).cast("string"),
    }
    return materialize(plays.union(plays).withColumns(extra_cols).repartition(2))


@pytest.mark.parametrize("separate", [1, 4])
def test_plays_are_joined_once_for_all_item_columns(
    spark, ten_plays, monkeypatch, separate
):
    monkeypatch.setattr("skipcast.operators.encoder._MAX_SEPARATE_SHUFFLES", separate)
    plays = make_varied_plays(ten_plays)
    encoder = Encoder.fit(plays, ENCODERS)
    expected = encoder.transform(plays).toArrow()
    with force_large_data_strategies(spark):
        encoded = encoder.transform(plays)
        assert (
            len(
                re.findall("SortMergeJoin|ShuffledHashJoin", get_physical_plan(encoded))
            )
            == 1
        )
        assert_same_table(encoded, expected)


def test_attributes_share_item_join_with_skewed_and_null_keys(spark, ten_plays):
    plays = make_varied_plays(ten_plays)
    encoder = Encoder.fit(plays, ENCODERS)
    tempos = create_small_table(
        spark, [("t1", 90), ("t9", 120), (None, 1)], f"{TRACK} string, tempo int"
    )
    attributes = ItemTable(tempos, [TRACK])
    expected = encoder.transform(attributes.attach(plays)).toArrow()
    with force_large_data_strategies(spark, group_rows=1):
        replicated_plays = materialize(plays.crossJoin(spark.range(5).coalesce(1)))
        encoded = encoder.transform(replicated_plays, attributes=attributes)
        assert (
            len(
                re.findall("SortMergeJoin|ShuffledHashJoin", get_physical_plan(encoded))
            )
            == 1
        )
        assert "_salt" in get_physical_plan(encoded)
        assert_same_table(encoded.filter("id = 0").drop("id"), expected)


def test_recency_table_has_one_join_on_track_or_artist(spark, ten_plays):
    audio = create_small_table(
        spark, [(1, "t1", 7)], f"{SOURCE_ORDER} bigint, {TRACK} string, key int"
    )
    with force_large_data_strategies(spark, group_rows=1_000):
        features_df = build_features(
            ten_plays, RECENCY, replace(NO_SIDE_TABLES, audio=audio)
        ).rows
        assert (
            len(
                re.findall(
                    f"Join .*(?:{TRACK}|{ARTIST_NAME})#", get_physical_plan(features_df)
                )
            )
            == 1
        )
        assert column(features_df, "key") == [
            7,
            7,
            None,
            None,
            None,
            7,
            None,
            None,
            None,
            None,
        ]
