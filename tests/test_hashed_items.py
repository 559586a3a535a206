"""Tests that item names are replaced with hashes before a large play log is shuffled."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skipcast.operators import items
from skipcast.plans.feature_sets import RECENCY
from skipcast.plans.feature_tables import build_features
from skipcast.runtime.session import create_small_table
from skipcast.runtime.storage import materialize
from skipcast.schema import ARTIST_NAME, EPISODE, SOURCE_ORDER, TRACK
from skipcast.sources.side_tables import NO_SIDE_TABLES
from tests.support import force_large_data_strategies, assert_same_table


def test_shuffle_excludes_item_text_without_changing_features(spark, ten_plays, capsys):
    episode = F.nullif(F.col("obs_id") % 3, F.lit(0)).cast("string")
    plays = materialize(ten_plays.withColumn(EPISODE, episode).repartition(2))
    audio = create_small_table(
        spark, [(1, "t1", 7)], f"{SOURCE_ORDER} bigint, {TRACK} string, key int"
    )
    side_tables = replace(NO_SIDE_TABLES, audio=audio)
    expected = build_features(plays, RECENCY, side_tables).rows.toArrow()
    with force_large_data_strategies(spark, group_rows=1_000):
        features_df = build_features(plays, RECENCY, side_tables).rows
        features_df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        assert exchange_inputs and not re.search(
            rf"\b{EPISODE}#", "".join(exchange_inputs)
        )
        assert_same_table(features_df, expected)


def test_same_value_in_different_columns_hashes_differently(spark):
    rows = [(None, "x", None), (None, None, "x"), (None, None, None), (None, "", None)]
    plays = create_small_table(
        spark, rows, f"{TRACK} string, {ARTIST_NAME} string, {EPISODE} string"
    )
    hashed_df = items.Items.of(plays, plays.columns).hashed().shortened(plays)
    assert hashed_df.drop(ARTIST_NAME).distinct().count() == 4


@pytest.mark.parametrize("colliding", [[TRACK], [ARTIST_NAME], [TRACK, ARTIST_NAME]])
def test_hash_collision_disables_item_hashing(spark, monkeypatch, colliding):
    rows = [("t1", "A"), ("t1", "B"), ("t2", "B")]
    plays = create_small_table(spark, rows, f"{TRACK} string, {ARTIST_NAME} string")
    original_hash = items._hash
    monkeypatch.setattr(
        items, "_hash", lambda key: F.lit(0) if key == colliding else original_hash(key)
    )
    assert items.Items.of(plays, plays.columns).hashed() is None
