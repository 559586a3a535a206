"""Tests for enrichment with missing tables, join keys or attributes."""

import math

import pytest

from skipcast.operators import enrichment
from skipcast.runtime.session import create_small_table
from tests.support import column


@pytest.fixture
def tracks(spark):
    rows = [(2, "t1", 99.0, "id2"), (1, "t1", math.nan, "id1"), (3, None, 70.0, None)]
    schema = "src_order int, track_uri string, tempo double, artist_id string"
    return create_small_table(spark, rows, schema)


@pytest.fixture
def artists(spark):
    rows = [(1, "id1", "B", 10), (2, "id2", "A", 20)]
    schema = "src_order int, artist_id string, artist_name string, followers int"
    return create_small_table(spark, rows, schema)


def test_join_uses_first_row_per_key_and_is_null_safe(ten_plays, tracks):
    enriched = enrichment.enrich_tracks(ten_plays, tracks)
    assert enriched.columns == [*ten_plays.columns, "af_tempo", "af_artist_id"]
    assert column(enriched, "af_tempo") == [None, None, None, 70, 70, *[None] * 5]


@pytest.mark.parametrize(
    "attach",
    [
        enrichment.enrich_tracks,
        enrichment.enrich_by_available_key,
        enrichment.enrich_audio,
    ],
)
def test_skips_enrichment_when_table_or_join_key_is_missing(ten_plays, tracks, attach):
    assert attach(ten_plays, None).columns == ten_plays.columns
    assert (
        attach(ten_plays, tracks.drop("track_uri", "artist_id")).columns
        == ten_plays.columns
    )


def test_selects_artist_join_key_from_available_columns(ten_plays, tracks, artists):
    with_ids = enrichment.enrich_tracks(ten_plays, tracks)
    by_id = enrichment.enrich_by_available_key(with_ids, artists)
    by_name = enrichment.enrich_by_available_key(with_ids, artists.drop("artist_id"))
    assert column(by_id, "af_artist_followers")[:3] == [10, 10, None]
    assert column(by_name, "af_artist_followers")[:3] == [20, 20, 20]


def test_adds_only_derivable_features(ten_plays, tracks):
    enriched = enrichment.enrich_tracks(ten_plays, tracks)
    assert enrichment.derive_track_features(enriched).columns == [
        *enriched.columns,
        "af_tempo_bin",
    ]
