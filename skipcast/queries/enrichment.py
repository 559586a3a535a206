"""Queries that enrich plays with attributes from the track, artist and audio tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.functions.numbers import log1p_nonnegative, safe_log1p
from skipcast.operators import enrichment
from skipcast.operators.enrichment import ARTIST_ATTRIBUTES, TRACK_AGE, TRACK_ATTRIBUTES
from skipcast.operators.medians import exact_median, impute_median
from skipcast.queries import dataset
from skipcast.runtime.storage import stage
from skipcast.schema import ARTIST_NAME, PLAY_KEY, SOURCE_ORDER, TRACK


def first_track_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the track table, returning each track's first row and original row count."""
    return enrichment.dedupe_first(dataset.table(spark, folder, dataset.TRACKS), TRACK)


def enrich_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Join the 17 track attributes to each play."""
    plays = _load_enriched_plays(spark, folder, *TRACK_ATTRIBUTES)
    return plays.select(*PLAY_KEY, *TRACK_ATTRIBUTES.values())


def enrich_artists_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Join artist attributes to each play on its track's artist ID."""
    artists = dataset.table(spark, folder, dataset.ARTISTS)
    plays = enrichment.enrich_by_available_key(
        _load_enriched_plays(spark, folder, "artist_id"), artists
    )
    return plays.select(*PLAY_KEY, "af_artist_id", *ARTIST_ATTRIBUTES.values())


def enrich_artists_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Join artist attributes by name, the fallback when no track table supplies artist IDs."""
    artists = dataset.table(spark, folder, dataset.ARTISTS)
    plays = enrichment.enrich_by_available_key(dataset.plays(spark, folder), artists)
    return plays.select(*PLAY_KEY, *ARTIST_ATTRIBUTES.values())


def enrich_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Join the 12 audio attributes to each play, downcast to compact types."""
    audio = dataset.table(spark, folder, dataset.AUDIO)
    plays = enrichment.enrich_audio(dataset.plays(spark, folder), audio)
    return plays.select(*PLAY_KEY, *enrichment.AUDIO_ATTRIBUTES)


def derived_track_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive track age at play time (median-imputed), tempo bin and duration in minutes."""
    plays = _load_enriched_plays(spark, folder, "release_year", "tempo", "duration_ms")
    derived = enrichment.derive_track_features(plays)
    derived = stage(
        derived.select(*PLAY_KEY, TRACK_AGE, "af_tempo_bin", "af_duration_min"), "ages"
    )
    return impute_median(derived, TRACK_AGE, exact_median(derived, TRACK_AGE))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report join coverage of plays and keys for each side table and log."""
    join_keys = {
        dataset.TRACKS: (TRACK, TRACK),
        dataset.AUDIO: (TRACK, TRACK),
        dataset.ARTISTS: (ARTIST_NAME, "artist_name"),
    }
    side_tables = {
        name: (play_key, dataset.table(spark, folder, name).select(table_key))
        for name, (play_key, table_key) in join_keys.items()
    }
    return enrichment.compute_join_coverage(dataset.plays(spark, folder), side_tables)


def log_scale_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply log1p to artist follower and listener counts, returning 0 for invalid values."""
    return dataset.table(spark, folder, dataset.ARTISTS).select(
        SOURCE_ORDER,
        log1p_nonnegative(F.col("followers")).alias("followers_log"),
        safe_log1p(F.col("listeners")).alias("listeners_log"),
    )


def _load_enriched_plays(
    spark: SparkSession, folder: str, *attributes: str
) -> DataFrame:
    tracks = dataset.table(spark, folder, dataset.TRACKS).select(
        SOURCE_ORDER, TRACK, *attributes
    )
    return enrichment.enrich_tracks(dataset.plays(spark, folder), tracks)
