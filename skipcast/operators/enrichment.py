"""Enrich plays with track, artist and audio attributes from optional side tables.

Side tables contain duplicate keys, so only the first row per key is used to avoid join fan-out.
Joins are null-safe: a null key matches a side row with a null key. If the table or its join key
column is missing, the join is skipped.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.functions.numbers import (
    bin_values,
    flag_to_int,
    ms_to_minutes,
    nan_to_null,
)
from skipcast.functions.times import age_days
from skipcast.operators.lookup import lookup
from skipcast.runtime.session import create_small_table
from skipcast.schema import ARTIST_NAME, IS_TEST, SOURCE_ORDER, TIME, TRACK

# The side-table columns to select, and their output names.
AUDIO_MEASURES = (
    "danceability",
    "energy",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
    "valence",
    "tempo",
)
AUDIO_CODES = ("key", "mode", "time_signature")
AUDIO_ATTRIBUTES = (*AUDIO_MEASURES, "loudness", *AUDIO_CODES)
TRACK_ATTRIBUTES = {
    **{name: f"af_{name}" for name in (*AUDIO_MEASURES, "duration_ms", *AUDIO_CODES)},
    "popularity": "af_track_popularity",
    **{
        name: f"af_{name}"
        for name in ("release_year", "explicit", "main_genre", "artist_id")
    },
}
ARTIST_ATTRIBUTES = {
    name: f"af_artist_{name}"
    for name in ("popularity", "followers", "genres_count", "main_genre")
}

# Bin edges in beats per minute for slow, moderate, fast and very fast tracks.
TEMPO_EDGES = (0, 80, 110, 140, 300)
RELEASE_YEAR = TRACK_ATTRIBUTES["release_year"]
TRACK_AGE = "af_track_age_days"

# Artist join keys in order of preference, as (play column, side-table column).
_ARTIST_KEYS = (("af_artist_id", "artist_id"), (ARTIST_NAME, "artist_name"))


def dedupe_first(df: DataFrame, key: str, order_by: str = SOURCE_ORDER) -> DataFrame:
    """Keep the first row per key by ``order_by``, and add the key's row count as ``copies``."""
    first_row = F.min_by(F.struct(*df.columns), order_by)
    deduped_df = df.groupBy(key).agg(
        first_row.alias("_first"), F.count("*").alias("copies")
    )
    return deduped_df.select("_first.*", "copies")


def attribute_table(
    df: DataFrame, attributes: Mapping[str, str], key: str = TRACK
) -> DataFrame:
    """Select and rename the available ``attributes``, set NaN to null, and deduplicate by key."""
    dtypes = dict(df.dtypes)

    def replace_nan(name: str) -> Column:
        return (
            nan_to_null(F.col(name))
            if dtypes[name] in ("double", "float")
            else F.col(name)
        )

    columns = [
        replace_nan(name).alias(alias)
        for name, alias in attributes.items()
        if name in dtypes
    ]
    return dedupe_first(df.select(SOURCE_ORDER, key, *columns), key).drop(
        SOURCE_ORDER, "copies"
    )


def enrich(
    plays: DataFrame,
    table: DataFrame | None,
    attributes: Mapping[str, str],
    play_key: str = TRACK,
    table_key: str = TRACK,
) -> DataFrame:
    """Join the ``attribute_table`` of a side table to the plays."""
    if table is None or table_key not in table.columns or play_key not in plays.columns:
        return plays
    lookup_df = attribute_table(table, attributes, table_key).withColumnRenamed(
        table_key, play_key
    )
    return lookup(plays, lookup_df, [play_key]) if len(lookup_df.columns) > 1 else plays


def enrich_tracks(plays: DataFrame, tracks: DataFrame | None) -> DataFrame:
    """Join up to 17 track attributes, named ``af_*``."""
    return fill_missing(enrich(plays, tracks, TRACK_ATTRIBUTES))


def enrich_by_available_key(plays: DataFrame, artists: DataFrame | None) -> DataFrame:
    """Join up to four artist attributes, on artist id if both sides have it, otherwise on name.

    The join key is chosen once from the schemas, not per row.
    """
    for play_key, table_key in _ARTIST_KEYS:
        if (
            artists is not None
            and play_key in plays.columns
            and table_key in artists.columns
        ):
            return fill_missing(
                enrich(plays, artists, ARTIST_ATTRIBUTES, play_key, table_key)
            )
    return plays


def enrich_audio(plays: DataFrame, audio: DataFrame | None) -> DataFrame:
    """Join up to twelve audio attributes, downcast to compact types.

    A missing code on a matched track defaults to 0; an unmatched track has all-null attributes.
    """
    if audio is None:
        return plays
    downcast_cols = {
        name: (
            F.zeroifnull(F.col(name).try_cast("smallint")).cast("smallint")
            if name in AUDIO_CODES
            else F.col(name).try_cast("float")
        )
        for name in AUDIO_ATTRIBUTES
        if name in audio.columns
    }
    return enrich(
        plays, audio.withColumns(downcast_cols), {name: name for name in downcast_cols}
    )


def fill_missing(plays: DataFrame) -> DataFrame:
    """Fill null explicit flags with 0, and null genres with an empty-string category."""
    fills = {
        "af_explicit": flag_to_int(F.col("af_explicit")),
        "af_main_genre": F.coalesce("af_main_genre", F.lit("")),
        "af_artist_main_genre": F.coalesce("af_artist_main_genre", F.lit("")),
    }
    return plays.withColumns(
        {name: fill for name, fill in fills.items() if name in plays.columns}
    )


def derive_track_features(plays: DataFrame) -> DataFrame:
    """Add track age, tempo bin and duration in minutes, where their input columns exist.

    A missing age stays null here; ``impute_median`` fills it.
    """
    available_cols = set(plays.columns)
    derived_cols = {}
    if {RELEASE_YEAR, TIME} <= available_cols:
        derived_cols[TRACK_AGE] = age_days(F.col(RELEASE_YEAR), F.col(TIME))
    if "af_tempo" in available_cols:
        derived_cols["af_tempo_bin"] = bin_values(F.col("af_tempo"), TEMPO_EDGES)
    if "af_duration_ms" in available_cols:
        derived_cols["af_duration_min"] = ms_to_minutes(F.col("af_duration_ms"))
    return plays.withColumns(derived_cols)


def compute_join_coverage(
    plays: DataFrame, side_tables: Mapping[str, tuple[str, DataFrame]]
) -> DataFrame:
    """Count matched, unmatched and null-key plays, and unmatched keys, per side table and split.

    ``side_tables`` maps a table name to the plays' join key and a one-column DataFrame of its keys.
    """
    key, play_count = F.col("key"), F.col("count")
    key_counts = [
        plays.groupBy(IS_TEST, F.col(play_key).alias("key"))
        .count()
        .join(
            keys.toDF("key").distinct().withColumn("is_known", F.lit(True)),
            "key",
            "left",
        )
        .select(F.lit(name).alias("side_table"), IS_TEST, key, play_count, "is_known")
        for name, (play_key, keys) in side_tables.items()
    ]
    zero_counts_df = create_small_table(
        plays.sparkSession,
        [(name, is_test, None, 0, None) for name in side_tables for is_test in (0, 1)],
        f"side_table string, {IS_TEST} int, key string, count bigint, is_known boolean",
    )

    def count_plays_if(condition: Column) -> Column:
        return F.sum(F.when(condition, play_count).otherwise(0))

    is_unmatched = key.isNotNull() & F.isnull("is_known")
    return (
        reduce(DataFrame.unionByName, key_counts, zero_counts_df)
        .groupBy("side_table", IS_TEST)
        .agg(
            count_plays_if(key.isNull()).alias("null_key_plays"),
            count_plays_if(F.col("is_known")).alias("matched_plays"),
            count_plays_if(is_unmatched).alias("unmatched_plays"),
            F.count_if(is_unmatched).alias("unmatched_keys"),
        )
    )
