"""Tests for encodings against hand-computed and brute-force reference values."""

import pytest
from pyspark.sql import functions as F

from skipcast.operators import encoding
from skipcast.operators.encoder import Encoder
from skipcast.operators.encoding_kinds import Frequency, Ordinal, SkipRate
from skipcast.operators.labels import class_balance
from skipcast.queries import encoding as encoding_queries
from skipcast.queries import dataset
from skipcast.runtime import limits
from skipcast.runtime.session import create_small_table
from skipcast.schema import ARTIST_NAME, PLATFORM, TRACK
from tests.brute_force import out_of_fold_rates
from tests.support import assert_same_table, column, get_physical_plan, settings

MIXED_ENCODERS = {
    "track_plays": Frequency(TRACK),
    "artist_rate": SkipRate(ARTIST_NAME, smoothing=2.0, fold="fold"),
    ARTIST_NAME: Ordinal(ARTIST_NAME),
    "username": Ordinal("username", with_unlabelled=True),
}


@pytest.fixture
def folded(ten_plays):
    fold = F.when(F.col("is_test") == 0, (F.col("username") == "b").cast("int"))
    return ten_plays.withColumn("fold", fold)


def test_encodings_match_hand_computed_values(folded):
    encoded = Encoder.fit(folded, MIXED_ENCODERS).transform(folded)
    assert column(encoded, "track_plays") == [2, 2, 2, 0, 0, 2, 2, 2, 0, 2]
    assert column(encoded, ARTIST_NAME) == [0, 0, 0, -1, -1, 0, 0, 1, -1, 1]
    assert column(encoded, "username") == [0, 0, 0, 0, 0, 0, 1, 1, 2, 3]
    rates = [
        0.7143,
        0.7143,
        0.7143,
        0.5714,
        0.5714,
        0.6905,
        0.6286,
        0.3810,
        0.5714,
        0.7143,
    ]
    assert column(encoded, "artist_rate") == pytest.approx(rates, abs=1e-4)


def test_class_balance(ten_plays):
    assert tuple(class_balance(ten_plays).first()) == (7, 4, 3, 4 / 7, 0.75)
    assert class_balance(ten_plays.filter("target = 0")).first().scale_pos_weight == 3


def test_out_of_fold_encoding_does_not_leak_own_target(folded):
    flipped_target = F.when(F.col("obs_id") == 1, 1 - F.col("target")).otherwise(
        F.col("target")
    )
    before, after = (
        column(
            encoding.oof_target_encode(plays, [ARTIST_NAME], prior=0.5),
            f"{ARTIST_NAME}_te",
        )
        for plays in (folded, folded.withColumn("target", flipped_target))
    )
    assert before[0] == after[0]
    assert before[6] != after[6]


def test_broadcast_limit_is_shared_by_all_columns(spark, folded):
    folded = folded.withColumn(PLATFORM, F.upper("username"))
    encoder = Encoder.fit(folded, {**MIXED_ENCODERS, PLATFORM: Ordinal(PLATFORM)})
    broadcast_conf = {
        limits.BROADCAST_BYTES_SETTING: encoder.column_bytes[PLATFORM],
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    expected = encoder.transform(folded).toArrow()
    with settings(spark, broadcast_conf):
        encoded = encoder.transform(folded)
        assert get_physical_plan(encoded).count("BroadcastHashJoin") == 1
        assert_same_table(encoded, expected)


def test_saved_encoder_transforms_new_plays(spark, folded, tmp_path):
    Encoder.fit(folded, MIXED_ENCODERS).save(str(tmp_path))
    new_plays = create_small_table(
        spark, [(1, "A"), (2, "new"), (3, None)], f"obs_id int, {ARTIST_NAME} string"
    )
    encoded = Encoder.load(spark, str(tmp_path)).transform(new_plays)
    assert column(encoded, ARTIST_NAME) == [0, -1, -1]
    assert column(encoded, "artist_rate") == pytest.approx(
        [0.6905, 4 / 7, 4 / 7], abs=1e-4
    )
    assert column(encoded, "track_plays") == [0, 0, 0]


def test_missing_columns_are_encoded_as_constants(folded):
    plays = encoding.oof_target_encode(
        encoding.frequency_encode(folded.drop(TRACK)), [PLATFORM]
    )
    assert set(plays.select("track_freq_all", "platform_te").collect()) == {(0, None)}


def test_rejects_conflicting_fold_columns_for_same_column(folded):
    with pytest.raises(ValueError, match="disagree on fold"):
        Encoder.fit(
            folded,
            {"a": SkipRate(TRACK, fold="fold"), "b": SkipRate(TRACK, fold="other")},
        )


@pytest.mark.parametrize(
    ("query", "name", "key", "fold", "options"),
    [
        ("track_rate_out_of_fold", "track_skip_ratio", TRACK, "row_fold", (0, True)),
        ("track_rate_for_scoring", "track_skip_ratio", TRACK, "row_fold", (0, False)),
        (
            "target_encode_user_folds",
            f"{ARTIST_NAME}_te",
            ARTIST_NAME,
            "user_fold",
            (50, False),
        ),
        ("target_encode_stratified", "platform_te", PLATFORM, "fold", (50, False)),
    ],
)
def test_rates_match_brute_force_for_returned_folds(
    spark, awkward_folder, query, name, key, fold, options
):
    keys_df = dataset.plays(spark, awkward_folder).select("obs_id", "is_test", key)
    result = getattr(encoding_queries, query)(spark, awkward_folder)
    rows = result.join(keys_df, ["obs_id", "is_test"]).collect()
    expected = out_of_fold_rates(
        [(row[key], row[fold], row.target) for row in rows], *options
    )
    assert len(rows) == 390
    assert [row[name] for row in rows] == pytest.approx(expected)
    assert all((row[fold] is None) == (row.is_test == 1) for row in rows)
