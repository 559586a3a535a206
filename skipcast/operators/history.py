"""User history features: order, gaps, changes, sessions, previous skips and recency.

A history is all plays of one username; null usernames form one history. In *time order* it is
sorted by timestamp, nulls last, then by train/test split and id. In *id order* it is sorted by id,
which is the order of arrival. Gaps and session starts always use time order.

``user_dt_next`` and ``session_len`` depend on future plays, so they suit offline scoring only.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.functions.numbers import clip, log1p_nonnegative
from skipcast.functions.times import seconds_between
from skipcast.operators.census import PlayCounts
from skipcast.operators.labels import is_labelled, label_prior
from skipcast.operators.ordered_groups import OrderedGroups, scan_table
from skipcast.operators.scans import Scan, Step
from skipcast.schema import ARTIST_NAME, ID, IS_TEST, TARGET, TIME, TRACK, USER

SESSION_GAP_SECONDS = 30 * 60
GAP_CAP_SECONDS = 48 * 60 * 60
RECENT_PLAYS = 5
NO_GAP = -1.0
HISTORY_ORDERS = ("time", "id")

ORDER_FEATURES = ("user_order", "user_dt_prev", "user_dt_next")
CHANGE_FEATURES = (
    "artist_change",
    "track_changed",
    "new_session",
    "not_skip_session_change",
)
SESSION_FEATURES = ("session_id", "pos_in_session", "session_len")
SKIP_FEATURES = ("user_skip_cummean", "prev_target", "user_skip_roll5")
RECENCY_FEATURES = {"user_artist_recency": ARTIST_NAME, "user_track_recency": TRACK}

_SORT_TIME = "_sort_time"
_POSITION = "_position"
_SESSION_START_POSITION = f"CASE WHEN new_session = 1 THEN {_POSITION} END"
_TIME_ORDER = (_SORT_TIME, IS_TEST, ID)
_ID_ORDER = (ID, IS_TEST)
_NULL_TIME_SENTINEL = 2**63 - 1
_INPUT_TYPES = {
    TIME: "timestamp_ltz",
    ARTIST_NAME: "string",
    TRACK: "string",
    TARGET: "int",
}


@dataclass(frozen=True)
class _Default:
    """A feature's default value when the username column or a column in ``needs`` is missing."""

    value: float | None
    data_type: str
    needs: tuple[str, ...] = ()


_DEFAULTS = {
    "user_order": _Default(None, "bigint", (TIME,)),
    "user_dt_prev": _Default(NO_GAP, "double", (TIME,)),
    "user_dt_next": _Default(NO_GAP, "double", (TIME,)),
    "artist_change": _Default(0, "int", (ARTIST_NAME,)),
    "track_changed": _Default(0, "int", (TRACK,)),
    "new_session": _Default(0, "int", (TIME,)),
    "not_skip_session_change": _Default(0, "int", (TIME, TRACK)),
    "session_id": _Default(0, "int"),
    "pos_in_session": _Default(0, "int"),
    "session_len": _Default(1, "int"),
    "earlier_labelled": _Default(0, "bigint", (TARGET,)),
    "user_skip_cummean": _Default(0.0, "double", (TARGET,)),
    "prev_target": _Default(0, "int", (TARGET,)),
    "user_skip_roll5": _Default(0.0, "double", (TARGET,)),
    "user_artist_recency": _Default(0.0, "double", (TIME, ARTIST_NAME)),
    "user_track_recency": _Default(0.0, "double", (TIME, TRACK)),
}


def event_order(scan: Scan) -> Column:
    """Return the play's 1-based position in its history."""
    return scan.position()


def seconds_since_previous(scan: Scan) -> Column:
    """Return seconds since the previous play; null for a first play or if either time is null."""
    return seconds_between(scan.previous(F.col(TIME)), F.col(TIME))


def gap_prev(scan: Scan) -> Column:
    """Return seconds since the previous play, or -1 if unavailable."""
    return F.coalesce(seconds_since_previous(scan), F.lit(NO_GAP))


def gap_next(scan: Scan) -> Column:
    """Return seconds until the next play, or -1 if unavailable."""
    return F.coalesce(
        seconds_between(F.col(TIME), scan.following(F.col(TIME))), F.lit(NO_GAP)
    )


def gap_prev_capped(
    gap: Column, fill_value: float, cap_seconds: float = GAP_CAP_SECONDS
) -> Column:
    """Fill a null gap with ``fill_value``, clip to ``[0, cap_seconds]``, and round down."""
    return F.floor(clip(F.coalesce(gap, F.lit(fill_value)), 0, cap_seconds)).cast("int")


def changed_flag(scan: Scan, column: str) -> Column:
    """Return 0 if the current and previous plays have the same non-null value, else 1."""
    value = F.col(column)
    return F.coalesce(value != scan.previous(value), F.lit(True)).cast("int")


def session_start(scan: Scan, session_gap: float = SESSION_GAP_SECONDS) -> Column:
    """Return 1 if the previous play is over ``session_gap`` seconds earlier; 0 for a first play."""
    return F.coalesce(seconds_since_previous(scan) > session_gap, F.lit(False)).cast(
        "int"
    )


def session_id(scan: Scan) -> Column:
    """Return the running count of session starts, including the current play."""
    start_flag = F.col("new_session")
    return (scan.sum_before(start_flag) + start_flag).cast("int")


def session_position(scan: Scan) -> Column:
    """Return the play's 0-based position in its session."""
    return (F.col(_POSITION) - _session_start_position(scan)).cast("int")


def session_length(scan: Scan) -> Column:
    """Return the total number of plays in the session."""
    next_start = F.coalesce(
        scan.next_known(_SESSION_START_POSITION), scan.total(F.lit(1)) + 1
    )
    return (next_start - _session_start_position(scan)).cast("int")


def _session_start_position(scan: Scan) -> Column:
    start = F.expr(_SESSION_START_POSITION)
    return F.coalesce(start, scan.max_before(start), F.lit(1))


def cross_session_change() -> Column:
    """Return 1 if the track changed across a session boundary, which does not indicate a skip."""
    return F.col("new_session") * F.col("track_changed")


def earlier_labelled(scan: Scan) -> Column:
    """Count the labelled plays preceding the current one."""
    return scan.sum_before(is_labelled().cast("int"))


def expanding_label_mean(scan: Scan, prior: float) -> Column:
    """Return the skip rate of all preceding labelled plays, or ``prior`` if there are none."""
    rate = F.try_divide(scan.sum_before(F.col(TARGET)), earlier_labelled(scan))
    return F.coalesce(rate, F.lit(prior))


def previous_label(scan: Scan) -> Column:
    """Return the previous play's target, or 0 if there is no previous play or it is unlabelled."""
    return F.coalesce(scan.previous(F.col(TARGET)), F.lit(0))


def rolling_label_mean(scan: Scan, plays: int = RECENT_PLAYS) -> Column:
    """Return the skip rate of labelled plays in the previous ``plays`` rows, or 0 if none."""
    skip_count = scan.sum_of_previous(F.col(TARGET), plays)
    labelled_count = scan.sum_of_previous(is_labelled().cast("int"), plays)
    return F.coalesce(F.try_divide(skip_count, labelled_count), F.lit(0.0))


def key_recency(scan: Scan) -> Column:
    """Return ``ln(1 + seconds)`` since the previous play, for a scan grouped by user and key."""
    return log1p_nonnegative(seconds_since_previous(scan))


def order_events(plays: DataFrame) -> DataFrame:
    """Sort plays for output: by user, nulls last, then in time order.

    Spark range-partitions on the full sort key, so a hot user is spread over several tasks.
    """
    return plays.orderBy(F.asc_nulls_last(USER), F.asc_nulls_last(TIME), IS_TEST, ID)


def add_global_positions(plays: DataFrame) -> DataFrame:
    """Add 1-based global row numbers: ``history_position`` in the order of
    ``order_events``, and ``id_position`` in id order. Only the sort keys are ranked."""
    is_null_user = F.isnull(USER).alias("_no_user")
    user = F.coalesce(USER, F.lit("")).alias("_user")
    ranked_df = plays.select(
        ID, IS_TEST, is_null_user, user, _sort_time().alias(_SORT_TIME)
    )
    orders = {
        "history_position": ("_no_user", "_user", *_TIME_ORDER),
        "id_position": _ID_ORDER,
    }
    for name, order in orders.items():
        ranked_df = scan_table(
            ranked_df, [], order, lambda scan, name=name: {name: scan.position()}
        )
    return plays.join(ranked_df.select(*_ID_ORDER, *orders), list(_ID_ORDER))


def group_user_histories(
    plays: DataFrame, census: PlayCounts | None = None
) -> OrderedGroups:
    """Group plays by user, with each history in time order."""
    known_counts = (census.rows, census.by_user) if census else ()
    df = plays.withColumn(_SORT_TIME, _sort_time())
    return OrderedGroups.of(df, [USER], _TIME_ORDER, [ID], *known_counts)


def _sort_time() -> Column:
    return F.coalesce(F.unix_micros(TIME), F.lit(_NULL_TIME_SENTINEL))


def scan_histories(plays: DataFrame, *steps: Step) -> DataFrame:
    """Add custom columns, computed over each history in time order."""
    return group_user_histories(plays).with_columns(*steps).rows.drop(_SORT_TIME)


def add_history(
    plays: DataFrame,
    features: Collection[str],
    *,
    order: str = "time",
    session_gap: float = SESSION_GAP_SECONDS,
    prior: float | None = None,
    census: PlayCounts | None = None,
) -> DataFrame:
    """Add the named history features, using a single shuffle by user.

    A feature whose input column is missing gets its default value. ``prior`` defaults to the
    skip rate of ``plays``. Pass precomputed counts as ``census`` to skip hot-user detection.
    """
    if order not in HISTORY_ORDERS:
        raise ValueError(
            f"The history order must be one of {HISTORY_ORDERS}, not {order!r}"
        )
    if unknown := set(features) - set(_DEFAULTS):
        raise ValueError(f"Unknown history features: {sorted(unknown)}")

    missing = {USER, *_INPUT_TYPES}.difference(plays.columns)
    defaulted = [name for name in features if missing & {USER, *_DEFAULTS[name].needs}]
    computed = set(features).difference(defaulted)
    df = plays
    if computed:
        if prior is None and "user_skip_cummean" in computed:
            prior = label_prior(plays)
        padded_df = plays.withColumns(
            {name: F.lit(None).cast(_INPUT_TYPES[name]) for name in missing}
        )
        df = _compute_history(
            group_user_histories(padded_df, census), computed, order, session_gap, prior
        )
    return with_defaults(df, defaulted).select(
        *dict.fromkeys([*plays.columns, *features])
    )


def with_defaults(plays: DataFrame, features: Sequence[str]) -> DataFrame:
    """Set history features to the default values used when an input column is missing."""
    return plays.withColumns(
        {
            name: F.lit(_DEFAULTS[name].value).cast(_DEFAULTS[name].data_type)
            for name in features
        }
    )


def _compute_history(
    histories: OrderedGroups,
    features: set[str],
    order: str,
    session_gap: float,
    prior: float | None,
) -> DataFrame:
    required = set(features)
    if required.intersection(SESSION_FEATURES):
        required |= {"new_session", _POSITION}
    if "not_skip_session_change" in required:
        required |= {"new_session", "track_changed"}

    time_stage = {
        "user_order": event_order,
        "user_dt_prev": gap_prev,
        "user_dt_next": gap_next,
        "new_session": partial(session_start, session_gap=session_gap),
    }
    history_stage = {
        _POSITION: event_order,
        "artist_change": partial(changed_flag, column=ARTIST_NAME),
        "track_changed": partial(changed_flag, column=TRACK),
        "earlier_labelled": earlier_labelled,
        "user_skip_cummean": partial(expanding_label_mean, prior=prior),
        "prev_target": previous_label,
    }
    # Only these need a hot user's history sorted to compute carry-over state, so they share a pass.
    sorted_stage = {
        "user_skip_roll5": rolling_label_mean,
        "session_id": session_id,
        "pos_in_session": session_position,
        "session_len": session_length,
    }

    if order == "time":
        history_stage = time_stage | history_stage
    else:
        histories = histories.with_columns(*_build_steps(required, time_stage)).regroup(
            [USER], _ID_ORDER
        )
    histories = histories.with_columns(
        *_build_steps(required, history_stage, sorted_stage)
    )
    if required == RECENCY_FEATURES.keys():
        histories = histories.gathered()
    for name, key in RECENCY_FEATURES.items():
        if name in required:
            key_histories = histories.regroup([USER, key], histories.order)
            histories = key_histories.with_columns(
                *_build_steps(required, {name: key_recency})
            )

    df = histories.rows
    if "not_skip_session_change" in required:
        df = df.withColumn("not_skip_session_change", cross_session_change())
    return df


def _build_steps(
    required: set[str], *stages: Mapping[str, Callable[[Scan], Column]]
) -> list[Step]:
    """Build one scan step for each stage that defines a required column."""

    def build_columns(
        stage: Mapping[str, Callable[[Scan], Column]], scan: Scan
    ) -> dict[str, Column]:
        return {
            name: build_expr(scan)
            for name, build_expr in stage.items()
            if name in required
        }

    return [
        partial(build_columns, stage)
        for stage in stages
        if required.intersection(stage)
    ]


def summarize_sessions(
    plays: DataFrame, session_gap: float = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate time span, play counts, skips and distinct tracks per user and session."""

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy(USER, "session_id").agg(
            F.min(TIME).alias("session_start"),
            F.max(TIME).alias("session_end"),
            F.count("*").alias("session_len"),
            F.count(TARGET).alias("training_plays"),
            F.count_if(F.col(TARGET) == 1).alias("skips"),
            F.avg(TARGET).alias("skip_rate"),
            F.count_distinct(TRACK).alias("distinct_tracks"),
        )

    sessions = group_user_histories(plays).with_columns(
        lambda scan: {"new_session": session_start(scan, session_gap)},
        lambda scan: {"session_id": session_id(scan)},
    )
    return sessions.transform(summarize).rows
