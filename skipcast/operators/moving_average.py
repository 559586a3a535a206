"""Exponential moving average (EMA) of each user's previous skips, computed without iteration.

The recurrence unrolls to a cumulative sum of each input's excess over the prior, with growing
weights. To avoid overflow, each history is split into blocks long enough for the weights to decay
below double precision, and each block is summed together with the previous one. The cost is
independent of the decay rate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.functions.numbers import clip
from skipcast.operators.history import group_user_histories
from skipcast.operators.labels import label_prior
from skipcast.operators.ordered_groups import OrderedGroups
from skipcast.operators.scans import Scan
from skipcast.schema import TARGET, USER

# A weight of e^-45 is far too small to affect a rate at double precision.
_NEGLIGIBLE_LOG_WEIGHT = -45.0
# Longer than any history, but can still be doubled without overflowing a 64-bit integer.
_MAX_BLOCK_SIZE = 2**60

_INDEX = "_index"
_PLAYS = "_plays"
_EXCESS = "_excess"
_EARLIER = "_earlier_excess"
_BLOCK_START = "_block_start"


def label_ema(
    plays: DataFrame,
    alpha: float = 0.1,
    name: str = "user_skip_ema",
    prior: float | None = None,
) -> DataFrame:
    """Add the EMA ``e(i) = alpha * x(i) + (1 - alpha) * e(i - 1)``, initialized to the prior.

    ``x(i)`` is the previous play's target, or the prior if that play is missing or unlabelled.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, not {alpha}")
    prior = label_prior(plays) if prior is None else prior

    def build_ema_inputs(scan: Scan) -> dict[str, Column]:
        return {
            _INDEX: scan.position() - 1,
            _PLAYS: scan.total(F.lit(1)),
            _EXCESS: F.zeroifnull(scan.previous(F.col(TARGET)) - prior),
        }

    histories = group_user_histories(plays).with_columns(build_ema_inputs)
    if alpha == 1:
        df = histories.rows.withColumn(_EARLIER, F.lit(0.0))
    else:
        df = _with_earlier_excess(histories, log_decay=math.log1p(-alpha))
    ema = prior + alpha * (F.col(_EXCESS) + F.col(_EARLIER))
    return df.select(*plays.columns, clip(ema, 0.0, 1.0).alias(name))


def _with_earlier_excess(histories: OrderedGroups, log_decay: float) -> DataFrame:
    """Add the sum of the excess of all preceding plays, each decayed exponentially by its lag."""
    block_size = math.ceil(min(_NEGLIGIBLE_LOG_WEIGHT / log_decay, _MAX_BLOCK_SIZE))
    index = F.col(_INDEX)
    block_start = F.col(_BLOCK_START)
    row_block_start = index - index % block_size
    decay = F.exp((index - block_start) * log_decay)

    def replicate_to_next_block(df: DataFrame) -> DataFrame:
        block_starts = F.explode(F.array(row_block_start, row_block_start + block_size))
        return df.withColumn(_BLOCK_START, block_starts).filter(
            block_start < F.col(_PLAYS)
        )

    return (
        histories.transform(replicate_to_next_block)
        .regroup([USER, _BLOCK_START], [_INDEX], max_rows=2 * block_size)
        .with_columns(
            lambda scan: {_EARLIER: decay * scan.sum_before(F.col(_EXCESS) / decay)}
        )
        .rows.filter(block_start == row_block_start)
    )
