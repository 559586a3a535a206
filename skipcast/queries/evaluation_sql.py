"""DuckDB reference SQL for the exact evaluation queries."""

from skipcast.queries.common_sql import (
    ARTIST,
    FIRST_ID_FOLDS,
    PLAYS,
    TEMPORAL_SPLIT,
    build_auc_sql,
    build_history_sql,
)
from skipcast.queries.encoding_sql import ARTIST_STATS_SQL, FREQUENCIES_SQL
from skipcast.queries.evaluation import RANKED_FEATURES


def _build_rate_model_sql(held_out: int) -> str:
    prior = f"(SELECT coalesce(avg(target), 0) FROM folded WHERE fold <> {held_out})"
    train_window = f"FILTER (fold <> {held_out} AND {ARTIST} IS NOT NULL) OVER (PARTITION BY {ARTIST})"
    return f"(coalesce(sum(target) {train_window}, 0) + 50 * {prior}) / (count(target) {train_window} + 50)"


_FEATURE_SCORES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, target, {name}::DOUBLE AS score FROM features"
    for name in RANKED_FEATURES
)
FEATURE_AUC_SQL = f"""
WITH {PLAYS},
features AS (
    FROM ({build_history_sql("plays")}) JOIN ({FREQUENCIES_SQL}) USING (obs_id, is_test) WHERE is_test = 0
),
scored AS ({_FEATURE_SCORES})
SELECT feature, coalesce(skips, 0) AS skips, coalesce(non_skips, 0) AS non_skips, auc
FROM (SELECT unnest({list(RANKED_FEATURES)}) AS feature)
LEFT JOIN ({build_auc_sql("scored", "feature")}) USING (feature)
"""

HOLDOUT_AUC_SQL = f"""
WITH {PLAYS}, {TEMPORAL_SPLIT},
scored AS (
    SELECT is_validation, target, fwdr AS score
    FROM temporal_split JOIN ({ARTIST_STATS_SQL}) USING (obs_id, is_test)
)
SELECT is_validation, plays, skips, auc FROM ({build_auc_sql("scored", "is_validation")})
"""

RATE_MODEL_SCORES_SQL = f"""
WITH {PLAYS}, {FIRST_ID_FOLDS}
SELECT obs_id, is_test, target, fold,
       CASE WHEN is_test = 0 THEN scores[fold + 1] ELSE list_avg(scores) END AS pred_proba
FROM (SELECT *, [{", ".join(map(_build_rate_model_sql, range(5)))}] AS scores FROM folded)
"""

_ROUNDED_SCORES = f"""
scored AS (
    SELECT username, fold, true AS pooled, target, round(pred_proba, 9) AS score
    FROM ({RATE_MODEL_SCORES_SQL}) JOIN train_plays USING (obs_id)
    WHERE is_test = 0
)"""

FOLD_AUC_SUMMARY_SQL = f"""
WITH {_ROUNDED_SCORES}
SELECT fold, plays, skips, auc, avg(auc) OVER () AS mean_auc, stddev_pop(auc) OVER () AS std_auc,
       (SELECT pool.auc FROM ({build_auc_sql("scored", "pooled")}) AS pool) AS pooled_auc
FROM ({build_auc_sql("scored", "fold")})
"""

AUC_BY_USER_SQL = f"""
WITH {_ROUNDED_SCORES}
SELECT username, plays, skips, mean_score, auc FROM ({build_auc_sql("scored", "username")})
"""

CALIBRATION_SQL = f"""
WITH {_ROUNDED_SCORES}
SELECT least(floor(score * 20), 19)::INT AS band, count(*) AS plays, sum(target)::BIGINT AS skips,
       avg(score) AS mean_score, avg(target) AS skip_rate,
       avg((score - target) ** 2) AS brier_score,
       avg(-ln(greatest(abs(1 - target - score), 1e-15))) AS log_loss
FROM scored
GROUP BY band
"""
