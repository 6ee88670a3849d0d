"""DuckDB reference queries for the jobs on logged grid searches and metrics."""

from hamsieve.queries.metrics_sql import AVERAGE_PRECISION, BINARY_METRICS, ROC_AUC

_SPLIT_SCORE_COLUMNS = ", ".join(
    f"any_value(test_score) FILTER (fold = {fold} AND isfinite(test_score))"
    f" AS split{fold}_test_score"
    for fold in range(5)
)
_TIMING_COLUMNS = ", ".join(
    f"round({function}({column}) FILTER (isfinite({column})), 9) AS {name}_{column}"
    for column in ("fit_time", "score_time")
    for name, function in (("mean", "avg"), ("std", "stddev_pop"))
)

GRID_RANK = f"""
SELECT run_id, model, candidate, arg_min(params, fold) AS params, {_SPLIT_SCORE_COLUMNS},
       CASE WHEN count(finite) = 5 THEN round(avg(finite), 9) END AS mean_test_score,
       CASE WHEN count(finite) = 5 THEN round(stddev_pop(finite), 9) END AS std_test_score,
       rank() OVER (PARTITION BY run_id, model ORDER BY mean_test_score DESC NULLS LAST)::INT
           AS rank_test_score,
       {_TIMING_COLUMNS}
FROM (SELECT DISTINCT *, CASE WHEN isfinite(test_score) THEN test_score END AS finite
      FROM cv_scores WHERE fold BETWEEN 0 AND 4)
GROUP BY run_id, model, candidate
"""

GRID_BEST = f"""
SELECT run_id, model, count(*) OVER (PARTITION BY run_id, model)::INT AS n_complete,
       candidate AS best_candidate, mean_test_score AS best_score, params AS best_params
FROM ({GRID_RANK})
WHERE mean_test_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY rank_test_score, candidate) = 1
"""

NUMERIC_ENTRIES = r"""
SELECT run_id, metric_name, step,
       CASE WHEN contains(metric_name, '/') THEN split_part(metric_name, '/', 1) END AS model,
       metric_name[strpos(metric_name, '/') + 1:] AS metric, number AS metric_value,
       entry_id, logged_at
FROM (SELECT *, try_cast(trim(metric_value, ' ') AS DOUBLE) AS number FROM metric_log)
WHERE regexp_full_match(metric_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND isfinite(number)
"""

_SUMMARY_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "pr_auc",
    "best_cv_score",
)
_LAST_VALUES = ", ".join(
    "last(metric_value ORDER BY step, logged_at, entry_id)"
    f""" FILTER (metric = '{name}') AS "{name}" """
    for name in _SUMMARY_METRICS
)

LATEST_METRICS = f"""
SELECT *, CASE WHEN f1 IS NOT NULL THEN rank() OVER (PARTITION BY model ORDER BY f1 DESC NULLS LAST)
          END AS f1_rank
FROM (SELECT run_id, model, {_LAST_VALUES}
      FROM ({NUMERIC_ENTRIES})
      WHERE model IS NOT NULL AND metric IN {_SUMMARY_METRICS}
      GROUP BY run_id, model)
"""

EVALUATION_SUMMARY = f"""
SELECT run_id, model, accuracy, "precision", recall, f1, roc_auc, pr_auc,
       best_score AS best_cv_score, best_params, best_score - f1 AS cv_gap
FROM ({BINARY_METRICS})
LEFT JOIN ({ROC_AUC}) USING (run_id, model)
LEFT JOIN ({AVERAGE_PRECISION}) USING (run_id, model)
LEFT JOIN ({GRID_BEST}) USING (run_id, model)
"""

METRICS_LONG = f"""
SELECT run_id, model, if(metric IN ('best_cv_score', 'cv_gap'), 'training', 'testing') AS phase,
       metric, value
FROM (UNPIVOT ({EVALUATION_SUMMARY}) ON COLUMNS(* EXCLUDE (run_id, model, best_params))
      INTO NAME metric VALUE value)
"""
