"""DuckDB SQL equivalents of the evaluation metric queries over logged predictions."""

from hamsieve.queries import common_sql as sql

_PREDICTIONS = """
SELECT DISTINCT run_id, model, row_id, label, prediction
FROM prediction_log WHERE label IN (0, 1) AND prediction IN (0, 1)"""

_SCORES = """
SELECT DISTINCT run_id, model, row_id, label, score
FROM prediction_log WHERE label IN (0, 1) AND isfinite(score)"""

COUNTS_AND_METRICS = f"""
SELECT run_id, model,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       avg((label = prediction)::INT) AS accuracy,
       {sql.safe_divide("tp", "tp + fp")} AS "precision",
       {sql.safe_divide("tp", "tp + fn")} AS recall,
       {sql.safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
FROM ({_PREDICTIONS})
GROUP BY run_id, model
"""

BINARY_METRICS = f"""
SELECT run_id, model, tp + fp + fn + tn AS n, accuracy, "precision", recall, f1
FROM ({COUNTS_AND_METRICS})
"""

CONFUSION_MATRIX = f"""
SELECT run_id, model, actual,
       count(*) FILTER (label = actual AND prediction = 0) AS predicted_ham,
       count(*) FILTER (label = actual AND prediction = 1) AS predicted_spam
FROM (SELECT *, unnest([0, 1]) AS actual FROM ({_PREDICTIONS}))
GROUP BY run_id, model, actual
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, model, ['ham', 'spam'][class + 1] AS entry,
           count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           {sql.safe_divide("hits", "count(*) FILTER (prediction = class)")} AS p,
           {sql.safe_divide("hits", "support")} AS r,
           {sql.safe_divide("2 * p * r", "p + r")} AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({_PREDICTIONS}))
    WHERE class IN (label, prediction)
    GROUP BY run_id, model, class)
SELECT run_id, model, entry, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT run_id, model, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY run_id, model
"""

ROC_AUC = f"""
SELECT run_id, model, sum(label)::BIGINT AS n_spam, sum(1 - label)::BIGINT AS n_ham,
       (sum(label * mid_rank) - n_spam * (n_spam + 1) / 2) / nullif(n_spam * n_ham, 0) AS roc_auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
      FROM ({_SCORES}) WINDOW rising AS (PARTITION BY run_id, model ORDER BY score))
GROUP BY run_id, model
"""

_THRESHOLD_COUNTS = f"""
SELECT *, count(*) OVER falling AS n_flagged, sum(label) OVER falling AS hits,
       sum(label) OVER whole AS n_spam, sum(1 - label) OVER whole AS n_ham
FROM ({_SCORES})
WINDOW falling AS (PARTITION BY run_id, model ORDER BY score DESC),
       whole AS (PARTITION BY run_id, model)"""

AVERAGE_PRECISION = f"""
SELECT run_id, model, count(*) AS n, sum(label)::BIGINT AS n_spam,
       coalesce(avg(hits / n_flagged) FILTER (label = 1), 0) AS pr_auc
FROM ({_THRESHOLD_COUNTS})
GROUP BY run_id, model
"""

PR_CURVE = f"""
SELECT run_id, model, n_flagged, score AS threshold, hits / n_flagged AS "precision",
       coalesce(hits / nullif(n_spam, 0), 1) AS recall
FROM ({_THRESHOLD_COUNTS})
UNION
SELECT run_id, model, 0, NULL, 1, 0 FROM ({_SCORES})
"""

CHOOSE_THRESHOLD = f"""
SELECT run_id, model, score AS threshold, hits::BIGINT AS tp, (n_flagged - hits)::BIGINT AS fp,
       (n_spam - hits)::BIGINT AS fn, (n_ham - fp)::BIGINT AS tn, tp / n_flagged AS "precision",
       tp / n_spam AS recall, 2 * tp / (2 * tp + fp + fn) AS f1,
       2 * count(*) FILTER (score > 0.5 AND label = 1) OVER whole
           / (count(*) FILTER (score > 0.5) OVER whole + n_spam) AS default_f1
FROM ({_THRESHOLD_COUNTS})
WHERE n_spam > 0
WINDOW whole AS (PARTITION BY run_id, model)
QUALIFY row_number() OVER (whole ORDER BY f1 DESC, score DESC) = 1
"""

ROC_CURVE = f"""
SELECT run_id, model, n_flagged, score AS threshold,
       (n_flagged - hits) / nullif(n_ham, 0) AS fpr, hits / nullif(n_spam, 0) AS tpr
FROM ({_THRESHOLD_COUNTS})
UNION
SELECT run_id, model, 0, NULL, 0 / nullif(n_ham, 0), 0 / nullif(n_spam, 0) FROM ({_THRESHOLD_COUNTS})
"""

MISCLASSIFIED_WORDS = f"""
SELECT model, error_kind,
       row_number() OVER (PARTITION BY model, error_kind ORDER BY count(*) DESC, word)::INT
           AS place,
       word, count(*) AS n_errors
FROM (SELECT model, ['false_positive', 'false_negative'][label + 1] AS error_kind,
             unnest(list_distinct({sql.words("processed_text")})) AS word
      FROM ({_PREDICTIONS}) JOIN sms_prepared USING (row_id)
      WHERE label <> prediction)
GROUP BY model, error_kind, word
QUALIFY place <= 20
"""
