"""Independent DuckDB SQL reference queries for the evaluation jobs."""

LABELED_PREDICTIONS_SQL = """(
    SELECT DISTINCT * FROM model_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL)
"""


def _class_metrics_ctes(relation: str, by: str) -> str:
    return f"""
    WITH counts AS (
        SELECT {by}, class, count(*) FILTER (label = class AND prediction = class) AS tp,
            count(*) FILTER (label <> class AND prediction = class) AS fp,
            count(*) FILTER (label = class AND prediction <> class) AS fn
        FROM {relation}
        JOIN (SELECT DISTINCT {by}, unnest([label, prediction]) AS class FROM {relation}) USING ({by})
        GROUP BY ALL),
    classes AS (
        SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS precision,
            if(tp = 0, 0, tp / (tp + fn)) AS recall,
            2 * tp / (2 * tp + fp + fn) AS f1, tp + fn AS support
        FROM counts)
    """


def grouped_auc_sql(by: str) -> str:
    """Build a query for the exact ROC AUC per group, using the rank-sum formula."""
    return f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mean_rank
        FROM (SELECT DISTINCT * FROM model_predictions WHERE label IN (0, 1) AND NOT isnan(score)))
    SELECT {by}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        (sum(mean_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY {by}
    """


AUC_BY_MODEL_SQL = grouped_auc_sql("model")

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, model, label, prediction, count(*) AS n FROM {LABELED_PREDICTIONS_SQL} GROUP BY ALL
"""

ACCURACY_AND_F1_SQL = f"""
{_class_metrics_ctes(f"(FROM {LABELED_PREDICTIONS_SQL} WHERE fold IS NULL)", "run_id, model, params")}
SELECT run_id, model, params, sum(support)::BIGINT AS n, sum(tp) / sum(support) AS accuracy,
    sum(f1 * support) / sum(support) AS weighted_f1
FROM classes GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
{_class_metrics_ctes(LABELED_PREDICTIONS_SQL, "model")}
SELECT model, class::VARCHAR AS entry, precision, recall, f1, support FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model
"""

GRID_SEARCH_SUMMARY_SQL = f"""
WITH folds AS (
    SELECT run_id, model, params, fold, avg((label = prediction)::INT) AS accuracy
    FROM {LABELED_PREDICTIONS_SQL} WHERE fold IS NOT NULL GROUP BY ALL),
points AS (
    SELECT run_id, model, params, count(*)::INT AS n_folds, avg(accuracy) AS mean_accuracy
    FROM folds GROUP BY ALL)
SELECT *,
    row_number() OVER (PARTITION BY run_id, model ORDER BY -round(mean_accuracy, 9), params) = 1
        AS best_of_model,
    row_number() OVER (PARTITION BY run_id ORDER BY -round(mean_accuracy, 9), model, params) = 1
        AS best_of_run
FROM points
"""

BEST_MODELS_SQL = """
WITH newest AS (
    FROM task_metrics WHERE metric = 'accuracy'
    QUALIFY row_number() OVER (
        PARTITION BY flow_run_id, model ORDER BY reported_at DESC, message_id DESC) = 1)
SELECT flow_run_id, model AS best_model, value AS best_accuracy,
    (count(*) OVER (PARTITION BY flow_run_id))::INT AS n_models
FROM newest WHERE NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY flow_run_id ORDER BY value DESC,
    list_position(['svm_fe1', 'logistic_fe1', 'svm_fe2', 'logistic_fe2'], model) NULLS LAST,
    model) = 1
"""
