"""Input table schemas and constants shared by all jobs."""

HAM, SPAM = "ham", "spam"
CLASSES = (HAM, SPAM)

TRAIN = "train"
TEST = "test"
REJECTED = "rejected"

# Feature vector size in the `feature_rows` table: 1,000 term weights and 12 engineered features.
FEATURE_ROWS_WIDTH = 1012

TABLES = {
    "sms_raw": (
        "row_id bigint, v1 string, v2 string, unnamed_2 string, unnamed_3 string, unnamed_4 string"
    ),
    "sms_csv_files": "file_id bigint, file_name string, csv_text string",
    "sms_export_blocks": "block_id bigint, file_id bigint, block_no bigint, content binary",
    "sms_feed": (
        "delivery_id bigint, row_id bigint, v1 string, v2 string, "
        "sent_at timestamp, arrived_at timestamp"
    ),
    "sms_prepared": (
        "row_id bigint, split_name string, target int, cleaned_text string, processed_text string"
    ),
    "feature_rows": (
        "row_id bigint, split_name string, label int, features array<struct<idx int, val double>>"
    ),
    "stop_words": "word string, list_name string",
    "experiment_runs": "run_id bigint, started_at timestamp, params_json string",
    "cv_scores": (
        "run_id bigint, model string, candidate int, params string, fold int, "
        "test_score double, fit_time double, score_time double"
    ),
    "prediction_log": (
        "run_id bigint, model string, row_id bigint, label int, prediction int, "
        "score double, margin double"
    ),
    "metric_log": (
        "entry_id bigint, run_id bigint, metric_name string, step int, metric_value string, "
        "logged_at timestamp"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}
