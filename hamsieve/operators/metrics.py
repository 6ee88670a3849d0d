"""Classification metrics for multiple models at once. Spam (1) is the positive class.

`keys` are the columns that identify a model. All metrics derive from its four confusion counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.functions.numeric import safe_divide
from hamsieve.functions.tokens import split_words
from hamsieve.operators.ordering import top_rows_per_group
from hamsieve.sources.schemas import HAM, SPAM

# Maps each confusion matrix outcome to its (label, prediction) pair.
CONFUSION_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
CLASS_METRICS = ("precision", "recall", "f1")
BINARY_METRICS = ("accuracy", *CLASS_METRICS)
TOP_ERROR_WORDS = 20


def confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` per model from `label` and `prediction` (batch or stream)."""
    counts = (
        F.count_if(
            (F.col("label") == label) & (F.col("prediction") == predicted)
        ).alias(name)
        for name, (label, predicted) in CONFUSION_OUTCOMES.items()
    )
    return predictions.groupBy(*keys).agg(*counts)


def _compute_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add `n` and the `BINARY_METRICS` to confusion counts; a zero denominator gives 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_OUTCOMES)
    n = tp + fp + fn + tn
    metrics = _compute_class_metrics(tp, fp, fn)
    return counts.withColumns({"n": n, "accuracy": safe_divide(tp + tn, n), **metrics})


def confusion_matrix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each model's confusion matrix: a row per actual class, a column per predicted class."""
    matrix_rows = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.col(pred_ham_col).alias("predicted_ham"),
            F.col(pred_spam_col).alias("predicted_spam"),
        )
        for actual, pred_ham_col, pred_spam_col in ((0, "tn", "fp"), (1, "fn", "tp"))
    )
    return counts.select(*keys, F.inline(F.array(*matrix_rows)))


def classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report per-model metrics for each class present, accuracy, and macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, CONFUSION_OUTCOMES)
    n = tp + fp + fn + tn
    n_ham = tn + fp
    n_spam = tp + fn
    ham = _compute_class_metrics(tn, fn, fp)
    spam = _compute_class_metrics(tp, fp, fn)
    has_ham, has_spam = n > tp, n > tn
    # Metrics for an absent class are 0, so only the macro average's denominator needs adjusting.
    n_classes = has_ham.cast("int") + has_spam.cast("int")
    macro = {
        name: safe_divide(ham[name] + spam[name], n_classes) for name in CLASS_METRICS
    }
    weighted = {
        name: safe_divide(ham[name] * n_ham + spam[name] * n_spam, n)
        for name in CLASS_METRICS
    }

    def build_row(entry: str, metrics: dict[str, Column], support: Column) -> Column:
        values = (
            metrics.get(name, F.lit(None)).cast("double") for name in CLASS_METRICS
        )
        return F.struct(
            F.lit(entry).alias("entry"),
            *(value.alias(name) for name, value in zip(CLASS_METRICS, values)),
            support.alias("support"),
        )

    report_rows = F.array(
        F.when(has_ham, build_row(HAM, ham, n_ham)),
        F.when(has_spam, build_row(SPAM, spam, n_spam)),
        build_row("accuracy", {"f1": safe_divide(tp + tn, n)}, n),
        build_row("macro avg", macro, n),
        build_row("weighted avg", weighted, n),
    )
    return counts.select(*keys, F.inline(report_rows)).where(F.col("entry").isNotNull())


def misclassified_words(
    predictions: DataFrame, processed_df: DataFrame, limit: int = TOP_ERROR_WORDS
) -> DataFrame:
    """Return the words that appear in the most false positives and false negatives per `model`.

    Errors are aggregated per message before joining the text, so a message misclassified in
    every run is tokenised only once per model.
    """
    error_kind = F.when(F.col("prediction") == 1, "false_positive").otherwise(
        "false_negative"
    )
    error_counts = (
        predictions.where(F.col("label") != F.col("prediction"))
        .groupBy("row_id", "model", error_kind.alias("error_kind"))
        .agg(F.count("*").alias("times"))
    )
    words = (
        error_counts.join(processed_df.select("row_id", "processed_text"), "row_id")
        .withColumn("word", F.explode(F.array_distinct(split_words("processed_text"))))
        .groupBy("model", "error_kind", "word")
        .agg(F.sum("times").alias("n_errors"))
    )
    top_df = top_rows_per_group(
        words, ["model", "error_kind"], [F.desc("n_errors"), "word"], limit
    )
    return top_df.select("model", "error_kind", "place", "word", "n_errors")
