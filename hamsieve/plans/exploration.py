"""Exploratory analysis job that writes report tables comparing ham and spam."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.concurrency import map_concurrently, run_concurrently
from hamsieve.operators import frequencies, lengths
from hamsieve.operators.csv_exports import EXPORT_COLUMNS
from hamsieve.operators.quality import LENIENT_NULL_PCT, drop_null_heavy
from hamsieve.operators.splits import sample_rows
from hamsieve.plans.ingestion import report_null_shares
from hamsieve.sources.schemas import CLASSES
from hamsieve.sources.scratch import checkpoint
from hamsieve.sources.tables import repartition_if_needed, write_table

SAMPLE_SIZE = 10


def _unpivot_class_counts(
    df: DataFrame, item_col: str, count_col_template: str
) -> DataFrame:
    """Unpivot per-class count columns into rows of `item_col`, `label` and a positive `n`."""
    renamed = df.select(
        item_col, *(F.col(count_col_template.format(c)).alias(c) for c in CLASSES)
    )
    return renamed.unpivot(item_col, list(CLASSES), "label", "n").where(F.col("n") > 0)


def _most_frequent(item_col: str, freq_col: str) -> Column:
    """Return the item with the highest positive frequency, breaking ties by code point order."""
    is_valid = F.col(item_col).isNotNull() & (F.col(freq_col) > 0)
    return F.min(F.when(is_valid, F.struct(-F.col(freq_col), item_col)))[
        item_col
    ].alias(f"top_{item_col}")


def _build_overview(
    message_counts: DataFrame, reports: dict[str, DataFrame]
) -> DataFrame:
    has_text = F.col("message").isNotNull()
    punctuation_counts = _unpivot_class_counts(
        reports["punctuation"], "mark", "{}_count"
    )
    summaries = [
        _unpivot_class_counts(message_counts, "message", "n_{}")
        .groupBy("label")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(has_text, F.col("n")).otherwise(0)).alias("n_messages"),
            F.count("message").alias("n_distinct"),
            _most_frequent("message", "n"),
        ),
        reports["length_summary"].withColumnRenamed("q50", "median_length"),
        reports["top_words"].groupBy("label").agg(_most_frequent("word", "n")),
        reports["pattern_rates_by_class"]
        .groupBy("label")
        .agg(_most_frequent("pattern", "pct")),
        punctuation_counts.groupBy("label").agg(_most_frequent("mark", "n")),
    ]
    return reduce(
        lambda left, right: left.join(right, "label", "left"), summaries
    ).select(
        *(
            "label",
            "n_rows",
            "n_messages",
            "n_distinct",
            "mean_length",
            "median_length",
        ),
        *("top_message", "top_word", "top_pattern", "top_mark"),
    )


def write_pattern_rates(messages: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the pattern rates in wide and long format, and return both tables keyed by name."""
    wide = write_table(
        frequencies.pattern_rates(messages), f"{output_dir}/pattern_rates"
    )
    long = write_table(
        frequencies.pattern_rates_by_class(wide), f"{output_dir}/pattern_rates_by_class"
    )
    return {"pattern_rates": wide, "pattern_rates_by_class": long}


def explore(
    export: DataFrame, stop_words: frozenset[str], output_dir: str
) -> DataFrame:
    """Write every report table and return the stored overview, one row each for ham and spam."""
    spark = export.sparkSession
    null_profile = report_null_shares(export, LENIENT_NULL_PCT, output_dir)
    # Keep the label and text columns at any null rate; rejecting the export is left to ingestion.
    optional_profile = [
        row for row in null_profile if row.column_name not in EXPORT_COLUMNS
    ]
    pruned = drop_null_heavy(export, optional_profile, LENIENT_NULL_PCT)
    messages = frequencies.lowercase_messages(repartition_if_needed(pruned))
    length_counts, message_counts, reports = run_concurrently(
        spark,
        lambda: lengths.length_counts(lengths.message_lengths(messages)),
        lambda: checkpoint(frequencies.message_counts(messages)),
        lambda: write_pattern_rates(messages, output_dir),
    )
    tables = {
        "length_summary": lengths.describe_lengths(length_counts),
        "length_histogram": lengths.length_histogram(length_counts),
        "length_density": lengths.length_density(length_counts),
        "top_messages": frequencies.top_messages(message_counts),
        "top_words": frequencies.top_words(messages, stop_words),
        "punctuation": frequencies.punctuation_counts(messages),
        "noise_sample": frequencies.add_noise_flags(sample_rows(messages, SAMPLE_SIZE)),
    }
    written_tables = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    reports |= dict(zip(tables, written_tables))
    return write_table(
        _build_overview(message_counts, reports), f"{output_dir}/overview"
    )
