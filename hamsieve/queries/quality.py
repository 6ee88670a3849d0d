"""Data quality queries: CSV ingestion and validation, null rates, blank text and noise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.functions.cleaning import clean_sms, clean_text
from hamsieve.operators import frequencies, quality
from hamsieve.operators.csv_exports import file_verdicts, parse_files
from hamsieve.operators.splits import sample_rows
from hamsieve.plans.csv_intake import ingest_blocks, ingest_uploads
from hamsieve.plans.exploration import SAMPLE_SIZE
from hamsieve.plans.preprocessing import read_processed_csv, report_text_quality
from hamsieve.queries.inputs import read_lowercased_export, read_text_table
from hamsieve.sources.datasets import write_sets
from hamsieve.sources.scratch import checkpoint, scratch_folder
from hamsieve.sources.tables import read_table


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest valid CSV uploads into a single message table and quarantine invalid files."""
    uploads_df = read_text_table(spark, data_dir, "sms_csv_files")
    return ingest_uploads(uploads_df, output or scratch_folder(spark, "csv_intake"))


def ingest_csv_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV exports of any size from byte blocks into a single table."""
    blocks_df = read_table(spark, data_dir, "sms_export_blocks")
    return ingest_blocks(blocks_df, output or scratch_folder(spark, "csv_intake"))


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result and whether it passes the strict null check."""
    return file_verdicts(parse_files(read_text_table(spark, data_dir, "sms_csv_files")))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column null rates and strict/lenient drop flags for `sms_raw` and `sms_feed`."""

    def profile_table(table_name: str) -> DataFrame:
        profile_df = quality.null_profile(read_table(spark, data_dir, table_name))
        return profile_df.select(F.lit(table_name).alias("table_name"), "*")

    drop_flags = {
        "drop_strict": F.col("null_pct") > quality.STRICT_NULL_PCT,
        "drop_lenient": F.col("null_pct") > quality.LENIENT_NULL_PCT,
    }
    return (
        profile_table("sms_raw")
        .union(profile_table("sms_feed"))
        .withColumns(drop_flags)
    )


def text_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count blank and null text values in each split of `sms_prepared`."""
    prepared_df = read_table(spark, data_dir, "sms_prepared")
    return report_text_quality(
        prepared_df, f"{output or scratch_folder(spark, 'texts')}/quality"
    )


def blank_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that are empty after cleaning, flagging the first two as report samples."""
    blank_df = checkpoint(
        read_text_table(spark, data_dir, "sms_raw")
        .where(clean_text(F.col("v2")) == "")
        .select(
            "row_id",
            F.col("v1").alias("label"),
            quality.excerpt("v2").alias("original"),
        )
    )
    samples = blank_df.select("row_id").orderBy("row_id").take(quality.BLANK_EXAMPLES)
    return blank_df.withColumn(
        "is_sample", F.col("row_id").isin([row.row_id for row in samples])
    )


def processed_csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the prepared splits to CSV, read them back and fill null text with empty strings."""
    output_dir = f"{output or scratch_folder(spark, 'processed_csv')}/sets"
    write_sets(read_table(spark, data_dir, "sms_prepared"), output_dir, "csv")
    return read_processed_csv(spark, output_dir)


def sample_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten messages with their raw and cleaned text."""
    sample_df = sample_rows(read_table(spark, data_dir, "sms_raw"), SAMPLE_SIZE)
    cleaned_df = sample_df.select("row_id", "v1", "v2", clean_sms(F.col("v2")))
    return cleaned_df.toDF("row_id", "label", "message", "cleaned_message")


def noise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag digits, punctuation, extra whitespace, emails, URLs and non-ASCII in each message."""
    return frequencies.add_noise_flags(read_lowercased_export(spark, data_dir)).drop(
        "label", "message"
    )
