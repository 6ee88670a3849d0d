"""Queries for the individual text preprocessing steps: cleaning, tokenising and stemming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.config import PreprocessingConfig
from hamsieve.functions import cleaning
from hamsieve.functions.stemming import stem_text
from hamsieve.functions.tokens import split_words, classify_token, tokenize
from hamsieve.operators.preparation import TextPreparer
from hamsieve.plans.preprocessing import preprocess_table
from hamsieve.queries.inputs import stop_words, read_text_table
from hamsieve.sources.tables import read_table


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each message to lowercase ASCII and count the code points removed."""
    decomposed = F.col("decomposed")
    ascii_text = F.col("kept")
    return (
        read_text_table(spark, data_dir, "sms_raw")
        .withColumn("decomposed", cleaning.normalize_nfkd(F.col("v2")))
        .withColumn("kept", cleaning.drop_non_ascii(decomposed))
        .select(
            "row_id",
            F.lower(ascii_text).alias("folded_text"),
            (F.length(decomposed) - F.length(ascii_text)).alias("n_removed"),
        )
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each message, leaving only lowercase words and the five placeholder tokens."""
    cleaned = cleaning.clean_text(F.col("v2")).alias("cleaned_text")
    return read_text_table(spark, data_dir, "sms_raw").select("row_id", cleaned)


def mask_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only entity masking, with all five currency symbols, and count matches per mask."""
    folded = cleaning.fold_to_ascii(F.col("v2"), keep_currency=True)
    masked = cleaning.collapse_whitespace(cleaning.apply_masks(folded)).alias(
        "masked_text"
    )
    # The text is lowercased before masking, so each uppercase placeholder is one replacement.
    count_cols = {
        f"n_{name.lower()}": F.regexp_count("masked_text", F.lit(name))
        for name in cleaning.PLACEHOLDERS
    }
    return (
        read_text_table(spark, data_dir, "sms_raw")
        .select("row_id", masked)
        .withColumns(count_cols)
    )


def sms_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages for exploration: tag `!!`, preserve apostrophes and expand abbreviations."""
    cleaned = cleaning.clean_sms(F.col("v2")).alias("cleaned_message")
    return read_text_table(spark, data_dir, "sms_raw").select("row_id", cleaned)


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand abbreviations in unmasked messages, since masking would replace `2` and `4`."""
    folded = F.col("folded")
    return (
        read_text_table(spark, data_dir, "sms_raw")
        .withColumn("folded", cleaning.fold_to_ascii(F.col("v2")))
        .select(
            "row_id",
            cleaning.spell_out(folded).alias("expanded_text"),
            cleaning.count_abbreviations(folded).alias("n_replaced"),
        )
    )


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode cleaned messages into one row per token, with the token type used for filtering."""
    tokens = F.posexplode(tokenize(F.col("cleaned_text"))).alias("pos", "token")
    tokens_df = read_text_table(spark, data_dir, "sms_prepared").select(
        "row_id", tokens
    )
    return tokens_df.withColumn(
        "kind", classify_token(F.col("token"), stop_words(spark, data_dir))
    )


def process_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each message and remove stop words, without stemming."""
    preparer = TextPreparer(stop_words(spark, data_dir), use_stemming=False)
    processed_df = preparer.transform(read_text_table(spark, data_dir, "sms_raw"), "v2")
    return processed_df.select("row_id", "processed_text", "used_fallback")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word frequencies in the cleaned messages, then stem each distinct word once."""
    return (
        read_text_table(spark, data_dir, "sms_prepared")
        .select(F.explode(split_words("cleaned_text")).alias("token"))
        .where(~F.col("token").rlike("[^a-z0-9]"))
        .groupBy("token")
        .count()
        .select("token", stem_text("token").alias("stem"), F.col("count").alias("n"))
    )


def preprocess_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess a separate corpus of long documents, using the `toxic` label as the target."""
    labels_df = read_table(spark, data_dir, "labels").dropna(subset="toxic")
    documents_df = read_text_table(spark, data_dir, "documents").join(
        labels_df, "doc_id"
    )
    config = PreprocessingConfig(text_column="text", target_column="toxic")
    processed_df = preprocess_table(documents_df, stop_words(spark, data_dir), config)
    return processed_df.select("doc_id", "target", "cleaned_text", "processed_text")
