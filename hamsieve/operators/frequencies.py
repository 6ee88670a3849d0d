"""Frequencies of messages, words, patterns and punctuation in ham and spam.

The operators expect `label` and a lower-cased `message`, as returned by `lowercase_messages`. All
of them pre-aggregate before the shuffle, so a heavily duplicated message shuffles one row per task.
"""

import string
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.functions.characters import null_to_empty, extract_punctuation
from hamsieve.functions.patterns import SPAM_PATTERNS, noise_flags, pattern_flags
from hamsieve.functions.tokens import is_in_word_list, split_words
from hamsieve.operators.ordering import top_rows, top_rows_per_group
from hamsieve.sources.schemas import CLASSES, HAM, SPAM

TOP_MESSAGES = 5
TOP_WORDS = 20

# Added to the ham percentage to avoid division by zero when a pattern never occurs in ham.
RATIO_SMOOTHING = 0.001


def lowercase_messages(raw_df: DataFrame) -> DataFrame:
    """Select `row_id`, `label` and lower-cased `message` from the raw export for exploration."""
    return raw_df.select(
        "row_id", F.col("v1").alias("label"), F.lower("v2").alias("message")
    )


def _filter_ham_and_spam(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("label").isin(*CLASSES))


def add_noise_flags(messages: DataFrame) -> DataFrame:
    """Add the `noise_flags` columns, treating null messages as empty strings."""
    filled_df = messages.withColumn("_text", null_to_empty("message"))
    return filled_df.withColumns(noise_flags(F.col("_text"))).drop("_text")


def message_counts(messages: DataFrame) -> DataFrame:
    """Count rows per distinct `message` (including null), overall (`n_all`) and per class."""
    return messages.groupBy("message").agg(
        F.count("*").alias("n_all"),
        *(F.count_if(F.col("label") == name).alias(f"n_{name}") for name in CLASSES),
    )


def top_messages(
    counts: DataFrame, scopes: Sequence[str] = ("all", SPAM), limit: int = TOP_MESSAGES
) -> DataFrame:
    """Return the most frequent messages per scope from the output of `message_counts`."""
    scope_structs = (
        F.struct(F.lit(scope).alias("scope"), "message", F.col(f"n_{scope}").alias("n"))
        for scope in scopes
    )
    scope_counts = counts.select(F.inline(F.array(*scope_structs))).where(
        F.col("message").isNotNull() & (F.col("n") > 0)
    )
    top_df = top_rows_per_group(
        scope_counts, ["scope"], [F.desc("n"), "message"], limit
    )
    return top_df.select("scope", "place", "message", "n")


def top_words(
    messages: DataFrame, stop_words: Collection[str], limit: int = TOP_WORDS
) -> DataFrame:
    """Return each class's most frequent alphabetic words, weighted relative to its top count."""
    word = F.col("word")
    counts = (
        _filter_ham_and_spam(messages)
        .select("label", F.explode(split_words("message")).alias("word"))
        .where(~is_in_word_list(word, stop_words) & ~word.rlike(r"\P{L}"))
        .groupBy("label", "word")
        .agg(F.count("*").alias("n"))
    )
    weight = F.col("n") / F.max("n").over(Window.partitionBy("label"))
    top_df = top_rows_per_group(counts, ["label"], [F.desc("n"), "word"], limit)
    return top_df.select("label", "place", "word", "n", weight.alias("weight"))


def pattern_rates(
    messages: DataFrame, patterns: Mapping[str, str] = SPAM_PATTERNS
) -> DataFrame:
    """Compute each pattern's match percentage in spam and ham, and the spam-to-ham ratio."""
    flags = pattern_flags(F.col("message"), patterns)
    class_rates = (
        _filter_ham_and_spam(messages)
        .select(
            "label",
            *(flag.cast("int").alias(f"pat_{name}") for name, flag in flags.items()),
        )
        .groupBy("label")
        .agg(*((100 * F.avg(f"pat_{name}")).alias(f"pat_{name}") for name in patterns))
    )
    pattern_structs = (
        F.struct(
            F.lit(name).alias("pattern"),
            *(
                F.max(F.when(F.col("label") == label, F.col(f"pat_{name}"))).alias(
                    f"{label}_pct"
                )
                for label in (SPAM, HAM)
            ),
        )
        for name in patterns
    )
    rates = class_rates.agg(F.array(*pattern_structs).alias("rates")).select(
        F.inline("rates")
    )
    return rates.withColumn(
        "ratio", F.col("spam_pct") / (F.col("ham_pct") + RATIO_SMOOTHING)
    )


def pattern_rates_by_class(rates: DataFrame) -> DataFrame:
    """Unpivot `pattern_rates` to long format for charts: one row per pattern and class."""
    renamed_df = rates.withColumnsRenamed({f"{label}_pct": label for label in CLASSES})
    long_df = renamed_df.unpivot(["pattern", "ratio"], list(CLASSES), "label", "pct")
    return long_df.select("pattern", "label", "pct", "ratio")


def punctuation_counts(messages: DataFrame) -> DataFrame:
    """Count each ASCII punctuation mark in spam and in ham, ranked by total count."""
    counts = (
        _filter_ham_and_spam(messages)
        .select("label", F.explode(extract_punctuation(F.col("message"))).alias("mark"))
        .groupBy("mark")
        .agg(
            *(
                F.count_if(F.col("label") == name).alias(f"{name}_count")
                for name in (SPAM, HAM)
            )
        )
    )
    total_count = F.col("spam_count") + F.col("ham_count")
    return top_rows(counts, [total_count.desc(), "mark"], len(string.punctuation))
