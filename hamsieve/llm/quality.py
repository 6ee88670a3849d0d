"""Quality filters with adaptive thresholds per language and source, using only Spark built-ins.

Baselines vary: German words are longer than English ones, and a programming forum has more symbols
than a newspaper. Each document is therefore compared with quantiles for its own language and
source, computed over all documents with mergeable sketches (Greenwald and Khanna, 2001).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.llm.corpus import (
    WHITE_SPACE,
    let,
    row_digest,
    write_scratch_table,
    sanitized_text,
    without,
)
from hamsieve.operators.checks import require_columns
from hamsieve.operators.joins import broadcast_or_salted_join
from hamsieve.sources.scratch import checkpoint
from hamsieve.validation import require, require_count

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CONTENT_COLUMNS = ("text", "lang", "source")


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, checked for high outliers and, if `two_sided`, low outliers too.

    Values within `least_margin` of the median are never flagged. This matters in groups where
    nearly all documents have the same value, such as zero symbols. Counts below `least_count` are
    not flagged either: one duplicate line out of three is not enough evidence.
    """

    name: str
    count: str
    per: str
    least_margin: float
    two_sided: bool = False
    least_count: int = 3

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 1.5, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", 0.03),
    Signal("capitals", "n_capitals", "word_chars", 0.15),
    Signal("non_letters", "n_non_letters", "word_chars", 0.2),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.25),
    Signal("stutter", "n_stutters", "n_words", 0.2),
)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for outlier detection.

    A value is rejected if it is more than `spreads` quartile distances from its group's median.
    A source with fewer than `min_group_size` documents in a language falls back to the language's
    quantiles, and a language below that size falls back to the corpus quantiles. The rank error of
    a quantile is at most 1 / `accuracy`.
    """

    spreads: float = 8.0
    min_group_size: int = 100
    accuracy: int = 2000

    def __post_init__(self) -> None:
        require(self.spreads > 0, "spreads", "above 0", self.spreads)
        require_count("min_group_size", self.min_group_size)
        require_count("accuracy", self.accuracy)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries whose `key` is not unique. Sorting must make equal keys adjacent."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, idx - 1)), key(F.get(sorted_entries, idx + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), select_duplicates)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window of `width` words (a power of two) by combining its halves' hashes."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half = width // 2

    def combine_halves(hashes: Column) -> Column:
        left, right = (
            F.slice(hashes, start, F.size(hashes) - half) for start in (1, 1 + half)
        )
        return F.zip_with(left, right, lambda x, y: F.shiftleft(x, half).bitwiseXOR(y))

    return let(_window_hashes(words, half), combine_halves)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, idx: F.least(F.get(starts, idx + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Hashes cheaply rule out most texts and windows. The remaining candidates are compared exactly.
    """

    def extract_window(indexed_hash: Column) -> Column:
        start = indexed_hash.bitwiseAND(0xFFFFFFFF).cast("int")
        window = F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = F.transform(
            hashes, lambda value, idx: F.shiftleft(value, 32).bitwiseOR(idx)
        )
        candidates = _find_duplicate_entries(
            indexed_hashes, lambda entry: F.shiftright(entry, 32)
        )
        repeats = _find_duplicate_entries(
            F.transform(candidates, extract_window), lambda entry: entry.window
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(repeats.start), _count_covered_words)
        )

    hashes = _window_hashes(words, WINDOW_WORDS)
    return F.when(
        F.size(words) > WINDOW_WORDS, let(hashes, count_from_hashes)
    ).otherwise(0)


def _count_consecutive_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, idx: word == F.get(words, idx - 1)))


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the quality rules, in one pass without a shuffle."""
    require_columns(docs, ["doc_id", *_CONTENT_COLUMNS], "the documents")
    group = F.struct("lang", "source").alias("group")
    tokenized = docs.select(
        "doc_id", row_digest(_CONTENT_COLUMNS), group, sanitized_text()
    ).withColumns(
        {
            "words": F.array_remove(F.split("text", f"[{WHITE_SPACE}]"), ""),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_stutters": _count_consecutive_repeats(F.col("words")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(
            "text", F.lit(rf"[^\p{{L}}\p{{M}}{WHITE_SPACE}]")
        ),
    }
    count_columns = (count.cast("long").alias(name) for name, count in counts.items())
    text_digest = F.xxhash64("text").alias("text_digest")
    return tokenized.select(
        "doc_id", "row_digest", text_digest, "group", *count_columns
    )


def compute_group_quartiles(
    counts: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute `quartiles` of every signal and of `n_words` per `group` (language and source).

    A fourth entry holds the upper quartile over distinct texts, so duplicates cannot bias it.
    `own` is false for small groups, which fall back to language or corpus quartiles. Each task
    builds sketches of its own rows, which are then merged, so skew toward a large source adds no
    extra cost.
    """
    metrics = {signal.name: signal.value() for signal in SIGNALS} | {
        "n_words": F.col("n_words")
    }
    deduplicated = counts.dropDuplicates(["group", "text_digest"]).withColumn(
        "once", F.lit(True)
    )
    combined = counts.withColumn("once", F.lit(False)).unionByName(deduplicated)
    is_deduplicated = F.col("once")
    sketches = (
        F.concat(
            F.percentile_approx(
                F.when(~is_deduplicated, value), [0.25, 0.5, 0.75], settings.accuracy
            ),
            F.percentile_approx(
                F.when(is_deduplicated, value), [0.75], settings.accuracy
            ),
        ).alias(name)
        for name, value in metrics.items()
    )
    # Struct keys keep a null language or source distinct from the nulls in rollup subtotals.
    rollup_stats = checkpoint(
        combined.withColumn("language", F.struct("group.lang"))
        .rollup("language", "group")
        .agg(
            F.count_if(~is_deduplicated).alias("size"),
            F.struct(*sketches).alias("quartiles"),
        )
    )
    meets_min_size = F.col("size") >= settings.min_group_size
    corpus_quartiles = (
        rollup_stats.where(F.isnull("language")).select("quartiles").scalar()
    )
    language_stats = rollup_stats.where(
        F.isnotnull("language") & F.isnull("group") & meets_min_size
    )
    language_stats = language_stats.select(
        "language", F.col("quartiles").alias("of_language")
    )
    group_stats = broadcast_or_salted_join(
        rollup_stats.where(F.isnotnull("group")),
        language_stats,
        ["language"],
        ["group"],
        "left",
    )
    quartiles = F.coalesce(
        F.when(meets_min_size, F.col("quartiles")), "of_language", corpus_quartiles
    )
    return checkpoint(
        group_stats.select(
            "group", quartiles.alias("quartiles"), meets_min_size.alias("own")
        )
    )


def _is_outlier(signal: Signal, spread_multiplier: float) -> Column:
    lower, median, upper, distinct_upper = (
        F.col("quartiles")[signal.name][idx] for idx in range(4)
    )
    # Low-quality documents inflate the spread on their side of the median, so use the smaller side.
    min_spread = F.least(median - lower, upper - median)
    # A mostly-zero signal has no lower spread, so only the upper quartile distinguishes groups.
    # At language or corpus level, that quartile reflects variation between sources, not within one.
    spread = F.when(F.col("own") & (median == 0), distinct_upper).otherwise(min_spread)
    # Ratios are noisier in short documents: sampling error scales with 1 / sqrt(word count).
    noise_factor = F.sqrt(
        F.greatest(F.try_divide(F.col("quartiles.n_words")[1], "n_words"), F.lit(1.0))
    )
    deviation = signal.value() - median
    margin = F.greatest(
        spread_multiplier * spread * noise_factor, F.lit(signal.least_margin)
    )
    exceeds_margin = (F.abs(deviation) if signal.two_sided else deviation) > margin
    return exceeds_margin & (F.col(signal.count) >= signal.least_count)


def _apply_quality_rules(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    counts = write_scratch_table(compute_quality_counts(docs), "quality")
    joined = broadcast_or_salted_join(
        counts, compute_group_quartiles(counts, settings), ["group"], ["row_digest"]
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    outliers = [
        F.when(_is_outlier(signal, settings.spreads), signal.name) for signal in SIGNALS
    ]
    return joined.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "outliers": F.array_compact(F.array(*outliers)),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns `doc_id`, the five `BASE_COUNTS`, `base_failed`, `kept` and `outliers` (signal names).

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters in `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words in 8-word windows that occur more than once. A document fails the
    base rules if it has fewer than 20 words or more than 30 percent of them are repeated. Otherwise
    it is kept unless one of the `SIGNALS` is an outlier for its language and source; a value
    exactly at the threshold passes.

    Null and empty texts have no words and fail. Long texts are not truncated. A null language or
    source forms its own group. Duplicate rows are counted and returned separately, a null `doc_id`
    is passed through and other columns are ignored. Empty input returns no rows.
    """
    results = _apply_quality_rules(docs, settings)
    return results.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "outliers")


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, keeping all columns."""
    return without(
        docs,
        _apply_quality_rules(docs, settings).where(~F.col("kept")),
        _CONTENT_COLUMNS,
    )
