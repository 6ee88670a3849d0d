"""Detect licences by sentence matching (German et al., 2010), using only built-in Spark functions.

A text is split into sentences, which are normalised and mapped to the identifiers of known licence
sentences. The sequence of identifiers is then matched against ordered rules. Order matters: "All
rights reserved" is a licence of its own, but not when a BSD notice follows it.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.llm.corpus import let, sanitized_text
from hamsieve.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    STRONG_KEYWORD_PATTERN,
)
from hamsieve.operators.checks import require_columns

UNKNOWN = "Unknown"

# Sentences end at punctuation or a line with no words. A single line break is not enough, because
# notices are often wrapped inside comments.
_SENTENCE_END = r"(?<!\b[vV])[.!?][\"')]?\s|\n[^\n\p{Alnum}]*+\n"


def _mentions_licensing(text: Column) -> Column:
    return let(
        F.lower(text),
        lambda lowered: reduce(or_, map(lowered.contains, LEGAL_KEYWORDS)),
    )


def normalise_sentence(sentence: Column) -> Column:
    """Normalise to single-spaced, lower-case alphanumeric words, spelling "licence" as "license"."""
    words = F.lower(F.trim(F.regexp_replace(sentence, "[^A-Za-z0-9]+", " ")))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _identify_sentence(sentence: Column) -> Column:
    """Return the identifiers that match a normalised sentence, in `SENTENCE_PATTERNS` order."""
    matches = (
        F.when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    return let(
        F.array_compact(F.array(*matches)),
        lambda matched_ids: F.when(
            (F.size(matched_ids) == 0) & sentence.rlike(STRONG_KEYWORD_PATTERN),
            F.lit([UNKNOWN]),
        ).otherwise(matched_ids),
    )


def sentence_ids(text: Column) -> Column:
    """Return the identifiers of the licence-related sentences in `text`, in order."""
    candidates = F.filter(F.split(text, _SENTENCE_END), _mentions_licensing)
    ids = F.flatten(
        F.transform(F.transform(candidates, normalise_sentence), _identify_sentence)
    )
    return F.when(_mentions_licensing(text), ids).otherwise(F.array())


def match_license_rules(identifiers: Column) -> Column:
    """Return the `license` and its category's `strictness` for each distinct rule match."""
    combined_pattern = "|".join(f"(?:{pattern})" for _, _, pattern in RULES)
    sequence = F.concat(F.array_join(identifiers, " "), F.lit(" "))
    matches = F.regexp_extract_all(sequence, F.lit(rf"\b(?:{combined_pattern})"), 0)

    def resolve_license(match: Column) -> Column:
        cases = []
        for name, category, pattern in RULES:
            strictness = F.lit(CATEGORIES.index(category)).alias("strictness")
            license_info = F.struct(F.lit(name).alias("license"), strictness)
            cases.append(F.when(match.rlike(f"^(?:{pattern})$"), license_info))
        return F.coalesce(*cases)

    return F.transform(F.array_distinct(matches), resolve_license)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `licenses`, strictest `category` and `sentence_ids`.

    Licences are deduplicated and listed in order of appearance, by SPDX identifier where one
    exists. If none is detected, the category is `unknown` when the text mentions licensing and
    `none` otherwise, including for null and empty texts. The scan is a single pass without a
    shuffle, and long texts are not truncated. Duplicate rows and null `doc_id` values are
    preserved, and other columns are ignored. Empty input produces an empty result.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    identified = docs.select(
        "doc_id", let(sanitized_text(), sentence_ids).alias("sentence_ids")
    )
    matched = identified.withColumn("rules", match_license_rules(F.col("sentence_ids")))
    strictest_category = F.get(F.lit(list(CATEGORIES)), F.array_max("rules.strictness"))
    fallback_category = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("none")
    return matched.select(
        "doc_id",
        F.array_distinct("rules.license").alias("licenses"),
        F.coalesce(strictest_category, fallback_category).alias("category"),
        "sentence_ids",
    )
