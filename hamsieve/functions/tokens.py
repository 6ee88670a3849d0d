"""Tokenisation, stop word removal and n-gram extraction."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsieve.functions.characters import find_all, null_to_empty, unicode_regex
from hamsieve.functions.cleaning import PLACEHOLDERS

# Contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

_CONTRACTION_PREFIXES = "|".join(
    rf"{word[:3]}(?={word[3:]}(?!\S))" for word in CONTRACTIONS
)
_CONTRACTION_START = rf"(?i)(?<!\S)(?:{_CONTRACTION_PREFIXES})"


def split_words(text: Column | str) -> Column:
    """Split text on whitespace, returning an empty array for null or blank text."""
    return find_all(null_to_empty(text), unicode_regex(r"\S+"))


def tokenize(text: Column) -> Column:
    """Split text into words, treating contractions such as `gonna` as two tokens."""
    return split_words(F.regexp_replace(text, unicode_regex(_CONTRACTION_START), "$0 "))


def is_in_word_list(word: Column, words: Collection[str]) -> Column:
    """Return whether `word` is in `words`, which Spark converts to a hash set."""
    return word.isin(sorted(words))


def classify_token(token: Column, stop_words: Collection[str]) -> Column:
    """Classify a token as `placeholder` or `word` (kept), or as `other` or `stop` (dropped)."""
    return (
        F.when(is_in_word_list(token, PLACEHOLDERS), "placeholder")
        .when(token.rlike(r"[^\p{L}\p{N}]"), "other")
        .when(is_in_word_list(token, stop_words), "stop")
        .otherwise("word")
    )


def extract_content_words(cleaned_text: Column, stop_words: Collection[str]) -> Column:
    """Return the tokens of cleaned text that `classify_token` labels `placeholder` or `word`.

    The underscore is the only non-alphanumeric character a token can contain after cleaning.
    """
    excluded_words = set(stop_words) - set(PLACEHOLDERS)
    return F.filter(
        tokenize(cleaned_text),
        lambda token: ~is_in_word_list(token, excluded_words) & ~token.contains("_"),
    )


def extract_keywords(cleaned_text: Column, stop_words: Collection[str]) -> Column:
    """Extract lowercased tokens of two or more word characters, excluding stop words."""
    return F.filter(
        find_all(F.lower(cleaned_text), r"\w\w+"),
        lambda word: ~is_in_word_list(word, stop_words),
    )


def ngrams(words: Column, n: int) -> Column:
    """Return all n-grams of `n` consecutive words as space-separated strings."""
    if n == 1:
        return words
    n_terms = F.greatest(F.size(words) - (n - 1), F.lit(0))
    terms = F.slice(words, 1, n_terms)
    for start in range(2, n + 1):
        terms = F.zip_with(
            terms,
            F.slice(words, start, n_terms),
            lambda prefix, word: F.concat(prefix, F.lit(" "), word),
        )
    return terms


def extract_terms(words: Column, ngram_range: tuple[int, int]) -> Column:
    """Return the n-grams for every n in `ngram_range` (inclusive), keeping duplicates."""
    min_n, max_n = ngram_range
    return F.concat(*(ngrams(words, n) for n in range(min_n, max_n + 1)))
