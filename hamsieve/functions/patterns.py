"""Flags for raw messages: typical spam or chat patterns, and noise that cleaning must handle."""

import operator
import re
from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsieve.functions.characters import (
    ascii_regex,
    is_ascii,
    extract_punctuation,
    unicode_regex,
)
from hamsieve.functions.cleaning import MASK_PATTERNS

# Patterns typical of spam or chat, matched against lowercased messages.
SPAM_PATTERNS = {
    "free_offer": r"\b(free|complimentary|prize|reward|bonus|gift)\b",
    "winning": r"\b(win|won|winner|claim your)\b",
    "currency": r"[£$€¥₹]",
    "urgent": r"\b(urgent|immediate|right away)\b",
    "action_demand": r"\b(call now|click here|reply now|act fast)\b",
    "url": r"http|www|\.com|\.net|bit\.ly",
    "number_sub": r"\b([a-z]\d|\d[a-z])[a-z0-9]*\b",
    "phone_num": r"(\+\d{1,3}[-.\s]?)?\d{3,}[-.\s]?\d{3,}[-.\s]?\d{4}",
    "formal_punct": r'[,;:"]',
    "sms_shorthand": r"\b(u|ur|r|buz|tomo|sch)\b",
    "unicode_artifacts": r"å£",
}

_END_OF_DIGIT_PLANES = 0x20000

# Matches a regex that is just an alternation of literal phrases, with optional word boundaries.
_PHRASE = r"(?:[a-z ]|\\\.){3,}"
_LIST_OF_PHRASES = re.compile(rf"(?:\\b\()?({_PHRASE}(?:\|{_PHRASE})*)(?:\)\\b)?")


def matches(text: Column, pattern: str) -> Column:
    """Return whether the text contains a match for the pattern, using Unicode semantics.

    ASCII text uses a cheaper equivalent regex. Alternations of literal phrases are prefiltered
    with substring searches, which are several times faster than the regex.
    """
    ascii_pattern = ascii_regex(pattern)
    unicode_pattern = unicode_regex(pattern)
    has_match = text.rlike(unicode_pattern)
    if ascii_pattern != unicode_pattern:
        has_match = F.when(is_ascii(text), text.rlike(ascii_pattern)).otherwise(
            has_match
        )
    if phrase_list_match := _LIST_OF_PHRASES.fullmatch(pattern):
        phrases = phrase_list_match[1].replace("\\", "").split("|")
        return reduce(operator.or_, map(text.contains, phrases)) & has_match
    return has_match


def pattern_flags(
    lower_text: Column, patterns: Mapping[str, str] = SPAM_PATTERNS
) -> dict[str, Column]:
    """Return one boolean column per pattern, keyed by name. All flags are null for null text."""
    return {name: matches(lower_text, pattern) for name, pattern in patterns.items()}


@cache
def _digit_class() -> str:
    """Build a regex for decimal digits and digit symbols like `²`, which have no Java class."""
    characters = map(chr, range(_END_OF_DIGIT_PLANES))
    digit_symbols = "".join(
        char for char in characters if char.isdigit() and not char.isdecimal()
    )
    return rf"\p{{Nd}}|(?=\P{{ASCII}})[{digit_symbols}]"


def noise_flags(lower_text: Column) -> dict[str, Column]:
    """Return noise indicators for a lowercased, non-null message, keyed by column name."""
    distinct_punctuation = F.sort_array(
        F.array_distinct(extract_punctuation(lower_text))
    )
    return {
        "has_digit": lower_text.rlike(_digit_class()),
        "punctuation": F.array_join(distinct_punctuation, ""),
        "has_extra_space": matches(lower_text, r"[\t\n]|\s\s"),
        "has_email": lower_text.contains("@")
        & matches(lower_text, MASK_PATTERNS["EMAIL"]),
        "has_url": matches(lower_text, MASK_PATTERNS["URL"]),
        "non_ascii": F.regexp_replace(lower_text, r"\p{ASCII}+", ""),
    }
