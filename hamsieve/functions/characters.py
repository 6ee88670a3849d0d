"""Character classes for whitespace, word characters and digits in Java regex syntax.

Patterns are written with standard escapes and translated here so that all jobs match consistently.
Whitespace is Unicode whitespace plus the four information separators U+001C to U+001F.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_SPACE = r"\t-\r\x1c-\x20"
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Java lookbehind only steps by whole code points if the pattern contains a literal non-BMP
# character. U+10400 is already a letter, so including it does not change the class.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"

_ASCII_ESCAPES = {r"\s": f"[{_ASCII_SPACE}]", r"\S": f"[^{_ASCII_SPACE}]"}
_UNICODE_ESCAPES = {
    r"\s": f"[{_SPACE}]",
    r"\S": f"[^{_SPACE}]",
    r"\d": r"\p{Nd}",
    r"\w": WORD_CHARACTER,
    r"\b": (
        f"(?:(?={WORD_CHARACTER})(?<!{WORD_CHARACTER})|(?!{WORD_CHARACTER})(?<={WORD_CHARACTER}))"
    ),
}


def _translate_escapes(pattern: str, escapes: Mapping[str, str]) -> str:
    return re.sub(r"\\.", lambda match: escapes.get(match[0], match[0]), pattern)


def ascii_regex(pattern: str) -> str:
    """Translate `pattern` to a Java regex for ASCII-only text."""
    return _translate_escapes(pattern, _ASCII_ESCAPES)


def unicode_regex(pattern: str) -> str:
    """Translate `pattern` to a Unicode-aware Java regex."""
    return _translate_escapes(pattern, _UNICODE_ESCAPES)


def is_ascii(text: Column) -> Column:
    """Check for ASCII-only text by comparing byte and character counts; far cheaper than a regex."""
    return F.octet_length(text) == F.length(text)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or all whitespace, or null for null input."""
    return ~text.rlike(unicode_regex(r"\S"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def find_all(text: Column, java_pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of a pattern in order of occurrence."""
    return F.regexp_extract_all(text, F.lit(java_pattern), group)


def extract_punctuation(text: Column) -> Column:
    """Extract all ASCII punctuation characters, including duplicates."""
    return find_all(text, r"\p{Punct}")


def count_upper_case(text: Column) -> Column:
    """Count the code points with the Unicode Uppercase property."""
    return F.length(F.regexp_replace(text, r"\P{IsUppercase}+", ""))
