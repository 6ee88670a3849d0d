"""Text cleaning: fold to ASCII, mask entities, strip punctuation and expand abbreviations.

Rules are applied sequentially in the order listed, and null text is treated as empty. Only
non-ASCII text leaves the JVM, to be normalised in an Arrow UDF.
"""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hamsieve.functions.characters import ascii_regex, is_ascii, null_to_empty

# Maps each placeholder to the pattern it replaces. The lookbehind only keeps email matching
# linear in word length; it does not change what matches.
MASK_PATTERNS = {
    "PHONENUM": r"[+(]?\d[\d\-() ]{7,}\d",
    "URL": r"https?://\S+|www\.\S+",
    "EMAIL": r"(?<!\S)\S+@\S+",
    "CURRENCY": r"\$",
    "NUMBER": r"\b\d+\b",
}
PLACEHOLDERS = tuple(MASK_PATTERNS)

# SMS cleaning also masks shortened URLs and repeated exclamation or question marks.
SMS_MASK_PATTERNS = {
    **MASK_PATTERNS,
    "URL": MASK_PATTERNS["URL"] + r"|bit\.ly/\S+",
    "REPEAT_PUNC": r"[!?]{2,}",
}

# Currency symbols that ASCII folding would otherwise remove.
OTHER_CURRENCY_SIGNS = "£€¥₹"

# SMS abbreviations and their expansions.
ABBREVIATIONS = {
    "u": "you",
    "ur": "your",
    "r": "are",
    "4": "for",
    "2": "to",
    "gr8": "great",
    "neva": "never",
    "thx": "thanks",
    "pls": "please",
}


@F.arrow_udf(StringType())
def _to_nfkd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFKD")


def _nfkd_unless_ascii(text: Column) -> Column:
    return _to_nfkd(F.when(~is_ascii(text), F.make_valid_utf8(text)))


def normalize_nfkd(text: Column) -> Column:
    """Apply Unicode NFKD normalisation."""
    return F.coalesce(_nfkd_unless_ascii(text), null_to_empty(text))


def drop_non_ascii(text: Column) -> Column:
    """Remove all code points above 127."""
    return F.regexp_replace(text, r"\P{ASCII}+", "")


def fold_to_ascii(
    text: Column, *, lowercase: bool = True, keep_currency: bool = False
) -> Column:
    """Apply NFKD and drop non-ASCII characters: `Café ½` becomes `cafe 12`.

    With `keep_currency`, the symbols in `OTHER_CURRENCY_SIGNS` become `$` instead of being dropped.
    """
    decomposed = _nfkd_unless_ascii(text)
    if keep_currency:
        decomposed = F.regexp_replace(decomposed, f"[{OTHER_CURRENCY_SIGNS}]", r"\$")
    ascii_text = F.coalesce(drop_non_ascii(decomposed), null_to_empty(text))
    return F.lower(ascii_text) if lowercase else ascii_text


def apply_masks(ascii_text: Column, masks: Mapping[str, str] = MASK_PATTERNS) -> Column:
    """Replace matches of each mask pattern with its placeholder, surrounded by spaces."""
    for placeholder, pattern in masks.items():
        ascii_text = F.regexp_replace(
            ascii_text, ascii_regex(pattern), f" {placeholder} "
        )
    return ascii_text


def collapse_whitespace(ascii_text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(ascii_text, ascii_regex(r"\s+"), " "))


def spell_out(
    ascii_text: Column, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Expand whole-word abbreviations, leaving the rest of the text unchanged."""
    for abbr, expansion in abbreviations.items():
        # A leading literal lets the regex engine skip most positions quickly.
        ascii_text = F.regexp_replace(ascii_text, rf"{abbr}\b(?<=\b{abbr})", expansion)
    return ascii_text


def count_abbreviations(
    ascii_text: Column, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Count the abbreviations that `spell_out` would expand."""
    return F.regexp_count(ascii_text, F.lit(rf"\b(?:{'|'.join(abbreviations)})\b"))


def clean_text(
    text: Column,
    *,
    lowercase: bool = True,
    mask_urls: bool = True,
    keep_currency: bool = False,
) -> Column:
    """Reduce a message to words and placeholders: `FREE!! win £500` becomes `free win NUMBER`."""
    masks = {
        name: pattern
        for name, pattern in MASK_PATTERNS.items()
        if mask_urls or name != "URL"
    }
    if not lowercase:
        masks = {name: f"(?i){pattern}" for name, pattern in masks.items()}
    ascii_text = fold_to_ascii(text, lowercase=lowercase, keep_currency=keep_currency)
    return F.trim(F.regexp_replace(apply_masks(ascii_text, masks), r"\W+", " "))


def clean_sms(text: Column, abbreviations: Mapping[str, str] = ABBREVIATIONS) -> Column:
    """Clean text for exploration: also mask `!!`, keep apostrophes and expand abbreviations."""
    masked_text = apply_masks(fold_to_ascii(text), SMS_MASK_PATTERNS)
    cleaned_text = F.trim(F.regexp_replace(masked_text, r"[^\w']+", " "))
    # Standalone numbers are already masked, so skip numeric abbreviations to save regex passes.
    non_numeric = {
        abbr: expansion
        for abbr, expansion in abbreviations.items()
        if not abbr.isdigit()
    }
    return spell_out(cleaned_text, non_numeric)
