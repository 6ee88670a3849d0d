"""Porter stemmer, based on M. F. Porter, "An algorithm for suffix stripping" (1980).

Includes the common extensions: very short and irregular words bypass the rules, `ties` keeps its
`e`, and a final `y` only changes after a consonant. Each Arrow batch is dictionary-encoded and
each task keeps an LRU cache of stems, which avoids most repeated stemming without requiring a
shuffle.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Overrides for words that the rules would stem incorrectly.
IRREGULAR_STEMS = {
    "sky": "sky",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "news": "news",
    "inning": "inning",
    "innings": "inning",
    "outing": "outing",
    "outings": "outing",
    "canning": "canning",
    "cannings": "canning",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}

# Suffix rules for steps 2, 3 and 4 of the algorithm.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "fulli": "ful",
    "logi": "log",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = (
    "al",
    "ance",
    "ence",
    "er",
    "ic",
    "able",
    "ible",
    "ant",
    "ement",
    "ment",
    "ent",
    "ion",
    "ou",
    "ism",
    "ate",
    "iti",
    "ous",
    "ive",
    "ize",
)

# A word with none of these endings is left unchanged by every step.
_ENDINGS = (
    "s",
    "ed",
    "ing",
    "y",
    "e",
    "ll",
    *DOUBLE_SUFFIXES,
    *DERIVATIONAL_SUFFIXES,
    *FINAL_SUFFIXES,
)

_STEM_CACHE_SIZE = 200_000


def _consonant_vowel_pattern(word: str) -> str:
    """Map vowels to `v` and all other characters to `c`; `y` is a vowel after a consonant."""
    pattern = ""
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
        pattern += "v" if is_vowel else "c"
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_in_short_syllable(word: str) -> bool:
    pattern = _consonant_vowel_pattern(word)
    return pattern == "vc" or (pattern.endswith("cvc") and word[-1] not in "wxy")


def _split_suffix(word: str, suffixes: tuple[str, ...]) -> tuple[str, str]:
    """Return `(base, suffix)` for the longest matching suffix, or an empty suffix if none match."""
    if not word.endswith(suffixes):
        return word, ""
    suffix = max(filter(word.endswith, suffixes), key=len)
    return word.removesuffix(suffix), suffix


def _strip_plural(word: str) -> str:
    if word.endswith(("sses", "ies")):
        return word[:-1] if word[1:] == "ies" else word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def _strip_participle(word: str) -> str:
    base, suffix = _split_suffix(word, ("ied", "eed", "ed", "ing"))
    if suffix == "ied":
        return base + ("ie" if len(base) == 1 else "i")
    if suffix == "eed":
        return base + "ee" if _measure(base) else word
    if not suffix or "v" not in _consonant_vowel_pattern(base):
        return word
    if base[-1] == base[-2:-1] and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    is_short = _measure(base) == 1 and _ends_in_short_syllable(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_final_y(word: str) -> str:
    if (
        len(word) > 2
        and word.endswith("y")
        and _consonant_vowel_pattern(word).endswith("cv")
    ):
        return word[:-1] + "i"
    return word


def _reduce_double_suffix(word: str) -> str:
    base, suffix = _split_suffix(word, tuple(DOUBLE_SUFFIXES))
    if not suffix or not _measure(base + "l" if suffix == "logi" else base):
        return word
    reduced = base + DOUBLE_SUFFIXES[suffix]
    return _reduce_double_suffix(reduced) if suffix == "alli" else reduced


def _reduce_derivational_suffix(word: str) -> str:
    base, suffix = _split_suffix(word, tuple(DERIVATIONAL_SUFFIXES))
    return base + DERIVATIONAL_SUFFIXES[suffix] if suffix and _measure(base) else word


def _strip_final_suffix(word: str) -> str:
    base, suffix = _split_suffix(word, FINAL_SUFFIXES)
    if not suffix or (suffix == "ion" and not base.endswith(("s", "t"))):
        return word
    return base if _measure(base) > 1 else word


def _normalize_ending(word: str) -> str:
    if word.endswith("e"):
        base = word[:-1]
        if _measure(base) > (1 if _ends_in_short_syllable(base) else 0):
            word = base
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


_STEPS = (
    _strip_plural,
    _strip_participle,
    _replace_final_y,
    _reduce_double_suffix,
    _reduce_derivational_suffix,
    _strip_final_suffix,
    _normalize_ending,
)


def stem_word(word: str) -> str:
    """Stem a single word. Only lowercase suffixes match, so placeholders are left unchanged."""
    if len(word) <= 2 or word in IRREGULAR_STEMS or not word.endswith(_ENDINGS):
        return IRREGULAR_STEMS.get(word, word)
    for step in _STEPS:
        word = step(word)
    return word


@F.arrow_udf(StringType())
def stem_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Stem every word in each text. Words must be separated by single spaces."""
    cached_stem = lru_cache(_STEM_CACHE_SIZE)(stem_word)
    for texts in batches:
        words = pc.split_pattern(texts.cast(pa.string()), " ")
        encoded = words.flatten().dictionary_encode()
        stems = pa.array(
            map(cached_stem, encoded.dictionary.to_numpy(zero_copy_only=False)),
            pa.string(),
        )
        stemmed = pa.ListArray.from_arrays(words.offsets, stems.take(encoded.indices))
        yield pc.if_else(texts.is_valid(), pc.binary_join(stemmed, " "), None)
