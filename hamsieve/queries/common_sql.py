"""Shared SQL fragments for the DuckDB reference queries.

They deliberately share no code with the Spark implementation: patterns and word lists are
duplicated so that a bug on either side shows up as a mismatch.
"""

import unicodedata

SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
ASCII_SPACE = r"\t-\r\x1c-\x20"
WORD = r"\p{L}\p{N}_"

PLACEHOLDERS = ("PHONENUM", "URL", "EMAIL", "CURRENCY", "NUMBER")

_NON_SPACE_RUN = f"[^{ASCII_SPACE}]+"
_MASKS = {
    "PHONENUM": r"[+(]?\d[\d\-() ]{7,}\d",
    "URL": rf"https?://{_NON_SPACE_RUN}|www\.{_NON_SPACE_RUN}",
    "EMAIL": f"{_NON_SPACE_RUN}@{_NON_SPACE_RUN}",
    "CURRENCY": r"\$",
    "NUMBER": r"\b\d+\b",
}
_SMS_MASKS = {
    **_MASKS,
    "URL": rf"{_MASKS['URL']}|bit\.ly/{_NON_SPACE_RUN}",
    "REPEAT_PUNC": "[!?]{2,}",
}

ABBREVIATIONS = """MAP {
    'u': 'you', 'ur': 'your', 'r': 'are', '4': 'for', '2': 'to',
    'gr8': 'great', 'neva': 'never', 'thx': 'thanks', 'pls': 'please'
}"""


def _build_nfkd_mapping() -> str:
    """Build an NFKD lookup query, since DuckDB lacks NFKD. Hangul and ideographs are excluded."""
    characters = filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000)))
    forms = {char: unicodedata.normalize("NFKD", char) for char in characters}
    relevant_forms = {
        char: form for char, form in forms.items() if len(form) > 1 or form < "\xff"
    }
    joined = "\t".join(char + form for char, form in relevant_forms.items()).replace(
        "'", "''"
    )
    entries = f"unnest(split('{joined}', '\t')) AS entries(entry)"
    return f"SELECT entry[1] AS sign, entry[2:] AS form FROM {entries}"


_NFKD_MAPPING = _build_nfkd_mapping()


def with_decomposed(table: str, key: str, text: str) -> str:
    """Build a query that adds the NFKD-normalized text as `decomposed`, treating null as empty."""
    return f"""
    SELECT * FROM {table} JOIN (
        SELECT {key}, string_agg(coalesce(form, sign), '' ORDER BY position) AS decomposed
        FROM (
            SELECT {key}, unnest(pieces) AS sign, generate_subscripts(pieces, 1) AS position
            FROM (
                SELECT {key}, [''] || regexp_extract_all(
                    coalesce({text}, ''), '[[:ascii:]]+|[^[:ascii:]]') AS pieces
                FROM {table}))
        LEFT JOIN ({_NFKD_MAPPING}) USING (sign)
        GROUP BY {key}
    ) USING ({key})"""


DECOMPOSED_EXPORT = with_decomposed("sms_raw", "row_id", "v2")


def fold_to_ascii(decomposed: str = "decomposed") -> str:
    """Strip non-ASCII characters from NFKD-normalized text and lowercase it."""
    return f"lower(regexp_replace({decomposed}, '[^[:ascii:]]', '', 'g'))"


def apply_masks(text: str, sms: bool = False) -> str:
    """Replace matches of the mask patterns in ASCII-folded text with placeholder tokens."""
    for name, pattern in (_SMS_MASKS if sms else _MASKS).items():
        text = f"regexp_replace({text}, '{pattern}', ' {name} ', 'g')"
    return text


def expand_abbreviations(text: str) -> str:
    """Expand SMS abbreviations in ASCII-folded text."""
    tokens = rf"regexp_extract_all({text}, '\w+|\W+')"
    return join_strings(
        f"[coalesce({ABBREVIATIONS}[piece], piece) FOR piece IN {tokens}]", ""
    )


def join_strings(items: str, separator: str = " ") -> str:
    """Join a list of strings; an empty list gives an empty string."""
    return f"coalesce(array_to_string({items}, '{separator}'), '')"


CLEANED = join_strings(rf"regexp_extract_all({apply_masks(fold_to_ascii())}, '\w+')")
SMS_CLEANED = expand_abbreviations(
    join_strings(
        rf"regexp_extract_all({apply_masks(fold_to_ascii(), sms=True)}, '[\w'']+')"
    )
)


def to_lowercase(text: str) -> str:
    """Apply full Unicode lowercasing, including the two special cases DuckDB's `lower` lacks."""
    final_sigma = rf"regexp_replace({text}, '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def words(text: str) -> str:
    """Split text on whitespace."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{SPACE}]+')"


def tokenize(text: str) -> str:
    """Tokenize text on whitespace and split contractions."""
    return f"""flatten([
        CASE WHEN lower(word) IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
             THEN [word[:3], word[4:]] ELSE [word] END
        FOR word IN {words(text)}])"""


def select_stop_words(list_name: str) -> str:
    """Build a single-row subquery whose `stops` column holds the named stop word list."""
    return f"(SELECT coalesce(list(word), []) AS stops FROM stop_words WHERE list_name = '{list_name}')"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, giving 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def term_counts(messages_query: str, longest: int) -> str:
    """Count n-grams as `row_id`, `term`, `n`, `tf` from a query of `row_id` and a `words` list."""
    return f"""
    SELECT row_id, array_to_string(words[start:start + n - 1], ' ') AS term, n::INT AS n,
           count(*)::INT AS tf
    FROM (SELECT row_id, words, n, unnest(range(1, len(words) - n + 2)) AS start
          FROM (SELECT *, unnest(range(1, {longest + 1})) AS n FROM ({messages_query})))
    GROUP BY ALL"""


def prepared_words(condition: str = "true") -> str:
    """Select `row_id` and the processed `words` of prepared messages that match `condition`."""
    return f"SELECT row_id, {words('processed_text')} AS words FROM sms_prepared WHERE {condition}"
