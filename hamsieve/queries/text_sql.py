"""DuckDB SQL equivalents of the text queries that do not require stemming."""

from hamsieve.queries import common_sql as sql

ASCII_FOLD = f"""
SELECT row_id, {sql.fold_to_ascii()} AS folded_text,
       (length(decomposed) - length(folded_text))::INT AS n_removed
FROM ({sql.DECOMPOSED_EXPORT})
"""

CLEAN_TEXT = (
    f"SELECT row_id, {sql.CLEANED} AS cleaned_text FROM ({sql.DECOMPOSED_EXPORT})"
)

_MASKED = sql.apply_masks(
    sql.fold_to_ascii("regexp_replace(decomposed, '[£€¥₹]', '$', 'g')")
)
_MASK_COUNTS = ", ".join(
    f"len([piece FOR piece IN pieces IF piece = '{name}'])::INT AS n_{name.lower()}"
    for name in sql.PLACEHOLDERS
)
MASK_ENTITIES = f"""
SELECT row_id, {sql.join_strings("pieces")} AS masked_text, {_MASK_COUNTS}
FROM (SELECT row_id, {sql.words(_MASKED)} AS pieces FROM ({sql.DECOMPOSED_EXPORT}))
"""

SMS_CLEAN = f"SELECT row_id, {sql.SMS_CLEANED} AS cleaned_message FROM ({sql.DECOMPOSED_EXPORT})"

EXPAND_ABBREVIATIONS = rf"""
SELECT row_id, {sql.expand_abbreviations("folded_text")} AS expanded_text,
       len([word FOR word IN regexp_extract_all(folded_text, '\w+')
            IF map_contains({sql.ABBREVIATIONS}, word)])::INT AS n_replaced
FROM ({ASCII_FOLD})
"""

TOKENIZE_MESSAGES = rf"""
SELECT row_id, (position - 1)::INT AS pos, token,
       CASE WHEN token IN {sql.PLACEHOLDERS} THEN 'placeholder'
            WHEN NOT regexp_full_match(token, '[\p{{L}}\p{{N}}]+') THEN 'other'
            WHEN token IN (SELECT word FROM stop_words WHERE list_name = 'basic') THEN 'stop'
            ELSE 'word' END AS kind
FROM (SELECT row_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
      FROM (SELECT row_id, {sql.tokenize("cleaned_text")} AS tokens FROM sms_prepared))
"""

PROCESS_TEXT = f"""
SELECT row_id,
       CASE WHEN len(kept) > 0 THEN {sql.join_strings("kept")} ELSE trim(cleaned_text[:200]) END
           AS processed_text,
       len(kept) = 0 AND cleaned_text <> '' AS used_fallback
FROM (
    SELECT row_id, cleaned_text,
           [token FOR token IN {sql.tokenize("cleaned_text")}
            IF token IN {sql.PLACEHOLDERS}
               OR (regexp_full_match(token, '[a-z0-9]+') AND NOT list_contains(stops, token))
           ] AS kept
    FROM ({CLEAN_TEXT}), {sql.select_stop_words("basic")})
"""
