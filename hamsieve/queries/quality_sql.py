"""DuckDB SQL equivalents of the table-based data quality queries."""

from hamsieve.queries import common_sql as sql


def _null_counts(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS n_rows, n_null
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('.*')) AS '\\0' FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE n_null)"""


NULL_PROFILE = f"""
SELECT *, {sql.safe_divide("100 * n_null", "n_rows")} AS null_pct,
       1000 * n_null > 9 * n_rows AS drop_strict, 10 * n_null > 9 * n_rows AS drop_lenient
FROM ({_null_counts("sms_raw")} UNION ALL {_null_counts("sms_feed")})
"""

TEXT_QUALITY_REPORT = f"""
SELECT split_name, count(*) AS n_rows,
       count(*) - count(cleaned_text) AS null_cleaned,
       count(*) - count(processed_text) AS null_processed,
       count(*) FILTER (cleaned_is_blank) AS blank_cleaned,
       count(*) FILTER (processed_is_blank) AS blank_processed,
       100 * blank_cleaned / n_rows AS blank_cleaned_pct,
       100 * blank_processed / n_rows AS blank_processed_pct,
       count(*) FILTER (cleaned_is_blank OR processed_is_blank) AS blank_either
FROM (SELECT *, regexp_full_match(cleaned_text, '[{sql.SPACE}]*') AS cleaned_is_blank,
                regexp_full_match(processed_text, '[{sql.SPACE}]*') AS processed_is_blank
      FROM sms_prepared)
GROUP BY split_name
"""

BLANK_MESSAGES = f"""
SELECT row_id, v1 AS label, v2[:100] AS original,
       row_number() OVER (ORDER BY row_id) <= 2 AS is_sample
FROM ({sql.DECOMPOSED_EXPORT})
WHERE {sql.CLEANED} = ''
"""

_NA_VALUES = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'None', 'NULL', 'null',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
PROCESSED_CSV_ROUNDTRIP = f"""
SELECT row_id, split_name, target, coalesce(cleaned, '') AS cleaned_text,
       coalesce(processed, '') AS processed_text,
       (cleaned IS NULL)::INT + (processed IS NULL)::INT AS n_filled
FROM (SELECT *, CASE WHEN cleaned_text NOT IN {_NA_VALUES} THEN cleaned_text END AS cleaned,
                CASE WHEN processed_text NOT IN {_NA_VALUES} THEN processed_text END AS processed
      FROM sms_prepared)
"""

_DIGITS = "".join(filter(str.isdigit, map(chr, range(0x20000))))
NOISE_PROFILE = rf"""
SELECT row_id,
       regexp_matches(text, '[{_DIGITS}]') AS has_digit,
       {sql.join_strings("list_sort(list_distinct(regexp_extract_all(text, '[[:punct:]]')))", "")}
           AS punctuation,
       regexp_matches(text, '\t|\n|[{sql.SPACE}]{{2}}') AS has_extra_space,
       regexp_matches(text, '[^{sql.SPACE}]@[^{sql.SPACE}]') AS has_email,
       regexp_matches(text, '(https?://|www\.)[^{sql.SPACE}]') AS has_url,
       regexp_replace(text, '[[:ascii:]]', '', 'g') AS non_ascii
FROM (SELECT row_id, {sql.to_lowercase("coalesce(v2, '')")} AS text FROM sms_raw)
"""
