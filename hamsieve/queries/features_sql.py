"""DuckDB SQL equivalents of the feature queries that do not require stemming."""

from hamsieve.queries import common_sql as sql
from hamsieve.queries.text_sql import SMS_CLEAN

_UPPER_CASE = "".join(filter(str.isupper, map(chr, range(0x20000))))
RAW_TEXT_SIGNALS = f"""
SELECT row_id, contains(text, '!')::INT AS has_exclamation,
       {sql.safe_divide(f"len(regexp_extract_all(text, '[{_UPPER_CASE}]'))", "length(text)")}
           AS all_caps_ratio
FROM (SELECT row_id, coalesce(v2, '') AS text FROM sms_raw)
"""

_PLACEHOLDER_COUNTS = ", ".join(
    rf"len(regexp_extract_all(cleaned_message, '\b{name}\b'))::INT AS count_{name.lower()}"
    for name in (*sql.PLACEHOLDERS, "REPEAT_PUNC", "REPEAT_CURRENCY")
)
EXPLORATORY_FEATURES = f"""
SELECT row_id, length(cleaned_message)::INT AS char_count, len(words)::INT AS word_count,
       {sql.safe_divide("char_count", "word_count")} AS avg_word_length, {_PLACEHOLDER_COUNTS},
       {sql.safe_divide("len([word FOR word IN words IF list_contains(stops, word)])", "word_count")}
           AS stopword_ratio,
       {sql.safe_divide("list_unique(words)", "word_count")} AS unique_word_ratio
FROM (SELECT *, {sql.words("cleaned_message")} AS words FROM ({SMS_CLEAN})), {sql.select_stop_words("wide")}
"""

NGRAM_COUNTS = sql.term_counts(sql.prepared_words(), longest=3)

_TRAIN_WORDS = sql.prepared_words("split_name = 'train'")


def _term_statistics(messages_sql: str) -> str:
    return f"""
    SELECT term, sum(tf)::BIGINT AS total_count, count(*) AS doc_freq,
           ln((1 + (SELECT count(*) FROM ({messages_sql}))) / (1 + count(*))) + 1 AS idf
    FROM ({sql.term_counts(messages_sql, longest=2)})
    GROUP BY term"""


def _vocabulary(messages_sql: str) -> str:
    return f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS idx, total_count, doc_freq, idf
    FROM ({_term_statistics(messages_sql)} ORDER BY total_count DESC, term LIMIT 1000)"""


def _tfidf_weights(messages_sql: str, vocabulary_sql: str) -> str:
    return f"""
    SELECT row_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
    FROM ({sql.term_counts(messages_sql, longest=2)}) JOIN ({vocabulary_sql}) USING (term)"""


TERM_STATISTICS = _term_statistics(_TRAIN_WORDS)

TFIDF_VOCABULARY = _vocabulary(_TRAIN_WORDS)

FEATURE_NAMES = f"""
WITH terms AS ({TFIDF_VOCABULARY})
SELECT idx, 'tfidf' AS kind, term AS feature_name FROM terms
UNION ALL
SELECT ((SELECT count(*) FROM terms) + unnest(range(12)))::INT, 'engineered', unnest([
    'char_count', 'word_count', 'avg_word_length', 'count_phonenum', 'count_url', 'count_email',
    'count_currency', 'count_number', 'stopword_ratio', 'unique_word_ratio', 'has_exclamation',
    'all_caps_ratio'])
"""

TFIDF_WEIGHTS = _tfidf_weights(sql.prepared_words(), TFIDF_VOCABULARY)

EXPLORATORY_TFIDF = rf"""
WITH keywords AS MATERIALIZED (
    SELECT row_id, [word FOR word IN regexp_extract_all(lower(cleaned_message), '\w+')
                    IF length(word) > 1 AND NOT list_contains(stops, word)] AS words
    FROM ({SMS_CLEAN}), {sql.select_stop_words("wide")})
{_tfidf_weights("FROM keywords", _vocabulary("FROM keywords"))}
"""

VOCABULARY_MISMATCH = f"""
SELECT term, train.idx AS train_idx, test.idx AS test_idx,
       CASE WHEN train.idx = test.idx THEN 'same' WHEN train.idx <> test.idx THEN 'moved'
            WHEN test.idx IS NULL THEN 'train_only' ELSE 'test_only' END AS status
FROM ({TFIDF_VOCABULARY}) AS train
FULL JOIN ({_vocabulary(sql.prepared_words("split_name = 'test'"))}) AS test USING (term)
"""

_CELLS = (
    "SELECT row_id, split_name, unnest(features, recursive := true) FROM feature_rows"
)

MAX_ABS_SCALE = f"""
SELECT row_id, idx,
       val / coalesce(max(abs(val)) FILTER (split_name = 'train') OVER (PARTITION BY idx), 1)
           AS scaled
FROM ({_CELLS})
"""

STD_SCALE = f"""
WITH train AS (
    SELECT idx, val, (SELECT count(*) FROM feature_rows WHERE split_name = 'train') AS n
    FROM ({_CELLS}) WHERE split_name = 'train'),
deviations AS (
    SELECT idx, sqrt((sum((val - mean) ** 2) + (n - count(*)) * mean ** 2) / n) AS divisor
    FROM (SELECT *, sum(val) OVER (PARTITION BY idx) / n AS mean FROM train)
    GROUP BY idx, n, mean
    HAVING count(*) < n OR min(val) < max(val))
SELECT row_id, idx, val / coalesce(divisor, 1) AS scaled
FROM ({_CELLS}) LEFT JOIN deviations USING (idx)
"""
