"""DuckDB SQL equivalents of the exploration queries."""

from hamsieve.queries import common_sql as sql


def _whole_word_pattern(pattern: str) -> str:
    """Wrap `pattern` in explicit word boundaries, since DuckDB's built-in one is ASCII-only."""
    return f"(^|[^{sql.WORD}])({pattern})([^{sql.WORD}]|$)"


_DIGIT, _GAP = r"\p{Nd}", f"[-.{sql.SPACE}]?"
_PATTERNS = {
    "free_offer": _whole_word_pattern("free|complimentary|prize|reward|bonus|gift"),
    "winning": _whole_word_pattern("win|won|winner|claim your"),
    "currency": "[£$€¥₹]",
    "urgent": _whole_word_pattern("urgent|immediate|right away"),
    "action_demand": _whole_word_pattern("call now|click here|reply now|act fast"),
    "url": r"http|www|\.com|\.net|bit\.ly",
    "number_sub": _whole_word_pattern(f"([a-z]{_DIGIT}|{_DIGIT}[a-z])[a-z0-9]*"),
    "phone_num": f"{_DIGIT}{{3}}{_GAP}{_DIGIT}{{3,}}{_GAP}{_DIGIT}{{4}}",
    "formal_punct": '[,;:"]',
    "sms_shorthand": _whole_word_pattern("u|ur|r|buz|tomo|sch"),
    "unicode_artifacts": "å£",
}

_MESSAGES = (
    f"SELECT row_id, v1 AS label, {sql.to_lowercase('v2')} AS message FROM sms_raw"
)
_LABELED_MESSAGES = f"{_MESSAGES} WHERE v1 IN ('ham', 'spam')"
_LENGTHS = f"""
SELECT label, length(message)::INT AS size, min(size) OVER () AS lo, max(size) OVER () AS hi
FROM ({_MESSAGES}) WHERE label IS NOT NULL AND message IS NOT NULL"""

LENGTH_DESCRIBE = f"""
SELECT label, count(*) AS n, avg(size) AS mean_length, stddev_samp(size) AS std_length,
       min(size) AS min_length, quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50,
       quantile_cont(size, 0.75) AS q75, max(size) AS max_length
FROM ({_LENGTHS})
GROUP BY label
"""

LENGTH_HISTOGRAM = f"""
SELECT label, bin::INT AS bin, lo - pad + bin * (hi - lo + 2 * pad) / 50 AS bin_start,
       lo - pad + (bin + 1) * (hi - lo + 2 * pad) / 50 AS bin_end,
       count(*) FILTER (bin = own_bin) AS n
FROM (SELECT *, unnest(range(50)) AS bin, if(lo = hi, 0.5, 0)::DOUBLE AS pad,
             if(lo = hi, 25, least(50 * (size - lo) // (hi - lo), 49)) AS own_bin
      FROM ({_LENGTHS}))
GROUP BY label, bin, lo, hi, pad
"""

LENGTH_DENSITY = f"""
SELECT label, point::INT AS point, x, if(avg(kernel) < 1e-12, 0, avg(kernel)) AS density
FROM (
    SELECT *, lo + point * (hi - lo) / 199 AS x,
           exp(-pow((x - size) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())) AS kernel
    FROM (SELECT *, unnest(range(200)) AS point
          FROM (SELECT *, stddev_samp(size) OVER own * pow(count(*) OVER own, -0.2) AS bandwidth
                FROM ({_LENGTHS}) WINDOW own AS (PARTITION BY label))
          WHERE bandwidth > 0))
GROUP BY label, point, x
"""

TOP_MESSAGES = f"""
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, message)::INT AS place,
       message, count(*) AS n
FROM (SELECT *, unnest(['all', 'spam']) AS scope FROM ({_MESSAGES}))
WHERE message IS NOT NULL AND (scope = 'all' OR label = 'spam')
GROUP BY scope, message
QUALIFY place <= 5
"""

TOP_WORDS = rf"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS n, count(*) / max(count(*)) OVER (PARTITION BY label) AS weight
FROM (SELECT label, unnest({sql.words("message")}) AS word FROM ({_LABELED_MESSAGES}))
WHERE regexp_full_match(word, '\p{{L}}+')
  AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'basic')
GROUP BY label, word
QUALIFY place <= 20
"""

_FLAGS = ", ".join(
    f"regexp_matches(message, '{p}') AS pat_{name}" for name, p in _PATTERNS.items()
)

PATTERN_FLAGS = f"SELECT row_id, {_FLAGS} FROM ({_MESSAGES})"


def pattern_matches(messages_sql: str) -> str:
    """Build SQL with a `matches` flag per input row and `pattern`; `message` must be lowercase."""
    return f"""
    SELECT * EXCLUDE (flag), flag[5:] AS pattern
    FROM (UNPIVOT (SELECT *, {_FLAGS} FROM ({messages_sql}))
          ON COLUMNS('^pat_') INTO NAME flag VALUE matches)"""


PATTERN_RATES = f"""
SELECT pattern, 100 * avg(matches::INT) FILTER (label = 'spam') AS spam_pct,
       100 * avg(matches::INT) FILTER (label = 'ham') AS ham_pct,
       spam_pct / (ham_pct + 0.001) AS ratio
FROM unnest({list(_PATTERNS)}) names(pattern)
LEFT JOIN ({pattern_matches(_LABELED_MESSAGES)}) USING (pattern)
GROUP BY pattern
"""

PATTERN_RATES_LONG = f"""
SELECT pattern, unnest(['ham', 'spam']) AS label, unnest([ham_pct, spam_pct]) AS pct, ratio
FROM ({PATTERN_RATES})
"""

_PUNCTUATION_MARKS = f"""
SELECT label, unnest(regexp_extract_all(message, '[[:punct:]]')) AS mark FROM ({_LABELED_MESSAGES})"""

PUNCTUATION_COUNTS = f"""
SELECT mark, count(*) FILTER (label = 'spam') AS spam_count,
       count(*) FILTER (label = 'ham') AS ham_count,
       row_number() OVER (ORDER BY count(*) DESC, mark)::INT AS place
FROM ({_PUNCTUATION_MARKS})
GROUP BY mark
"""


def _most_frequent(column: str, source_sql: str) -> str:
    return f"""
    SELECT label, first({column} ORDER BY n DESC, {column}) AS top_{column}
    FROM (SELECT label, {column}, count(*) AS n FROM ({source_sql}) WHERE {column} IS NOT NULL GROUP BY ALL)
    GROUP BY label"""


EXPLORE_MESSAGES = f"""
SELECT *
FROM (SELECT label, count(*) AS n_rows, count(message) AS n_messages,
             count(DISTINCT message) AS n_distinct, avg(length(message)) AS mean_length,
             median(length(message)) AS median_length
      FROM ({_LABELED_MESSAGES}) GROUP BY label)
LEFT JOIN ({_most_frequent("message", _LABELED_MESSAGES)}) USING (label)
LEFT JOIN (SELECT label, word AS top_word FROM ({TOP_WORDS}) WHERE place = 1) USING (label)
LEFT JOIN ({_most_frequent("pattern", f"{pattern_matches(_LABELED_MESSAGES)} WHERE matches")})
    USING (label)
LEFT JOIN ({_most_frequent("mark", _PUNCTUATION_MARKS)}) USING (label)
"""
