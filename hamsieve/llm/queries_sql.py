"""DuckDB SQL equivalents of the `url_verdicts` and `boilerplate_lines` corpus jobs."""

from hamsieve.llm.line_dedup import BoilerplateSettings
from hamsieve.llm.queries import URL_RULES
from hamsieve.llm.url_filter import BLOCKED_HOST_WORDS

URL_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           list_min(list_intersect(regexp_extract_all(host, '[a-z]+'),
                                   {list(BLOCKED_HOST_WORDS)})) AS blocked_word
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(action, if(blocked_word IS NULL, 'allow', 'block')) AS verdict, blocked_word
FROM parsed
LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules(action, rule_host, rule_path)
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BOILERPLATE_LINES_SQL = f"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                 (generate_subscripts(string_split(text, chr(10)), 1) - 1)::INT AS line_no
          FROM documents)),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content)
                                >= {BoilerplateSettings().min_sites} AS goes
    FROM lines),
cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text,
           list(line_no ORDER BY line_no) FILTER (goes) AS removed
    FROM judged GROUP BY doc_id)
SELECT doc_id, cleaned.text, coalesce(len(removed), 0)::INT AS n_removed,
       coalesce(removed, []) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
