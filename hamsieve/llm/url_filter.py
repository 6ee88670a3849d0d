"""Allow or block pages by URL, using a Bloom filter cascade for rule lookups."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.errors import DataError
from hamsieve.llm.bloom_cascade import build_cascade
from hamsieve.operators.checks import collect_bounded, require_columns
from hamsieve.sources.tables import create_local_table

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

# Hostname keywords that indicate adult, gambling, pharma spam, advertising and fraud sites.
BLOCKED_HOST_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "malware", "phishing", "spam", "warez"),
)

MAX_RULE_SHAPES = 10_000


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (from the first `://` to `/`, `?` or `#`, with A-Z lowercased) and path.

    The path ends at `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _normalize_rules(rules: DataFrame) -> DataFrame:
    require_columns(rules, ["action", "host", "path"], "the URL rules")
    rules = rules.where(F.length("host") > 0).select(
        "action",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_valid = F.col("action").isin(ALLOW, BLOCK) & F.col("path").rlike("^(/|$)")
    if invalid_rule := rules.where(~is_valid.eqNullSafe(True)).first():
        raise DataError(
            f"a URL rule must allow or block, and its path start with '/': {invalid_rule}"
        )
    return rules


def _lookup_keys(rules: DataFrame) -> Column:
    """Build all candidate rule and blocked-word lookup keys for `host` and `path`.

    Rule keys are limited to the shapes (host label count, path length) that occur in `rules`.
    """
    shapes = rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct()
    shapes = sorted(
        map(list, collect_bounded(shapes, MAX_RULE_SHAPES, "shapes of URL rules"))
    )
    candidates = F.transform(
        F.lit(shapes).cast("array<array<int>>"),
        lambda shape: F.concat(
            F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0]),
            F.left("path", shape[1]),
        ),
    )
    return F.concat(
        _add_kind_prefix(ALLOW, candidates),
        _add_kind_prefix(BLOCK, candidates),
        _add_kind_prefix("word", F.split("host", "[^a-z]+")),
    )


def _add_kind_prefix(kind: str, names: Column) -> Column:
    return F.transform(names, lambda name: F.concat(F.lit(f"{kind} "), name))


def _ranked_rule(key: Column) -> Column:
    """Parse a key into a rule struct, ordered so that the highest-priority rule sorts last."""
    action = F.substring_index(key, " ", 1)
    rule = F.substr(key, F.length(action) + 2)
    return F.struct(
        F.length(rule).alias("length"), action.alias("action"), rule.alias("rule")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_word` for each page.

    `rules` follows `RULE_SCHEMA` and may have millions of rows. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match wins, with block taking
    precedence on ties, and is returned as host plus path. If no rule matches, `rule` is null and
    the page is blocked only if an alphabetic token in its host is in `blocked_words`.

    The cascade is built over all lookup keys of these pages, so it has no false positives. Pages
    are classified map-side, so skew on host has no effect.

    A null, empty or malformed URL has an empty host and path and is allowed. URLs are not truncated,
    duplicate rows are preserved, and other columns are ignored. Rules without a host are skipped,
    and a null rule path is treated as empty. Empty input returns an empty DataFrame.
    """
    require_columns(pages, ["page_id", "url"], "the pages")
    rules = _normalize_rules(rules)
    word_keys = [(f"word {word}",) for word in blocked_words]
    rule_keys = create_local_table(pages.sparkSession, word_keys, "key string").union(
        rules.select(F.concat("action", F.lit(" "), "host", "path"))
    )

    host, path = parse_host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = parsed.withColumn("keys", _lookup_keys(rules))
    cascade = build_cascade(
        rule_keys, keyed.select(F.explode_outer("keys").alias("key"))
    )

    matches = keyed.withColumn("found", cascade.listed_among(F.col("keys")))
    matched_words = F.filter("found", lambda key: key.startswith("word "))
    best_rule = F.array_max(
        F.transform(F.array_except("found", matched_words), _ranked_rule)
    )
    resolved = matches.withColumns(
        {
            "winner": best_rule,
            "blocked_word": F.substring_index(F.array_min(matched_words), " ", -1),
        }
    )
    fallback_action = F.when(F.col("blocked_word").isNull(), ALLOW).otherwise(BLOCK)
    verdict = F.coalesce("winner.action", fallback_action).alias("verdict")
    return resolved.select(
        "page_id", "host", "path", "winner.rule", verdict, "blocked_word"
    )
