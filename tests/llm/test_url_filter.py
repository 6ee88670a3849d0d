"""Tests for URL rules and the Bloom filter cascade. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from hamsieve.errors import DataError
from hamsieve.llm.bloom_cascade import build_cascade
from hamsieve.llm.queries import URL_RULES
from hamsieve.llm.url_filter import BLOCKED_HOST_WORDS, RULE_SCHEMA, classify_urls
from hamsieve.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.support import get_executed_plan, with_clashing_columns
from tests.support import assert_same_rows

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://",
        "x:///en/",
        "http://net",
        "http://net/",
    ),
    *(
        "http://a.net?x=/y",
        "http://a.net#/",
        "http://internet/",
        "http://a.net./",
        "ftp://.net/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/x",
        "http://example.net/EN/",
        "http://myexample.net/en/",
    ),
    *(
        "http://example.net/en",
        "http://example.com:80/de/",
        "http://me@example.com/de/",
    ),
    *(
        "http://a.example.com/de/?q=http://b.org/fr/",
        "?to=http://b.org/fr/",
        "http://É.ORG/fr/é",
    ),
    *(
        "http://casino.org/fr/",
        "http://casino-7.org/de/",
        "http://occasino.org/",
        "a://b\n.net/\n",
    ),
    *["http://" + "a." * 20_000 + "example.net/en/" + "p" * 50_000] * 2,
]


def run_url_filter(spark, urls, rules):
    pages_df = create_local_table(
        spark, [(None, url) for url in urls], "page_id long, url string"
    )
    return classify_urls(
        with_clashing_columns(pages_df), create_local_table(spark, rules, RULE_SCHEMA)
    )


def expected_verdicts(urls, rules):
    return [
        (None, *brute_force.classify_url(url, rules, BLOCKED_HOST_WORDS))
        for url in urls
    ]


def test_classifies_edge_case_urls_without_join_or_shuffle(spark):
    verdicts_df = run_url_filter(
        spark, EDGE_CASE_URLS, [*URL_RULES, ("block", None, "/")]
    )
    assert_same_rows(
        verdicts_df.drop("blocked_word"), expected_verdicts(EDGE_CASE_URLS, URL_RULES)
    )
    assert "Join" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)


def test_applies_longest_matching_rule_and_blocks_on_ties(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_segments):
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, max_segments)))
        return host, "".join(
            rng.choices(["/x", "/y", "/xy"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(300)
    ]
    urls = ["http://" + "".join(generate_host_and_path(5)) for _ in range(3000)]
    assert_same_rows(
        run_url_filter(spark, urls, rules).drop("blocked_word"),
        expected_verdicts(urls, rules),
    )


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = build_cascade(
        universe_df.where("id % 7 = 0"), universe_df.union(universe_df)
    )
    members_df = universe_df.where(F.size(cascade.listed_among(F.array("key"))) > 0)
    assert_same_rows(members_df.select("id"), zip(range(0, 60_000, 7)))
    assert len(cascade.levels) > 2
    assert sum(level.bits for level in cascade.levels) < 16 * 60_000 / 7
    with pytest.raises(DataError, match="more than 100 bytes"):
        build_cascade(universe_df, universe_df, max_bytes=100)


def test_empty_inputs_and_invalid_rules(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert run_url_filter(spark, ["http://a.net/"], []).first().verdict == "allow"
    with pytest.raises(DataError, match="allow or block"):
        run_url_filter(spark, [], [(None, "net", "/")])
