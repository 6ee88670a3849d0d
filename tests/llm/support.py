"""Small synthetic corpora and shared helpers for the tests."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.sources.schemas import TABLES
from hamsieve.sources.tables import create_local_table

_rng = random.Random(0)
VOCABULARY = [
    "".join(_rng.choices(string.ascii_lowercase, k=_rng.randint(2, 8)))
    for _ in range(5000)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "row",
        "row_digest",
        "own_id",
        "group",
        "size",
        "count",
        "item",
        "bin",
        "label",
        "kept",
    ),
    *(
        "line",
        "site",
        "words",
        "spans",
        "start",
        "fingerprint",
        "host",
        "rule",
        "ids",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with Zipf-distributed word frequencies, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Three SHORT words",
    "three short\nWORDS ",
    "ÉCOLE école İstanbul ΟΔΟΣ 😀 日本語の文章です e\u0301 \u0301x",
    "no\xa0break \u2003 wide\u3000 \x85 next\x1c \0 nul",
    "it's  we'll ...a,b. c.'s <|endoftext|> 1,000.5\n\n  indented  ",
    "again\n\nagain\n \n \nagain\r\nagain",
    "la " * 300,
    "x" * 40_000,
    generate_text(99, 60_000),
]

# The edge-case texts, plus null IDs, duplicate IDs and fully duplicated rows.
EDGE_CASE_ROWS = [
    *((i, text, "en", f"s{i % 2}", None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(90, 80), None, None, None),
    (None, None, None, None, None),
    (-(2**62), generate_text(91, 80), "en", None, 1),
    (-(2**62), generate_text(92, 80), None, "s0", 2),
    *[(2**62, generate_text(93, 80), "de", "s1", 3)] * 2,
]


def make_documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a documents DataFrame from texts (given sequential IDs) or tuples (null-padded)."""
    rows = [
        row if isinstance(row, tuple) else (i, row, "en", "s")
        for i, row in enumerate(rows)
    ]
    padded = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_local_table(spark, padded, TABLES["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
