"""Shared helpers for corpus operators: table I/O, text sanitising and joining findings to rows.

An operator reads only the columns it needs and works on narrow rows keyed by `doc_id` and
`row_digest`. Its findings are joined back to the full rows at the end. Each full row is packed
into a struct, so other columns pass through without name collisions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hamsieve.sources.schemas import TABLES
from hamsieve.sources.scratch import checkpoint, scratch_folder
from hamsieve.sources.tables import table_path, write_table

CORPUS_TABLES = {
    "documents": TABLES["documents"],
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Counts rows plus array elements, each a few numbers wide: tens of megabytes as a hash table.
MAX_BROADCAST_VALUES = 500_000

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))


def write_scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared scratch folder, for large results that benefit from column pruning."""
    return write_table(df, scratch_folder(df.sparkSession, purpose))


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_digest(content_cols: Sequence[str] = ("text",)) -> Column:
    """Hash `doc_id` and `content_cols` to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64("doc_id", *content_cols).alias("row_digest")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    how: str = "left",
    content_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Pack each row of `docs` into the struct `row` and join `findings` on `doc_id` and `row_digest`.

    Findings contain numbers and numeric arrays. They are counted first and broadcast if small
    enough, which avoids shuffling the texts.
    """
    checkpointed = checkpoint(findings)
    array_cols = [
        field.name
        for field in checkpointed.schema
        if isinstance(field.dataType, ArrayType)
    ]
    n_values = (
        checkpointed.agg(F.sum(sum(map(F.array_size, array_cols), F.lit(1)))).first()[0]
        or 0
    )
    if n_values <= MAX_BROADCAST_VALUES:
        checkpointed = F.broadcast(checkpointed)
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("own_id"),
        row_digest(content_cols).alias("own_digest"),
    )
    condition = F.col("own_id").eqNullSafe(F.col("doc_id")) & (
        keyed_docs.own_digest == F.col("row_digest")
    )
    return keyed_docs.join(checkpointed, condition, how).drop(
        "own_id", "own_digest", "doc_id", "row_digest"
    )


def without(
    docs: DataFrame, excluded: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Anti-join `docs` against `excluded` on `doc_id` and `row_digest`."""
    excluded_keys = excluded.select("doc_id", "row_digest")
    return join_findings(docs, excluded_keys, "left_anti", content_cols).select("row.*")
