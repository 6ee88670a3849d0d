"""Store token ids in ORC files sorted by ascending `doc_id`.

A store is a directory with two tables. `tokens` has one row per document and one file per `doc_id`
range. Its integers are run-length encoded, stripes can be read in parallel, and row indexes and
Bloom filters on `doc_id` enable data skipping. `shards` holds each file's start offset in the
global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamsieve.errors import MissingInputError
from hamsieve.llm.batches import MEGABYTE, split_batches_by_size
from hamsieve.llm.corpus import row_digest, sanitized_text
from hamsieve.llm.tokenization import BATCH_BYTES, Vocabulary
from hamsieve.operators.checks import require_columns
from hamsieve.operators.joins import broadcast_or_salted_join
from hamsieve.sources import storage
from hamsieve.validation import require_count

_TOKEN_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class StoreLayout:
    """File layout of a token store. `shards` defaults to one file per shuffle partition."""

    shards: int | None = None
    stripe_bytes: int = 32 * MEGABYTE
    rows_per_index_entry: int = 1000

    def __post_init__(self) -> None:
        require_count("stripe_bytes", self.stripe_bytes)
        require_count("rows_per_index_entry", self.rows_per_index_entry, least=1000)

    def orc_options(self) -> dict[str, str | int | float | bool]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            # Format 0.12 uses RLE v2 for integers.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Tokenize each text in full, append the EOS token, and write a new store at `path`.

    Texts are range-partitioned by `doc_id` in a single shuffle. The write fails if the store
    already exists. A null or empty text is stored as just the EOS token. Null ids sort first. Rows
    with duplicate ids are all stored, with ties broken deterministically by text. Other columns are
    ignored. Empty input produces an empty store.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            ids, offsets = vocabulary.encoder().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)

    sort_keys = ["doc_id", "row_digest"]
    texts = docs.select(F.col("doc_id").cast("long"), row_digest(), sanitized_text())
    partitioned = texts.repartitionByRange(
        *([layout.shards] if layout.shards else []), *sort_keys
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "shard", F.spark_partition_id()
    )
    tokens = ordered.drop("row_digest").mapInArrow(encode_shard, _TOKEN_SCHEMA)
    tokens.write.options(**layout.orc_options()).orc(f"{path}/tokens")

    stored_tokens = docs.sparkSession.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
    shard_sizes = stored_tokens.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )
    storage.publish_json(
        docs.sparkSession, f"{path}/store.json", {"end_id": vocabulary.end_id}
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for each document.

    Filters on `doc_id` are pushed down to the ORC statistics, row indexes and Bloom filters.
    """
    if not storage.exists(spark, f"{path}/store.json"):
        raise MissingInputError(f"{path} holds no complete token store")
    tokens = spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
    shards = spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    joined = broadcast_or_salted_join(tokens, shards, ["shard"], ["start_in_shard"])
    return joined.select("doc_id", start, "n_tokens", "ids")
