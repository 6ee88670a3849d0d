"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Packing is hierarchical. Groups of pieces are packed in parallel using best-fit decreasing. Nearly
full bins are finalized, and underfull bins become the items of the next round, in fewer groups,
until one group remains. The rounds process only item ids and sizes.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsieve.errors import DataError
from hamsieve.llm.batches import split_batches_by_size, sizes_to_offsets, concat_ranges
from hamsieve.llm.corpus import write_scratch_table, sanitized_text
from hamsieve.llm.tokenization import BATCH_BYTES, Vocabulary
from hamsieve.operators.checks import require_columns
from hamsieve.sources.scratch import checkpoint
from hamsieve.validation import require, require_count

SEQUENCE_LENGTH = 2048

# Stop when a round reduces the item count by less than this fraction: the rest do not fit together.
_MIN_PROGRESS = 0.01


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    A sequence holds up to `capacity` tokens and is finalized once its fill ratio reaches
    `nearly_full`. Each task packs about `group_size` items at a time, regardless of input size.
    """

    capacity: int = SEQUENCE_LENGTH
    nearly_full: float = 0.99
    group_size: int = 16_384

    def __post_init__(self) -> None:
        require_count("capacity", self.capacity)
        require_count("group_size", self.group_size, least=2)
        require(
            0 < self.nearly_full <= 1,
            "nearly_full",
            "above 0 and at most 1",
            self.nearly_full,
        )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based index), `start` (token offset in the
    document), `length` and `ids` (little-endian 32-bit integers). Only a document's last piece may
    be shorter than `capacity`, and it ends with the end-of-document token. Null or empty text
    yields only that token. Duplicate rows are split independently, a null `doc_id` is passed
    through and other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    require_count("capacity", capacity)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            ids, offsets = vocabulary.encoder().encode(batch["text"])
            sizes = np.diff(offsets)
            piece_counts = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
            buffers = map(
                pa.py_buffer,
                [4 * sizes_to_offsets(lengths), ids.astype("<i4", copy=False)],
            )
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(doc_idx), [None, *buffers]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": packed.cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in; return the bin ids and offsets.

    A bin's id is the index of its first item.
    """
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    bins, offsets = [], []
    for item_idx, size in enumerate(sizes):
        idx = bisect_left(free_spaces, size)
        if idx == len(free_spaces):
            bin_id, free_space = item_idx, capacity
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _pack_round(
    items: DataFrame, num_groups: int, round_idx: int, capacity: int
) -> DataFrame:
    """Run one packing round, returning each item's `bin` and `offset` and the bin's `fill`.

    A bin takes the id of one of its items.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bins, offsets = pack_best_fit(sizes.tolist(), capacity)
        fills = np.bincount(bins, sizes).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": fills[bins],
            }
        )

    grouped = items.withColumn(
        "group", F.pmod(F.xxhash64(F.lit(round_idx), "item"), F.lit(num_groups))
    )
    schema = "item long, bin long, offset long, fill long"
    return checkpoint(grouped.groupBy("group").applyInArrow(pack_group, schema))


def _assign_bins(
    items: DataFrame, num_items: int, settings: PackingSettings, round_idx: int = 0
) -> DataFrame:
    """Pack recursively from round `round_idx` and return each item's final `bin` and `offset`."""
    num_groups = max(1, math.ceil(num_items / settings.group_size))
    assignments = _pack_round(items, num_groups, round_idx, settings.capacity)
    underfull = assignments.where(
        (assignments.item == assignments.bin)
        & (assignments.fill < settings.nearly_full * settings.capacity)
    ).select("item", F.col("fill").alias("size"))
    num_remaining = underfull.count() if num_groups > 1 else 0
    if not 1 < num_remaining <= (1 - _MIN_PROGRESS) * num_items:
        return assignments.drop("fill")
    merged = _assign_bins(underfull, num_remaining, settings, round_idx + 1).toDF(
        "bin", "merged_bin", "shift"
    )
    return assignments.join(merged, "bin", "left").select(
        "item",
        F.coalesce("merged_bin", "bin").alias("bin"),
        (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
    )


def pack(pieces: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Pack rows into sequences by `length`, adding or replacing `sequence_id` and `offset`.

    The pieces of a sequence are contiguous from offset 0 and never exceed its capacity. Every row,
    including duplicates and rows of equal length, is assigned exactly once and keeps its other
    columns. Raises `DataError` if a length is null, less than 1 or greater than the capacity. Empty
    input returns no rows.
    """
    require_columns(pieces, ["length"], "the pieces")
    indexed = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.col("length").cast("long").alias("size"),
        F.monotonically_increasing_id().alias("item"),
    )
    # Materialize the generated ids so they stay stable across task retries.
    materialized = write_scratch_table(indexed, "pieces")
    is_valid_size = F.col("size").between(1, settings.capacity)
    num_pieces, num_valid = materialized.agg(
        F.count("*"), F.count_if(is_valid_size)
    ).first()
    if num_valid < num_pieces:
        raise DataError(f"every piece must have a length from 1 to {settings.capacity}")
    assignments = _assign_bins(
        materialized.select("item", "size"), num_pieces, settings
    )
    return materialized.join(assignments, "item").select(
        "row.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `ids`, `doc_ids` and `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings = PackingSettings(),
    with_ids: bool = True,
) -> DataFrame:
    """Run `split_into_pieces` and `pack`, adding an `ids_crc32` checksum to each piece.

    With `with_ids=False`, only the packing plan is returned and no tokens are stored or shuffled.
    """
    pieces = split_into_pieces(docs, vocabulary, settings.capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack(pieces if with_ids else pieces.drop("ids"), settings)
