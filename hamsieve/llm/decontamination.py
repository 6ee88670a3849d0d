"""Find and remove documents that contain an exact or approximate copy of a benchmark item."""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.errors import ConfigError
from hamsieve.llm.batches import (
    MEGABYTE,
    split_batches_by_size,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    from_utf8_buffers,
    to_utf8_buffers,
)
from hamsieve.llm.cgk import ExactIndex, WindowIndex
from hamsieve.llm.corpus import row_digest, sanitized_text, without
from hamsieve.llm.workers import WorkerSingleton
from hamsieve.operators.checks import require_columns
from hamsieve.sources.scratch import checkpoint
from hamsieve.sources.tables import create_local_table
from hamsieve.validation import require, require_count

_BATCH_BYTES = 4 * MEGABYTE

# Size limit for the indexes that share one corpus scan. Every worker holds them in memory.
_SCAN_BYTES = 128 * MEGABYTE

_INDEX_SCHEMA = "pickled binary, n_short long, n_wordless long, error string"
_MATCH_SCHEMA = "doc_id long, row_digest long, item_id long, distance int, item_words int, end_word long"

# Maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTE_LOOKUP = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], "u1"
)


@dataclass(frozen=True)
class SearchSettings:
    """Match thresholds and target recall for the contamination search.

    A passage matches an item of n words if at most `edit_share` * n word insertions, deletions and
    substitutions turn one into the other. `recall` is the detection rate for passages with that
    many edits. Items shorter than `min_words` words must match exactly, since ordinary prose is
    often within one edit of them.

    The benchmark is indexed by parallel tasks, in blocks of about `block_bytes`.
    """

    edit_share: float = 0.2
    recall: float = 0.95
    min_words: int = 8
    block_bytes: int = 4 * MEGABYTE
    seed: int = 42

    def __post_init__(self) -> None:
        require(
            0 <= self.edit_share <= 0.3, "edit_share", "from 0 to 0.3", self.edit_share
        )
        require(
            0 < self.recall <= 0.999, "recall", "above 0 and at most 0.999", self.recall
        )
        require_count("min_words", self.min_words, least=4)
        require_count("block_bytes", self.block_bytes)


def extract_normalised_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lower-cased words (runs of letters, marks and digits) and each text's word offset."""
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    data, offsets = to_utf8_buffers(normalised)
    return split_words(from_utf8_buffers(_WORD_BYTE_LOOKUP[data], offsets))


def find_closest_passage(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Return the edit distance and end offset of the first passage in `window` closest to `item`."""
    columns = np.arange(len(window) + 1)
    row = np.zeros_like(columns)
    for word in item:
        row, prev_row = row + 1, row
        np.minimum(row[1:], prev_row[:-1] + (window != word), out=row[1:])
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min()), int(row.argmin())


class _BenchmarkBlock:
    """A block of benchmark items and their search indexes."""

    def __init__(self, items: pa.Table, settings: SearchSettings):
        words, offsets = extract_normalised_words(items["text"].combine_chunks())
        sizes = np.diff(offsets)
        is_long = sizes >= settings.min_words
        long_items = np.flatnonzero(is_long)
        short_items = np.flatnonzero(~is_long & (sizes > 0))
        order = np.concatenate([long_items, short_items])
        encoded = words.take(
            concat_ranges(offsets[order], sizes[order])
        ).dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks().take(order)
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy() + 1
        self.offsets = sizes_to_offsets(sizes[order])
        self.allowed = (
            (settings.edit_share * sizes * is_long)[order].astype(int).tolist()
        )
        self.n_short = len(short_items)
        self.n_wordless = len(sizes) - len(order)
        self.indexes = []
        if len(long_items):
            words = self.words[: self.offsets[len(long_items)]]
            offsets = self.offsets[: len(long_items) + 1]
            self.indexes.append(
                WindowIndex(
                    words, offsets, settings.edit_share, settings.recall, settings.seed
                )
            )
        if len(short_items):
            self.indexes.append(ExactIndex(self.words, self.offsets[len(long_items) :]))

    def matches(self, words: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
        """Return the best matches as four rows: text index, item index, distance and end offset."""
        words = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        text_pos, item_pos = np.hstack(
            [index.candidates(words) for index in self.indexes]
        )
        items = self.offsets.searchsorted(item_pos, "right") - 1
        windows = [
            text_offsets.searchsorted(text_pos, "right") - 1,
            items,
            text_pos - item_pos + self.offsets[items],
        ]

        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text_idx, item_idx, start in np.unique(
            np.column_stack(windows), axis=0
        ).tolist():
            item_words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            max_edits = self.allowed[item_idx]
            best_distance = (
                best[text_idx, item_idx][0]
                if (text_idx, item_idx) in best
                else max_edits + 1
            )
            if best_distance:
                window_start = max(start - max_edits, text_offsets[text_idx])
                window_end = min(
                    start + len(item_words) + max_edits, text_offsets[text_idx + 1]
                )
                distance, end = find_closest_passage(
                    item_words, words[window_start:window_end]
                )
                if distance < best_distance:
                    best[text_idx, item_idx] = (
                        distance,
                        window_start + end - text_offsets[text_idx],
                    )
        return (
            np.array([pair + match for pair, match in best.items()], np.int64)
            .reshape(-1, 4)
            .T
        )


def _search_blocks(texts: DataFrame, blocks: WorkerSingleton) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            words, text_offsets = extract_normalised_words(batch["text"])
            for block in blocks.get():
                text_idx, item_idx, distance, end = block.matches(words, text_offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text_idx),
                        "row_digest": batch["row_digest"].take(text_idx),
                        "item_id": block.item_ids.take(item_idx),
                        "distance": distance.astype(np.int32),
                        "item_words": np.diff(block.offsets)[item_idx].astype(np.int32),
                        "end_word": end,
                    }
                )

    return texts.mapInArrow(search, _MATCH_SCHEMA)


def _contains_item(text: Column, blocks: WorkerSingleton) -> Column:
    @F.arrow_udf("boolean")
    def is_contaminated(texts: pa.Array) -> pa.Array:
        has_match = np.zeros(len(texts), bool)
        row_offset = 0
        for batch in split_batches_by_size(
            [pa.record_batch({"text": texts})], _BATCH_BYTES
        ):
            words, text_offsets = extract_normalised_words(batch["text"])
            for block in blocks.get():
                has_match[row_offset + block.matches(words, text_offsets)[0]] = True
            row_offset += batch.num_rows
        return pa.array(has_match)

    return is_contaminated(text)


def _build_block_indexes(benchmark: DataFrame, settings: SearchSettings) -> DataFrame:
    """Hash-partition the benchmark into blocks and index them on the executors.

    The block count is increased until each block holds at most `block_bytes` plus one item.
    """

    def build_index(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text", "ascending"), ("item_id", "ascending")])
        row = {"pickled": b"", "n_short": 0, "n_wordless": 0, "error": ""}
        try:
            block = _BenchmarkBlock(table, settings)
        except ConfigError as error:
            row["error"] = str(error)
        else:
            row["pickled"] = cloudpickle.dumps(block) if block.indexes else b""
            row["n_short"], row["n_wordless"] = block.n_short, block.n_wordless
        return pa.Table.from_pylist([row])

    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    item_bytes = F.octet_length("text") + 16
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        max_bytes = block_sizes.agg(F.max("bytes")).first()[0] or 0
        if max_bytes <= settings.block_bytes:
            break
        n_blocks = math.ceil(n_blocks * max_bytes / settings.block_bytes)
    indexes = (
        items.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(build_index, _INDEX_SCHEMA)
    )
    return checkpoint(indexes).coalesce(n_blocks)


def _unpickle_blocks(pickled_blocks: list[bytes]) -> list[_BenchmarkBlock]:
    return [cloudpickle.loads(pickled) for pickled in pickled_blocks]


def _warn_about_short_items(
    n_short: int, n_wordless: int, settings: SearchSettings
) -> None:
    if n_short or n_wordless:
        warnings.warn(
            f"{n_short} benchmark items of under {settings.min_words} words are matched word for "
            f"word and may occur in ordinary prose; {n_wordless} without a word are skipped"
        )


def _broadcast_blocks(
    benchmark: DataFrame, settings: SearchSettings
) -> list[WorkerSingleton]:
    """Broadcast the blocks that have searchable items, grouped into one list per corpus scan."""
    require_columns(benchmark, ["item_id", "text"], "the benchmark")

    def broadcast(pickled_blocks: list[bytes]) -> WorkerSingleton:
        return WorkerSingleton(
            benchmark.sparkSession, partial(_unpickle_blocks, pickled_blocks)
        )

    broadcasts = []
    pending = []
    n_short = 0
    n_wordless = 0
    for block in _build_block_indexes(benchmark, settings).toLocalIterator():
        if block.error:
            raise ConfigError(block.error)
        n_short = n_short + block.n_short
        n_wordless = n_wordless + block.n_wordless
        if pending and sum(map(len, pending)) + len(block.pickled) > _SCAN_BYTES:
            broadcasts.append(broadcast(pending))
            pending = []
        if block.pickled:
            pending.append(block.pickled)
    _warn_about_short_items(n_short, n_wordless, settings)
    return [*broadcasts, broadcast(pending)] if pending else broadcasts


def _find_matches(docs: DataFrame, blocks: list[WorkerSingleton]) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), row_digest(), sanitized_text())
    match_dfs = (_search_blocks(texts, block_group) for block_group in blocks)
    return reduce(
        DataFrame.union,
        match_dfs,
        create_local_table(docs.sparkSession, [], _MATCH_SCHEMA),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item that it contains.

    The columns are `doc_id`, `item_id`, `distance` (in word edits), `item_words` and `end_word`
    (the document's word count up to the end of the passage). Case, punctuation and whitespace are
    ignored. Windows at every word of every text are looked up in the `cgk` hash tables, and each
    collision is verified by its exact edit distance, so there are no false positives. Documents
    are searched map-side, without a shuffle.

    If several passages match, the closest is reported, with ties going to the first. Null and empty
    texts match nothing, and long texts are not truncated. Null IDs are preserved. Duplicate
    documents each produce their own rows, while benchmark rows are deduplicated. Other columns are
    ignored. If either table is empty, so is the result. A warning reports how many items are too
    short for approximate matching, and how many have no words and so match nothing.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    return _find_matches(docs, _broadcast_blocks(benchmark, settings)).drop(
        "row_digest"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` matches, preserving all columns.

    If all block indexes fit on a worker, this is a single-scan filter with no shuffle, regardless
    of how many documents are contaminated. Otherwise the documents are anti-joined against the
    matches from several scans.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    blocks = _broadcast_blocks(benchmark, settings)
    if len(blocks) == 1:
        return docs.where(~_contains_item(sanitized_text(), blocks[0]))
    return without(docs, _find_matches(docs, blocks))
