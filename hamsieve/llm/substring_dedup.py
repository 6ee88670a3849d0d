"""Substring deduplication using content-defined chunking with a gear rolling hash.

Texts are split at local minima of the gear hash (Xia et al., 2014). Each boundary depends on only
a few dozen bytes, so a passage produces the same chunks regardless of its position or of earlier
insertions. Chunks are compared by digest, so their text is not shuffled. Splitting at local minima
keeps chunk sizes even, so short passages also contain complete chunks. Periodic text is split once
per period, and long ranges without a local minimum are split at their lowest hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.llm.batches import (
    MEGABYTE,
    split_batches_by_size,
    hash_slices,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    to_utf8_buffers,
)
from hamsieve.llm.corpus import join_findings, let, row_digest, sanitized_text
from hamsieve.operators.checks import require_columns
from hamsieve.validation import require_count

# Each step shifts the 16-bit hash left by one, so only this many trailing bytes affect it.
HASH_WINDOW = 16
GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)

_CHUNK_SCHEMA = "doc_id long, row_digest long, start int, end int, digest long, lane int, seen_twice boolean"
_SPANS_TYPE = "array<struct<start int, end int>>"


@dataclass(frozen=True)
class ChunkSettings:
    """Chunking settings. Chunks average about `2 * radius` bytes, plus at most `HASH_WINDOW`.

    Runs of duplicate chunks shorter than `min_span` bytes are ignored to preserve common phrases.
    About `4 * radius` bytes at the edges of a passage fall in chunks that extend beyond it, so the
    defaults detect passages of roughly 40 words or more.
    """

    radius: int = 16
    min_span: int = 112

    def __post_init__(self) -> None:
        require_count("radius", self.radius, least=4)
        require_count("min_span", self.min_span)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = 2 * hash + GEAR_TABLE[byte]` at every byte, using window doubling."""
    hashes, width = GEAR_TABLE[data], 1
    while width < HASH_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _find_fallback_boundaries(
    scores: np.ndarray, bounds: np.ndarray, max_size: int
) -> np.ndarray:
    """Return a boundary at the minimum score of each `max_size` window that has no boundary."""
    starts = bounds[:-1]
    gap_sizes = np.diff(bounds) - 1
    starts = starts[gap_sizes >= max_size]
    gap_sizes = gap_sizes[gap_sizes >= max_size]
    positions = concat_ranges(starts, gap_sizes)
    minima = _window_minima(
        scores[positions].astype(np.int64) << 40 | positions, max_size
    )
    windows = concat_ranges(sizes_to_offsets(gap_sizes)[:-1], gap_sizes - max_size + 1)
    return np.unique(minima[windows] % (1 << 40)) + 1


def find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the chunk offsets for concatenated texts. Each text is chunked independently."""
    scores = gear_hashes(data) >> 2
    # Mask the first hashes of each text, whose window overlaps the previous text.
    scores[
        concat_ranges(
            text_offsets[:-1], np.minimum(np.diff(text_offsets), HASH_WINDOW - 1)
        )
    ] = 0x3FFF
    # Prefer splitting after nearby whitespace, and never split a multi-byte character.
    scores |= (data > ord(" ")).astype(np.uint16) << 14
    scores[:-1] |= (data[1:] >> 6 == 2).astype(np.uint16) << 15

    minima = _window_minima(scores, radius)
    center = scores[radius:-radius]
    left_min = minima[: len(center)]
    right_min = minima[radius + 1 :]
    # Minima tie in periodic text. Splitting at every tie gives the same chunks at any text length.
    is_split = (
        ((center < left_min) & (center < right_min))
        | (center == left_min)
        | (center == right_min)
    )
    splits = np.flatnonzero(is_split) + radius + 1

    next_text_idx = text_offsets.searchsorted(splits)
    has_start_margin = splits - text_offsets[next_text_idx - 1] >= HASH_WINDOW + radius
    has_end_margin = text_offsets[next_text_idx] - splits >= radius
    bounds = np.sort(
        np.concatenate(
            [np.unique(text_offsets), splits[has_start_margin & has_end_margin]]
        )
    )
    fallbacks = _find_fallback_boundaries(scores, bounds, HASH_WINDOW + 2 * radius)
    return np.sort(np.concatenate([bounds, fallbacks]))


def _chunk_texts(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into hashed chunks, salting known duplicates through `lane` to avoid skew.

    Only a digest's first occurrence in a batch can be its first in the corpus, so it gets `lane` 0
    and is ranked after the shuffle. The rest get nonzero salts, so a frequent passage does not
    overload one task. Repeats directly after a chunk share one row, keeping periodic text cheap.
    """
    sort_keys = [("doc_id", "ascending"), ("row_digest", "ascending")]
    for batch in split_batches_by_size(batches, 4 * MEGABYTE):
        batch = batch.sort_by(sort_keys, null_placement="at_start")
        data, offsets = to_utf8_buffers(batch["text"])
        bounds = find_chunk_boundaries(data, offsets, radius)
        text_idx = offsets.searchsorted(bounds[:-1], "right") - 1
        row_digests = batch["row_digest"].to_numpy()[text_idx]
        starts = bounds[:-1] - offsets[text_idx]
        digests = hash_slices(
            xxhash.xxh3_64_intdigest, 0, data, bounds[:-1], bounds[1:]
        )

        _, unique_idx, group_ids = np.unique(
            digests, return_index=True, return_inverse=True
        )
        first_idx = unique_idx[group_ids]
        is_duplicate = (row_digests != row_digests[first_idx]) | (
            starts != starts[first_idx]
        )
        repeats_previous = (digests == np.roll(digests, 1)) & (starts > 0)
        output_idx = np.flatnonzero(~(repeats_previous & np.roll(repeats_previous, 1)))
        ends = np.append(bounds[output_idx], bounds[-1])[1:]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx[output_idx]),
                "row_digest": row_digests[output_idx],
                "start": starts[output_idx].astype(np.int32),
                "end": (ends - offsets[text_idx[output_idx]]).astype(np.int32),
                "digest": digests[output_idx].view(np.int64),
                "lane": ((row_digests + starts) | 1)[output_idx].astype(np.int32)
                * is_duplicate[output_idx],
                "seen_twice": np.bincount(group_ids, is_duplicate)[
                    group_ids[output_idx]
                ]
                > 0,
            }
        )


def _merge_adjacent_chunks(chunks: Column, min_span: int) -> Column:
    """Merge adjacent sorted chunks into spans, keeping those of at least `min_span` bytes."""

    def merge(ordered: Column) -> Column:
        first_chunks = F.filter(
            ordered, lambda c, i: ~c.start.eqNullSafe(F.get(ordered, i - 1).end)
        )
        last_chunks = F.filter(
            ordered, lambda c, i: ~c.end.eqNullSafe(F.get(ordered, i + 1).start)
        )
        spans = F.arrays_zip(first_chunks.start, last_chunks.end).cast(_SPANS_TYPE)
        return F.filter(spans, lambda span: span.end - span.start >= min_span)

    return let(chunks, merge)


def _count_span_bytes(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0), lambda total, span: total + span.end - span.start
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(data: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(data))
        gaps = F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        return F.array_join(gaps.cast("array<string>"), "")

    data = F.make_valid_utf8(text).cast("binary")
    return F.when(F.size(spans) > 0, let(data, concat_remaining)).otherwise(text)


def _clean_documents(docs: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Return each `row` with its deduplicated `text` and any `removed_spans` and `shared_bytes`."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    texts = docs.select(F.col("doc_id").cast("long"), row_digest(), sanitized_text())
    chunks = texts.mapInArrow(partial(_chunk_texts, settings.radius), _CHUNK_SCHEMA)

    window = Window.partitionBy("digest", "lane").orderBy("doc_id", "row_digest")
    is_duplicate = (F.col("lane") != 0) | (F.dense_rank().over(window) > 1)
    has_duplicates = F.col("seen_twice") | (
        F.lead("row_digest").over(window) != F.col("row_digest")
    )
    shared_chunks = (
        chunks.withColumns({"is_later": is_duplicate, "recurs": has_duplicates})
        .where(F.col("is_later") | F.col("recurs"))
        .groupBy("doc_id", "row_digest")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "is_later"))).alias(
                "chunks"
            )
        )
    )
    duplicate_chunks = F.filter("chunks", lambda chunk: chunk.is_later)
    findings = shared_chunks.select(
        "doc_id",
        "row_digest",
        _merge_adjacent_chunks(duplicate_chunks, settings.min_span).alias(
            "removed_spans"
        ),
        _count_span_bytes(
            _merge_adjacent_chunks(F.col("chunks"), settings.min_span)
        ).alias("shared_bytes"),
    ).where(F.col("shared_bytes") > 0)
    cleaned_text = _remove_spans(F.col("row.text"), F.col("removed_spans"))
    return join_findings(docs, findings).withColumn("text", cleaned_text)


def find_repeated_passages(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_spans` and byte counts per document.

    The first occurrence of a chunk, by `doc_id` and then position, is always kept. Runs of later
    occurrences are removed, both within and across documents. Spans are end-exclusive UTF-8 byte
    offsets and never split a character. `removed_bytes` is their total size, and `shared_bytes` is
    the size of all repeated passages, including first occurrences.

    Null and empty texts are unchanged, and long texts are not truncated. A null `doc_id` sorts
    first. Rows with the same id and text count as one document and get the same result; other ties
    on id are broken deterministically by text. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    spans = F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE))
    return _clean_documents(docs, settings).select(
        "row.doc_id",
        "text",
        spans.alias("removed_spans"),
        _count_span_bytes(spans).alias("removed_bytes"),
        F.zeroifnull("shared_bytes").alias("shared_bytes"),
    )


def remove_repeated_passages(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Deduplicate `text` as in `find_repeated_passages`, preserving all rows and columns."""
    row = F.col("row").withField("text", F.col("text"))
    return _clean_documents(docs, settings).select(row.alias("row")).select("row.*")
