"""Near-duplicate detection with SimHash (Charikar, 2002) and blocking (Manku et al., 2007).

By the pigeonhole principle, fingerprints within Hamming distance d match on at least one of any
d + 1 disjoint bit blocks, so grouping by block puts them in the same bucket. Oversized buckets are
split recursively on the bits that still vary within them. This bounds the work per task regardless
of corpus or cluster size, without missing any pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.llm.batches import (
    MEGABYTE,
    split_batches_by_size,
    hash_slices,
    concat_ranges,
    split_words,
    to_utf8_buffers,
)
from hamsieve.llm.components import connected_components, merge_roots
from hamsieve.llm.corpus import join_findings, row_digest, sanitized_text, without
from hamsieve.operators.checks import require_columns
from hamsieve.operators.joins import broadcast_or_salted_join
from hamsieve.sources.scratch import checkpoint
from hamsieve.validation import require_count

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHashSettings:
    """The shingle size (`shingle_words`) and maximum Hamming distance of a match (`max_distance`).

    `bucket_size` caps the number of fingerprints compared pairwise. It does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bucket_size: int = 2048

    def __post_init__(self) -> None:
        require_count("shingle_words", self.shingle_words)
        require_count("max_distance", self.max_distance, least=0, most=16)
        # This minimum guarantees that an oversized bucket has enough varying bits to be split.
        require_count("bucket_size", self.bucket_size, least=2**self.max_distance)


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprints of non-null texts as signed 64-bit integers."""
    words, text_offsets = split_words(pc.ascii_lower(texts).cast(pa.string()))
    data, word_starts = to_utf8_buffers(pc.binary_join_element_wise(words, "", " "))
    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    first_word = concat_ranges(text_offsets[:-1], n_shingles)
    ends = (
        word_starts[np.minimum(first_word + shingle_words, text_offsets[text_idx + 1])]
        - 1
    )
    hashes = hash_slices(
        xxhash.xxh64_intdigest, HASH_SEED, data, word_starts[first_word], ends
    )

    # Building byte histograms per text and converting to bit counts is far cheaper than unpacking.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, MEGABYTE):
            fingerprints = pa.array(compute_simhashes(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = docs.select(F.col("doc_id").cast("long"), row_digest(), sanitized_text())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, row_digest long, fingerprint long"
    )


def _split_into_bit_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `n_masks` masks."""
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: bits.bitwiseAND(bit) != 0)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_masks - 1)),
        lambda block: F.aggregate(
            F.filter(set_bits, lambda _, i: i % n_masks == block),
            F.lit(0).cast("long"),
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare pairs within each bucket and emit a spanning forest instead of all matching pairs."""
    for batch in batches:
        fingerprints = batch["bucket"].flatten().to_numpy()
        sizes = batch["bucket"].value_lengths().to_numpy()
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = fingerprints.view(np.uint64)
        idx = np.arange(len(fingerprints))
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        for offset in range(1, sizes.max(initial=0)):
            idx = idx[idx + offset < bucket_end[idx]]
            match_idx = idx[
                np.bitwise_count(bits[idx] ^ bits[idx + offset]) <= max_distance
            ]
            roots = merge_roots(
                roots, node_idx[match_idx], node_idx[match_idx + offset]
            )
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})


def link_fingerprints(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each component of near-duplicate `fingerprint` values."""
    n_blocks = settings.max_distance + 1
    all_bits = 1 << np.arange(64, dtype=np.int64)
    initial_blocks = F.lit(
        [int(all_bits[block::n_blocks].sum()) for block in range(n_blocks)]
    )
    pending = df.select("fingerprint").distinct()
    pending = pending.withColumns(
        {"mask": F.lit(0).cast("long"), "blocks": initial_blocks}
    )
    buckets = []
    while True:
        entries = pending.withColumn("block", F.explode("blocks")).select(
            "fingerprint", F.col("mask").bitwiseOR(F.col("block")).alias("mask")
        )
        entries = checkpoint(entries.distinct()) if buckets else entries
        entries = entries.withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        oversized = checkpoint(
            entries.groupBy("mask", "value")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .where(F.col("size") > settings.bucket_size)
            .select(
                "mask",
                "value",
                _split_into_bit_masks(F.col("varying"), n_blocks).alias("blocks"),
            )
        )
        entries = broadcast_or_salted_join(
            entries, oversized, ["mask", "value"], ["fingerprint"], "left"
        )
        small_buckets = entries.where(F.col("blocks").isNull()).groupBy("mask", "value")
        buckets.append(small_buckets.agg(F.collect_list("fingerprint").alias("bucket")))
        if oversized.isEmpty():
            break
        pending = entries.where(F.col("blocks").isNotNull())

    candidates = (
        reduce(DataFrame.union, buckets).where(F.size("bucket") > 1).select("bucket")
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, settings.max_distance), "a long, b long"
    )


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's fingerprint, component representative (`keeper`) and `component_size`."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    df = checkpoint(_compute_fingerprints(docs, settings.shingle_words))
    labels = connected_components(link_fingerprints(df, settings)).toDF(
        "fingerprint", "label"
    )
    df = broadcast_or_salted_join(df, labels, ["fingerprint"], ["row_digest"], "left")
    df = df.withColumn("label", F.coalesce("label", "fingerprint"))

    row_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_digest")
    groups = df.groupBy("label").agg(
        F.min(row_key).alias("keeper"), F.count("*").alias("size")
    )
    groups = checkpoint(groups.where(F.col("size") > 1))
    return broadcast_or_salted_join(
        df, groups, ["label"], ["row_digest"], "left"
    ).withColumns(
        {
            "keeper": F.coalesce("keeper", row_key),
            "component_size": F.coalesce("size", F.lit(1)),
        }
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits), `component_id` and `component_size` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    the XXH64 of more than half the shingles, including duplicates, so a tie gives 0. A text shorter
    than a shingle counts as one shingle. Null and blank texts have fingerprint 0 and are matched
    normally. `component_id` is the smallest `doc_id` in the connected component, and is null only
    if all its ids are null. Texts are not truncated, duplicate rows are preserved, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    return _assign_components(docs, settings).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`.

    All columns are preserved. If several rows have that id and the same text, only one is kept.
    """
    grouped = _assign_components(docs, settings).where(F.col("component_size") > 1)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("row_digest") == F.col("keeper.row_digest")
    )
    key_counts = checkpoint(
        grouped.groupBy("doc_id", "row_digest", is_canonical.alias("stays")).count()
    )
    is_canonical = F.col("stays")
    has_duplicates = F.col("count") > 1
    unique_docs = without(docs, key_counts.where(~is_canonical | has_duplicates))
    duplicate_keys = key_counts.where(is_canonical & has_duplicates).select(
        "doc_id", "row_digest"
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    exact_duplicates = join_findings(docs, duplicate_keys, "left_semi").select("row.*")
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))
