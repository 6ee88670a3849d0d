"""Exact set membership over a known universe of keys, by a cascade of Bloom filters.

Level 0 encodes the listed keys, level 1 the other keys of the universe that level 0 lets through,
level 2 the listed keys that level 1 lets through, and so on until a level makes no mistake
(Larisch et al., 2017). A key is listed if it passes an odd number of levels. The size grows with
the list, and only with the logarithm of the universe.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.errors import DataError
from hamsieve.llm.batches import MEGABYTE, sizes_to_offsets, splitmix64
from hamsieve.sources.scratch import checkpoint

# Each level costs a few jobs, so levels are made a little larger and fewer than is optimal.
LEVEL_ERROR_RATE = 1 / 64


def _hash_key(key: Column) -> Column:
    return F.struct(
        F.xxhash64(key).alias("first"), F.xxhash64(F.lit(1), key).alias("second")
    )


def _bit_positions(
    hashes: pa.StructArray, depth: int, probes: int, bits: int
) -> Iterator:
    first, second = (column.to_numpy().view(np.uint64) for column in hashes.flatten())
    for probe in range(probes):
        yield (splitmix64(first + second * (1000 * depth + probe + 1)) % bits).astype(
            np.int64
        )


@dataclass(frozen=True)
class _BloomLevel:
    depth: int
    probes: int
    bits: int
    words: Broadcast

    def passes(self, hashes: pa.StructArray) -> np.ndarray:
        passed = np.ones(len(hashes), bool)
        for at in _bit_positions(hashes, self.depth, self.probes, self.bits):
            passed &= (self.words.value[at >> 6] >> (at & 63)) & 1 == 1
        return passed

    def keep_passing(self, keys: DataFrame) -> DataFrame:
        def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.filter(self.passes(batch["hashes"])) for batch in batches)

        return keys.mapInArrow(passing, keys.schema)


def _build_level(keys: DataFrame, depth: int, probes: int, bits: int) -> _BloomLevel:
    """Tasks set the bits and an aggregation merges them; only the finished filter is fetched."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in _bit_positions(batch["hashes"], depth, probes, bits):
                yield pa.record_batch({"word": at >> 6, "mask": 1 << (at & 63)})

    masks = keys.mapInArrow(set_bits, "word long, mask long")
    merged = masks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(bits // 64, np.int64)
    words[merged["word"].to_numpy()] = merged["mask"].to_numpy()
    return _BloomLevel(
        depth, probes, bits, keys.sparkSession.sparkContext.broadcast(words)
    )


@dataclass(frozen=True)
class BloomCascade:
    """Answers exactly for the keys it was built over; other keys may wrongly count as listed."""

    levels: Sequence[_BloomLevel]

    def listed_among(self, keys: Column) -> Column:
        """The listed elements of an array of non-null keys. No join or shuffle is involved."""

        @F.arrow_udf("array<boolean>")
        def is_listed(lists: pa.Array) -> pa.Array:
            hashes = lists.flatten()
            listed = np.zeros(len(hashes), bool)
            passing = np.arange(len(hashes))
            for level in self.levels:
                passing = passing[level.passes(hashes.take(passing))]
                listed[passing] = level.depth % 2 == 0
            return pa.ListArray.from_arrays(
                sizes_to_offsets(lists.value_lengths().to_numpy()), listed
            )

        flags = is_listed(F.transform(keys, _hash_key))
        return F.array_compact(
            F.zip_with(keys, flags, lambda key, flag: F.when(flag, key))
        )


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = 256 * MEGABYTE
) -> BloomCascade:
    """Build the cascade from two tables with a string column `key`; repeats and nulls are ignored.

    The universe is scanned twice and not shuffled: only the keys that pass level 0 are. A cascade
    takes about four bytes per listed key, and one over `max_bytes` is refused before it is built.
    """
    listed, universe = (
        keys.where(F.col("key").isNotNull()).select(
            _hash_key(F.col("key")).alias("hashes")
        )
        for keys in (listed, universe)
    )
    inside = checkpoint(listed.distinct())
    outside = universe
    n_universe = universe.agg(F.approx_count_distinct("hashes.first")).first()[0]
    levels: list[_BloomLevel] = []
    while count := inside.count():
        rate = (
            LEVEL_ERROR_RATE
            if levels
            else min(LEVEL_ERROR_RATE, count / max(n_universe, 1))
        )
        probes = math.ceil(-math.log2(rate))
        bits = 64 * math.ceil(count * probes / math.log(2) / 64)
        if bits + sum(level.bits for level in levels) > 8 * max_bytes:
            raise DataError(
                f"the list needs a cascade of more than {max_bytes:,} bytes"
            )
        level = _build_level(inside, len(levels), probes, bits)
        mistaken = level.keep_passing(outside)
        if not levels:
            mistaken = mistaken.distinct().join(inside, "hashes", "left_anti")
        levels.append(level)
        inside, outside = checkpoint(mistaken), inside
    return BloomCascade(levels)
