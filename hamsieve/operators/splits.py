"""Reproducible train/test splits, folds and random samples of exact size.

Each row's sort key is the seeded 64-bit hash of its id. The hash is a bijection on 64-bit
integers, so distinct ids never collide, and it does not depend on row order or partitioning. A
subset of exact size is then all rows whose hash is below a cutoff. Cutoffs are found by counting
hashes per prefix in a few narrow scans, after which assigning rows is a plain projection: nothing
is sorted, and the rows themselves are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.errors import DataError
from hamsieve.operators.checks import collect_bounded
from hamsieve.operators.ordering import limit_ordered
from hamsieve.sources.schemas import TEST, TRAIN
from hamsieve.validation import require, require_count

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2
DEFAULT_FOLDS = 5

_BITS_PER_SCAN = 10
_MAX_HISTOGRAM_ROWS = 1_000_000

StratumSizes = Mapping[Any, int]
StratumRanks = Mapping[Any, list[int]]


class _CutoffSearch(NamedTuple):
    """Search state: the cutoff lies after `rank` of the stratum's hashes with this `prefix`."""

    stratum: Any
    prefix: int | None
    rank: int


def random_sort_key(key: str, seed: int, purpose: str) -> Column:
    """Return a pseudorandom sort key; each seed and purpose gives an independent ordering."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), key)


def _collect_prefix_histograms(
    hashes: DataFrame, shift: int, parent: Column
) -> dict[tuple, list[tuple[int, int]]]:
    """Collect sorted (child prefix, count) pairs for each stratum and parent prefix."""
    counts = hashes.groupBy("stratum", parent, F.shiftright("lot", shift)).count()
    histograms = defaultdict(list)
    for stratum, parent_prefix, prefix, count in collect_bounded(
        counts, _MAX_HISTOGRAM_ROWS, "combinations of class and hash prefix"
    ):
        histograms[stratum, parent_prefix].append((prefix, count))
    return {group: sorted(histogram) for group, histogram in histograms.items()}


def _narrow_search(
    search: _CutoffSearch, histogram: list[tuple[int, int]]
) -> _CutoffSearch:
    rank = search.rank
    for prefix, count in histogram:
        if rank < count:
            return _CutoffSearch(search.stratum, prefix, rank)
        rank -= count
    raise DataError("the rows changed while they were being split")


def _find_cutoffs(
    hashes: DataFrame, get_ranks: Callable[[StratumSizes], StratumRanks]
) -> StratumRanks:
    """Find, per stratum and target rank, the cutoff with exactly that many hashes below it.

    `get_ranks` maps stratum sizes to target ranks. A rank that covers the whole stratum needs no
    cutoff. Each scan resolves ten more bits, so a trillion rows take five scans.
    """
    shift = 64 - _BITS_PER_SCAN
    histograms = _collect_prefix_histograms(hashes, shift, F.lit(None))
    sizes = {
        stratum: sum(count for _, count in bins)
        for (stratum, _), bins in histograms.items()
    }
    searches = [
        _CutoffSearch(stratum, None, rank)
        for stratum, ranks in get_ranks(dict(sorted(sizes.items(), key=repr))).items()
        for rank in ranks
        if rank < sizes[stratum]
    ]
    cutoffs = defaultdict(list)
    while True:
        narrowed = [
            _narrow_search(search, histograms[search.stratum, search.prefix])
            for search in searches
        ]
        for search in narrowed:
            if search.rank == 0:
                cutoffs[search.stratum].append(search.prefix << shift)
        searches = [search for search in narrowed if search.rank > 0]
        if not searches:
            return cutoffs
        if shift == 0:
            raise DataError("ids must be unique to draw sets of exact size")
        parent = F.shiftright("lot", shift)
        candidates = hashes.where(parent.isin([search.prefix for search in searches]))
        shift = max(shift - _BITS_PER_SCAN, 0)
        histograms = _collect_prefix_histograms(candidates, shift, parent)


def _assign_bucket(
    rows: DataFrame,
    sort_key: Column,
    stratify_by: str | None,
    get_ranks: Callable[[StratumSizes], StratumRanks],
) -> Column:
    """Return the bucket index: the number of the stratum's cutoffs at or below the sort key.

    Nulls form their own stratum.
    """
    stratum = F.col(stratify_by) if stratify_by else F.lit(None)
    cutoffs = _find_cutoffs(
        rows.select(stratum.alias("stratum"), sort_key.alias("lot")), get_ranks
    )
    bucket = F.when(F.lit(False), 0)
    for stratum_value, stratum_cutoffs in cutoffs.items():
        bucket_index = sum(
            (sort_key >= cutoff).cast("int") for cutoff in stratum_cutoffs
        )
        bucket = bucket.when(stratum.eqNullSafe(stratum_value), bucket_index)
    return bucket.otherwise(0)


def _allocate_test_counts(sizes: StratumSizes, test_share: float) -> StratumRanks:
    """Allocate ceil(n * test_share) rows across strata using the largest remainder method."""
    total = sum(sizes.values())
    n_test = math.ceil(total * Fraction(str(test_share)))
    quotas = {
        stratum: Fraction(size * n_test, total) for stratum, size in sizes.items()
    }
    n_remaining = n_test - sum(map(math.floor, quotas.values()))
    rounded_up = sorted(quotas, key=lambda stratum: quotas[stratum] % 1, reverse=True)[
        :n_remaining
    ]
    return {
        stratum: [math.floor(quota) + (stratum in rounded_up)]
        for stratum, quota in quotas.items()
    }


def _compute_fold_boundaries(sizes: StratumSizes, n_folds: int) -> StratumRanks:
    """Compute fold end ranks, allocating round-robin across strata so totals stay balanced too."""
    boundaries, offset = {}, 0
    for stratum, size in sizes.items():
        fold_sizes = [
            size // n_folds + ((fold - offset) % n_folds < size % n_folds)
            for fold in range(n_folds)
        ]
        boundaries[stratum] = list(accumulate(fold_sizes))
        offset += size
    return boundaries


def assign_split(
    rows: DataFrame,
    stratify_by: str | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    key: str = "row_id",
) -> Column:
    """Return a column that is `test` for exactly ceil(n * test_share) rows, otherwise `train`.

    With `stratify_by`, each class gets its proportional share of the test rows.
    """
    require(0 < test_share < 1, "the test share", "between 0 and 1", test_share)
    sort_key = random_sort_key(key, seed, "split")
    bucket = _assign_bucket(
        rows,
        sort_key,
        stratify_by,
        lambda sizes: _allocate_test_counts(sizes, test_share),
    )
    return F.when(bucket == 0, TEST).otherwise(TRAIN)


def with_split(
    rows: DataFrame, stratify_by: str | None = None, **options: Any
) -> DataFrame:
    """Add a `split_name` column computed by `assign_split`."""
    return rows.withColumn("split_name", assign_split(rows, stratify_by, **options))


def with_folds(
    rows: DataFrame,
    stratify_by: str,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    key: str = "row_id",
) -> DataFrame:
    """Add a zero-based `fold` column. Fold sizes differ by at most one, per class and overall."""
    require_count("the number of folds", n_folds, least=2)
    sort_key = random_sort_key(key, seed, "fold")
    return rows.withColumn(
        "fold",
        _assign_bucket(
            rows,
            sort_key,
            stratify_by,
            lambda sizes: _compute_fold_boundaries(sizes, n_folds),
        ),
    )


def sample_rows(
    rows: DataFrame, count: int, seed: int = DEFAULT_SEED, key: str = "row_id"
) -> DataFrame:
    """Sample `count` rows uniformly without replacement, or return all rows if there are fewer."""
    return limit_ordered(rows, random_sort_key(key, seed, "sample"), count)
