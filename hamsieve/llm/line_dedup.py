"""Remove boilerplate: lines that appear on many distinct sites.

Raw line frequency is a poor signal, since one site may repeat a line on every page. Instead, each
line's distinct site count is estimated with a HyperLogLog sketch, which stays small and merges
during aggregation. Only lines whose estimate is too close to the threshold are counted exactly.

There are far fewer boilerplate lines than documents containing them, so the line hashes are
broadcast and documents are cleaned map-side. A join is used only if there are too many to broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.llm.batches import sizes_to_offsets
from hamsieve.llm.corpus import join_findings, let, row_digest, write_scratch_table
from hamsieve.operators.checks import require_columns
from hamsieve.operators.joins import broadcast_or_salted_join
from hamsieve.sources.scratch import checkpoint
from hamsieve.validation import require_count

# At eight bytes per line hash, this caps the broadcast at 64 MB.
MAX_BROADCAST_LINES = 8_000_000

_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateSettings:
    """Settings for boilerplate detection.

    A line is boilerplate if it occurs with at least `min_sites` distinct values of the column
    named by `site`. Each sketch has 2 ** `precision` registers. Lower precision gives smaller
    sketches but requires more exact counting.
    """

    min_sites: int = 10
    site: str = "source"
    precision: int = 10

    def __post_init__(self) -> None:
        require_count("min_sites", self.min_sites, least=2)
        require_count("precision", self.precision, least=4, most=21)

    def uncertain_range(self) -> tuple[float, float]:
        """Return the range of estimates close enough to the threshold to need an exact count."""
        margin = 1 + self.min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(
            2**self.precision
        )
        return self.min_sites - margin, self.min_sites + margin


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Explode documents into one narrow row per non-blank line."""
    site_hash = F.when(F.isnotnull(site_col), F.xxhash64(site_col)).alias("site")
    keyed_docs = docs.select("doc_id", row_digest(), site_hash, "text")
    lines = keyed_docs.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = lines.withColumn("line", _trim_line(F.col("line"))).where("line != ''")
    return trimmed.withColumn("line", F.xxhash64("line")).drop("text")


def _find_boilerplate_hashes(
    occurrences: DataFrame, settings: BoilerplateSettings
) -> DataFrame:
    """Return the hashes of lines that appear on at least `min_sites` distinct sites."""
    low, high = settings.uncertain_range()
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", settings.precision))
    estimates = occurrences.groupBy("line").agg(approx_sites.alias("sites"))
    candidates = checkpoint(estimates.where(F.col("sites") >= low))

    uncertain = candidates.where(F.col("sites") <= high).select("line")
    confirmed = (
        broadcast_or_salted_join(
            occurrences, uncertain, ["line"], ["row_digest", "line_no"], "left_semi"
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .where(F.col("sites") >= settings.min_sites)
    )
    return checkpoint(
        candidates.where(F.col("sites") > high).union(confirmed).select("line")
    )


def _mark_lines_by_broadcast(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return each `row` with its `removed_lines`, looked up in a broadcast array of sorted hashes."""
    broadcast_hashes = docs.sparkSession.sparkContext.broadcast(
        np.sort(boilerplate.toArrow()["line"])
    )

    @F.arrow_udf("array<int>")
    def find_line_numbers(lines: pa.Array) -> pa.Array:
        lookup = broadcast_hashes.value
        hashes = lines.flatten().to_numpy()
        offsets = sizes_to_offsets(lines.value_lengths().fill_null(0).to_numpy())
        matches = np.flatnonzero(
            lookup.searchsorted(hashes) < lookup.searchsorted(hashes, "right")
        )
        line_numbers = matches - offsets[offsets.searchsorted(matches, "right") - 1]
        return pa.ListArray.from_arrays(
            matches.searchsorted(offsets), line_numbers.astype(np.int32)
        )

    line_hashes = F.transform(
        F.split("text", "\n"), lambda line: F.xxhash64(_trim_line(line))
    )
    removed = find_line_numbers(line_hashes).alias("removed_lines")
    return docs.select(F.struct("*").alias("row"), removed)


def _mark_lines_by_join(
    docs: DataFrame, occurrences: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Return each `row` with its `removed_lines` (null if none), for `boilerplate` of any size."""
    findings = (
        broadcast_or_salted_join(
            occurrences, boilerplate, ["line"], ["row_digest", "line_no"], "left_semi"
        )
        .groupBy("doc_id", "row_digest")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )
    return join_findings(docs, findings)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_numbers) > 0, let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def _clean_documents(docs: DataFrame, settings: BoilerplateSettings) -> DataFrame:
    """Return each `row` with its cleaned `text` and `removed_lines` (possibly null if none)."""
    require_columns(docs, ["doc_id", "text", settings.site], "the documents")
    occurrences = write_scratch_table(_explode_lines(docs, settings.site), "lines")
    boilerplate = _find_boilerplate_hashes(occurrences, settings)
    if boilerplate.count() <= MAX_BROADCAST_LINES:
        marked = _mark_lines_by_broadcast(docs, boilerplate)
    else:
        marked = _mark_lines_by_join(docs, occurrences, boilerplate)
    return marked.withColumn(
        "text", _remove_lines(F.col("row.text"), F.col("removed_lines"))
    )


def find_boilerplate(
    docs: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Return each document's `doc_id`, `text` without boilerplate, `n_removed` and `removed_lines`.

    Lines are split on line feeds, numbered from 0 and compared by a 64-bit hash after trimming
    whitespace. A line found on at least `min_sites` sites is removed from every document; all
    other text is unchanged. Blank lines are never boilerplate.

    A null text stays null, and a text containing only boilerplate becomes empty. Long texts are not
    truncated. A null site is not counted, but its documents are still cleaned. Duplicate rows and
    null `doc_id` values are preserved, and other columns are ignored. Empty input produces an empty
    result.
    """
    removed = F.coalesce("removed_lines", F.array())
    return _clean_documents(docs, settings).select(
        "row.doc_id",
        "text",
        F.size(removed).alias("n_removed"),
        removed.alias("removed_lines"),
    )


def remove_boilerplate(
    docs: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` cleaned as in `find_boilerplate`."""
    row = F.col("row").withField("text", F.col("text"))
    return _clean_documents(docs, settings).select(row.alias("row")).select("row.*")
