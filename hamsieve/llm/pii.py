"""Detect and mask PII using a span classifier trained on the corpus with weak supervision.

A single pass extracts candidate spans and applies the labeling functions. Only offsets and votes
are stored, never the PII itself. The classifier is fitted on the vote counts and then applied to
the stored rows, so no text is read twice or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.llm.corpus import join_findings, let, row_digest, sanitized_text
from hamsieve.llm.pii_candidates import KINDS, candidate_spans
from hamsieve.llm.pii_labelers import LABELERS, evidence
from hamsieve.llm.weak_supervision import WeakClassifier, fit_weak_classifier
from hamsieve.operators.checks import require_columns
from hamsieve.sources.scratch import checkpoint
from hamsieve.validation import require


@dataclass(frozen=True)
class PiiResult:
    """The detected `spans` per document and the `classifier` that selected the non-base spans."""

    spans: DataFrame
    classifier: WeakClassifier


def _add_evidence(span: Column) -> Column:
    fields = (span[name].alias(name) for name in ("kind", "start", "end", "base"))
    return F.struct(*fields, evidence(span).alias("evidence"))


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        kind_position = F.array_position(F.lit(list(KINDS)), span.kind)
        return F.struct(kind_position.alias("place"), span.alias("span"))

    return F.sort_array(F.transform(spans, add_sort_key)).span


def find_pii(docs: DataFrame, threshold: float = 0.5) -> PiiResult:
    """Detect PII (addresses, numbers, credentials and names), with one row of spans per document.

    Each row has `doc_id`, `row_digest` and `spans`, sorted by kind in `KINDS` order, then by start.
    A span has `kind`, `start` and `end` (code points, end exclusive), `base` and `probability`.
    Base spans are email addresses, IPv4 addresses, card numbers of 16 to 19 digits that pass the
    Luhn check and international phone numbers; they are always kept and may overlap across kinds.
    Other spans are kept if their probability exceeds `threshold`, and never overlap another span.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows are counted
    and returned separately, a null `doc_id` is passed through and other columns are ignored. Empty
    input returns no rows.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    require(0 <= threshold <= 1, "threshold", "from 0 to 1", threshold)
    candidates = docs.select(
        "doc_id", row_digest(), candidate_spans(sanitized_text()).alias("spans")
    )
    labeled = checkpoint(
        candidates.withColumn("spans", F.transform("spans", _add_evidence))
    )
    classifier = fit_weak_classifier(labeled.select(F.inline("spans")), len(LABELERS))

    def score_span(span: Column) -> Column:
        probability = classifier.probability(span.kind, span.evidence)
        return span.withField("probability", probability).dropFields("evidence")

    accepted = F.filter(
        F.transform("spans", score_span),
        lambda span: span.base | (span.probability > threshold),
    )
    return PiiResult(labeled.withColumn("spans", _sort_spans(accepted)), classifier)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a `<KIND>` placeholder.

    Spans have `start`, `end` and `place` (one-based position in `KINDS`) and must be sorted by start.
    """
    placeholders = F.lit([f"<{kind.upper()}>" for kind in KINDS])

    def replace_spans(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                utf32_bytes.substr(4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def mask_segment(span: Column, idx: Column) -> Column:
            gap = slice_text(F.zeroifnull(F.get(spans, idx - 1).end), span.start)
            return F.concat(gap, F.element_at(placeholders, span.place))

        suffix = slice_text(F.element_at(spans, -1).end, F.length(text))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start.
    return F.when(spans.isNull(), text).otherwise(
        let(F.encode(text, "UTF-32"), replace_spans)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans, keeping the kind (as `place`) of the span that starts first."""

    def to_start_boundary(span: Column) -> Column:
        kind_position = F.array_position(F.lit(list(KINDS)), span.kind).cast("int")
        return F.struct(span.start.alias("start"), kind_position.alias("place"))

    def merge_intervals(pairs: Column) -> Column:
        first = F.filter(
            pairs, lambda p, idx: (idx == 0) | (p.start >= F.get(pairs, idx - 1).end)
        )
        last = F.filter(
            pairs,
            lambda p, idx: p.end <= F.coalesce(F.get(pairs, idx + 1).start, p.end),
        )
        return F.zip_with(
            first, last, lambda left, right: left.withField("end", right.end)
        )

    # With starts and ends sorted independently, a start at or after the previous end marks a gap.
    starts = F.sort_array(F.transform(spans, to_start_boundary))
    ends = F.sort_array(spans.end)
    return let(
        F.zip_with(starts, ends, lambda start, end: start.withField("end", end)),
        merge_intervals,
    )


def mask_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace detected PII with placeholders such as `<EMAIL>`, keeping all rows and columns.

    Overlapping spans share a single placeholder, taken from the span that starts first.
    """
    findings = find_pii(docs, threshold).spans.where(F.size("spans") > 0)
    joined = join_findings(
        docs, findings.withColumn("spans", _merge_spans(F.col("spans")))
    )
    row = F.col("row").withField("text", _mask_spans(F.col("row.text"), F.col("spans")))
    return joined.select(row.alias("row")).select("row.*")
