"""Predefined corpus jobs over a directory with the `documents`, `pages` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.llm.corpus import read_corpus_table
from hamsieve.llm.decontamination import find_contamination
from hamsieve.llm.licenses import scan_licenses
from hamsieve.llm.line_dedup import find_boilerplate
from hamsieve.llm.packing import pack_documents
from hamsieve.llm.pii import find_pii
from hamsieve.llm.pii_candidates import BASE_KINDS
from hamsieve.llm.quality import evaluate_quality
from hamsieve.llm.simhash import find_near_duplicate_groups
from hamsieve.llm.substring_dedup import find_repeated_passages
from hamsieve.llm.token_store import read_token_store, write_token_store
from hamsieve.llm.tokenization import Vocabulary, ids_crc32, tokenizer_path
from hamsieve.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from hamsieve.sources.scratch import scratch_folder
from hamsieve.sources.tables import create_local_table, repartition_if_needed

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def load_packing_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the word-level vocabulary for sequence packing (end-of-document id 0)."""
    return Vocabulary(
        spark, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )


def load_storage_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the lossless byte-level vocabulary for document storage (end-of-document id 2)."""
    return Vocabulary(
        spark, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the matching rule or hostname keyword."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, create_local_table(spark, URL_RULES, RULE_SCHEMA))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of their words."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    return pack_documents(
        _read_documents(spark, data_dir), load_packing_vocabulary(spark), with_ids=False
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their locations, sizes and checksums."""
    path = scratch_folder(spark, "tokens")
    write_token_store(
        _read_documents(spark, data_dir), path, load_storage_vocabulary(spark)
    )
    stored = read_token_store(spark, path)
    return stored.withColumn("ids_crc32", ids_crc32(F.col("ids"))).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and cluster, linking pairs within Hamming distance 4."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and how restrictive they are."""
    return scan_licenses(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the quality rules."""
    return evaluate_quality(_read_documents(spark, data_dir))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources; return cleaned texts and removed line numbers."""
    return find_boilerplate(_read_documents(spark, data_dir))


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def _count_spans(spans: Column, kind: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts and digest, and all spans as kind:start:end."""
    findings = find_pii(_read_documents(spark, data_dir)).spans
    base_spans = F.filter("spans", lambda span: span.base)
    return findings.select(
        "doc_id",
        *(_count_spans(base_spans, kind) for kind in BASE_KINDS),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences; return cleaned texts and removed spans."""
    return find_repeated_passages(_read_documents(spark, data_dir))
