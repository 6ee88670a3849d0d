"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage and the directory of the input
tables. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.llm.corpus import read_corpus_table
from hamsieve.llm.decontamination import drop_contaminated
from hamsieve.llm.line_dedup import remove_boilerplate
from hamsieve.llm.packing import pack_documents
from hamsieve.llm.quality import drop_low_quality
from hamsieve.llm.queries import load_packing_vocabulary
from hamsieve.llm.simhash import SimHashSettings, drop_near_duplicates
from hamsieve.sources.scratch import scratch_folder
from hamsieve.sources.tables import repartition_if_needed, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and recompute `n_chars`."""
    return remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, max_distance=4))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return one row per chunk with its token IDs."""
    return pack_documents(docs, load_packing_vocabulary(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Each stage writes its output to shared storage as Parquet and the next stage reads it back, so
    losing an executor never forces an earlier stage to be recomputed.
    """
    scratch_dir = scratch_folder(spark, "corpus")
    docs = repartition_if_needed(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
