"""Helpers for Parquet input and output tables, and for small tables built on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hamsieve.sources.schemas import TABLES

# Spark's minimum split size, and the size below which a single task is faster than a shuffle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_REPARTITION_BYTES = 512 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def repartition_if_needed(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Repartition a scan that has too few splits to parallelise downstream text processing.

    Large inputs already have enough splits and are returned unchanged, avoiding a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    needs_repartition = (
        _MIN_REPARTITION_BYTES < size_bytes < _MIN_SPLIT_BYTES * parallelism / 2
    )
    return df.repartition(parallelism, key) if needs_repartition else df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a local relation for data whose size is bounded by config, such as a vocabulary."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
