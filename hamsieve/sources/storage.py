"""Small-file I/O and directory listings on any Hadoop-compatible file system.

Tables use Spark's readers and writers. This module handles sidecar files of a few kilobytes:
manifests, model metadata and reports.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.errors import MissingInputError


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of immediate subdirectories, or [] if `folder` does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise MissingInputError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON file, overwriting any existing file."""
    write_text(spark, path, json.dumps(document, indent=2) + "\n")


def _yaml_lines(document: Mapping[str, Any]) -> Iterator[str]:
    for key, value in document.items():
        if isinstance(value, Mapping) and value:
            yield f"{key}:\n"
            yield from (f"  {line}" for line in _yaml_lines(value))
        else:
            # JSON values are valid YAML, but older parsers need a decimal point before an exponent.
            yield f"{key}: {re.sub(r'^(-?\d+)e', r'\1.0e', json.dumps(value))}\n"


def write_yaml(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    """Write a nested mapping as YAML. Keys are not escaped, so they must be plain names."""
    write_text(spark, path, "".join(_yaml_lines(document)) or "{}\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_text(spark, path))


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON file, failing if another writer has already created it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def publish_version(spark: SparkSession, path_prefix: str, document: Any) -> None:
    """Atomically publish the next version of a document, starting at `<path_prefix>_000001.json`.

    Readers see the previous version until the write completes.
    """
    latest_path = find_last_match(spark, f"{path_prefix}_*.json")
    version = (
        int(latest_path.removesuffix(".json").rpartition("_")[2]) + 1
        if latest_path
        else 1
    )
    publish_json(spark, f"{path_prefix}_{version:06}.json", document)


def read_latest_version(spark: SparkSession, path_prefix: str) -> Any:
    """Read the latest document written by `publish_version`."""
    return read_json(
        spark, find_last_match(spark, f"{path_prefix}_*.json") or f"{path_prefix}.json"
    )


def _read_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    if find_last_match(spark, path) is None:
        raise MissingInputError(f"{path} does not exist")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.drop("content")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return Spark's listing of `path` as a `file_name` column in `_metadata.file_path` format.

    Unlike a scan, this includes empty files. The file names are never transferred to Python.
    """
    to_scala_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    file_paths = to_scala_seq(_read_file_metadata(spark, path)._jdf.inputFiles())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(file_paths, encoder).toDF(), spark
    )
    return paths_df.select(
        F.regexp_replace("value", "^([^/]+:)///", "$1/").alias("file_name")
    )


def largest_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the largest file at `path`."""
    return _read_file_metadata(spark, path).agg(F.max("length")).first()[0] or 0


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at `path` without reading them."""
    files_df = _read_file_metadata(spark, path)
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    return f"{count}:{digest}"
