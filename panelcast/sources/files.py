"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat, lit, raise_error, when, xxhash64


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def supports_unicode_names(spark: SparkSession, path: str) -> bool:
    """Return whether the file system supports Unicode file names.

    Distributed file systems always do. The local file system does only if the JVM was started in a UTF-8 locale.
    """
    fs, _ = _resolve_hadoop_path(spark, path)
    return (
        fs.getUri().getScheme() != "file"
        or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file. Return None if it is missing or fails its checksum, as after a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Parse a small JSON marker file. Return an empty dict if it is missing or partially written."""
    try:
        return json.loads(read_text(spark, path) or "{}")
    except json.JSONDecodeError:
        return {}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named directory under ``parent`` that is deleted on application exit. ``parent`` itself is kept."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.spark = spark
        self.path = f"{parent.rstrip('/')}/panelcast-{uuid.uuid4().hex}"
        self._handed_out: dict[str, list[str]] = {}
        fs, hadoop_path = _resolve_hadoop_path(spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_path(self, name: str) -> str:
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:12]}"
        self._handed_out.setdefault(name, []).append(path)
        return path

    def discard(self, name: str) -> None:
        """Delete the subdirectories that :meth:`new_path` allocated for ``name`` without waiting for exit."""
        for path in self._handed_out.pop(name, ()):
            fs, hadoop_path = _resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory under ``parent``. It is deleted on success and kept for recovery on failure."""
    path = f"{parent}/staged-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def compute_fingerprints(spark: SparkSession, *paths: str) -> list[str]:
    """Hash the paths, sizes and modification times of each table's data files without reading their contents."""
    table_index = raise_error(
        concat(col("path"), lit(" lies in none of the listed tables"))
    )
    for index, path in enumerate(paths):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        root = fs.getFileStatus(hadoop_path).getPath().toString()
        table_index = when(
            concat(col("path"), lit("/")).startswith(f"{root}/"), index
        ).otherwise(table_index)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    table_stats = (
        files_df.groupBy(table_index.alias("table"))
        .agg(F.count("*"), bit_xor(file_hash))
        .collect()
    )
    fingerprints = {index: f"{count}:{digest}" for index, count, digest in table_stats}
    return [fingerprints.get(index, "empty") for index in range(len(paths))]
