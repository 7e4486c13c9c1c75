"""Read and write UTF-8 delimited files with a header, using a CSV dialect that round-trips losslessly.

Null is an empty field and the empty string is ``""``. Whitespace is preserved, quotes are escaped by doubling, and
quoted fields may contain separators. They may contain line breaks only if the directory has a ``_MULTI_LINE``
marker file, which this module always writes. Multi-line files are not splittable, so Spark reads each in a single
task; other files can be split across tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from panelcast.sources import files

MULTI_LINE_MARKER = "_MULTI_LINE"
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", folders: Sequence[str] = ()
) -> None:
    """Write ``df`` partitioned by the ``folders`` columns, overwriting all existing data at ``path``."""
    writer = df.write.mode("overwrite").partitionBy(*folders)
    options = {
        "sep": separator,
        "maxRecordsPerFile": ROWS_PER_FILE,
        "partitionOverwriteMode": "static",
    }
    writer.options(**_CSV_OPTIONS, **options).csv(path)
    files.write_text(df.sparkSession, f"{path}/{MULTI_LINE_MARKER}", "")


def read_header_names(
    spark: SparkSession, path: str, separator: str = ","
) -> list[str]:
    """Return the column names from the header of the first file at ``path``."""
    return _create_reader(spark, path, separator).csv(path).columns


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read all files under ``path``. A mismatched header or malformed record fails the job."""
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    return (
        _create_reader(spark, path, separator)
        .schema(schema)
        .options(**strict_options)
        .csv(path)
    )


def _create_reader(spark: SparkSession, path: str, separator: str) -> DataFrameReader:
    # Spark also reads quoted fields equal to ``nullValue`` as null, so use a sentinel that never occurs in the data.
    null_sentinel = f"null-{uuid.uuid4().hex}"
    multi_line = files.exists(spark, f"{path}/{MULTI_LINE_MARKER}")
    options = {
        "sep": separator,
        "nullValue": null_sentinel,
        "multiLine": multi_line,
        "recursiveFileLookup": True,
    }
    return spark.read.options(**_CSV_OPTIONS, **options)
