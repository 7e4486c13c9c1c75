"""Table writers and the output directory layout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2, transform, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    df.write.options(**options).parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_market_partitions(
    df: DataFrame, path: str, markets: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` in one pass, partitioned by market, and return a DataFrame that reads it back.

    Overwrites the whole table by default. If ``markets`` is given, those partitions are overwritten, or emptied if
    ``df`` has no rows for them, and the rest are left unchanged. ``df`` should be cheap to scan.
    """
    spark = df.sparkSession
    output_df = df.withColumn("market", _to_safe_folder_name(df.mkt)).hint(
        "rebalance", "market"
    )
    if markets is None:
        return write_table(output_df, path, ["market"]).drop("market")
    if not markets:
        return df
    output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "market"
    )
    partitions = (
        spark.range(1)
        .select(transform(lit(sorted(set(markets))), _to_safe_folder_name))
        .first()[0]
    )
    for partition in set(partitions) - {
        row.market for row in output_df.select("market").distinct().collect()
    }:
        write_table(df.limit(0), f"{path}/market={partition}")
    return spark.read.schema(df.schema).parquet(
        *[f"{path}/market={partition}" for partition in partitions]
    )


def _to_safe_folder_name(market: Column) -> Column:
    """Return the market name if it is a portable directory name, otherwise its SHA-256 hash."""
    return when(market.rlike(r"\A[A-Za-z0-9-]{1,60}\z"), market).otherwise(
        sha2(market, 256)
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. They reach the JVM via Arrow, so reads start no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Outputs:
    """Output directory layout. Each table is written to its own subdirectory; other contents are left untouched."""

    folder: str

    def path(self, section: str, name: str) -> str:
        return f"{self.folder}/{section}/{name}"

    def result(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, self.path("results", name))

    def review(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, self.path("review", name))

    def quarantine(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, self.path("quarantine", name))

    def model(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, self.path("models", name))
