"""Parquet tables with idempotent batch writes that tolerate retries and interruptions.

Each batch is written to its own directory and becomes visible only once Spark writes its ``_SUCCESS`` marker.
Rewriting a batch overwrites that directory and leaves earlier batches unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.sources import files
from panelcast.sources.outputs import create_small_table, write_table


class BatchTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, folder: str, columns: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(columns)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        return write_table(
            df.select(*self.schema.names), f"{self.folder}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        markers = files.glob_paths(self.spark, f"{self.folder}/batch=*/_SUCCESS")
        if not markers:
            return create_small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[path.removesuffix("/_SUCCESS") for path in markers]
        )
