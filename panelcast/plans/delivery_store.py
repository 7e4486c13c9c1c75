"""The persistent delivery table, into which each run's new quarters are upserted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from panelcast.columns import DELIVERY_COLUMNS, DELIVERY_KEY
from panelcast.functions.periods import is_quarter
from panelcast.operators.joins import join_null_safe
from panelcast.sources import files
from panelcast.sources.outputs import write_table
from panelcast.sources.schemas import INPUT_SCHEMAS

_SCHEMA = (
    StructType(list(INPUT_SCHEMAS["delivery_history"]))
    .add("origin", "string")
    .add("period", "string")
)


class DeliveryStore:
    """A plain Parquet table at ``<base_dir>/table``, partitioned by quarter. Supports one writer at a time.

    A merge stages the full new contents of the affected quarters, records their location in a marker file, and then
    overwrites those partitions. If it is interrupted, the next read or merge completes it from the staged rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir
        self.table = f"{base_dir}/table"
        # Marker file that holds the staging directory name while a merge is in progress.
        self._pending = f"{base_dir}/pending"

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.table}/_SUCCESS")

    def create(self, history: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"{self.folder} already holds a delivery table")
        write_table(
            _with_origin_and_period(history, "history").hint("rebalance", "period"),
            self.table,
            ["period"],
        )

    def read(self) -> DataFrame:
        return self._stored().drop("period")

    def merge(self, summary: DataFrame) -> None:
        """Upsert ``summary``, replacing all stored rows for each of its keys. Scans ``summary`` several times."""
        updates = _with_origin_and_period(summary, "summary")
        periods = [row.period for row in updates.select("period").distinct().collect()]
        existing = self._stored().filter(col("period").isin(periods))
        unchanged = join_null_safe(
            existing,
            updates.select(*DELIVERY_KEY).distinct(),
            DELIVERY_KEY,
            "left_anti",
        )
        with files.staging_folder(self.spark, self.folder) as staging_dir:
            write_table(
                unchanged.unionByName(updates).hint("rebalance", "period"), staging_dir
            )
            files.write_text(self.spark, self._pending, staging_dir.rpartition("/")[2])
            self._finish_pending()

    def _stored(self) -> DataFrame:
        self._finish_pending()
        return self.spark.read.schema(_SCHEMA).parquet(self.table)

    def _finish_pending(self) -> None:
        staging_name = files.read_text(self.spark, self._pending)
        if staging_name and files.exists(
            self.spark, f"{self.folder}/{staging_name}/_SUCCESS"
        ):
            self._replace_quarters(
                self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/{staging_name}")
            )
            files.write_text(self.spark, self._pending, "")

    def _replace_quarters(self, df: DataFrame) -> None:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.table, "overwrite", "period"
        )


def _with_origin_and_period(df: DataFrame, origin: str) -> DataFrame:
    return df.select(
        *DELIVERY_COLUMNS,
        lit(origin).alias("origin"),
        _derive_partition_period().alias("period"),
    )


def _derive_partition_period() -> Column:
    """Return the partition value. Malformed quarters share one partition to keep the partition count bounded."""
    return when(is_quarter("qtr"), col("qtr")).otherwise("other")
