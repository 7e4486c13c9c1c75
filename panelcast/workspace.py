"""Shared storage for a run's intermediate tables, and size thresholds for choosing execution strategies."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import files
from panelcast.sources.outputs import write_table


@dataclass(frozen=True)
class Limits:
    """Size thresholds at which an operator switches from its simple plan to one that distributes the work.

    They never affect results. Each can be set in the session config as ``spark.panelcast.<name>``.
    """

    # Broadcast thresholds: maximum rows for a counted table, and maximum size on disk for an input table.
    broadcast_rows: int = 500_000
    broadcast_bytes: int = 4 * 1024 * 1024
    # Maximum rows per group that a single task may sort or hold in memory.
    task_rows: int = 250_000
    # Target output rows per task in a fan-out join.
    output_rows: int = 5_000_000
    # Points per side compared in one block of the nearest-neighbour search.
    cell_rows: int = 4_096
    # Buckets per month in a newly created stored table. More buckets let a small batch scan less of the table.
    store_buckets: int = 4

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        return cls(
            **{
                f.name: int(spark.conf.get(f"spark.panelcast.{f.name}", str(f.default)))
                for f in fields(cls)
            }
        )


class Workspace:
    """A temporary directory in shared storage, created lazily and deleted when the Spark application exits.

    It is created under ``spark.checkpoint.dir``, or in the session's warehouse if no checkpoint directory is set.
    """

    def __init__(self, spark: SparkSession, limits: Limits | None = None) -> None:
        self.spark = spark
        self.limits = limits or Limits.of(spark)
        self._folder: files.TemporaryFolder | None = None
        self._lock = threading.Lock()

    @property
    def folder(self) -> files.TemporaryFolder:
        with self._lock:
            self._folder = self._folder or files.TemporaryFolder(
                self.spark, _get_shared_storage_dir(self.spark)
            )
            return self._folder

    def new_path(self, name: str) -> str:
        return self.folder.new_path(name)

    def discard(self, *names: str) -> None:
        """Delete the tables this workspace saved under ``names`` to free space. They must not be read afterwards."""
        for name in names:
            self.folder.discard(name)

    def save(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``df`` as a Parquet table and return a DataFrame that reads it back.

        This truncates the lineage in a way that survives executor loss. It also enables downstream column
        pruning, and gives the planner the table's actual size when it chooses a join strategy.
        """
        return write_table(df, self.new_path(name), partition_by)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_shared_storage_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")
