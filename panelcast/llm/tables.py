"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from panelcast.operators.joins import join_skewed
from panelcast.workspace import Workspace

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchWorkspace(Workspace):
    """A workspace for steps whose rows contain full documents.

    Enables shuffle file cleanup as soon as a step's table is written, because the files are as large as the corpus
    and would otherwise accumulate until the next garbage collection. Also caps the session's Arrow batch size unless
    a limit is already set, because Arrow buffers are allocated off-heap and stay at their peak size.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark)
        if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
            spark.conf.set(ARROW_BATCH_BYTES, "4m")

    @property
    def tasks(self) -> int:
        """The configured number of shuffle partitions."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def save(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        previous_setting = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return super().save(df, name, partition_by)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, previous_setting)

    def look_up(
        self,
        df: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        size: int | None = None,
    ) -> DataFrame:
        """Join a saved, narrow lookup table, using a broadcast join if it is small and a skew-aware join otherwise.

        ``size`` is an upper bound on the lookup table's row count. If it is omitted, the rows are counted.
        """
        if (lookup.count() if size is None else size) <= self.limits.broadcast_rows:
            return df.join(broadcast(lookup), list(keys), how)
        return join_skewed(df, lookup, keys, how)


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per key, with ``key`` cast to long, followed by ``columns``.

    Rows with a null key are dropped, since no result could reference them. Among rows that share a key, the greatest
    by ``columns`` is kept. Duplicate keys are identified first, to avoid shuffling the whole table for a few of them.
    """
    df = df.select(col(key).cast("long"), *columns).filter(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    scratch = ScratchWorkspace(df.sparkSession)
    duplicate_keys = scratch.save(duplicate_keys, "repeated")
    n_duplicate_keys = duplicate_keys.count()
    unique_rows, duplicate_rows = (
        scratch.look_up(df, duplicate_keys, [key], how, n_duplicate_keys)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = (
        duplicate_rows.groupBy(key)
        .agg(F.max(struct(*columns)).alias("row"))
        .select(key, "row.*")
    )
    return unique_rows.unionByName(scratch.save(deduplicated, "greatest"))


def sample_per_group(
    df: DataFrame, group_columns: Sequence[str], size: int
) -> DataFrame:
    """Deterministically sample up to ``size`` rows per group using a hash of ``doc_id``.

    Groups are counted and downsampled first, so that no task sorts much more than ``size`` rows per group.
    """
    hash_fraction = pmod(xxhash64("doc_id", *group_columns), lit(2**53)) / 2**53
    group_counts = df.groupBy(*group_columns).agg(count("*").alias("_total"))
    downsampled = join_skewed(df, group_counts, group_columns).filter(
        hash_fraction * col("_total") < 1.2 * size + 50
    )
    rank = row_number().over(
        Window.partitionBy(*group_columns).orderBy(hash_fraction, "doc_id")
    )
    return (
        downsampled.withColumn("_rank", rank)
        .filter(col("_rank") <= size)
        .select(*df.columns)
    )
