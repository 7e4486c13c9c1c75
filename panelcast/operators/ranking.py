"""Running totals and exact quantiles for groups that may be too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    isnotnull,
    percentile,
    spark_partition_id,
    struct,
    when,
)

from panelcast.workspace import Workspace

MAX_SLICES = 100_000


def with_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Add each measure's inclusive cumulative sum (``running_<m>``) and total (``total_<m>``) per group.

    ``order_by`` must have no ties within a group. A plain window sorts each group in a single task, so it is used
    only when the row count is small. Otherwise the rows are range-partitioned, and each partition's running total
    is offset by the sum of the preceding partitions.
    """
    df = workspace.save(df, "unordered")
    num_partitions = min(math.ceil(df.count() / workspace.limits.task_rows), MAX_SLICES)
    if num_partitions <= 1:
        group_window = Window.partitionBy(*group_keys).orderBy(*order_by)
        return df.select(
            "*",
            *_build_cumulative_sums(measures, "running", group_window, 0),
            *_build_cumulative_sums(measures, "total", group_window),
        )

    partitioned = df.repartitionByRange(num_partitions, *group_keys, *order_by)
    partitioned = workspace.save(
        partitioned.withColumn(
            "_slice", struct(spark_partition_id().alias("_no"), *group_keys)
        ),
        "sliced",
    )
    offset_window = Window.partitionBy(*group_keys).orderBy("_slice")
    offsets = partitioned.groupBy("_slice", *group_keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    preceding_sums = _build_cumulative_sums(measures, "_before", offset_window, -1)
    totals = _build_cumulative_sums(measures, "total", offset_window)
    offsets = offsets.select("_slice", *preceding_sums, *totals)
    return (
        partitioned.join(offsets, "_slice")
        .select(
            "*",
            *_build_cumulative_sums(
                measures, "running", Window.partitionBy("_slice").orderBy(*order_by), 0
            ),
        )
        .withColumns(
            {
                f"running_{name}": expr(f"coalesce(_before_{name}, 0) + running_{name}")
                for name in measures
            }
        )
        .drop("_slice", *[f"_before_{name}" for name in measures])
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    probabilities: Sequence[float],
    workspace: Workspace,
) -> DataFrame:
    """Return a ``quantiles`` array of each group's non-null values, interpolated at ``probability * (n - 1)``.

    ``percentile`` collects a group's distinct values in a single task, so it is used only when the row count is
    small. ``df`` is read more than once and should be cheap to scan.
    """
    df = df.filter(isnotnull(value_column))
    if df.count() <= workspace.limits.task_rows:
        return df.groupBy(*group_keys).agg(
            percentile(value_column, list(probabilities)).alias("quantiles")
        )

    cumulative_counts = with_running_totals(
        df.groupBy(*group_keys, value_column).count(),
        group_keys,
        [value_column],
        ["count"],
        workspace,
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (col("total_count") - 1) * probability
        lower = F.min(when(col("running_count") > floor(position), col(value_column)))
        upper = F.min(when(col("running_count") > ceil(position), col(value_column)))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*group_keys).agg(
        array(*map(interpolate_quantile, probabilities)).alias("quantiles")
    )


def _build_cumulative_sums(
    measures: Sequence[str],
    prefix: str,
    window: WindowSpec,
    end: int = Window.unboundedFollowing,
) -> list[Column]:
    """Build a sum for each measure from the start of the window to ``end`` rows after the current row."""
    window_frame = window.rowsBetween(Window.unboundedPreceding, end)
    return [
        F.sum(name).over(window_frame).alias(f"{prefix}_{name}") for name in measures
    ]
