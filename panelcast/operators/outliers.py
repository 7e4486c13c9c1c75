"""Detection of candidate outliers: outlets with an extreme sales-to-income ratio."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    nullif,
    transform,
)

from panelcast.operators.joins import join_null_safe
from panelcast.sources.outputs import create_small_table

MIN_OUTLETS = 3
MIN_DEVIATION = 1e-9


def compute_log_ratios(frame: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute log(total sales / income) per segment and panel outlet, including outlets already listed as outliers."""
    panel = frame.filter((col("panel_all") == 1) & (col("est_income") > 0))
    incomes = panel.groupBy("seg", "pchc").agg(avg("est_income").alias("income"))
    outlets = incomes.join(
        sales.groupBy("pchc").agg(F.sum("sales").alias("sales")), "pchc"
    )
    return outlets.select(
        "seg", "pchc", log(col("sales") / col("income")).alias("log_ratio")
    )


def trim_outliers(ratios: DataFrame, max_stddevs: float = 3.0) -> DataFrame:
    """Run iterative sigma clipping per segment and add ``removed_round``, the iteration that rejected each outlet.

    An outlet is rejected when it is more than ``max_stddevs`` standard deviations from the mean of its segment's
    remaining outlets. The remaining outlets are always those within an interval, so the only state between
    iterations is one interval per segment. Each iteration is a single aggregation over ``ratios``, and the lineage
    never grows.
    """
    spark = ratios.sparkSession
    log_ratio = col("log_ratio")
    bounds_by_segment: dict[int | None, list[tuple[float, float]]] = {}
    remaining = ratios
    while True:
        segment_stats = remaining.groupBy("seg").agg(
            *[agg_fn(log_ratio) for agg_fn in (count, avg, F.stddev, F.min, F.max)]
        )
        updated_bounds = []
        for (
            seg,
            outlet_count,
            mean,
            stddev,
            min_ratio,
            max_ratio,
        ) in segment_stats.collect():
            if outlet_count < MIN_OUTLETS or stddev < MIN_DEVIATION:
                continue
            low, high = bounds_by_segment.get(seg, [(-math.inf, math.inf)])[-1]
            low = max(low, mean - max_stddevs * stddev)
            high = min(high, mean + max_stddevs * stddev)
            if min_ratio < low or max_ratio > high:
                bounds_by_segment.setdefault(seg, []).append((low, high))
                updated_bounds.append((seg, low, high))
        if not updated_bounds:
            break
        intervals = create_small_table(
            spark, updated_bounds, "seg int, low double, high double"
        )
        remaining = join_null_safe(ratios, broadcast(intervals), ["seg"]).filter(
            "log_ratio BETWEEN low AND high"
        )

    bounds_history = create_small_table(
        spark,
        list(bounds_by_segment.items()),
        "seg int, cuts array<struct<low: double, high: double>>",
    )
    out_of_bounds = transform(
        "cuts", lambda bounds: ~log_ratio.between(bounds["low"], bounds["high"])
    )
    removed_round = nullif(array_position(out_of_bounds, True), lit(0)).cast("int")
    with_bounds = join_null_safe(ratios, broadcast(bounds_history), ["seg"], "left")
    return with_bounds.select(*ratios.columns, removed_round.alias("removed_round"))
