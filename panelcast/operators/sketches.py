"""Approximate aggregations using mergeable sketches, whose size per group is fixed regardless of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
REACH_GRAINS = {"city_quarter": ["city", "qtr"], "quarter": ["qtr"], "total": []}


def compute_price_quantiles(purchases: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute the range and quantiles of line prices per pack, province and quarter (rank error ``1 / accuracy``)."""
    valid_purchases = purchases.filter(
        "pack_id IS NOT NULL AND units > 0 AND sales > 0"
    )
    price = try_divide("sales", "units")
    quantiles = percentile_approx(price, list(PRICE_QUANTILES.values()), accuracy)
    return valid_purchases.groupBy("pack_id", "province", "qtr").agg(
        count("*").alias("row_count"),
        F.min(price).alias("min_price"),
        *[quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)],
        F.max(price).alias("max_price"),
    )


def estimate_pack_reach(observed: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate distinct buying outlets per pack at three grains (~1% error) by merging finest-grain HLL sketches."""
    city_sketches = observed.filter(col("units") > 0).groupBy("pack_id", "city", "qtr")
    buyer_sketch = hll_sketch_agg(xxhash64("pchc"), precision_bits)
    city_sketches = city_sketches.agg(
        F.sum("units").alias("units"), buyer_sketch.alias("buyers")
    )
    grains = [
        struct(
            lit(grain).alias("grain"),
            *[when(lit(c in group_columns), col(c)).alias(c) for c in ("city", "qtr")],
        )
        for grain, group_columns in REACH_GRAINS.items()
    ]
    return (
        city_sketches.select(inline(array(*grains)), "pack_id", "units", "buyers")
        .groupBy("grain", "pack_id", "city", "qtr")
        .agg(
            F.sum("units").alias("units"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("outlets"),
        )
    )
