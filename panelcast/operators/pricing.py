"""Average unit prices at six levels of location and period, resolved to the most specific level available."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from panelcast.functions.numeric import (
    TOTAL_TOLERANCE,
    is_finite,
    sum_with_tolerance,
    safe_divide,
    sum_or_zero,
)
from panelcast.operators.joins import join_null_safe, union_all

GRAIN = ["yr", "qtr", "province", "city"]
PRICE_KEY = ["pack_id", *GRAIN]

# Grouping columns for a pack's average price at each hierarchy level. The lowest level that has a price is used.
PRICE_LEVELS = {
    1: ("qtr", "province", "city"),
    2: ("yr", "province", "city"),
    3: ("qtr", "province"),
    4: ("yr", "province"),
    5: ("qtr",),
    6: ("yr",),
}
OVERRIDE_LEVEL = 0
OVERRIDE_GRAIN = ("qtr", "city")


def build_price_hierarchy(facts: DataFrame) -> DataFrame:
    """Compute each pack's average unit price at every level. ``imputed`` rows count only at the finest level.

    The facts are aggregated once, and all levels are rolled up from that much smaller result.
    """
    base_totals = facts.groupBy(*PRICE_KEY, "imputed").agg(
        F.sum("units").alias("units"), F.sum("sales").alias("sales")
    )
    level_rows = base_totals.select(
        inline(_build_level_keys(PRICE_LEVELS)), "imputed", "units", "sales"
    )
    eligible = level_rows.filter(
        ~col("imputed") | (col("price_level") == min(PRICE_LEVELS))
    )
    price = safe_divide(
        sum_with_tolerance("sales", TOTAL_TOLERANCE),
        sum_with_tolerance("units", TOTAL_TOLERANCE),
    )
    return eligible.groupBy("price_level", *PRICE_KEY).agg(price.alias("price"))


def with_overrides(price_hierarchy: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add manual overrides as the lowest hierarchy level, so they take precedence over any average price."""
    return union_all(
        [price_hierarchy, overrides.withColumn("price_level", lit(OVERRIDE_LEVEL))]
    )


def resolve_prices(
    df: DataFrame, price_hierarchy: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Add ``price`` and ``price_level`` to rows keyed by pack, period and location.

    Each row is exploded to one join key per level, so a single join and aggregation resolve the whole fallback
    chain. Rows must be unique on the columns not listed in ``carried``. List any sums in ``carried``: a retried
    task may round them differently, so they are not safe to use as grouping keys.
    """
    level_key = struct("price_level", *PRICE_KEY).alias("rung")
    prices = price_hierarchy.filter(isnotnull("price")).select(
        level_key, "price", "price_level"
    )
    exploded = df.withColumn(
        "rung",
        explode(_build_level_keys({OVERRIDE_LEVEL: OVERRIDE_GRAIN, **PRICE_LEVELS})),
    )
    grouped = exploded.join(prices, "rung", "left").groupBy(
        *[name for name in df.columns if name not in carried]
    )
    return grouped.agg(
        *[F.max(name).alias(name) for name in carried],
        min_by("price", "price_level").alias("price"),
        F.min("price_level").alias("price_level"),
    )


def derive_units(priced: DataFrame) -> DataFrame:
    """Add ``units`` as sales / price: null for a null price, infinite for a zero price, zero for an infinite price."""
    return priced.withColumn("units", safe_divide("sales", "price"))


def build_priced_fact(projected: DataFrame, resolved_prices: DataFrame) -> DataFrame:
    """Add price and units to outlet-level rows. ``resolved_prices`` has one row per pack, period and location."""
    priced = derive_units(join_null_safe(projected, resolved_prices, PRICE_KEY, "left"))
    dimensions = ["yr", "qtr", "province", "city", "seg", "pchc", "mkt", "pack_id"]
    return priced.select(
        *dimensions, "price", "price_level", "units", "sales", "panel_all"
    )


def priced_totals(totals: DataFrame, price_hierarchy: DataFrame) -> DataFrame:
    """Compute :func:`build_priced_fact` summed over outlets, from projected rows or totals with a ``row_count``.

    Infinite sales are aggregated separately: at an infinite price their units are undefined, while finite sales
    have 0 units.
    """
    grouped = totals.groupBy(
        *PRICE_KEY, "mkt", "panel_all", is_finite("sales").alias("finite")
    )
    aggregated = grouped.agg(
        F.sum("sales").alias("sales"), F.sum("row_count").alias("row_count")
    )
    return derive_units(
        resolve_prices(aggregated, price_hierarchy, carried=["sales", "row_count"])
    ).drop("finite")


def compute_price_source_mix(priced: DataFrame) -> DataFrame:
    """Break down sales per city and quarter by the price level used, given the output of :func:`priced_totals`."""
    has_valid_price = (col("price") >= 0) & is_finite("price")
    level_totals = priced.groupBy("city", "qtr", "price_level").agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("pack_id").alias("packs"),
        F.sum("sales").alias("sales"),
        sum_or_zero("sales", where=~has_valid_price.eqNullSafe(True)).alias(
            "unusable_sales"
        ),
    )
    city_sales = expr("sum(sales) OVER (PARTITION BY city, qtr)")
    return level_totals.withColumn(
        "share", when(is_finite(city_sales), try_divide("sales", city_sales))
    )


def _build_level_keys(levels: Mapping[int, Sequence[str]]) -> Column:
    """Build an array with the row's key at each of ``levels``. Columns outside a level's grain are null."""

    def build_key(level: int, grain: Sequence[str]) -> Column:
        fields_sql = ", ".join(
            name if name in grain else f"CAST(NULL AS STRING) AS {name}"
            for name in GRAIN
        )
        return expr(f"struct({level} AS price_level, pack_id, {fields_sql})")

    return array(*[build_key(level, grain) for level, grain in levels.items()])
