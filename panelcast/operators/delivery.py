"""Build the client delivery table from priced estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, when

from panelcast.columns import (
    DELIVERY_COLUMNS,
    DELIVERY_KEY,
    DELIVERY_DIMENSIONS,
    MEASURE_COLUMNS,
    PACK_ATTRIBUTES,
)
from panelcast.functions.numeric import nan_to_null, round_half_even, sum_or_zero
from panelcast.functions.ordering import nulls_last
from panelcast.functions.text import lookup_value
from panelcast.operators.joins import join_null_safe, join_skewed, union_all
from panelcast.settings import Settings

DELIVERED_DECIMALS = {"sales": 2, "units": 0, "dosage_units": 0}


def non_panel_multiplier(settings: Settings) -> Column:
    """Return the manual correction factor for non-panel rows in cities with known prediction bias."""
    return when(
        col("panel_all") == 0, lookup_value("city", settings.non_panel_multipliers, 1.0)
    ).otherwise(1.0)


def product_multiplier(settings: Settings) -> Column:
    """Return the manual correction factor for products whose panel sales in a city are known to be biased."""
    by_city = {
        city: lookup_value("prod_desc_cn", by_product, 1.0)
        for city, by_product in settings.product_multipliers.items()
    }
    return lookup_value("city", by_city, 1.0)


def is_deliverable(settings: Settings) -> Column:
    """Return whether a row's product has a name and is not excluded."""
    return isnotnull("prod_desc_en") & ~col("prod_desc_en").isin(
        list(settings.excluded_products)
    )


def enrich_rows(
    priced: DataFrame, catalogue: DataFrame, settings: Settings
) -> DataFrame:
    """Scale the non-panel rows, and add the channel, product attributes and ``dosage_units``."""
    multiplier = non_panel_multiplier(settings)
    scaled = priced.withColumns(
        {name: col(name) * multiplier for name in ("sales", "units")}
    )
    derived_columns = {
        "channel": lit(settings.channel),
        "dosage_units": nan_to_null(col("units") * col("pack_size") + 0.0),
    }
    return scaled.join(catalogue, "pack_id", "left").withColumns(derived_columns)


def reconcile_measures(df: DataFrame) -> DataFrame:
    """Set both sales and units to null if units is null, or else to 0 if either is non-positive."""
    units = col("units")
    is_non_positive = (col("units") <= 0) | (col("sales") <= 0)
    clamped = {
        name: when(is_non_positive, 0.0).otherwise(col(name))
        for name in ("sales", "units")
    }
    return df.withColumns(
        {name: when(units.isNotNull(), value) for name, value in clamped.items()}
    )


def apply_delivery_adjustments(
    priced: DataFrame, catalogue: DataFrame, settings: Settings
) -> DataFrame:
    """Enrich and reconcile priced rows. Every step is proportional to sales, so the input may be pre-aggregated."""
    return reconcile_measures(enrich_rows(priced, catalogue, settings))


def build_market_summary(adjusted: DataFrame, settings: Settings) -> DataFrame:
    """Sum measures per pack, city and quarter in the delivery schema, then apply manual corrections and round."""
    grouped = adjusted.filter(is_deliverable(settings)).groupBy(*DELIVERY_DIMENSIONS)
    totals = grouped.agg(*[sum_or_zero(name).alias(name) for name in MEASURE_COLUMNS])
    multiplier = product_multiplier(settings)
    measures = {
        name: round_half_even(col(name) * multiplier, DELIVERED_DECIMALS[name])
        for name in MEASURE_COLUMNS
    }
    owner = col("corp_desc")
    for product_substring, new_owner in settings.renamed_owners.items():
        owner = when(
            col("prod_desc_cn").contains(product_substring), new_owner
        ).otherwise(owner)
    return totals.withColumns({**measures, "corp_desc": owner})


def build_market_delivery(
    summary: DataFrame, history: DataFrame, settings: Settings
) -> DataFrame:
    """Append the new quarters to the history, taking each pack's attributes from its earliest row.

    The earliest row is found by aggregation and joined back, so no single task has to hold all of a pack's rows.
    """
    combined = union_all(
        df.withColumn("source", lit(rank)) for rank, df in enumerate([summary, history])
    )
    deliverable = combined.filter(is_deliverable(settings))
    earliest = F.min(
        nulls_last("qtr", "province", "city", "source", *PACK_ATTRIBUTES)
    ).alias("earliest")
    attributes = (
        deliverable.groupBy("pack_id")
        .agg(earliest)
        .select("pack_id", *[f"earliest.{a}" for a in PACK_ATTRIBUTES])
    )
    return join_null_safe(
        deliverable.drop(*PACK_ATTRIBUTES), attributes, ["pack_id"], "left"
    ).select(*DELIVERY_COLUMNS)


def select_final_rows(
    summary: DataFrame, history: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert the summary into the history and return the deliverable rows, excluding provisional quarters.

    History from the target period onward is provisional, and is kept only for markets and quarters in the summary.
    """
    retained_history = join_null_safe(
        history, summary.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_anti"
    )
    delivered_quarters = summary.select(
        "mkt", "qtr", lit(True).alias("delivered")
    ).distinct()
    retained_history = join_skewed(
        retained_history, delivered_quarters, ["mkt", "qtr"], "left"
    )
    final_history = retained_history.filter(
        (col("qtr") < settings.target_quarters[0]) | col("delivered")
    )
    return (
        union_all([summary, final_history])
        .filter(is_deliverable(settings))
        .select(*DELIVERY_COLUMNS)
    )


def build_adjustment_bridge(
    priced: DataFrame, catalogue: DataFrame, settings: Settings
) -> DataFrame:
    """Return sales per city and quarter after each adjustment step from the priced estimate to the summary."""
    sales = col("sales")
    pre_lookup = priced.withColumns(
        {"projected": sales, "after_halving": sales * non_panel_multiplier(settings)}
    )
    uplifted_sales = sales * product_multiplier(settings)
    enriched = enrich_rows(priced, catalogue, settings).withColumn(
        "after_lookups", sales
    )
    post_lookup = reconcile_measures(enriched).withColumns(
        {
            "after_clamps": sales,
            "after_uplift": uplifted_sales,
            "after_exclusion": when(is_deliverable(settings), uplifted_sales),
        }
    )
    steps = [
        "projected",
        "after_halving",
        "after_lookups",
        "after_clamps",
        "after_uplift",
        "after_exclusion",
    ]
    return (
        union_all([pre_lookup, post_lookup])
        .groupBy("city", "qtr")
        .agg(*[sum_or_zero(step).alias(step) for step in steps])
    )


def compute_control_totals(delivery: DataFrame) -> DataFrame:
    """Compute counts and sums per market and city so that recipients can verify a delivery is complete."""
    return delivery.groupBy("mkt", "city").agg(
        count("*").alias("row_count"),
        count_distinct("pack_id").alias("packs"),
        F.min("pack_id").alias("first_pack"),
        *[sum_or_zero(name).alias(name) for name in MEASURE_COLUMNS],
    )
