"""Build the projection frame: the outlets the panel is projected to, with their segment and panel membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from panelcast.columns import OUTLET_KEY, LOCATION_COLUMNS
from panelcast.functions.numeric import sum_or_zero
from panelcast.functions.text import lookup_value
from panelcast.operators.joins import join_null_safe, join_skewed, union_all
from panelcast.operators.outlets import flag_reporting, has_location_and_income
from panelcast.settings import Settings

MANUAL_LIST = "manual"


def get_segment_district(settings: Settings) -> Column:
    """Return the district for cities that are segmented by district, and null for all other cities."""
    return when(col("city").isin(list(settings.split_cities)), col("district"))


def assign_segments(
    df: DataFrame,
    segment_rules: DataFrame,
    settings: Settings,
    fallback: int | None = None,
) -> DataFrame:
    """Add ``seg``, with one output row per rule matching the location. Rules with ``mkt`` apply to that market only.

    A location without a segment gets its city's default if the city is split by district, and ``fallback`` otherwise.
    """
    segment_district = get_segment_district(settings).alias("area")
    rules = segment_rules.select("*", segment_district).drop("district")
    joined = join_null_safe(
        df.select("*", segment_district), rules, rules.drop("seg").columns, "left"
    ).drop("area")
    return joined.withColumn(
        "seg", coalesce("seg", lookup_value("city", settings.split_cities, fallback))
    )


def build_projection_frame(
    covariates: DataFrame,
    directory: DataFrame,
    cities: DataFrame,
    segment_rules: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the frame from the target cities' per-market covariates. ``panel_all`` flags rows with sales and income."""
    outlet_lookup = directory.select(
        *OUTLET_KEY,
        when(has_location_and_income(), col("district")).alias("district"),
        "has_sales",
    )
    outlets = join_skewed(
        covariates.join(cities, "city", "left_semi"), outlet_lookup, OUTLET_KEY, "left"
    )
    in_panel = col("has_sales").eqNullSafe(True) & isnotnull("est_income")
    return assign_segments(outlets, segment_rules, settings).select(
        "pchc",
        *LOCATION_COLUMNS,
        "est_income",
        "mkt",
        "seg",
        in_panel.cast("int").alias("panel_all"),
    )


def exclude_outliers(frame: DataFrame, outliers: DataFrame) -> DataFrame:
    """Add ``panel`` to flag the rows used in the fit: ``panel_all`` rows that are not on any outlier list.

    The manual list applies to all markets. A row appears once per matching model list entry for its market.
    """
    is_manual = col("list_name") == MANUAL_LIST
    manual_outliers = (
        outliers.filter(is_manual)
        .select("pchc")
        .distinct()
        .withColumn("by_hand", lit(True))
    )
    model_outliers = outliers.filter(~is_manual).select(
        *OUTLET_KEY, lit(True).alias("by_model")
    )
    panel_flag = when(coalesce("by_hand", "by_model"), 0).otherwise(col("panel_all"))
    flagged = join_skewed(
        join_skewed(frame, model_outliers, OUTLET_KEY, "left"),
        manual_outliers,
        ["pchc"],
        "left",
    )
    return flagged.select(*frame.columns, panel_flag.alias("panel"))


def aggregate_segment_quarter_sales(
    combined_fact: DataFrame, segment_rules: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate quarterly sales per outlet and pack, and assign segments by the reported location."""
    group_keys = ["yr", "qtr", *LOCATION_COLUMNS, *OUTLET_KEY, "pack_id"]
    quarterly_sales = combined_fact.groupBy(*group_keys).agg(
        F.sum("units").alias("units"), F.sum("sales").alias("sales")
    )
    segmented_sales = assign_segments(
        quarterly_sales, segment_rules, settings, settings.fallback_segment
    )
    return segmented_sales.select(*group_keys, "seg", "units", "sales")


def compute_panel_coverage(frame: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute panel coverage per city and segment, by frame row count and by income."""
    in_fit = col("panel") == 1
    by_city_segment = flag_reporting(frame, observed).groupBy("city", "seg")
    return by_city_segment.agg(
        count("*").alias("frame_rows"),
        count_if(in_fit).alias("panel_rows"),
        count_if(in_fit & ~col("reports")).alias("imputed_panel_rows"),
        count_if(~in_fit & (col("panel_all") == 1)).alias("outlier_rows"),
        count_if(isnull("est_income")).alias("no_income_rows"),
        sum_or_zero("est_income").alias("income"),
        sum_or_zero("est_income", where=in_fit).alias("panel_income"),
    ).withColumn("income_coverage", try_divide("panel_income", "income"))


def reconcile_totals(combined_fact: DataFrame, frame: DataFrame) -> DataFrame:
    """Return a one-row summary of sales overcounted by duplicate frame rows or dropped for outlets not in the frame."""
    unioned = union_all(
        [
            combined_fact.select(*OUTLET_KEY, "sales"),
            frame.select(*OUTLET_KEY, lit(True).alias("listed")),
        ]
    )
    outlet_totals = unioned.groupBy(*OUTLET_KEY).agg(
        F.sum("sales").alias("sales"), count("listed").alias("listings")
    )
    sales = col("sales")
    frame_row_count = col("listings")
    return outlet_totals.agg(
        sum_or_zero(sales).alias("fact_sales"),
        sum_or_zero(sales * frame_row_count).alias("grid_sales"),
        sum_or_zero(sales, where=frame_row_count == 0).alias("outside_sales"),
        sum_or_zero(sales * (frame_row_count - 1), where=frame_row_count > 1).alias(
            "repeated_sales"
        ),
    ).withColumn(
        "grid_exceeds_fact", col("grid_sales") > col("fact_sales") * (1 + 1e-9)
    )
