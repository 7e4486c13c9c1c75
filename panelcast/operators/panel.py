"""Reporting gaps, churn, same-outlet growth and imputation accuracy for the outlet panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from panelcast.columns import FACT_COLUMNS, OUTLET_KEY, LOCATION_COLUMNS
from panelcast.functions.numeric import (
    TOTAL_TOLERANCE,
    sum_with_tolerance,
    divide_if_positive,
    sum_or_zero,
)
from panelcast.functions.periods import month_presence_flags, quarter_of, year_of
from panelcast.functions.text import lookup_value
from panelcast.operators.imputation import build_combined_fact
from panelcast.operators.joins import join_null_safe, union_all
from panelcast.settings import Settings


def find_reporting_gaps(observed: DataFrame, settings: Settings) -> DataFrame:
    """Find each outlet's runs of consecutive target months with no rows. The projection treats these as zero sales."""
    months = settings.target_months
    outlets = observed.groupBy("pchc", "city").agg(
        month_presence_flags(col("ym"), months).alias("seen")
    )
    outlet_months = outlets.select("*", posexplode("seen").alias("at", "reported"))
    month_idx = col("at")
    gap_starts = outlet_months.filter(
        ~col("reported") & coalesce(get("seen", month_idx - 1), lit(True))
    )
    gap_length = (
        array_position(
            array_append(F.slice("seen", month_idx + 1, len(months)), True), True
        )
        - 1
    ).cast("int")
    return gap_starts.select(
        "pchc",
        "city",
        get(lit(months), month_idx).alias("first_ym"),
        get(lit(months), month_idx + gap_length - 1).alias("last_ym"),
        gap_length.alias("months"),
    )


def fill_gaps(observed: DataFrame, settings: Settings) -> DataFrame:
    """Return the observed fact table plus rows flagged as ``filled`` for each outlet's missing target months.

    Filled rows use the outlet's mean for the pack over all its reported months, including months without that pack.
    """
    months = settings.target_months
    month_bit = lookup_value("ym", {month: 1 << i for i, month in enumerate(months)})
    sums = [
        sum_with_tolerance(name, TOTAL_TOLERANCE).alias(name)
        for name in ("units", "sales")
    ]
    outlet_packs = observed.filter(col("ym").isin(months)).groupBy(
        *OUTLET_KEY, *LOCATION_COLUMNS, "pack_id"
    )
    outlet_packs = outlet_packs.agg(*sums, bit_or(month_bit).alias("bits"))
    with_bitmask = outlet_packs.withColumn(
        "reported", bit_or("bits").over(Window.partitionBy(*OUTLET_KEY))
    )
    missing_months = with_bitmask.withColumn("ym", explode(lit(months))).filter(
        col("reported").bitwiseAND(month_bit) == 0
    )
    means = {name: col(name) / bit_count("reported") for name in ("units", "sales")}
    filled = missing_months.withColumns(
        {"yr": year_of("ym"), "qtr": quarter_of("ym"), **means}
    )
    facts = {False: observed, True: filled}
    return union_all(
        fact.select("mkt", *FACT_COLUMNS, lit(is_filled).alias("filled"))
        for is_filled, fact in facts.items()
    )


def compute_panel_churn(base: DataFrame, observed: DataFrame) -> DataFrame:
    """Return per-city counts and sales of the outlets that stayed in, left or joined the panel since the base year."""
    is_target = col("is_target")
    yearly_sales = (
        _union_base_and_target_years(base, observed)
        .groupBy("pchc", "city", "is_target")
        .agg(F.sum("sales").alias("sales"))
    )
    outlets = yearly_sales.groupBy("pchc").agg(
        when(bool_or(is_target), F.min(when(is_target, col("city"))))
        .otherwise(F.min("city"))
        .alias("city"),
        when(bool_and(is_target), "joined")
        .when(bool_or(is_target), "stayed")
        .otherwise("left")
        .alias("status"),
        sum_or_zero("sales", where=~is_target).alias("base_sales"),
        sum_or_zero("sales", where=is_target).alias("target_sales"),
    )
    return _aggregate_outlets(outlets, "city", "status")


def compute_same_outlet_growth(
    base: DataFrame, observed: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Compute growth per city, molecule label and quarter, using outlets with rows in that quarter of both years."""
    is_target = col("is_target")
    target_quarter = lookup_value(
        "qtr", dict(zip(settings.base_quarters, settings.target_quarters))
    )
    aligned = _union_base_and_target_years(
        base.withColumn("qtr", target_quarter), observed
    ).filter(col("qtr").isin(settings.target_quarters))
    base_outlets = aligned.filter(~is_target).select("pchc", "qtr").distinct()
    matched_outlets = (
        aligned.filter(is_target)
        .select("pchc", "qtr", "city")
        .distinct()
        .join(base_outlets, ["pchc", "qtr"], "left_semi")
    )
    outlet_sales = (
        join_null_safe(aligned, labels, ["pack_id"], "left")
        .groupBy("pchc", "qtr", "molecule_desc")
        .agg(
            sum_or_zero("sales", ~is_target).alias("base_sales"),
            sum_or_zero("sales", is_target).alias("target_sales"),
        )
    )
    totals = _aggregate_outlets(
        outlet_sales.join(matched_outlets, ["pchc", "qtr"]),
        "city",
        "molecule_desc",
        "qtr",
    )
    return totals.withColumn("growth", divide_if_positive("target_sales", "base_sales"))


def compute_imputation_errors(
    holdout: DataFrame, imputed: DataFrame, settings: Settings
) -> DataFrame:
    """Compare imputed with reported sales per quarter for the ``holdout`` outlets that have imputed rows."""
    matched_outlets = holdout.select("pchc").intersect(imputed.select("pchc"))
    outlet_quarters = matched_outlets.withColumn(
        "qtr", explode(lit(settings.target_quarters))
    )
    quarterly_sales = (
        build_combined_fact(holdout, imputed)
        .groupBy("pchc", "qtr")
        .agg(
            sum_or_zero("sales", where=~col("imputed")).alias("observed_sales"),
            sum_or_zero("sales", where=col("imputed")).alias("imputed_sales"),
        )
    )
    comparison = outlet_quarters.join(quarterly_sales, ["pchc", "qtr"], "left").fillna(
        0.0
    )
    return comparison.withColumn("ratio", try_divide("imputed_sales", "observed_sales"))


def _union_base_and_target_years(base: DataFrame, observed: DataFrame) -> DataFrame:
    facts = {False: base, True: observed}
    columns = ["pchc", "city", "qtr", "pack_id", "sales"]
    return union_all(
        fact.select(*columns, lit(is_target).alias("is_target"))
        for is_target, fact in facts.items()
    )


def _aggregate_outlets(outlets: DataFrame, *group_keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("base_sales", "target_sales")]
    return outlets.groupBy(*group_keys).agg(count("*").alias("outlets"), *sums)
