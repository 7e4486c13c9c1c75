"""Sensitivity of the estimate to sampling error, individual outlets and price overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

from panelcast.columns import FIT_KEY, OUTLET_KEY, SEGMENT_KEY
from panelcast.functions.numeric import (
    TOTAL_TOLERANCE,
    is_finite,
    safe_divide,
    sum_or_zero,
)
from panelcast.functions.text import lookup_value
from panelcast.operators import fits, pricing, projection
from panelcast.operators.joins import join_null_safe, union_all
from panelcast.settings import Settings
from panelcast.workspace import Workspace


def estimate_growth_variance(
    base: DataFrame, observed: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate the ``relative_variance`` of outlet sales imputed from the base year, per target quarter.

    Uses the residual variance around the pooled growth rate of outlets that reported in both years. An imputed
    outlet has that variance itself, plus the variance of the mean of its neighbours.
    """
    base_to_target = dict(zip(settings.base_quarters, settings.target_quarters))
    base_sales = base.select(
        *OUTLET_KEY,
        lookup_value("qtr", base_to_target).alias("qtr"),
        col("sales").alias("before"),
    )
    both_years = union_all(
        [base_sales, observed.select(*OUTLET_KEY, "qtr", col("sales").alias("after"))]
    ).dropna(subset="qtr")
    outlet_sales = both_years.groupBy(*OUTLET_KEY, "qtr").agg(
        *[F.sum(name).alias(name) for name in ("before", "after")]
    )
    before, after = col("before"), col("after")
    growth = F.sum(after) / F.sum(before)
    expected_sum_squares = growth * growth * F.sum(before * before)
    residual_variance = greatest(
        (F.sum(after * after) - 2 * growth * F.sum(after * before))
        / expected_sum_squares
        + 1,
        lit(0.0),
    )
    variance = when(
        count("*") > 1, residual_variance * (1 + 1 / settings.neighbours)
    ).alias("relative_variance")
    return (
        outlet_sales.filter((before > TOTAL_TOLERANCE) & (after > TOTAL_TOLERANCE))
        .groupBy("qtr")
        .agg(variance)
    )


def compute_city_total_errors(
    scaled_frame: DataFrame,
    sales: DataFrame,
    frame: DataFrame,
    growth_variance: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Compute the standard error of each city's projected quarterly total, and its three independent components.

    ``slope_error`` is the sampling error of the panel fit, and ``scatter_error`` the residual error of predicted
    outlets. ``imputation_error`` comes from imputed outlets, both directly and through the slopes, based on
    :func:`estimate_growth_variance`. A component, and so the total, is null if any of its segments has too little data.

    The model is refitted on each outlet's sales pooled over all packs, which accounts for correlated errors between
    packs. Segments are fitted on disjoint sets of outlets, so their variances are additive.
    """
    pooled = sales.groupBy(*OUTLET_KEY, "qtr", "imputed").agg(
        F.sum("sales").alias("sales")
    )
    pooled = workspace.save(pooled.withColumn("pack_id", lit("all")), "all_packs")
    weighted_sales = col("copies") * col("sales")
    is_imputed = col("imputed")
    panel = projection.aggregate_panel_outlets(frame)
    panel_totals = pooled.join(panel, OUTLET_KEY).groupBy(*FIT_KEY)
    panel_totals = panel_totals.agg(
        F.sum(weighted_sales).alias("panel_sales"),
        sum_or_zero(weighted_sales**2, is_imputed).alias("fit_squares"),
    )
    slope_errors = join_null_safe(
        fits.compute_slope_standard_errors(pooled, frame, fits.build_grid_keys(pooled)),
        panel_totals,
        FIT_KEY,
    )
    slope_errors = workspace.save(slope_errors, "errors")

    uses_actuals = projection.uses_actual_sales()
    listings = (
        scaled_frame.filter(uses_actuals)
        .groupBy(*OUTLET_KEY, "seg", "city")
        .agg(count("*").alias("listings"))
    )
    actuals = pooled.join(
        join_null_safe(listings, panel, [*OUTLET_KEY, "seg"], "left"), OUTLET_KEY
    )
    outlet_groups = scaled_frame.filter(~uses_actuals).groupBy(
        "city", *SEGMENT_KEY, "factor", signum("est_income").alias("sign")
    )
    outlet_groups = join_null_safe(
        slope_errors,
        outlet_groups.agg(F.sum("est_income").alias("est_income")),
        SEGMENT_KEY,
    )
    predictions = outlet_groups.withColumn(
        "predicted", projection.predict_sales()
    ).filter("predicted > 0")
    actual_sales = col("listings") * col("sales")
    predicted_sales = col("predicted")
    segment_totals = union_all([actuals, predictions]).groupBy("city", *FIT_KEY)
    segment_totals = segment_totals.agg(
        sum_or_zero(actual_sales).alias("actual"),
        sum_or_zero(actual_sales, is_imputed).alias("imputed_sales"),
        sum_or_zero(actual_sales**2, is_imputed).alias("own_squares"),
        sum_or_zero(actual_sales * weighted_sales, is_imputed).alias("cross_products"),
        sum_or_zero(predicted_sales).alias("predicted"),
        sum_or_zero(predicted_sales * col("factor")).alias("scaled"),
    )

    relative_slope_variance = when(
        predicted_sales > 0, col("relative_se") ** 2
    ).otherwise(0.0)
    uplift = coalesce(try_divide(predicted_sales, "panel_sales"), lit(0.0))
    slope_contribution = uplift * (
        2 * col("cross_products") + uplift * coalesce("fit_squares", lit(0.0))
    )
    imputed_sum_squares = col("own_squares") + slope_contribution
    variances = {
        "slope_error": relative_slope_variance * predicted_sales**2,
        "scatter_error": when(
            predicted_sales > 0,
            relative_slope_variance * col("panel_sales") * col("scaled"),
        ).otherwise(0.0),
        "imputation_error": when(imputed_sum_squares == 0, 0.0).when(
            is_finite(imputed_sum_squares),
            imputed_sum_squares * col("relative_variance"),
        ),
    }
    variances["standard_error"] = sum(variances.values())
    return (
        join_null_safe(segment_totals, slope_errors, FIT_KEY, "left")
        .join(broadcast(growth_variance), "qtr", "left")
        .groupBy("city", "qtr")
        .agg(
            F.sum(col("actual") + predicted_sales).alias("sales"),
            F.sum(predicted_sales).alias("predicted_sales"),
            F.sum("imputed_sales").alias("imputed_sales"),
            *[
                when(bool_and(variance.isNotNull()), sqrt(F.sum(variance))).alias(name)
                for name, variance in variances.items()
            ],
        )
        .withColumn("relative_error", col("standard_error") / col("sales"))
    )


def compute_outlet_influence(sales: DataFrame, frame: DataFrame) -> DataFrame:
    """Compute each fitted outlet's share of segment sales and income, and its leave-one-out effect on predictions.

    ``slope_change`` is relative: -0.2 means that the segment's predictions would be 20% lower without the outlet.
    """
    outlet_sales = sales.groupBy(*OUTLET_KEY).agg(F.sum("sales").alias("bought"))
    outlets = (
        projection.aggregate_panel_outlets(frame)
        .join(outlet_sales, OUTLET_KEY)
        .withColumn("sales", expr("copies * bought"))
    )
    # One row per segment.
    segment_totals = outlets.groupBy(*SEGMENT_KEY).agg(
        *[F.sum(name).alias(f"all_{name}") for name in ("sales", "income")]
    )
    share_columns = [
        try_divide(name, f"all_{name}").alias(f"{name}_share")
        for name in ("sales", "income")
    ]
    slope_change = try_divide(
        col("income_share") - col("sales_share"), 1 - col("income_share")
    )
    outlet_shares = join_null_safe(
        outlets, broadcast(segment_totals), SEGMENT_KEY
    ).select("seg", "pchc", *share_columns)
    return outlet_shares.withColumn("slope_change", slope_change)


def compute_donor_load(neighbours: DataFrame, combined: DataFrame) -> DataFrame:
    """Compute the number of recipient outlets and the imputed sales attributable to each donor (neighbour) outlet."""
    imputed = (
        combined.filter("imputed")
        .groupBy(*OUTLET_KEY)
        .agg(F.sum("sales").alias("sales"))
    )
    share = col("weight") / F.sum("weight").over(Window.partitionBy(*OUTLET_KEY))
    donor_pairs = neighbours.withColumn("share", share).join(
        imputed, OUTLET_KEY, "left"
    )
    return donor_pairs.groupBy("knn_pchc").agg(
        count_distinct("pchc").alias("recipients"),
        F.sum("share").alias("total_weight"),
        sum_or_zero(col("share") * col("sales")).alias("imputed_sales"),
    )


def compute_price_override_impact(
    priced: DataFrame, price_hierarchy: DataFrame
) -> DataFrame:
    """Compare each applied price override with the price hierarchy's price, and compute the units implied by each."""
    overridden = priced.filter(
        (col("price_level") == pricing.OVERRIDE_LEVEL) & is_finite("sales")
    )
    override_totals = overridden.groupBy(
        *pricing.PRICE_KEY, col("price").alias("manual_price")
    ).agg(F.sum("sales").alias("sales"))
    return pricing.resolve_prices(
        override_totals, price_hierarchy, carried=["sales"]
    ).select(
        "province",
        "city",
        "qtr",
        "pack_id",
        "sales",
        "manual_price",
        col("price").alias("ladder_price"),
        col("price_level").alias("ladder_level"),
        safe_divide("sales", "manual_price").alias("manual_units"),
        safe_divide("sales", "price").alias("ladder_units"),
    )
