"""Sensitivity analysis of the sales projection under alternative scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from panelcast.columns import PERIOD_COLUMNS, LOCATION_COLUMNS
from panelcast.functions.numeric import is_finite
from panelcast.operators import frame, outlets, projection
from panelcast.operators.joins import replicate_per_market
from panelcast.plans.estimate import Estimate

SCENARIOS = ["base", "no_outliers", "unit_factors", "no_imputation"]


def run_projection_scenarios(estimate: Estimate) -> DataFrame:
    """Return projected sales per scenario, city and quarter, with their ratio to the base scenario.

    The operators process each market independently, so storing the scenario in ``mkt`` runs all scenarios in one
    pass. Sales are pre-aggregated across packs, since this does not change a city's projected total.
    """
    inputs = estimate.inputs
    settings = estimate.settings
    workspace = estimate.workspace
    scenario = col("mkt")
    is_delivered_market = col("mkt") == settings.market

    def replicate_per_scenario(df: DataFrame) -> DataFrame:
        return replicate_per_market(df, SCENARIOS)

    all_packs = estimate.combined.groupBy(
        "pchc", *PERIOD_COLUMNS, *LOCATION_COLUMNS, "imputed"
    ).agg(F.sum("sales").alias("sales"))
    combined = replicate_per_scenario(
        workspace.save(all_packs, "all_packs")
    ).withColumn("pack_id", lit("all"))
    combined = combined.filter(~col("imputed") | (scenario != "no_imputation"))

    directory = outlets.build_outlet_directory(
        combined, replicate_per_scenario(estimate.name_map)
    )
    covariates = replicate_per_scenario(inputs["outlet_covariates"])
    rules = inputs.rules
    segments = rules.segments(estimate.markets).drop("mkt")
    full_frame = frame.build_projection_frame(
        covariates, directory, rules.target_cities(), segments, settings
    )
    full_frame = workspace.save(full_frame, "listed")
    outliers = inputs["outlet_outliers"].filter(
        is_delivered_market | (col("list_name") == frame.MANUAL_LIST)
    )
    trimmed = frame.exclude_outliers(
        full_frame.filter(scenario != "no_outliers"), replicate_per_scenario(outliers)
    )
    untrimmed = full_frame.filter(scenario == "no_outliers").withColumn(
        "panel", col("panel_all")
    )
    frames = workspace.save(trimmed.unionByName(untrimmed), "frames")

    factors = replicate_per_scenario(
        rules.factors().filter(is_delivered_market)
    ).filter(scenario != "unit_factors")
    factor = when(scenario == "unit_factors", 1.0).otherwise(col("factor"))
    frames_with_factors = projection.with_factors(frames, factors).withColumn(
        "factor", factor
    )
    sales = projection.aggregate_outlet_sales(combined)
    totals = projection.projected_totals(
        frames_with_factors, sales, projection.fit_sparse_slopes(sales, frames)
    )

    city_totals = totals.groupBy(scenario.alias("scenario"), "city", "qtr").agg(
        F.sum("sales").alias("sales")
    )
    finite_base_sales = when(
        (col("scenario") == "base") & is_finite("sales"), col("sales")
    )
    base_sales = F.max(finite_base_sales).over(Window.partitionBy("city", "qtr"))
    return city_totals.withColumn("ratio_to_base", try_divide("sales", base_sales))
