"""Machine learning jobs that estimate values analysts would otherwise enter manually."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.models import (
    forecast,
    income,
    profile_clusters,
    projection_search,
    sku_match,
)
from panelcast.operators import feed_quality
from panelcast.plans.estimate import Estimate
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.workspace import run_concurrently


def outlet_income_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each outlet's income from the register, with that outlet's own income held out of training.

    Writes the model to ``models/outlet_income``, and its error compared with a simple baseline to
    ``review/outlet_income_errors``.
    """
    estimate = Estimate.of(spark, input_dir)
    outputs = estimate.outputs(output_dir)
    covariates = estimate.inputs["outlet_covariates"]
    register = estimate.inputs["outlet_register"]
    features = estimate.workspace.save(
        income.build_outlet_features(covariates, register, estimate.workspace),
        "features",
    )
    model = income.IncomeModel.fit(features)
    predictions = model.predict_held_out(features)
    run_concurrently(
        spark,
        partial(outputs.model, model.to_table(spark), "outlet_income"),
        partial(
            outputs.review,
            income.compute_income_errors(predictions),
            "outlet_income_errors",
        ),
    )
    return predictions.select("pchc", "known_income", "predicted_income")


def outlet_profile_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    clusters: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster outlets by their base-year sales profile to produce candidate segments and donor pools.

    Writes the cluster means to ``models/profile_cluster_means``.
    """
    estimate = Estimate.of(spark, input_dir, settings)
    profiles = estimate.workspace.save(
        profile_clusters.build_sales_profiles(estimate.base_lines, settings), "shapes"
    )
    clustered = profile_clusters.cluster_profiles(profiles, clusters, seed)
    means = estimate.outputs(output_dir).model(
        profile_clusters.compute_cluster_means(clustered), "profile_cluster_means"
    )
    return profile_clusters.with_distances(clustered, means)


def sku_match_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose packs for descriptions missing from the SKU lookup, and write them to ``review/sku_proposals``."""
    estimate = Estimate.of(spark, input_dir)
    unresolved = feed_quality.unresolved_skus(
        estimate.inputs["province_feed"], estimate.spellings
    )
    unlisted = unresolved.filter(col("reason") == "not_listed")
    proposals = sku_match.propose_packs(
        unlisted, estimate.spellings, estimate.workspace
    )
    return estimate.outputs(output_dir).review(proposals, "sku_proposals")


def delivery_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    quarter: str = "2019Q4",
) -> DataFrame:
    """Forecast ``quarter`` from previously delivered quarters, to substitute for missing feeds or validate new figures.

    Writes its error compared with a naive last-quarter baseline to ``review/forecast_errors``.
    """
    estimate = Estimate.of(spark, input_dir)
    series = estimate.workspace.save(
        forecast.build_lag_features(estimate.inputs["delivery_history"], quarter),
        "series",
    )
    forecasts = forecast.forecast_sales(series, forecast.fit_growth_factors(series))
    estimate.outputs(output_dir).review(
        forecast.compute_forecast_errors(forecasts), "forecast_errors"
    )
    return forecasts


def projection_model_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Search for the segments, factors and outliers that best reproduce the delivered totals from the base-year panel.

    Returns one row per proposed rule; an outlier's ``rule_value`` is its deviation. The rules are written to
    ``models/projection_rules``, and to ``models/proposed_inputs`` as drop-in replacements for two input tables that
    leave other markets unchanged. Each candidate's errors are written to ``review/projection_candidates``. Delivered
    totals come from ``base_year_delivery``, falling back to ``delivery_history`` if it is missing or empty.
    """
    estimate = Estimate.of(spark, input_dir, settings)
    inputs = estimate.inputs
    outputs = estimate.outputs(output_dir)
    inputs.check(
        "base_year_feed",
        "outlet_register",
        "outlet_covariates",
        "outlet_outliers",
        "market_rules",
    )
    if inputs.has("base_year_delivery") and not inputs["base_year_delivery"].isEmpty():
        delivered_totals = projection_search.aggregate_area_delivery(
            inputs["base_year_delivery"]
        )
    else:
        delivered_totals = projection_search.aggregate_history(
            inputs["delivery_history"], settings
        )
    search_result = projection_search.search_projection_model(
        estimate.base.join(estimate.market_packs, "pack_id", "left_semi"),
        inputs["outlet_covariates"].join(
            inputs.rules.target_cities(), "city", "left_semi"
        ),
        inputs["outlet_register"],
        inputs["outlet_outliers"],
        delivered_totals,
        settings,
        estimate.workspace,
    )
    proposal = outputs.model(search_result.proposal, "projection_rules")
    tables = projection_search.build_proposed_inputs(
        proposal, inputs["market_rules"], inputs["outlet_outliers"], settings
    )
    run_concurrently(
        spark,
        partial(outputs.review, search_result.scores, "projection_candidates"),
        *[
            partial(outputs.model, df, f"proposed_inputs/{table_name}.parquet")
            for table_name, df in tables.items()
        ],
    )
    return proposal
