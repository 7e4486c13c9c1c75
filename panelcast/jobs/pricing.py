"""Unit pricing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import feeds, pricing, sensitivity, sketches
from panelcast.plans.estimate import Estimate
from panelcast.settings import DEFAULT_SETTINGS, Settings


def priced_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign each projected row the most specific available unit price or a manual override, and derive its units.

    Writes ``results/priced_fact``.
    """
    estimate = Estimate.of(spark, input_dir, settings)
    return estimate.outputs(output_dir).result(estimate.priced, "priced_fact")


def price_ladder(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute average unit prices per pack at six location and time grains, from city and quarter up to year."""
    return Estimate.of(spark, input_dir, settings).ladder


def price_source_mix(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each city's projected sales by price source: local, coarser fallback, override or no usable price."""
    return pricing.compute_price_source_mix(
        Estimate.of(spark, input_dir, settings).priced_totals
    )


def price_override_impact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each manual price override with the average it replaces, to show which overrides are still needed."""
    estimate = Estimate.of(spark, input_dir, settings)
    return sensitivity.compute_price_override_impact(
        estimate.priced_totals, estimate.saved("ladder")
    )


def approx_price_quantiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate purchase-line price quantiles per pack, province and quarter, as a robust check on average prices."""
    estimate = Estimate.of(spark, input_dir, settings)
    hot_senders = feeds.find_frequent_senders(estimate.inputs["province_feed"])
    purchases = feeds.deduplicate_purchases(estimate.purchases, settings)
    return sketches.compute_price_quantiles(
        feeds.join_outlet_codes(purchases, estimate.codes, hot_senders)
    )
