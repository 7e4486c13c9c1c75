"""Data quality jobs that detect issues in the feeds and lookup tables and measure their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.columns import OUTLET_KEY, SEGMENT_KEY
from panelcast.operators import (
    components,
    feed_quality,
    feeds,
    frame,
    name_matching,
    panel,
    products,
    sketches,
)
from panelcast.plans.estimate import Estimate
from panelcast.settings import DEFAULT_SETTINGS, Settings


def province_feed_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count defects by type, source province and month, and write the bad rows to ``review/province_feed_defects``."""
    estimate = Estimate.of(spark, input_dir)
    feed = estimate.inputs["province_feed"]
    estimate.outputs(output_dir).review(
        feed_quality.find_defective_rows(feed), "province_feed_defects"
    )
    return feed_quality.count_defects(feed)


def feed_loss_funnel(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the rows and sales retained or dropped during ingestion, by feed and reason."""
    estimate = Estimate.of(spark, input_dir, settings)
    base_feed = estimate.inputs["base_year_feed"]
    cities = estimate.inputs.rules.target_cities()
    purchases = feeds.deduplicate_purchases(estimate.purchases, settings)
    return feed_quality.build_feed_loss_funnel(
        purchases, estimate.codes, base_feed, estimate.market_packs, cities
    )


def feed_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the rows and sales removed by deduplication, split into resent uploads and within-upload duplicates."""
    return feed_quality.summarize_feed_duplicates(
        Estimate.of(spark, input_dir).inputs["province_feed"]
    )


def unmapped_outlets(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List outlet names in the feeds that have no matching code, with the sales lost, to help complete the register."""
    estimate = Estimate.of(spark, input_dir, settings)
    senders = estimate.workspace.save(
        feed_quality.find_unmapped_senders(estimate.purchases, estimate.codes),
        "senders",
    )
    return feed_quality.summarize_unmapped_outlets(
        estimate.purchases, senders, estimate.market_packs, settings
    )


def outlet_name_candidates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose codes for unmapped names within edit distance 1 of a registered name in the same city."""
    estimate = Estimate.of(spark, input_dir, settings)
    name_map = estimate.saved("name_map")
    return name_matching.find_name_candidates(
        feed_quality.find_unmapped_senders(estimate.purchases, estimate.codes), name_map
    )


def unresolved_skus(spark: SparkSession, input_dir: str) -> DataFrame:
    """List SKU descriptions in the province feed that match no pack or multiple packs, with the affected sales."""
    estimate = Estimate.of(spark, input_dir)
    return feed_quality.unresolved_skus(
        estimate.inputs["province_feed"], estimate.spellings
    )


def lookup_key_conflicts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate keys in the lookup tables, which can silently inflate sales through join fan-out."""
    estimate = Estimate.of(spark, input_dir, settings)
    inputs = estimate.inputs
    inputs.check(
        "outlet_register",
        "outlet_covariates",
        "outlet_outliers",
        "pack_reference",
        "market_audit",
    )
    model_outliers = inputs["outlet_outliers"].filter(
        col("list_name") != frame.MANUAL_LIST
    )
    lookups = {
        "outlet_name": estimate.codes.select("province", "city", "hospital"),
        "covariates": inputs["outlet_covariates"].select("pchc").dropna(),
        "model_outliers": model_outliers.select(*OUTLET_KEY).dropna(subset="pchc"),
        "segment": inputs.rules.segments([settings.market]).select(
            "province", "city", frame.get_segment_district(settings).alias("area")
        ),
        "factor": inputs.rules.factors().select(*SEGMENT_KEY),
        "product": estimate.master.select("pack_id"),
        "local_name": products.get_distinct_pack_values(
            inputs["pack_reference"], "local_name"
        ).select("pack_id"),
        "pack_size": products.get_distinct_pack_values(
            inputs["pack_reference"], "pack_size"
        ).select("pack_id"),
    }
    return feed_quality.find_key_conflicts(lookups)


def outlet_place_conflicts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find outlets that report multiple locations, and the sales that ingestion reassigns to the canonical one."""
    return feed_quality.find_outlet_location_conflicts(
        Estimate.of(spark, input_dir, settings).located
    )


def outlet_code_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster codes linked to the same outlet by code changes or shared names, to detect double counting."""
    estimate = Estimate.of(spark, input_dir)
    register = estimate.inputs["outlet_register"]
    base_feed = estimate.inputs["base_year_feed"]
    return components.cluster_outlet_codes(register, base_feed, estimate.workspace)


def reporting_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs of consecutive months with no data from a panel outlet, which the projection treats as zero sales."""
    return panel.find_reporting_gaps(
        Estimate.of(spark, input_dir, settings).observed, settings
    )


def approx_pack_reach(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the distinct count of panel outlets that buy each pack, to show the sample size behind each figure."""
    return sketches.estimate_pack_reach(
        Estimate.of(spark, input_dir, settings).observed
    )
