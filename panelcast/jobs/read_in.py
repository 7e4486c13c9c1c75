"""Ingestion jobs that load master data, standardize the two feeds and build the observed fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.columns import FACT_COLUMNS, STANDARD_FEED_COLUMNS
from panelcast.functions.periods import start_of_month, utc_month
from panelcast.functions.text import pad_pack_code
from panelcast.operators import feeds, molecules, products
from panelcast.operators.joins import union_all
from panelcast.plans.estimate import INGESTION_INPUTS, Estimate
from panelcast.plans.fact_store import FactStore
from panelcast.plans.quarterly import quarantine_city_lines
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.workspace import Workspace, run_concurrently


def observed_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the monthly fact table of observed units and sales per outlet and pack from the raw feeds.

    Writes the result to ``results/observed_fact`` and malformed city feed lines to ``quarantine/city_feed_lines``.
    """
    estimate = Estimate.of(spark, input_dir, settings)
    outputs = estimate.outputs(output_dir)
    estimate.inputs.check(*INGESTION_INPUTS)
    estimate.saved("parsed_city_lines")
    write_fact = partial(
        outputs.result, estimate.observed.select(*FACT_COLUMNS), "observed_fact"
    )
    return run_concurrently(
        spark, write_fact, partial(quarantine_city_lines, estimate, outputs)
    )[0]


def observed_fact_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    last_load: int | None = None,
) -> DataFrame:
    """Incrementally apply monthly loads to the stored observed fact table, and return the revisions by load and month.

    A load is all rows received in one UTC month. The store under ``stores/observed_fact`` tracks the row count of
    each applied load and reprocesses any month that has since gained rows, so the job can run on any day. Pass
    ``last_load`` (such as 202006) to exclude later months.
    """
    estimate = Estimate.of(spark, input_dir, settings)
    store = FactStore(
        spark, estimate.outputs(output_dir).path("stores", "observed_fact"), settings
    )
    load = utc_month("received_at").alias("load")
    province_feed = estimate.inputs["province_feed"]
    city_feed = estimate.inputs["city_feed_lines"]
    load_counts = (
        union_all(feed.select(load) for feed in (province_feed, city_feed))
        .groupBy("load")
        .count()
    )
    collected_counts, codes = run_concurrently(
        spark, load_counts.collect, partial(estimate.saved, "codes")
    )
    load_sizes = {
        month: row_count
        for month, row_count in collected_counts
        if last_load is None or month <= last_load
    }
    if pending := store.pending_loads(load_sizes):
        # A plain comparison allows predicate pushdown, so the scan skips files from earlier loads.
        is_pending = col("received_at") >= start_of_month(pending[0])
        parsed = feeds.parse_city_lines(city_feed.filter(is_pending))
        store.apply(
            estimate.market_purchases(
                province_feed.filter(is_pending), parsed, keep=[load]
            ),
            load_sizes,
            codes,
        )
    return store.revisions()


def city_feed_parse(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the city feed's raw CSV lines into typed columns with a status per line, and quarantine rejected lines."""
    estimate = Estimate.of(spark, input_dir)
    parsed = estimate.saved("parsed_city_lines")
    quarantine_city_lines(estimate, estimate.outputs(output_dir))
    return parsed.select("line_id", "status", *feeds.PARSED_COLUMNS)


def city_feed_standard(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Standardize the city feed: add period labels, pad pack codes, deduplicate and join outlet codes by name."""
    estimate = Estimate.of(spark, input_dir, settings)
    purchases = feeds.deduplicate_purchases(estimate.city_purchases, settings)
    return feeds.join_outlet_codes(purchases, estimate.codes).select(
        *STANDARD_FEED_COLUMNS
    )


def province_feed_standard(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Standardize the province feed: map products to packs, normalize locations, deduplicate and join outlet codes."""
    estimate = Estimate.of(spark, input_dir, settings)
    hot_senders = feeds.find_frequent_senders(estimate.inputs["province_feed"])
    purchases = feeds.deduplicate_purchases(estimate.province_purchases, settings)
    return feeds.join_outlet_codes(purchases, estimate.codes, hot_senders).select(
        *STANDARD_FEED_COLUMNS
    )


def outlet_name_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each outlet name and alias, within its location, to an outlet code and income."""
    return Estimate.of(spark, input_dir).name_map


def product_master(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the product master with each pack's owner, manufacturer, class, form and descriptions."""
    return Estimate.of(spark, input_dir).master


def pack_reference_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the pack code list, typically pipe-delimited ``pack_reference.txt``, with padded codes and no repeats."""
    return products.deduplicate_packs(Inputs(spark, input_dir)["pack_reference"])


def molecule_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one label per pack by concatenating its molecules in order, such as ``A+B``."""
    return products.build_molecule_labels(Inputs(spark, input_dir)["pack_molecules"])


def molecule_dictionary_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Relabel each pack using the latest molecule dictionary, and flag labels that change or use suspect entries."""
    inputs = Inputs(spark, input_dir)
    return molecules.refresh_molecule_labels(
        inputs["pack_molecules"], inputs["molecule_dictionary"]
    )


def market_definition_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find packs that share a molecule with a market but are missing from its definition, with their audited sales."""
    inputs = Inputs(spark, input_dir)
    market_packs = inputs.rules.modelled_packs(settings)
    return molecules.find_market_definition_gaps(
        inputs["pack_molecules"], market_packs, inputs["market_audit"], Workspace(spark)
    )


def market_pack_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the market's packs with their observed totals and whether they appear in each lookup table."""
    estimate = Estimate.of(spark, input_dir, settings)
    unpadded = {
        "in_sku_lookup": "sku_lookup",
        "in_reference": "pack_reference",
        "in_molecules": "pack_molecules",
    }
    padded_pack_id = pad_pack_code("pack_id").alias("pack_id")
    lookups = {
        flag: estimate.inputs[table].select(padded_pack_id)
        for flag, table in unpadded.items()
    }
    lookups["in_audit"] = estimate.inputs["market_audit"]
    return products.compute_market_pack_coverage(
        estimate.market_packs, lookups, estimate.observed
    )
