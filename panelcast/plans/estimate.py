"""The stages of a market estimate, from the raw inputs to the delivery."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from panelcast.columns import SKU_DESCRIPTION_COLUMNS
from panelcast.operators import (
    delivery,
    facts,
    feeds,
    fits,
    frame,
    imputation,
    outlets,
    pricing,
    products,
    projection,
    review,
)
from panelcast.operators.joins import (
    broadcast_if_small,
    replicate_per_market,
    bloom_prefilter,
)
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.outputs import Outputs
from panelcast.workspace import Workspace, run_concurrently

# Inputs required by each group of stages. They are validated before the group's first stage starts.
INGESTION_INPUTS = (
    "province_feed",
    "city_feed_lines",
    "outlet_register",
    "sku_lookup",
    "market_rules",
)
IMPUTATION_INPUTS = (*INGESTION_INPUTS, "base_year_feed", "pack_molecules")
PROJECTION_INPUTS = (*IMPUTATION_INPUTS, "outlet_covariates", "outlet_outliers")
SUMMARY_INPUTS = (*PROJECTION_INPUTS, "pack_reference", "market_audit")
ALL_INPUTS = (*SUMMARY_INPUTS, "delivery_history")


class Estimate:
    """The pipeline stages of a single run. Each stage is built from its dependencies on first access.

    A stage is a lazy DataFrame, but building it can trigger Spark jobs: :meth:`saved` materialises an upstream stage
    in the workspace when several steps would otherwise recompute it. No state is shared between ``Estimate``
    instances.
    """

    def __init__(
        self,
        inputs: Inputs,
        settings: Settings = DEFAULT_SETTINGS,
        workspace: Workspace | None = None,
    ) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.settings = settings
        self.workspace = workspace or Workspace(inputs.spark)
        self._saved: set[str] = set()
        self._locks: dict[str, Lock] = {}

    @classmethod
    def of(
        cls, spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Estimate:
        return cls(Inputs(spark, input_dir), settings)

    def outputs(self, output_dir: str | None) -> Outputs:
        """Return the job's output location: ``output_dir``, or a new directory that lasts until the application exits."""
        return Outputs(
            str(output_dir) if output_dir else self.workspace.new_path("output")
        )

    def saved(self, stage: str) -> DataFrame:
        """Materialise ``stage`` once and return it. Concurrent callers block and then read the same table."""
        with self._locks.setdefault(stage, Lock()):
            if stage not in self._saved:
                self.use(stage, self.workspace.save(getattr(self, stage), stage))
        return getattr(self, stage)

    def saved_together(self, *stages: str) -> list[DataFrame]:
        return run_concurrently(
            self.spark, *[partial(self.saved, stage) for stage in stages]
        )

    def use(self, stage: str, df: DataFrame) -> None:
        """Make downstream stages read ``df``, for example a stored result, instead of computing ``stage``."""
        setattr(self, stage, df)
        self._saved.add(stage)

    # Master data

    @cached_property
    def markets(self) -> list[str]:
        return [self.settings.market]

    @cached_property
    def market_packs(self) -> DataFrame:
        return self.inputs.rules.market_packs(self.settings)

    @cached_property
    def name_map(self) -> DataFrame:
        return outlets.build_outlet_name_map(self.inputs["outlet_register"])

    @cached_property
    def codes(self) -> DataFrame:
        return outlets.get_outlet_codes(self.saved("name_map"))

    @cached_property
    def spellings(self) -> DataFrame:
        return products.get_sku_aliases(self.inputs["sku_lookup"])

    @cached_property
    def market_spellings(self) -> DataFrame:
        """The small set of SKU aliases for the market's packs.

        If the SKU lookup is large, the result is materialised so that Spark knows its size, broadcasts it and filters
        out other markets' lines during the feed scan. Joining the full lookup would shuffle the raw feed.
        """
        sku_aliases = self.spellings.join(self.market_packs, "pack_id", "left_semi")
        if self.inputs.is_small("sku_lookup"):
            return broadcast(sku_aliases)
        return self.workspace.save(sku_aliases, "market_spellings")

    @cached_property
    def labels(self) -> DataFrame:
        """The molecule labels required by the fact tables. Small enough to broadcast once materialised."""
        return self.labels_for(self.base_lines)

    def labels_for(self, base: DataFrame) -> DataFrame:
        required_packs = base.select("pack_id").union(
            self.market_packs.select("pack_id")
        )
        return products.build_molecule_labels(
            products.prefilter_pack_molecules(
                self.inputs["pack_molecules"], required_packs
            )
        )

    @cached_property
    def master(self) -> DataFrame:
        return products.product_master(
            self.inputs["market_audit"], self.inputs["pack_reference"]
        )

    # Ingestion

    @cached_property
    def parsed_city_lines(self) -> DataFrame:
        """The parsed city feed. Only rejected lines keep their raw text, so it is cheap to materialise for quarantine."""
        parsed = feeds.parse_city_lines(self.inputs["city_feed_lines"])
        return parsed.withColumn(
            "raw_line", when(col("status") != "ok", col("raw_line"))
        )

    @cached_property
    def city_purchases(self) -> DataFrame:
        return feeds.city_purchases(self.parsed_city_lines, self.settings)

    @cached_property
    def province_purchases(self) -> DataFrame:
        """Province feed purchases. A large SKU lookup is prefiltered to the feed's aliases so it can be broadcast."""
        feed = self.inputs["province_feed"]
        sku_aliases = self.spellings
        if not self.inputs.is_small("sku_lookup"):
            sku_aliases = self.workspace.save(
                bloom_prefilter(sku_aliases, feed, SKU_DESCRIPTION_COLUMNS),
                "used_spellings",
            )
        return feeds.province_purchases(feed, sku_aliases, self.settings)

    @cached_property
    def purchases(self) -> DataFrame:
        """Purchase lines from both feeds for all markets and cities, including duplicates."""
        self.inputs.check(
            "province_feed", "city_feed_lines", "outlet_register", "sku_lookup"
        )
        return self.province_purchases.unionByName(self.city_purchases)

    def market_purchases(
        self,
        province_feed: DataFrame,
        city_lines: DataFrame,
        keep: Sequence[Column] = (),
    ) -> DataFrame:
        """Return in-scope purchase lines from the province feed and the parsed city lines, including duplicates."""
        province_purchases = feeds.province_purchases(
            province_feed, self.market_spellings, self.settings, keep
        )
        all_purchases = province_purchases.unionByName(
            feeds.city_purchases(city_lines, self.settings, keep)
        )
        return feeds.filter_in_scope(
            all_purchases, self.market_packs, self.inputs.rules.target_cities()
        )

    @cached_property
    def located(self) -> DataFrame:
        self.inputs.check(*INGESTION_INPUTS)
        purchases = facts.repartition_by_sender_key(
            self.market_purchases(self.inputs["province_feed"], self.parsed_city_lines)
        )
        return facts.aggregate_by_reported_location(
            feeds.deduplicate_purchases(purchases, self.settings), self.codes
        )

    @cached_property
    def observed(self) -> DataFrame:
        return facts.observed_fact(self.located)

    # Imputation

    @cached_property
    def base_lines(self) -> DataFrame:
        """The base-year lines. Every pack is assigned to the delivered market, even if no rule lists it."""
        lines = facts.select_base_year_lines(
            self.inputs["base_year_feed"], self.settings
        )
        return lines.withColumn("mkt", lit(self.settings.market))

    @cached_property
    def base(self) -> DataFrame:
        return facts.build_base_year_fact(self.base_lines)

    @cached_property
    def monthly_profiles(self) -> DataFrame:
        return imputation.monthly_profiles(self.base_lines, self.settings)

    @cached_property
    def profiles(self) -> DataFrame:
        return imputation.build_outlet_profiles(
            *self.saved_together("monthly_profiles", "observed"), self.settings
        )

    @cached_property
    def neighbours(self) -> DataFrame:
        return imputation.find_outlet_neighbours(
            self.saved("profiles"), self.settings, self.workspace
        )

    @cached_property
    def base_in_use(self) -> DataFrame:
        return imputation.base_in_use(
            self.base_lines,
            self.saved("profiles"),
            self.saved("neighbours"),
            self.settings,
        )

    def growth(self, labels: DataFrame) -> DataFrame:
        neighbours, observed, base = self.saved_together(
            "neighbours", "observed", "base_in_use"
        )
        return imputation.compute_neighbour_growth(
            neighbours, observed, base, labels, self.settings
        )

    @cached_property
    def carried(self) -> DataFrame:
        self.inputs.check(*IMPUTATION_INPUTS)
        base = self.saved("base_in_use")
        labels = self.workspace.save(
            products.label_keys(self.labels_for(base)), "label_keys"
        )
        base_fact = facts.build_base_year_fact(base)
        return imputation.build_carry_forward_rows(
            base_fact,
            self.saved("profiles"),
            labels,
            self.growth(labels),
            self.settings,
        )

    @cached_property
    def imputed(self) -> DataFrame:
        trimmed = imputation.trim_growth(
            self.saved("carried"), self.settings, self.workspace
        )
        return imputation.apply_growth(trimmed, self.settings)

    @cached_property
    def combined(self) -> DataFrame:
        imputed = self.saved("imputed")
        return imputation.build_combined_fact(self.saved("observed"), imputed)

    # Projection

    @cached_property
    def directory(self) -> DataFrame:
        name_map, _ = self.saved_together("name_map", "imputed")
        return outlets.build_outlet_directory(
            self.combined, replicate_per_market(name_map, self.markets)
        )

    @cached_property
    def frame(self) -> DataFrame:
        rules = self.inputs.rules
        covariates = replicate_per_market(
            self.inputs["outlet_covariates"], self.markets
        )
        projection_frame = frame.build_projection_frame(
            covariates,
            self.directory,
            rules.target_cities(),
            rules.segments(self.markets),
            self.settings,
        )
        return frame.exclude_outliers(projection_frame, self.inputs["outlet_outliers"])

    @cached_property
    def sales(self) -> DataFrame:
        return projection.aggregate_outlet_sales(self.combined)

    @cached_property
    def cells(self) -> DataFrame:
        return fits.build_grid_keys(self.combined)

    def sales_and_frame(self, *extra_stages: str) -> list[DataFrame]:
        """Materialise and return ``sales`` and ``frame``, the inputs of every fit, followed by ``extra_stages``."""
        self.inputs.check(*PROJECTION_INPUTS)
        return self.saved_together("sales", "frame", *extra_stages)

    @cached_property
    def slopes(self) -> DataFrame:
        return projection.fit_sparse_slopes(*self.sales_and_frame())

    @cached_property
    def scaled_frame(self) -> DataFrame:
        return projection.with_factors(
            self.sales_and_frame()[1], self.inputs.rules.factors()
        )

    @cached_property
    def projected(self) -> DataFrame:
        return projection.build_projected_fact(
            self.scaled_frame, self.saved("sales"), self.saved("slopes"), self.workspace
        )

    @cached_property
    def projected_totals(self) -> DataFrame:
        return projection.projected_totals(
            self.scaled_frame, self.saved("sales"), self.slopes
        )

    @cached_property
    def outlet_totals(self) -> DataFrame:
        return projection.project_outlet_totals(
            self.scaled_frame, *self.sales_and_frame()
        )

    # Prices

    @cached_property
    def ladder(self) -> DataFrame:
        imputed = self.saved("imputed")
        return pricing.build_price_hierarchy(
            imputation.union_facts(self.saved("observed"), imputed)
        )

    @cached_property
    def priced_totals(self) -> DataFrame:
        *_, price_hierarchy = self.sales_and_frame("ladder")
        prices = pricing.with_overrides(
            price_hierarchy, self.inputs.rules.price_overrides()
        )
        return pricing.priced_totals(self.projected_totals, prices)

    @cached_property
    def priced(self) -> DataFrame:
        """Priced outlet-level rows. They far outnumber any input, so small lookups are broadcast to avoid a shuffle."""
        self.saved_together("slopes", "ladder")
        prices = (
            self.saved("priced_totals")
            .select(*pricing.PRICE_KEY, "price", "price_level")
            .distinct()
        )
        return pricing.build_priced_fact(
            self.projected, broadcast_if_small(prices, self.workspace)
        )

    # Delivery

    def product_lists(self) -> list[DataFrame]:
        """Return the audit and the pack reference, prefiltered to the few packs with sales ahead of any joins."""
        price_hierarchy = self.saved("ladder")
        return [
            products.filter_by_packs(self.inputs[table], price_hierarchy)
            for table in ("market_audit", "pack_reference")
        ]

    @cached_property
    def catalogue(self) -> DataFrame:
        audit, pack_reference = self.product_lists()
        return products.build_product_catalogue(
            products.product_master(audit, pack_reference), pack_reference
        )

    @cached_property
    def adjusted(self) -> DataFrame:
        catalogue, _ = self.saved_together("catalogue", "slopes")
        return delivery.apply_delivery_adjustments(
            self.priced, broadcast_if_small(catalogue, self.workspace), self.settings
        )

    @cached_property
    def summary(self) -> DataFrame:
        self.inputs.check(*SUMMARY_INPUTS)
        adjusted = delivery.apply_delivery_adjustments(
            *self.saved_together("priced_totals", "catalogue"), self.settings
        )
        return delivery.build_market_summary(adjusted, self.settings)

    @cached_property
    def delivery(self) -> DataFrame:
        self.inputs.check(*ALL_INPUTS)
        return delivery.build_market_delivery(
            self.saved("summary"), self.inputs["delivery_history"], self.settings
        )

    # Review

    @cached_property
    def rates(self) -> DataFrame:
        priced = self.priced_totals
        master = products.product_master(*self.product_lists())
        return review.compute_projection_rates(
            self.saved("observed"), self.combined, priced, master
        )

    @cached_property
    def price_matrix(self) -> DataFrame:
        return review.build_price_check_matrix(self.delivery, self.settings)

    @cached_property
    def audited(self) -> DataFrame:
        return review.build_audit_long(
            self.inputs["market_audit"], self.market_packs, self.settings
        )

    @cached_property
    def refreshed(self) -> DataFrame:
        audit_long, _ = self.saved_together("audited", "summary")
        return review.refresh_delivery_attributes(self.delivery, audit_long)


class FullEstimate(Estimate):
    """An estimate for runs that need every stage. Materialises intermediates shared by pricing, summary and review."""

    @cached_property
    def city_totals(self) -> DataFrame:
        imputed = self.saved("imputed")
        return imputation.city_totals(
            imputation.union_facts(self.saved("observed"), imputed)
        )

    @cached_property
    def ladder(self) -> DataFrame:
        return pricing.build_price_hierarchy(self.saved("city_totals"))

    @cached_property
    def sold_packs(self) -> DataFrame:
        _, pack_reference = self.product_lists()
        return pack_reference

    @cached_property
    def sold_master(self) -> DataFrame:
        audit, _ = self.product_lists()
        return products.product_master(audit, self.saved("sold_packs"))

    @cached_property
    def catalogue(self) -> DataFrame:
        return products.build_product_catalogue(
            self.saved("sold_master"), self.saved("sold_packs")
        )

    @cached_property
    def rates(self) -> DataFrame:
        totals = self.saved("city_totals")
        observed = totals.filter(~col("imputed"))
        combined = imputation.build_combined_fact(
            observed, totals.filter(col("imputed"))
        )
        return review.compute_projection_rates(
            observed, combined, self.priced_totals, self.saved("sold_master")
        )


class MultiMarketEstimate(Estimate):
    """Ingestion, imputation and projection of all modelled markets, or those in ``only``, in one pass over the feeds."""

    def __init__(
        self,
        inputs: Inputs,
        settings: Settings = DEFAULT_SETTINGS,
        only: Sequence[str] | None = None,
    ) -> None:
        super().__init__(inputs, settings)
        self.only = only

    @cached_property
    def markets(self) -> list[str]:
        if self.only is not None:
            return sorted(set(self.only))
        return sorted(
            row.mkt for row in self.market_packs.select("mkt").distinct().collect()
        )

    @cached_property
    def market_packs(self) -> DataFrame:
        packs = self.inputs.rules.modelled_packs(self.settings)
        return (
            packs
            if self.only is None
            else packs.filter(col("mkt").isin(list(self.only)))
        )

    @cached_property
    def base_lines(self) -> DataFrame:
        return facts.select_base_year_lines(
            self.inputs["base_year_feed"], self.settings
        ).join(self.market_packs, "pack_id")
