"""Lookups for each rule type in the analyst-maintained rules table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, min_by

from panelcast.columns import LOCATION_COLUMNS
from panelcast.operators.joins import replicate_per_market
from panelcast.settings import Settings


@dataclass(frozen=True)
class MarketRules:
    """Views of ``market_rules``. Broadcast hints are applied only if the table was measured to be ``small``."""

    table: DataFrame
    small: bool = False

    def market_packs(self, settings: Settings) -> DataFrame:
        """Return the ``mkt, pack_id`` pairs that define the delivered market."""
        return self._lookup(self._own_packs(settings).dropna().distinct())

    def modelled_packs(self, settings: Settings) -> DataFrame:
        """Return ``mkt, pack_id`` for the delivered and all other modelled markets. A pack can belong to several."""
        other_packs = self._of_kind("other_pack").select("mkt", "pack_id")
        return self._lookup(
            self._own_packs(settings).unionByName(other_packs).dropna().distinct()
        )

    def target_cities(self) -> DataFrame:
        return self._lookup(
            self._of_kind("target_city").select("city").dropna().distinct()
        )

    def segments(self, markets: Sequence[str]) -> DataFrame:
        """Return ``seg`` by market and location. Markets without ``market_segment`` rules use the shared defaults."""
        overrides = (
            self._of_kind("market_segment")
            .filter(col("mkt").isin(list(markets)))
            .select("mkt", *LOCATION_COLUMNS, "seg")
        )
        defaults = replicate_per_market(
            self._of_kind("segment").select(*LOCATION_COLUMNS, "seg"), markets
        )
        return self._lookup(
            overrides.unionByName(
                defaults.join(self._lookup(overrides), "mkt", "left_anti")
            )
        )

    def factors(self) -> DataFrame:
        return self._lookup(
            self._of_kind("factor").select(
                "mkt", "seg", col("rule_value").alias("factor")
            )
        )

    def price_overrides(self) -> DataFrame:
        """Return one manual price per quarter, city and pack, from the complete rule with the lowest ``rule_no``."""
        key_columns = ["qtr", "city", "pack_id"]
        complete_rules = self._of_kind("price_override").dropna(
            subset=[*key_columns, "rule_value"]
        )
        return complete_rules.groupBy(*key_columns).agg(
            min_by("rule_value", "rule_no").alias("price")
        )

    def _own_packs(self, settings: Settings) -> DataFrame:
        packs = self._of_kind("market_pack").select("pack_id")
        if settings.extra_packs:
            extra_packs = self.table.sparkSession.range(1).select(
                explode(lit(list(settings.extra_packs)))
            )
            packs = packs.union(extra_packs)
        return packs.select(lit(settings.market).alias("mkt"), "pack_id")

    def _of_kind(self, kind: str) -> DataFrame:
        return self.table.filter(col("kind") == kind)

    def _lookup(self, df: DataFrame) -> DataFrame:
        return broadcast(df) if self.small else df
