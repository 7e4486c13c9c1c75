"""Alerts for purchase lines whose unit price deviates sharply from last year's, such as doses reported as packs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import STANDARD_FEED_COLUMNS
from panelcast.operators import feeds
from panelcast.operators.joins import join_null_safe
from panelcast.plans.estimate import Estimate
from panelcast.sources.batches import BatchTable
from panelcast.sources.growing import Ledger
from panelcast.streaming.uploads import each_batch, start_query
from panelcast.workspace import run_concurrently

_NUMERIC_COLUMNS = ["units", "sales", "price", "reference_price"]
_COLUMNS = [*STANDARD_FEED_COLUMNS, "price", "reference_price"]


def compute_yearly_prices(history: DataFrame, year: int) -> DataFrame:
    """Compute each pack's delivered sales per unit in ``year``, using only rows with positive sales and units."""
    year_df = history.filter(
        col("qtr").isin([f"{year}Q{quarter}" for quarter in (1, 2, 3, 4)])
    )
    by_pack = year_df.filter("sales > 0 AND units > 0").groupBy("pack_id")
    return by_pack.agg((F.sum("sales") / F.sum("units")).alias("reference_price"))


class PriceAlerts:
    """Append alerts for province feed lines priced outside ``1 / factor`` to ``factor`` times the reference price.

    Lines are filtered before deduplication, so the deduplication ledger stores only alerts, not the whole feed.
    Skewed SKU aliases and senders are salted in each batch, so no join relies on a lookup being small.
    """

    def __init__(self, estimate: Estimate, folder: str, factor: float = 3.0) -> None:
        self.estimate = estimate
        self.folder = folder
        self.factor = factor
        key_ddl = _build_ddl_schema(
            [
                "feed",
                *(
                    name
                    for name in _COLUMNS
                    if name not in ("pchc", "price", "reference_price")
                ),
            ]
        )
        self._raised = Ledger(
            estimate.spark, f"{folder}/raised", key_ddl, col("ym"), ["hospital"]
        )
        self._alerts = BatchTable(
            estimate.spark, f"{folder}/alerts", _build_ddl_schema(_COLUMNS)
        )

    def start(
        self, province_feed: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        estimate = self.estimate
        settings = self.estimate.settings
        reference_prices = compute_yearly_prices(
            estimate.inputs["delivery_history"], settings.target_year - 1
        )
        # Build one lookup from SKU alias to reference price, excluding the many packs that were never delivered.
        save_lookup = partial(
            estimate.workspace.save,
            estimate.spellings.join(reference_prices, "pack_id"),
            "usual_prices",
        )
        price_lookup, outlet_codes = run_concurrently(
            estimate.spark, save_lookup, partial(estimate.saved, "codes")
        )
        writer = each_batch(
            province_feed, partial(self._add, price_lookup, outlet_codes)
        )
        return [start_query(writer, f"{self.folder}/progress", interval)]

    def read(self) -> DataFrame:
        return self._alerts.read()

    def odd_lines(self, batch_df: DataFrame, price_lookup: DataFrame) -> DataFrame:
        """Return the batch's purchase lines whose unit price is too far from their SKU alias's ``reference_price``."""
        salted_dfs = feeds.salt_sku_aliases(
            batch_df.filter("volume > 0 AND amount > 0"), price_lookup
        )
        purchases = feeds.province_purchases(
            *salted_dfs, self.estimate.settings, keep=[col("reference_price")]
        )
        price_ratio = try_divide(try_divide("sales", "units"), "reference_price")
        return purchases.filter(~price_ratio.between(1 / self.factor, self.factor))

    def _add(
        self,
        price_lookup: DataFrame,
        outlet_codes: DataFrame,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        outliers = self.odd_lines(batch_df, price_lookup).persist()
        try:
            lines = outliers
            if self.estimate.settings.drop_repeated_lines:
                lines = join_null_safe(
                    outliers.distinct(),
                    self._raised.admit(outliers, batch_id),
                    self._raised.key,
                    "left_semi",
                )
            alerts = feeds.join_outlet_codes(
                lines, outlet_codes, feeds.find_frequent_senders(batch_df)
            )
            self._alerts.write(
                alerts.withColumn("price", try_divide("sales", "units")), batch_id
            )
        finally:
            outliers.unpersist()


def _build_ddl_schema(columns: list[str]) -> str:
    return ", ".join(
        f"{name} {'double' if name in _NUMERIC_COLUMNS else 'string'}"
        for name in columns
    )
