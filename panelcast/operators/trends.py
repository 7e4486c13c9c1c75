"""Delivery trends over time. Rows are pre-aggregated per series and quarter, so windows hold one row per quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    format_string,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    rank,
    row_number,
    struct,
    substring,
    try_divide,
    when,
)

from panelcast.columns import PACK_ATTRIBUTES
from panelcast.functions.numeric import (
    TOTAL_TOLERANCE,
    is_finite,
    is_positive_finite,
    sum_with_tolerance,
    divide_if_positive,
    sum_or_zero,
)
from panelcast.functions.ordering import nulls_last
from panelcast.functions.periods import is_quarter, quarter_index, year_of
from panelcast.operators.joins import join_null_safe, join_skewed
from panelcast.operators.ranking import with_running_totals
from panelcast.workspace import Workspace

SERIES_KEY = ["mkt", "city", "pack_id"]
RANK_DECIMALS = 4


def detect_price_jumps(delivery: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Find relative price changes from the previous calendar quarter that exceed ``threshold``, per city and pack."""
    grouped = _filter_priced_rows(delivery).groupBy("city", "pack_id", "qtr")
    prices = grouped.agg((F.sum("sales") / F.sum("units")).alias("price"))
    previous_quarter_window = (
        Window.partitionBy("pack_id", "city")
        .orderBy(quarter_index("qtr"))
        .rangeBetween(-1, -1)
    )
    return (
        prices.withColumn(
            "previous_price", F.max("price").over(previous_quarter_window)
        )
        .withColumn("price_change", try_divide("price", "previous_price") - 1)
        .filter(F.abs("price_change") > threshold)
    )


def compute_moving_annual_sales(history: DataFrame) -> DataFrame:
    """Compute each series' rolling total over four calendar quarters, and each quarter's year-over-year growth."""
    quarterly = (
        history.filter(is_quarter("qtr"))
        .groupBy(*SERIES_KEY, "qtr")
        .agg(sum_or_zero("sales").alias("sales"))
    )
    series_window = Window.partitionBy(*reversed(SERIES_KEY)).orderBy("index")
    trailing_year_window = series_window.rangeBetween(-3, 0)
    return (
        quarterly.withColumn("index", quarter_index("qtr"))
        .select(
            *quarterly.columns,
            F.sum("sales").over(trailing_year_window).alias("annual_sales"),
            count("*").over(trailing_year_window).cast("int").alias("quarters_present"),
            F.sum("sales")
            .over(series_window.rangeBetween(-4, -4))
            .alias("year_ago_sales"),
        )
        .withColumn("growth", divide_if_positive("sales", "year_ago_sales"))
    )


def build_price_volume_bridge(final_delivery: DataFrame) -> DataFrame:
    """Decompose the year-over-year sales change per market, city and quarter into five additive effects.

    ``final_delivery`` must hold one version of each record, and a market is compared only if it has both quarters.
    For packs priced in both, the volume effect uses the earlier price and the price effect the later volume. Packs, or
    whole cities, with sales in only one quarter count as launches or withdrawals. The residual is the change in sales
    without positive units, and hence without a price; ``unpriced_sales`` is their total in the later quarter.
    """
    dated_rows = final_delivery.filter(is_quarter("qtr"))
    has_price = is_positive_finite("sales") & is_positive_finite("units")
    pack_totals = dated_rows.groupBy(*SERIES_KEY, "qtr").agg(
        sum_or_zero("sales", where=is_finite("sales")).alias("sales"),
        sum_or_zero("sales", where=has_price).alias("priced"),
        sum_or_zero("units", where=has_price).alias("units"),
    )
    next_year_quarter = format_string(
        "%04d%s", year_of("qtr").cast("int") + 1, substring("qtr", 5, 2)
    )
    roles = array(
        struct("qtr", lit("after").alias("role")),
        struct(next_year_quarter.alias("qtr"), lit("before").alias("role")),
    )
    measures = ["sales", "priced", "units"]
    sides = ["before", "after"]
    yoy_pairs = pack_totals.select(*SERIES_KEY, *measures, inline(roles)).groupBy(
        *SERIES_KEY, "qtr"
    )
    yoy_pairs = yoy_pairs.agg(
        *[
            sum_or_zero(m, where=col("role") == side).alias(f"{m}_{side}")
            for m in measures
            for side in sides
        ]
    )

    before, after, priced_before, priced_after = (
        col(f"{m}_{side}") for m in measures[:2] for side in sides
    )
    is_continuing = (before != 0) & (after != 0)
    volume_ratio = when(
        is_continuing & (col("units_after") > 0),
        try_divide("units_after", "units_before"),
    )
    explained_change = when(
        volume_ratio.isNotNull(), priced_after - priced_before
    ).otherwise(0.0)
    city_effects = yoy_pairs.groupBy("mkt", "city", "qtr").agg(
        sum_or_zero(before).alias("year_ago_sales"),
        sum_or_zero(priced_before * (volume_ratio - 1)).alias("volume_effect"),
        sum_or_zero(priced_after - priced_before * volume_ratio).alias("price_effect"),
        sum_or_zero(after, where=before == 0).alias("launches"),
        sum_or_zero(-before, where=after == 0).alias("withdrawals"),
        sum_with_tolerance(
            after - before - explained_change, TOTAL_TOLERANCE, where=is_continuing
        ).alias("unpriced_change"),
        sum_or_zero(after).alias("sales"),
        sum_with_tolerance(after - priced_after, TOTAL_TOLERANCE).alias(
            "unpriced_sales"
        ),
    )
    market_quarters = (
        dated_rows.select("mkt", "qtr").distinct().select("mkt", inline(roles))
    )
    return join_skewed(
        city_effects,
        market_quarters.groupBy("mkt", "qtr").count().filter("count = 2"),
        ["mkt", "qtr"],
        "left_semi",
    )


def compute_corporation_share(delivery: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each corporation's sales, share and rank per market, city and quarter. Ties share a rank.

    Ranks with a single window, unless a window partition would exceed the per-task row limit.
    """
    market_key = ["mkt", "city", "qtr"]
    corp_sales = delivery.groupBy(*market_key, "corp_desc").agg(
        sum_or_zero("sales", where=is_finite("sales")).alias("sales")
    )
    corp_sales = workspace.save(
        corp_sales.withColumn("level", F.round("sales", RANK_DECIMALS)), "owners"
    )
    if (
        corp_sales.groupBy(*market_key)
        .count()
        .filter(col("count") > workspace.limits.task_rows)
        .isEmpty()
    ):
        rank_window = Window.partitionBy(*market_key).orderBy(desc("level"))
        market_sales = F.sum("sales").over(
            rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        ranked = corp_sales.withColumns(
            {"money": market_sales, "sales_rank": rank().over(rank_window)}
        )
        share = divide_if_positive("sales", "money").alias("share")
        return ranked.select(*market_key, "corp_desc", "sales", share, "sales_rank")

    sales_levels = corp_sales.groupBy(*market_key, "level").agg(
        count("*").alias("owners"), F.sum("sales").alias("money")
    )
    sales_levels = with_running_totals(
        sales_levels, market_key, [desc("level")], ["owners", "money"], workspace
    )
    return join_null_safe(corp_sales, sales_levels, ["level", *market_key]).select(
        *market_key,
        "corp_desc",
        "sales",
        divide_if_positive("sales", "total_money").alias("share"),
        (col("running_owners") - col("owners") + 1).cast("int").alias("sales_rank"),
    )


def build_pack_attribute_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of pack attributes; ``valid_to`` is the next version's first quarter."""
    dated_rows = history.filter(isnotnull("pack_id") & is_quarter("qtr"))
    first_row = F.min(nulls_last("province", "city", *PACK_ATTRIBUTES))
    first_rows = dated_rows.groupBy("pack_id", "qtr").agg(first_row.alias("row"))
    attributes = struct(*[f"row.{name}" for name in PACK_ATTRIBUTES])
    pack_window = Window.partitionBy("pack_id").orderBy("qtr")
    version_starts = first_rows.withColumn(
        "changed", ~attributes.eqNullSafe(lag(attributes).over(pack_window))
    ).filter("changed")
    return version_starts.select(
        "pack_id",
        row_number().over(pack_window).alias("version_no"),
        col("qtr").alias("valid_from"),
        lead("qtr").over(pack_window).alias("valid_to"),
        *[f"row.{name}" for name in PACK_ATTRIBUTES],
    )


def _filter_priced_rows(delivery: DataFrame) -> DataFrame:
    return delivery.filter(
        is_positive_finite("sales") & is_positive_finite("units") & is_quarter("qtr")
    )
