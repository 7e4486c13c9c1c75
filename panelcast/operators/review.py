"""Review tables that analysts use to validate a delivery before release."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    bround,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from panelcast.columns import DELIVERY_KEY, MEASURE_COLUMNS
from panelcast.functions.numeric import (
    TOTAL_TOLERANCE,
    is_positive_finite,
    sum_with_tolerance,
    safe_divide,
    divide_if_positive,
    sum_or_zero,
)
from panelcast.functions.text import trim_whitespace, strip_owner_suffix
from panelcast.operators.joins import bloom_prefilter, union_all
from panelcast.settings import Settings
from panelcast.sources.schemas import AUDIT_MEASURE_PATTERN

log = logging.getLogger(__name__)

AUDITED_ATTRIBUTES = ["atc3", "molecule_desc", "prod_desc_en", "pck_desc", "corp_desc"]

_QUARTER_STRUCT_TYPE = "struct<qtr: string, units: double, sales: double>"


def compute_projection_rates(
    observed: DataFrame, combined: DataFrame, priced: DataFrame, master: DataFrame
) -> DataFrame:
    """Compare observed, imputed and projected totals, adding each stage's uplift and the pack's master data."""
    key_columns = ["province", "city", "qtr", "pack_id"]
    stages = {"raw": observed, "imp": combined, "proj": priced}
    rates = {
        "sales_imp_rate": safe_divide("sales_imp", "sales_raw"),
        "sales_proj_rate": safe_divide("sales_proj", "sales_imp"),
    }
    comparison = _align_measures_by_key(
        stages, key_columns, "{measure}_{side}", TOTAL_TOLERANCE
    ).withColumns(rates)
    return comparison.join(master, "pack_id", "left").select(
        *comparison.columns, *master.drop("pack_id").columns
    )


def round_unit_price() -> Column:
    """Return the unit price, rounded half to even so that small differences don't count as distinct prices."""
    return bround(safe_divide("sales", "units"))


def build_price_check_matrix(delivery: DataFrame, settings: Settings) -> DataFrame:
    """Pivot distinct rounded prices per city and pack into one column per quarter; null for quarters with no rows."""
    entry = struct("qtr", round_unit_price().alias("price"))
    entries = sort_array(
        collect_set(when(col("qtr").isin(settings.reviewed_quarters), entry))
    )

    def build_quarter_column(quarter: str) -> Column:
        prices = F.filter(
            "entries", lambda x: (x["qtr"] == quarter) & x["price"].isNotNull()
        )["price"]
        return when(array_contains("entries.qtr", quarter), prices).alias(
            f"y{quarter.lower()}"
        )

    price_series = delivery.groupBy("pack_id", "city").agg(entries.alias("entries"))
    return price_series.select(
        "city", "pack_id", *map(build_quarter_column, settings.reviewed_quarters)
    )


def unpivot_audit_quarters(
    audit: DataFrame, quarters: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot the wide audit into rows of ``qtr``, ``units`` and ``sales``, optionally limited to ``quarters``."""
    measures_by_quarter: dict[str, dict[str, Column]] = defaultdict(dict)
    for name in audit.columns:
        if match := AUDIT_MEASURE_PATTERN.fullmatch(name):
            measures_by_quarter[f"{match['year']}Q{match['quarter']}"][
                match["measure"].lower()
            ] = col(name)
    if quarters and (
        later_quarters := sorted(
            quarter for quarter in measures_by_quarter if quarter > max(quarters)
        )
    ):
        log.warning(
            "The audit also has %s; set last_reviewed_quarter to review them",
            ", ".join(later_quarters),
        )
    quarter_structs = [
        struct(
            lit(quarter),
            measures.get("unit", lit(None)),
            measures.get("renminbi", lit(None)),
        ).cast(_QUARTER_STRUCT_TYPE)
        for quarter, measures in measures_by_quarter.items()
        if quarters is None or quarter in quarters
    ]
    id_columns = [
        name for name in audit.columns if not AUDIT_MEASURE_PATTERN.fullmatch(name)
    ]
    return audit.select(
        *id_columns,
        inline(array(*quarter_structs).cast(f"array<{_QUARTER_STRUCT_TYPE}>")),
    )


def build_audit_long(
    audit: DataFrame, market_packs: DataFrame, settings: Settings
) -> DataFrame:
    """Unpivot the audit rows of the market's packs over the reviewed quarters, using the delivery's column names."""
    return unpivot_audit_quarters(
        audit.join(market_packs, "pack_id"), settings.reviewed_quarters
    ).select(
        "pack_id",
        "qtr",
        col("atc3_code").alias("atc3"),
        "mkt",
        "molecule_desc",
        trim_whitespace(strip_owner_suffix("prd_desc")).alias("prod_desc_en"),
        "pck_desc",
        "corp_desc",
        "units",
        "sales",
    )


def refresh_delivery_attributes(
    delivery: DataFrame, audit_long: DataFrame
) -> DataFrame:
    """Return deduplicated delivery rows with attributes from the audit, for packs that have an ATC3 class there."""
    retained_columns = [*DELIVERY_KEY, "prod_desc_cn", *MEASURE_COLUMNS]
    attributes = (
        audit_long.filter(isnotnull("atc3"))
        .select("pack_id", *AUDITED_ATTRIBUTES)
        .distinct()
    )
    # Join first so that the distinct shuffles only the market's packs.
    return delivery.select(*retained_columns).join(attributes, "pack_id").distinct()


def compare_delivery_to_audit(
    delivery: DataFrame, audit_long: DataFrame, settings: Settings
) -> DataFrame:
    """Compare delivered sales and prices with the audit, per market pack and quarter."""
    market_delivery = delivery.filter(
        (col("mkt") == settings.market) & col("qtr").isin(settings.reviewed_quarters)
    )
    comparison = _align_measures_by_key(
        {"delivered": market_delivery, "audit": audit_long},
        ["pack_id", "qtr"],
        "{side}_{measure}",
    )

    def compute_unit_price(side: str) -> Column:
        sales, units = f"{side}_sales", f"{side}_units"
        return when(
            is_positive_finite(sales) & is_positive_finite(units),
            try_divide(sales, units),
        )

    return comparison.select(
        "pack_id",
        "qtr",
        "delivered_sales",
        "delivered_units",
        "audit_sales",
        "audit_units",
        try_divide("delivered_sales", "audit_sales").alias("sales_ratio"),
        try_divide(compute_unit_price("delivered"), compute_unit_price("audit")).alias(
            "price_ratio"
        ),
    )


def find_delivery_revisions(summary: DataFrame, history: DataFrame) -> DataFrame:
    """Return the previous and new measures for keys that were already delivered, for example provisionally."""
    previous = bloom_prefilter(history, summary, DELIVERY_KEY)
    comparison = _align_measures_by_key(
        {"earlier": previous, "new": summary}, DELIVERY_KEY, "{side}_{measure}"
    )
    revised = comparison.filter(isnotnull("earlier_sales") & isnotnull("new_sales"))
    return revised.withColumn(
        "sales_change", divide_if_positive("new_sales", "earlier_sales") - 1
    )


def find_delivery_key_conflicts(delivery: DataFrame) -> DataFrame:
    """Return duplicate delivery keys with their counts of distinct measure combinations and prices."""
    versions = delivery.groupBy(*DELIVERY_KEY, *MEASURE_COLUMNS).count()
    price_stats = versions.groupBy(
        *DELIVERY_KEY, round_unit_price().alias("price")
    ).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        F.sum(expr("sales * count")).alias("sales"),
    )
    key_stats = price_stats.groupBy(*DELIVERY_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("versions").alias("versions"),
        count("price").alias("prices"),
        sum_or_zero("sales").alias("sales"),
    )
    return key_stats.filter(col("row_count") > 1)


def _align_measures_by_key(
    sides: dict[str, DataFrame],
    key_columns: Sequence[str],
    name_template: str,
    tolerance: float = 0.0,
) -> DataFrame:
    """Sum each side's units and sales per key (null if absent), emulating a full outer join in a single shuffle."""
    unioned = union_all(
        df.select(*key_columns, "units", "sales", lit(side).alias("side"))
        for side, df in sides.items()
    )
    aggregations = []
    for side in sides:
        is_side = col("side") == side
        for measure in ("units", "sales"):
            total = when(
                bool_or(is_side), sum_with_tolerance(measure, tolerance, where=is_side)
            )
            aggregations.append(
                total.alias(name_template.format(side=side, measure=measure))
            )
    return unioned.groupBy(*key_columns).agg(*aggregations)
