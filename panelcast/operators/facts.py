"""Build the monthly fact tables per outlet and pack: observed in the target period, and reported for the base year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    first,
    isnotnull,
    struct,
    when,
)

from panelcast.columns import OUTLET_KEY, PERIOD_COLUMNS, LOCATION_COLUMNS
from panelcast.functions.numeric import ROW_TOLERANCE, sum_with_tolerance
from panelcast.functions.periods import quarter_of, year_of
from panelcast.functions.text import normalize_city, pad_pack_code, normalize_province
from panelcast.operators.feeds import join_outlet_codes
from panelcast.settings import Settings

# Grouping key for aggregating a sender's purchase lines.
SENDER_CELL_KEY = [
    "hospital",
    "pack_id",
    *PERIOD_COLUMNS,
    *LOCATION_COLUMNS,
    "mkt",
    "feed",
]


def repartition_by_sender_key(purchases: DataFrame) -> DataFrame:
    """Nest the sender key columns in a ``cell`` struct and repartition by it.

    Deduplication and aggregation share this one shuffle. Month and pack are in the key, which limits sender skew.
    """
    return _with_struct_key(purchases, SENDER_CELL_KEY).repartition("cell")


def aggregate_by_reported_location(
    purchases: DataFrame, outlet_codes: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return monthly totals and a ``lines`` count per outlet, reported location and pack, dropping unmapped senders.

    Lines are aggregated per sender before the lookup and per outlet after it. This prevents downstream skew from
    senders with many lines and from outlet codes with many names.
    ``purchases`` may come from :func:`repartition_by_sender_key`.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("units", "sales")]
    output_columns = ["cell.*", *extra_keys, "units", "sales", "lines"]
    keyed_lines = (
        purchases
        if "cell" in purchases.columns
        else _with_struct_key(purchases, SENDER_CELL_KEY)
    )
    sender_totals = (
        keyed_lines.groupBy("cell", *extra_keys)
        .agg(*sum_exprs, count("*").alias("lines"))
        .select(output_columns)
    )
    matched = join_outlet_codes(
        sender_totals, outlet_codes.hint("shuffle_hash")
    ).filter(isnotnull("pchc"))
    outlet_groups = _with_struct_key(
        matched, ["pchc", "pack_id", *PERIOD_COLUMNS, *LOCATION_COLUMNS, "mkt"]
    ).groupBy("cell", *extra_keys)
    return outlet_groups.agg(*sum_exprs, F.sum("lines").alias("lines")).select(
        output_columns
    )


def resolve_outlet_locations(outlet_totals: DataFrame) -> DataFrame:
    """Assign each outlet its earliest non-null province, city and district, resolving each column independently."""
    ordered_window = Window.partitionBy(*OUTLET_KEY).orderBy(
        *map(asc_nulls_last, ["ym", *LOCATION_COLUMNS])
    )
    outlet_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return outlet_totals.withColumns(
        {
            name: first(name, ignorenulls=True).over(outlet_window)
            for name in LOCATION_COLUMNS
        }
    )


def observed_fact(outlet_totals: DataFrame) -> DataFrame:
    """Sum units and sales per market, month, outlet and pack, with one location per outlet."""
    grouped = _with_struct_key(
        resolve_outlet_locations(outlet_totals), [*PERIOD_COLUMNS, *LOCATION_COLUMNS]
    ).groupBy("mkt", "cell", "pchc", "pack_id")
    return grouped.agg(*sum_net_measures()).select(
        "mkt", "cell.*", "pchc", "pack_id", "units", "sales"
    )


def select_base_year_lines(feed: DataFrame, settings: Settings) -> DataFrame:
    """Select the base-year rows that have an outlet and a product, and map them to the fact schema."""
    ym = col("ym")
    cleaned = feed.filter(isnotnull("prd_desc")).select(
        year_of(ym).alias("yr"),
        ym,
        when(ym.isin(settings.base_year_months), quarter_of(ym))
        .otherwise(str(settings.base_year))
        .alias("qtr"),
        normalize_province("province").alias("province"),
        normalize_city("city").alias("city"),
        "district",
        coalesce("pchc", "pchc_v2").alias("pchc"),
        pad_pack_code("pfc").alias("pack_id"),
        "units",
        col("amount").alias("sales"),
    )
    return cleaned.filter(isnotnull("pchc"))


def build_base_year_fact(lines: DataFrame) -> DataFrame:
    """Sum units and sales per market, month, location, outlet and pack.

    This grain is nearly as fine as the input, so coarser aggregations read the lines directly to avoid a shuffle.
    """
    return lines.groupBy(
        "mkt", *PERIOD_COLUMNS, *LOCATION_COLUMNS, "pchc", "pack_id"
    ).agg(*sum_net_measures())


def sum_net_measures() -> list[Column]:
    """Return sum expressions for units and sales that yield exactly 0 where purchases and returns cancel out."""
    return [
        sum_with_tolerance(name, ROW_TOLERANCE).alias(name)
        for name in ("units", "sales")
    ]


def _with_struct_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Nest ``key_columns`` in a ``cell`` struct, which an aggregation copies and compares as a single value."""
    return df.withColumn("cell", struct(*key_columns)).drop(*key_columns)
