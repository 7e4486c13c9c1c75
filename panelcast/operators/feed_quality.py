"""Data quality checks for the feeds and lookup tables, with the sales affected by each issue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from panelcast.columns import OUTLET_KEY, LOCATION_COLUMNS, SKU_DESCRIPTION_COLUMNS
from panelcast.functions.numeric import sum_or_zero
from panelcast.operators.facts import resolve_outlet_locations
from panelcast.operators.feeds import join_outlet_codes, deduplicate_purchases
from panelcast.operators.joins import join_null_safe, bloom_prefilter, union_all
from panelcast.settings import Settings

SENDER = ["feed", *LOCATION_COLUMNS, "hospital"]


def get_province_defect_checks() -> dict[str, Column]:
    """Return the defect conditions for raw province rows, keyed by name. A null result is treated as false."""
    yr = col("yr")
    qtr = col("qtr")
    volume = col("volume")
    amount = col("amount")
    month = col("ym") - yr.cast("long") * 100
    expected_qtr = concat(yr.cast("string"), lit("Q"), ceil(month / 3).cast("string"))

    def is_blank(name: str) -> Column:
        return isnull(name) | (col(name) == "")

    return {
        "bad_period": ~(month.between(1, 12) & (qtr == expected_qtr)).eqNullSafe(True),
        "missing_outlet": is_blank("hospital_name"),
        "missing_place": is_blank("province") | is_blank("city") | is_blank("county"),
        "missing_measure": volume.isNull() | amount.isNull(),
        "negative": (volume < 0) | (amount < 0),
        "amount_without_volume": (volume == 0) & (amount != 0),
        "volume_without_amount": (amount == 0) & (volume != 0),
    }


def find_defective_rows(feed: DataFrame) -> DataFrame:
    """Return the province rows that fail any check, with the failed checks listed in ``defects``."""
    defects = array_compact(
        array(
            *[
                when(condition, name)
                for name, condition in get_province_defect_checks().items()
            ]
        )
    )
    return feed.filter(greatest(*get_province_defect_checks().values())).withColumn(
        "defects", defects
    )


def count_defects(feed: DataFrame) -> DataFrame:
    """Count failed and total rows per source province and month, for each defect that occurs."""
    count_exprs = [
        struct(lit(name).alias("defect"), count_if(condition).alias("failed_rows"))
        for name, condition in get_province_defect_checks().items()
    ]
    monthly_counts = feed.groupBy("province", "ym").agg(
        array(*count_exprs).alias("counts"), count("*").alias("total_rows")
    )
    return monthly_counts.select(
        "province", "ym", inline("counts"), "total_rows"
    ).filter(col("failed_rows") > 0)


def summarize_feed_duplicates(feed: DataFrame) -> DataFrame:
    """Summarize the province rows removed by deduplication, separating resent rows from same-upload duplicates."""
    dedup_key = [name for name in feed.columns if name != "received_at"]
    line_counts = (
        feed.groupBy(*dedup_key, "received_at")
        .count()
        .groupBy(*dedup_key)
        .agg(
            F.sum("count").alias("copies"),
            min_by("count", "received_at").alias("first_copies"),
        )
    )
    copies = col("copies")
    first_upload_copies = col("first_copies")
    return line_counts.groupBy("province", "city", "ym").agg(
        F.sum(copies).alias("total_rows"),
        count("*").alias("distinct_lines"),
        F.sum(first_upload_copies - 1).alias("same_upload_rows"),
        F.sum(copies - first_upload_copies).alias("resent_rows"),
        sum_or_zero(col("amount") * copies).alias("total_amount"),
        sum_or_zero(col("amount") * (copies - 1)).alias("removed_amount"),
    )


def build_feed_loss_funnel(
    purchases: DataFrame,
    outlet_codes: DataFrame,
    base_feed: DataFrame,
    market_packs: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Aggregate row counts, units and sales by feed and ingestion outcome: the first drop reason, or ``kept``."""
    flagged = _flag_matching_keys(
        _flag_matching_keys(purchases, market_packs, "pack_id", "in_market"),
        cities,
        "city",
        "in_cities",
    )
    out_of_scope_reason = (
        when(~col("in_cities"), "outside_cities")
        .when(isnull("pack_id"), "no_pack")
        .when(~col("in_market"), "outside_market")
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("units", "sales")]
    sender_groups = flagged.groupBy(
        "hospital", *LOCATION_COLUMNS, "feed", out_of_scope_reason.alias("fate")
    )
    sender_totals = join_outlet_codes(
        sender_groups.agg(count("*").alias("row_count"), *sum_exprs), outlet_codes
    )
    outcome = coalesce("fate", when(isnull("pchc"), "no_outlet").otherwise("kept"))
    base_drop_reason = when(coalesce("pchc", "pchc_v2").isNull(), "no_outlet").when(
        isnull("prd_desc"), "no_pack"
    )
    combined = sender_totals.select(
        "feed", outcome.alias("fate"), "row_count", "units", "sales"
    ).union(
        base_feed.select(
            lit("base_year"),
            base_drop_reason.otherwise("kept"),
            lit(1),
            "units",
            "amount",
        )
    )
    return combined.groupBy("feed", "fate").agg(
        F.sum("row_count").alias("row_count"), *sum_exprs
    )


def find_unmapped_senders(purchases: DataFrame, outlet_codes: DataFrame) -> DataFrame:
    """Return the distinct senders whose name and location match no outlet code."""
    return (
        join_outlet_codes(purchases.select(*SENDER).distinct(), outlet_codes)
        .filter(isnull("pchc"))
        .drop("pchc")
    )


def summarize_unmapped_outlets(
    purchases: DataFrame,
    unmapped_senders: DataFrame,
    market_packs: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Summarize dropped lines and sales per unmapped sender. A Bloom filter keeps the deduplication shuffle small."""
    candidate_lines = deduplicate_purchases(
        bloom_prefilter(purchases, unmapped_senders, SENDER), settings
    )
    sender_groups = _flag_matching_keys(
        candidate_lines, market_packs, "pack_id", "in_market"
    ).groupBy(*SENDER)
    totals = sender_groups.agg(
        count("*").alias("row_count"),
        F.min("ym").alias("first_ym"),
        F.max("ym").alias("last_ym"),
        sum_or_zero("sales").alias("sales"),
        sum_or_zero("sales", where=col("in_market")).alias("market_sales"),
    )
    return join_null_safe(totals, unmapped_senders, SENDER)


def unresolved_skus(feed: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return the feed's spellings that map to zero or multiple packs, with the ``reason`` and the amount affected."""
    feed_totals = feed.groupBy(*SKU_DESCRIPTION_COLUMNS).agg(
        count("*").alias("row_count"), sum_or_zero("amount").alias("amount")
    )
    packs_per_spelling = spellings.groupBy(*SKU_DESCRIPTION_COLUMNS).agg(
        count("pack_id").alias("packs")
    )
    pack_count = col("packs")
    reason = (
        when(pack_count.isNull(), "not_listed")
        .when(pack_count == 0, "no_code")
        .when(pack_count > 1, "ambiguous")
    )
    joined = join_null_safe(
        feed_totals, packs_per_spelling, SKU_DESCRIPTION_COLUMNS, "left"
    )
    return joined.select(
        *SKU_DESCRIPTION_COLUMNS, reason.alias("reason"), "row_count", "amount"
    ).dropna(subset="reason")


def find_key_conflicts(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys in lookup tables. Each lookup must contain only its key columns, with one row per entry."""
    keys = union_all(
        lookup.select(
            lit(name).alias("lookup_name"),
            array(*[col(column).cast("string") for column in lookup.columns]).alias(
                "key"
            ),
        )
        for name, lookup in lookups.items()
    )
    duplicate_keys = (
        keys.groupBy("lookup_name", "key")
        .agg(count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    return duplicate_keys.select(
        "lookup_name", array_join("key", "|", "").alias("key_text"), "entries"
    )


def find_outlet_location_conflicts(outlet_totals: DataFrame) -> DataFrame:
    """Find outlets that report multiple locations, with the lines and sales ingestion reassigns to the resolved one."""
    location = struct(*LOCATION_COLUMNS)
    resolved = resolve_outlet_locations(outlet_totals.withColumn("reported", location))
    is_reassigned = col("reported") != location
    outlets = resolved.groupBy(*OUTLET_KEY, *LOCATION_COLUMNS).agg(
        count_distinct("reported").alias("places"),
        F.sum(when(is_reassigned, col("lines"))).alias("moved_rows"),
        sum_or_zero("sales", where=is_reassigned).alias("moved_sales"),
    )
    return outlets.filter(col("places") > 1).select(
        "pchc", "places", *LOCATION_COLUMNS, "moved_rows", "moved_sales"
    )


def _flag_matching_keys(
    df: DataFrame, distinct_keys: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    flagged_keys = distinct_keys.select(join_key, lit(True).alias(flag_column))
    return df.join(flagged_keys, join_key, "left").withColumn(
        flag_column, isnotnull(flag_column)
    )
