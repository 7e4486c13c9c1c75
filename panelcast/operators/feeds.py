"""Normalize the province feed and the city CSV feed to a common purchase schema.

A purchase row has ``feed``, ``layout``, the period and location columns, ``hospital``, ``pack_id``, ``units`` and
``sales``, plus any passthrough columns given in ``keep``.
Every step up to :func:`deduplicate_purchases` also supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    get,
    inline,
    isnull,
    lit,
    lpad,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from panelcast.columns import SKU_DESCRIPTION_COLUMNS
from panelcast.functions.csv_records import split_record, unquote
from panelcast.functions.periods import quarter_of, year_of
from panelcast.functions.text import normalize_city, pad_pack_code, normalize_province
from panelcast.operators.joins import join_null_safe
from panelcast.settings import Settings

CITY_FIELDS = ["period", "hospital", "pfc", "units", "sales"]
PARSED_COLUMNS = ["ym", "hospital", "pfc", "units", "sales"]
LINE_STATUSES = ["ok", "header", "malformed", "bad_period", "bad_number"]

# Minimum share of rows for a sender or SKU alias to count as a hot key, and the number of salt buckets per hot key.
HOT_KEY_MIN_SHARE = 0.01
NUM_SALT_BUCKETS = 256

_NULL_TOKENS = ["", "NA", '""', '"NA"']
_HEADER_PREFIXES = ["period", "date"]
_DASHED_MONTH_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}\z"
_COMPACT_DATE_PATTERN = r"\A[0-9]{6}"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_city_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each raw line and typed values to the ``ok`` lines. Invalid lines never fail the job."""
    tokenized = _with_columns_evaluated_once(
        lines, split_record(col("raw_line")).alias("fields")
    )
    fields = {
        name: get("fields", position) for position, name in enumerate(CITY_FIELDS)
    }
    text_cols = [
        when(~field.isin(_NULL_TOKENS), unquote(field)).alias(name)
        for name, field in fields.items()
    ]

    period = col("period")
    is_monthly = col("layout") == "monthly"
    has_valid_period = when(is_monthly, period.rlike(_DASHED_MONTH_PATTERN)).otherwise(
        period.rlike(_COMPACT_DATE_PATTERN)
    )
    status = (
        when(~array_size("fields").eqNullSafe(len(CITY_FIELDS)), "malformed")
        .when(period.isin(_HEADER_PREFIXES), "header")
        .when(~has_valid_period.eqNullSafe(True), "bad_period")
        .when(
            ~col("units").rlike(_NUMBER_PATTERN) | ~col("sales").rlike(_NUMBER_PATTERN),
            "bad_number",
        )
        .otherwise("ok")
    )
    month = when(is_monthly, lpad(substring(period, 6, 2), 2, "0")).otherwise(
        substring(period, 5, 2)
    )
    typed_cols = {
        "ym": concat(year_of(period), month),
        "hospital": col("hospital"),
        "pfc": col("pfc"),
        "units": col("units").try_cast("double"),
        "sales": col("sales").try_cast("double"),
    }
    validated = _with_columns_evaluated_once(
        _with_columns_evaluated_once(tokenized, *text_cols), status.alias("status")
    )
    is_ok = col("status") == "ok"
    return validated.select(
        *lines.columns,
        "status",
        *[when(is_ok, typed_cols[name]).alias(name) for name in PARSED_COLUMNS],
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines whose status is not ``ok``, with the metadata needed to trace and fix them."""
    return parsed.filter(col("status") != "ok").select(
        "line_id", "file_name", "received_at", "raw_line", "status"
    )


def city_purchases(
    parsed: DataFrame, settings: Settings, keep: Sequence[Column] = ()
) -> DataFrame:
    """Map valid city feed lines to the purchase schema. The feed has no location, so ``settings`` supplies it."""
    return parsed.filter(col("status") == "ok").select(
        lit("city").alias("feed"),
        "layout",
        year_of("ym").alias("yr"),
        "ym",
        quarter_of("ym").alias("qtr"),
        lit(settings.city_feed_province).alias("province"),
        lit(settings.city_feed_city).alias("city"),
        lit(None).cast("string").alias("district"),
        "hospital",
        pad_pack_code("pfc").alias("pack_id"),
        "units",
        "sales",
        *keep,
    )


def province_purchases(
    feed: DataFrame,
    sku_aliases: DataFrame,
    settings: Settings,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Map the province feed to the purchase schema: one row per matching SKU alias, or one with a null ``pack_id``.

    Both inputs may be salted with :func:`salt_sku_aliases`.
    """
    join_keys = (
        [*SKU_DESCRIPTION_COLUMNS, "salt"]
        if "salt" in sku_aliases.columns
        else SKU_DESCRIPTION_COLUMNS
    )
    return join_null_safe(feed, sku_aliases, join_keys, "left").select(
        lit("province").alias("feed"),
        lit(None).cast("string").alias("layout"),
        col("yr").cast("string"),
        col("ym").cast("string"),
        "qtr",
        normalize_province("province").alias("province"),
        normalize_city("city", settings.capital).alias("city"),
        col("county").alias("district"),
        col("hospital_name").alias("hospital"),
        "pack_id",
        col("volume").alias("units"),
        col("amount").alias("sales"),
        *keep,
    )


def salt_sku_aliases(
    feed: DataFrame, sku_aliases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both inputs to spread the feed's hot SKU aliases. Only those aliases are replicated per salt."""
    alias_hash = xxhash64(*SKU_DESCRIPTION_COLUMNS).alias("spelling")
    num_salts = when(
        alias_hash.isin(
            feed.select(alias_hash)
            .freqItems(["spelling"], HOT_KEY_MIN_SHARE)
            .first()[0]
        ),
        NUM_SALT_BUCKETS,
    )
    row_hash = F.hash("hospital_name", "ym", "volume", "amount")
    return (
        feed.withColumn("salt", pmod(row_hash, num_salts.otherwise(1))),
        sku_aliases.withColumn(
            "salt", explode(sequence(lit(0), num_salts.otherwise(1) - 1))
        ),
    )


def filter_in_scope(
    purchases: DataFrame, market_packs: DataFrame, cities: DataFrame
) -> DataFrame:
    """Keep purchases in ``cities`` (which must be distinct), with one row per market (``mkt``) containing the pack."""
    return purchases.join(cities, "city").join(market_packs, "pack_id")


def deduplicate_purchases(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Drop exact duplicates (amounts included) if enabled, since senders repeat lines and resend uploads."""
    return purchases.distinct() if settings.drop_repeated_lines else purchases


def find_frequent_senders(province_feed: DataFrame) -> list[str | None]:
    """Return a small superset of the hospital names with at least ``HOT_KEY_MIN_SHARE`` of rows. Scans one column."""
    return province_feed.freqItems(["hospital_name"], HOT_KEY_MIN_SHARE).first()[0]


def join_outlet_codes(
    purchases: DataFrame,
    outlet_codes: DataFrame,
    hot_senders: Sequence[str | None] = (),
) -> DataFrame:
    """Left join ``pchc`` on name and location: one row per match in ``outlet_codes``, or one with a null code.

    The city feed has no districts, so its rows match same-named outlets in any district and take the matched district.

    Pass ``hot_senders`` when ``purchases`` is not aggregated. Their rows are salted by a hash that includes the
    amounts, and only their few entries in ``outlet_codes`` are replicated per salt.
    """
    is_city_feed = col("feed") == "city"
    join_condition = (
        (col("hospital") == col("listed_hospital"))
        & col("province").eqNullSafe(col("listed_province"))
        & col("city").eqNullSafe(col("listed_city"))
        & (is_city_feed | col("district").eqNullSafe(col("listed_district")))
    )
    left = purchases
    if hot_senders:
        num_salts = when(
            isnull("hospital") | col("hospital").isin(list(hot_senders)),
            NUM_SALT_BUCKETS,
        ).otherwise(1)
        left = left.withColumn(
            "salt", pmod(F.hash("ym", "pack_id", "units", "sales"), num_salts)
        )
        outlet_codes = outlet_codes.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        join_condition &= col("salt") == col("listed_salt")
    lookup = outlet_codes.withColumnsRenamed(
        {name: f"listed_{name}" for name in outlet_codes.columns if name != "pchc"}
    )
    return (
        left.join(lookup, join_condition, "left")
        .withColumn(
            "district",
            when(is_city_feed, col("listed_district")).otherwise(col("district")),
        )
        .select(*purchases.columns, "pchc")
    )


def _with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns through a generator so the optimizer cannot inline their expressions at every reference.

    Inlining would parse each line many times and generate methods too large for the JVM to compile.
    """
    return df.select("*", inline(array(struct(*columns))))
