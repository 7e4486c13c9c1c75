"""Outlet master data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnotnull, lit, min_by

from panelcast.columns import OUTLET_KEY, PERIOD_COLUMNS, LOCATION_COLUMNS
from panelcast.functions.ordering import first_non_null, nulls_last
from panelcast.operators.joins import join_skewed, union_all

# The register's name columns, most reliable first.
NAME_COLUMNS = ["outlet_name", "alt_name"]


def unpivot_register_names(register: DataFrame) -> DataFrame:
    """Unpivot the register to one row per name (``hospital``), dropping rows with a null code or name."""
    id_columns = ["row_no", "pchc", *LOCATION_COLUMNS, "drug_income_k"]
    return register.unpivot(id_columns, NAME_COLUMNS, "name_source", "hospital").dropna(
        subset=["pchc", "hospital"]
    )


def build_outlet_name_map(register: DataFrame) -> DataFrame:
    """Return the register's first code and first non-null income for each name column, location and name."""
    return (
        unpivot_register_names(register)
        .groupBy("hospital", *LOCATION_COLUMNS, "name_source")
        .agg(
            min_by("pchc", "row_no").alias("pchc"),
            first_non_null("drug_income_k", col("row_no")),
        )
        .select("name_source", *LOCATION_COLUMNS, "hospital", "pchc", "drug_income_k")
    )


def get_outlet_codes(name_map: DataFrame) -> DataFrame:
    """Return the distinct outlet codes for each name and location, across all name columns."""
    return name_map.select(*LOCATION_COLUMNS, "hospital", "pchc").distinct()


def build_outlet_directory(combined: DataFrame, name_map: DataFrame) -> DataFrame:
    """Return the location, income and ``has_sales`` flag of every outlet in either input. Both must have ``mkt``.

    Reported values take precedence over the register, and primary names over alternate names. The province comes
    from the highest-priority row; every other attribute takes the first non-null value in priority order.
    """
    reported = (
        combined.select(*OUTLET_KEY, *PERIOD_COLUMNS, *LOCATION_COLUMNS)
        .distinct()
        .withColumn("priority", lit(0))
    )
    registered = name_map.withColumn(
        "priority", array_position(lit(NAME_COLUMNS), col("name_source"))
    )
    candidates = union_all([reported, registered]).withColumn(
        "rank", nulls_last("priority", *PERIOD_COLUMNS, *LOCATION_COLUMNS, "hospital")
    )
    return candidates.groupBy(*OUTLET_KEY).agg(
        min_by("province", "rank").alias("province"),
        *[
            first_non_null(name, col("rank"))
            for name in ("city", "district", "drug_income_k")
        ],
        (F.min("priority") == 0).alias("has_sales"),
    )


def has_location_and_income() -> Column:
    """Return whether a directory row has the full location and income required for the outlet universe."""
    return (
        isnotnull("province")
        & isnotnull("city")
        & isnotnull("district")
        & isnotnull("drug_income_k")
    )


def build_outlet_universe(directory: DataFrame, observed: DataFrame) -> DataFrame:
    """Return the outlets with a complete location and income. ``flag_sample`` is 1 for reporting outlets."""
    flagged = flag_reporting(directory.filter(has_location_and_income()), observed)
    return flagged.select(
        *OUTLET_KEY,
        *LOCATION_COLUMNS,
        "drug_income_k",
        col("reports").cast("int").alias("flag_sample"),
    )


def flag_reporting(df: DataFrame, observed: DataFrame) -> DataFrame:
    """Add a ``reports`` flag that is true if the row's outlet appears in the observed fact table."""
    reporting_outlets = (
        observed.select(*OUTLET_KEY).distinct().withColumn("reports", lit(True))
    )
    return join_skewed(df, reporting_outlets, OUTLET_KEY, "left").withColumn(
        "reports", isnotnull("reports")
    )
