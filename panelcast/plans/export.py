"""Export the delivery as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, octet_length, sha2, url_encode, when

from panelcast.operators.delivery import compute_control_totals
from panelcast.sources import files
from panelcast.sources.delimited import read_delimited, write_delimited
from panelcast.sources.outputs import Outputs
from panelcast.sources.schemas import INPUT_SCHEMAS

# File systems limit names to 255 bytes, and Spark's escaping can triple a value's length.
MAX_PARTITION_VALUE_BYTES = 80


def export_delivery(delivery: DataFrame, outputs: Outputs) -> DataFrame:
    """Write CSV files partitioned by market and city, and return control totals computed from the written files.

    Market and city are also kept as columns in every file, with empty strings treated as null. Rebalancing coalesces
    a small partition into one file and splits a large partition across tasks.
    """
    spark = delivery.sparkSession
    path = outputs.path("export", "delivery")
    normalised = delivery.withColumns(
        {name: nullif(name, lit("")) for name in ("mkt", "city")}
    )
    encode = col if files.supports_unicode_names(spark, path) else url_encode
    partition_columns = {
        "market": _hash_if_too_long(encode("mkt")),
        "place": _hash_if_too_long(encode("city")),
    }
    write_delimited(
        normalised.withColumns(partition_columns).hint("rebalance", *partition_columns),
        path,
        folders=list(partition_columns),
    )
    return compute_control_totals(
        read_delimited(spark, path, INPUT_SCHEMAS["delivery_history"])
    )


def _hash_if_too_long(value: Column) -> Column:
    return when(
        octet_length(value) > MAX_PARTITION_VALUE_BYTES, sha2(value, 256)
    ).otherwise(value)
