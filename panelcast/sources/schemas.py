"""Declared schemas of the input tables. Codes are always strings to preserve leading zeros."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from panelcast.columns import (
    DELIVERY_DIMENSIONS,
    MEASURE_COLUMNS,
    LOCATION_COLUMNS,
    SKU_DESCRIPTION_COLUMNS,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()

# Source types accepted for each declared type. String columns reject numeric types, which have lost leading zeros.
COMPATIBLE_TYPES = {
    TEXT: StringType,
    INT: IntegralType,
    LONG: IntegralType,
    DOUBLE: FractionalType,
    INSTANT: TimestampType,
}

# The audit table has one column per quarter and measure, such as y2020q1_unit, so each new quarter adds two columns.
AUDIT_MEASURE_PATTERN = re.compile(
    r"y(?P<year>[0-9]{4})q(?P<quarter>[1-4])_(?P<measure>unit|renminbi)", re.IGNORECASE
)
AUDIT_ATTRIBUTE_COLUMNS = [
    "pack_id",
    "corp_id",
    "corp_desc",
    "mnf_type",
    "mnftype_desc",
    "mnf_desc",
    "atc3_code",
    "atc4_code",
    "molecule_desc",
    "prd_desc",
    "pck_desc",
]


class SchemaError(ValueError):
    """Raised when an input table is missing, lacks a declared column or has an incompatible column type."""


def _build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from ``(name, type)`` pairs or bare names, which default to string columns."""
    return StructType(
        [
            StructField(c, TEXT) if isinstance(c, str) else StructField(*c)
            for c in columns
        ]
    )


INPUT_SCHEMAS = {
    "province_feed": _build_schema(
        "hospital_name",
        ("yr", INT),
        "qtr",
        ("ym", INT),
        "province",
        "city",
        "county",
        *SKU_DESCRIPTION_COLUMNS,
        ("volume", DOUBLE),
        ("amount", DOUBLE),
        ("received_at", INSTANT),
    ),
    "city_feed_lines": _build_schema(
        ("line_id", LONG), "file_name", "layout", "raw_line", ("received_at", INSTANT)
    ),
    "base_year_feed": _build_schema(
        "pchc",
        "pchc_v2",
        "source_file",
        "ym",
        *LOCATION_COLUMNS,
        "pfc",
        "prd_desc",
        ("units", DOUBLE),
        ("amount", DOUBLE),
    ),
    "outlet_register": _build_schema(
        ("row_no", LONG),
        "pchc",
        *LOCATION_COLUMNS,
        "outlet_name",
        "alt_name",
        ("drug_income_k", DOUBLE),
    ),
    "outlet_covariates": _build_schema(
        "pchc", "province", "city", ("est_income", DOUBLE)
    ),
    "outlet_outliers": _build_schema("pchc", "list_name", "mkt"),
    "sku_lookup": _build_schema(*SKU_DESCRIPTION_COLUMNS, "pack_id"),
    "pack_reference": _build_schema(
        "pack_id", "nfc123_code", ("pack_size", DOUBLE), "local_name"
    ),
    "pack_molecules": _build_schema("pack_id", ("molecule_id", LONG), "molecule_desc"),
    "market_audit": _build_schema(*AUDIT_ATTRIBUTE_COLUMNS),
    "delivery_history": _build_schema(
        *DELIVERY_DIMENSIONS, *[(name, DOUBLE) for name in MEASURE_COLUMNS]
    ),
    "market_rules": _build_schema(
        ("rule_no", LONG),
        "kind",
        *LOCATION_COLUMNS,
        "pack_id",
        "qtr",
        "mkt",
        ("seg", INT),
        ("rule_value", DOUBLE),
    ),
    "base_year_delivery": _build_schema(
        ("area_id", LONG), "province", "city", "qtr", "pack_id", ("sales", DOUBLE)
    ),
    "molecule_dictionary": _build_schema(("molecule_id", LONG), "molecule_desc"),
}


def get_declared_schema(table: str, source_columns: Sequence[str]) -> StructType:
    """Return the read schema for ``table``. For the audit table, add the quarterly measures in ``source_columns``."""
    measures = [
        name
        for name in source_columns
        if table == "market_audit" and AUDIT_MEASURE_PATTERN.fullmatch(name)
    ]
    return StructType(
        [*INPUT_SCHEMAS[table], *[StructField(name, DOUBLE) for name in measures]]
    )


def validate_schema(
    table: str, actual_schema: StructType, declared_schema: StructType
) -> None:
    """Raise a single ``SchemaError`` listing all missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {column.name: column.dataType for column in actual_schema}
    errors = []
    for column in declared_schema:
        if column.name not in actual_types:
            errors.append(f"column {column.name} is missing")
        elif not isinstance(
            actual_types[column.name], COMPATIBLE_TYPES[column.dataType]
        ):
            actual = actual_types[column.name].simpleString()
            expected = column.dataType.simpleString()
            errors.append(f"column {column.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
