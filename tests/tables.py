"""Helpers for building test input directories. All names, places and figures in the tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast.sources.schemas import INPUT_SCHEMAS, get_declared_schema

AUDIT_MEASURE_COLUMNS = [
    f"y{y}q{q}_{m}"
    for y in (2018, 2019, 2020)
    for q in (1, 2, 3, 4)
    for m in ("unit", "renminbi")
]
NON_NULLABLE_COLUMNS = {
    "received_at",
    "file_name",
    "layout",
    "raw_line",
    "source_file",
    "list_name",
    "channel",
    "kind",
}
ROW_NUMBER_COLUMNS = {"line_id", "row_no", "rule_no"}


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to Parquet using the input table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows),
            to_arrow_schema(get_declared_schema(table_name, AUDIT_MEASURE_COLUMNS)),
        ),
        path,
    )


def read_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def write_inputs(
    target_dir: Path, template_dir: str | None = None, **tables: Sequence[Mapping]
) -> str:
    """Write all input tables and return the directory. Omitted tables come from ``template_dir`` or are left empty."""
    for table_name in INPUT_SCHEMAS:
        rows = (
            tables[table_name]
            if table_name in tables
            else read_rows(template_dir, table_name) if template_dir else []
        )
        write_rows(target_dir / f"{table_name}.parquet", table_name, rows)
    return str(target_dir)


def utc(month: int, day: int = 15, hour: int = 12) -> datetime:
    return datetime(2020, month, day, hour, tzinfo=UTC)


def write_corrupted_copy(input_dir: str, target_dir: Path) -> str:
    """Copy the input tables, injecting nulls, empty strings, zeros, negative numbers, duplicates and hot keys."""
    rng = random.Random(7)
    tables = {
        table_name: read_rows(input_dir, table_name) for table_name in INPUT_SCHEMAS
    }

    hot_keys = {
        "province_feed": ["hospital_name", "province", "city", "county"],
        "delivery_history": ["pack_id"],
    }
    for table_name, key_columns in hot_keys.items():
        for row in tables[table_name][::3]:
            row.update(
                {column: tables[table_name][0][column] for column in key_columns}
            )

    for table_name, rows in tables.items():
        protected_columns = (
            NON_NULLABLE_COLUMNS
            | ROW_NUMBER_COLUMNS
            | {"mkt" if table_name == "delivery_history" else "area_id"}
        )
        for row in rows:
            for column, value in row.items():
                if (
                    column not in protected_columns
                    and row.get("kind") != "target_city"
                    and rng.random() < 0.02
                ):
                    row[column] = rng.choice(_get_corrupted_values(value))
        if not ROW_NUMBER_COLUMNS & set(rows[0]):
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)

    # Give one city's panel zero income, which makes its slopes infinite, and give another city negative incomes.
    hospital_names = {row["hospital_name"] for row in tables["province_feed"]}
    hospital_names.discard(None)
    reporting_outlets = {
        row["pchc"]
        for row in tables["outlet_register"]
        if hospital_names & {row["outlet_name"], row["alt_name"]}
    }
    for row in tables["outlet_covariates"]:
        if row["city"] == "荻川" and row["pchc"] in reporting_outlets:
            row["est_income"] = 0.0
        elif row["city"] == "榕湾" and row["est_income"] and rng.random() < 0.6:
            row["est_income"] = -abs(row["est_income"])
    extra_rules = [
        {"kind": "segment", "province": "江漪", "city": "荻川", "seg": 9},
        {"kind": "factor", "mkt": "CA", "seg": 9, "rule_value": 0.8},
        {"kind": "factor", "mkt": "CA", "seg": 5, "rule_value": -1.0},
        {
            "kind": "price_override",
            "city": "杏洲",
            "qtr": "2020Q2",
            "pack_id": "4957442",
            "rule_value": 0.0,
        },
        {
            "kind": "price_override",
            "city": "杏洲",
            "qtr": "2020Q2",
            "pack_id": "4957442",
            "rule_value": 9.0,
        },
    ]
    tables["market_rules"] += [
        {"rule_no": 1000 + i, **rule} for i, rule in enumerate(extra_rules)
    ]
    return write_inputs(target_dir, **tables)


def _get_corrupted_values(value: object) -> list:
    if isinstance(value, str):
        return [None, None, "", f"{value} "]
    return [None] if value is None else [None, value * 0, -value]
