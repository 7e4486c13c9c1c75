"""Helpers for order-insensitive comparison of Spark results with SQL results and expected rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.jobs import sql
from panelcast.sources.schemas import INPUT_SCHEMAS


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
    return connection


def fetch_sql_rows(input_dir: str, query_name: str) -> list[dict]:
    with connect(input_dir) as connection:
        return connection.sql(sql.build_query(query_name)).to_arrow_table().to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in _to_arrow(result).to_pylist()]


def assert_matches_sql(
    result: DataFrame | pa.Table, input_dir: str, query: str
) -> None:
    with connect(input_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = _to_arrow(result)
    assert actual.column_names == expected.column_names
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same multiset of rows, within floating-point tolerance."""
    actual_groups, expected_groups = (
        _group_by_exact_values(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows
        )
        for rows in (actual, expected)
    )
    unexpected, missing = [], []
    for key in actual_groups.keys() | expected_groups.keys():
        unmatched = expected_groups[key]
        for row in actual_groups[key]:
            match_index = next(
                (
                    i
                    for i, other in enumerate(unmatched)
                    if all(map(_is_close, row, other))
                ),
                None,
            )
            if match_index is None:
                unexpected.append(row)
            else:
                del unmatched[match_index]
        missing += unmatched
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; {len(missing)} missing rows, such as {missing[:2]}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _group_by_exact_values(rows: Iterable[Sequence]) -> dict[str, list[Sequence]]:
    groups = defaultdict(list)
    for row in rows:
        groups[
            repr(
                [
                    float if isinstance(value, float) else _normalize_value(value)
                    for value in row
                ]
            )
        ].append(row)
    return groups


def _normalize_value(value: object) -> object:
    return (
        value.timestamp()
        if hasattr(value, "timestamp")
        else len(value) if isinstance(value, list) else value
    )


def _is_close(one: object, other: object) -> bool:
    return (
        math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-9)
        if isinstance(one, float)
        else one == other
    )
