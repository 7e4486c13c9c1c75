"""Load and validate the tables in an input directory."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import delimited, files
from panelcast.sources.rules import MarketRules
from panelcast.sources.schemas import SchemaError, validate_schema, get_declared_schema
from panelcast.workspace import Limits, run_concurrently

TEXT_SEPARATORS = {"csv": ",", "txt": "|"}


class Inputs:
    """A catalog of input tables, each a file or directory named ``<table>.parquet``, ``.csv`` or ``.txt``.

    ``inputs["sku_lookup"]`` validates the table against its declared schema and reads only the declared columns.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def check(self, *tables: str) -> None:
        """Open tables concurrently so that a missing table or schema mismatch fails the job early."""
        run_concurrently(
            self.spark,
            *[
                partial(self.__getitem__, table)
                for table in tables
                if table not in self._opened
            ],
        )

    def has(self, table: str) -> bool:
        return any(self._paths(table))

    def path(self, table: str) -> str:
        if path := next(self._paths(table), None):
            return path
        raise SchemaError(f"{table}: no such table in {self.folder}")

    def is_small(self, table: str) -> bool:
        """Return whether the table is small enough on disk for any subset of it to be broadcast."""
        return (
            files.get_size_in_bytes(self.spark, self.path(table))
            <= Limits.of(self.spark).broadcast_bytes
        )

    @cached_property
    def rules(self) -> MarketRules:
        return MarketRules(self["market_rules"], small=self.is_small("market_rules"))

    def _paths(self, table: str) -> Iterator[str]:
        candidate_paths = (
            f"{self.folder}/{table}.{extension}"
            for extension in ("parquet", *TEXT_SEPARATORS)
        )
        return (path for path in candidate_paths if files.exists(self.spark, path))

    def _open(self, table: str) -> DataFrame:
        path = self.path(table)
        separator = TEXT_SEPARATORS.get(path.rpartition(".")[2])
        if separator:
            header = delimited.read_header_names(self.spark, path, separator)
            schema = get_declared_schema(table, header)
            if header != schema.names:
                raise SchemaError(
                    f"{table}: the header is {header}, expected {schema.names}"
                )
            return delimited.read_delimited(self.spark, path, schema, separator)
        raw_df = self.spark.read.parquet(path)
        schema = get_declared_schema(table, raw_df.columns)
        validate_schema(table, raw_df.schema, schema)
        return raw_df.selectExpr(
            *[
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in schema
            ]
        )
