"""Plain SQL (DuckDB dialect) reference implementations of the jobs that produce exact results.

The queries read the input tables and follow each method's definition literally, using dense grids and all-pairs
joins with none of the Spark code's optimizations. The tests compare the two implementations. A SQL file can select
from another by name.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from importlib.resources import files

_SQL_FILES = {
    path.name.removesuffix(".sql"): path
    for path in files(__name__).iterdir()
    if path.name.endswith(".sql")
}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def build_query(name: str, existing_tables: Collection[str] = ()) -> str:
    """Build a single query for ``name``, with the files it depends on as common table expressions (CTEs).

    Dependencies listed in ``existing_tables`` are omitted and read from tables of the same name instead.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if (
                source in _SQL_FILES
                and source not in ctes
                and source not in existing_tables
            ):
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
