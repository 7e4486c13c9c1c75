"""Select the first value per group by an explicit ordering, with partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, min_by, when


def nulls_last(*column_names: str) -> Column:
    """Build a struct sort key that orders by the given columns ascending, with nulls last."""
    struct_fields = ", ".join(
        f"`{name}` IS NULL AS `{name}_missing`, `{name}`" for name in column_names
    )
    return expr(f"struct({struct_fields})")


def first_non_null(column_name: str, sort_key: Column) -> Column:
    """Return a column's first non-null value per group, ordered by ``sort_key``, or null if there is none."""
    return min_by(column_name, when(isnotnull(column_name), sort_key)).alias(
        column_name
    )
