"""Period labels: years as ``2020``, months as ``202001`` and quarters as ``2020Q1``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    last_day,
    lit,
    make_date,
    substring,
    unix_seconds,
    when,
)

from panelcast.functions.numeric import as_column

SECONDS_PER_DAY = 86_400


def year_of(label: Column | str) -> Column:
    return substring(label, 1, 4)


def quarter_of(ym: Column | str) -> Column:
    """Convert a month label to a quarter label. Return only the year if the month is invalid."""
    suffixes = ", ".join(
        f"'{month:02d}', 'Q{(month + 2) // 3}'" for month in range(1, 13)
    )
    return concat(
        year_of(ym), coalesce(expr(f"map({suffixes})")[substring(ym, 5, 2)], lit(""))
    )


def is_quarter(label: Column | str) -> Column:
    """Check whether a label is exactly four digits followed by ``Q1`` to ``Q4``."""
    return as_column(label).rlike(r"\A[0-9]{4}Q[1-4]\z")


def quarter_index(label: Column | str) -> Column:
    """Convert a quarter label to an index that increases by one per calendar quarter."""
    return (
        year_of(label).try_cast("int") * 4 + substring(label, 6, 1).try_cast("int") - 1
    )


def shift_quarter(label: str, offset: int) -> str:
    """Shift a quarter label forward by ``offset`` quarters, or backward if ``offset`` is negative."""
    year, quarter = divmod(int(label[:4]) * 4 + int(label[5]) - 1 + offset, 4)
    return f"{year}Q{quarter + 1}"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as a ``YYYYMM`` integer."""
    day = utc_date(timestamp)
    return F.year(day) * 100 + F.month(day)


def start_of_month(ym: int) -> datetime:
    """Return the start of a ``YYYYMM`` month as a UTC datetime."""
    return datetime(*divmod(ym, 100), 1, tzinfo=UTC)


def month_end(ym: Column) -> Column:
    """Return the last day of a month given as a ``YYYYMM`` integer, or null if the month is invalid."""
    is_valid = ym.between(100_000, 999_999) & (ym % 100).between(1, 12)
    return when(
        is_valid, last_day(make_date(floor(ym / 100).cast("int"), ym % 100, lit(1)))
    )


def month_presence_flags(ym: Column, months: Sequence[object]) -> Column:
    """Aggregate a group into a boolean array that flags which of ``months`` have at least one row."""
    return array(*[bool_or(ym.eqNullSafe(month)) for month in months])
