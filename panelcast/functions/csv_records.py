"""Strict RFC 4180 record parsing. ``from_csv`` repairs stray quotes, so it can't detect malformed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_record(line: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the quoting is malformed."""
    needs_no_quoting = ~line.rlike(r'["\r\n]')
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(needs_no_quoting, split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
