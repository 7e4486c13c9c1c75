"""Normalization of codes, locations and product names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    left,
    length,
    lit,
    lpad,
    regexp_replace,
    replace,
    when,
)

from panelcast.functions.numeric import as_column

PACK_CODE_WIDTH = 7
OWNER_SUFFIX_LENGTH = 3

# Administrative suffixes for "province" and "city", and the placeholder city that platforms report for the capital.
PROVINCE_SUFFIXES = "省市"
CITY_SUFFIX = "市"
CAPITAL_PLACEHOLDER = "市辖区"


def pad_pack_code(code: Column | str) -> Column:
    """Left-pad a pack code with zeros. Unlike plain ``lpad``, this doesn't truncate longer codes."""
    return lpad(code, greatest(length(code), lit(PACK_CODE_WIDTH)), "0")


def normalize_province(province: Column | str) -> Column:
    """Remove the administrative suffix characters from a province name."""
    for suffix in PROVINCE_SUFFIXES:
        province = replace(province, lit(suffix))
    return province


def normalize_city(city: Column | str, capital: str | None = None) -> Column:
    """Remove ``CITY_SUFFIX`` from a city name. If ``capital`` is given, it replaces ``CAPITAL_PLACEHOLDER``."""
    cleaned = replace(city, lit(CITY_SUFFIX))
    return (
        cleaned
        if capital is None
        else when(as_column(city) == CAPITAL_PLACEHOLDER, capital).otherwise(cleaned)
    )


def strip_owner_suffix(description: Column | str) -> Column:
    """Remove the trailing owner code from a market audit product description."""
    return left(description, length(description) - OWNER_SUFFIX_LENGTH)


def trim_end(text: Column) -> Column:
    """Strip trailing Unicode whitespace; ``rtrim`` only strips ASCII spaces."""
    return regexp_replace(text, r"(?U)(?<!\s)\s++\z", "")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def lookup_value(key: Column | str, mapping: Mapping, default: object = None) -> Column:
    """Look up ``key`` in a small mapping. Return ``default`` if the key is null or not found."""
    result = lit(default)
    for mapping_key, value in mapping.items():
        result = when(as_column(key) == mapping_key, value).otherwise(result)
    return result
