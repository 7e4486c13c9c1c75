import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from panelcast.functions import numeric, ordering, periods, text
from panelcast.settings import Settings
from tests.tables import utc


def check(table, schema, expression, cases):
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    assert [
        row[0] for row in table(schema, *inputs).select(expression).collect()
    ] == list(cases.values())


def test_pack_codes_are_zero_padded_without_truncation(table):
    cases = {
        "12": "0000012",
        "1234567": "1234567",
        "12345678": "12345678",
        "": "0000000",
        None: None,
    }
    check(table, "code string", text.pad_pack_code("code"), cases)


def test_normalizes_province_and_city_names(table):
    check(
        table,
        "name string",
        text.normalize_province("name"),
        {"溪原省": "溪原", "岚京市": "岚京", None: None},
    )
    check(
        table,
        "name string",
        text.normalize_city("name", "岚京"),
        {"市辖区": "岚京", "蚕市桥市": "蚕桥", "省城": "省城"},
    )


def test_strips_owner_suffix_and_trailing_whitespace_from_product_names(table):
    cases = {
        " OSTEVANE D \t　 ORV": " OSTEVANE D",
        "AB": "",
        "𠀀𠀀𠀀𠀀": "𠀀",
        None: None,
    }
    check(table, "name string", text.trim_end(text.strip_owner_suffix("name")), cases)


def test_quarter_labels(table):
    cases = {
        "202001": "2020Q1",
        "202006": "2020Q2",
        "202012": "2020Q4",
        "202013": "2020",
        "202000": "2020",
        None: None,
    }
    check(table, "ym string", periods.quarter_of("ym"), cases)
    check(
        table,
        "q string",
        periods.is_quarter("q"),
        {"2020Q4": True, "2020Q5": False, "2020Q1\n": False},
    )
    assert [periods.shift_quarter("2019Q4", offset) for offset in (1, -4, -7)] == [
        "2020Q1",
        "2018Q4",
        "2018Q1",
    ]


def test_dates_use_utc(table):
    check(
        table,
        "at timestamp",
        periods.utc_month("at"),
        {utc(1, 31, 23): 202001, utc(2, 1, 0): 202002},
    )
    cases = {
        202002: date(2020, 2, 29),
        202013: None,
        20201: None,
        -202001: None,
        None: None,
    }
    check(table, "ym int", periods.month_end(col("ym")), cases)


def test_safe_divide_handles_zero_null_and_infinity(table):
    inf = math.inf
    cases = {
        (5, 2): 2.5,
        (5, 0): inf,
        (-5, 0): -inf,
        (0, 0): None,
        (None, 0): None,
        (5, inf): 0.0,
        (inf, inf): None,
    }
    check(table, "a double, b double", numeric.safe_divide("a", "b"), cases)


def test_round_half_even_tolerates_floating_point_error(table):
    cases = {
        0.125: 0.12,
        0.1250000001: 0.12,
        2.675: 2.68,
        0.126: 0.13,
        math.inf: math.inf,
    }
    check(table, "x double", numeric.round_half_even("x", 2), cases)


def test_sum_with_tolerance_returns_zero_for_null_or_near_zero_sums(table):
    df = table("k int, x double", (1, None), (2, 0.1), (2, 0.2), (2, -0.3), (3, -4.0))
    assert dict(
        df.groupBy("k").agg(numeric.sum_with_tolerance("x", 1e-9)).collect()
    ) == {1: 0.0, 2: 0.0, 3: -4.0}


def test_first_non_null_with_nulls_last_ordering(table):
    df = table(
        "ym string, city string",
        (None, "z"),
        ("202001", None),
        ("202002", "x"),
        ("202003", "a"),
    )
    assert (
        df.agg(ordering.first_non_null("city", ordering.nulls_last("ym"))).first()[0]
        == "x"
    )


def test_settings_derive_periods_and_round_trip_through_json():
    settings = Settings(base_year=2020, target_year=2021, quarters=(3,))
    assert settings.target_months == ["202107", "202108", "202109"]
    assert settings.reviewed_quarters == [
        "2020Q1",
        "2020Q2",
        "2020Q3",
        "2020Q4",
        "2021Q1",
        "2021Q2",
        "2021Q3",
    ]
    assert Settings.from_json(settings.to_json()).to_json() == settings.to_json()


@pytest.mark.parametrize(
    "wrong",
    [{"quarters": (1, 3)}, {"quarters": ()}, {"base_year": 2020}, {"neighbours": 0}],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
