import math
from dataclasses import replace

from pyspark.sql.functions import col, lit

from panelcast.columns import FACT_COLUMNS
from panelcast.jobs import sql
from panelcast.operators import imputation, panel
from panelcast.settings import DEFAULT_SETTINGS
from tests.compare import assert_rows_equal, connect


def test_knn_weights_decrease_with_distance_and_ignore_zero_variance_months(
    table, workspace
):
    month_fields = ", ".join(f"{column} double" for column in imputation.MONTH_COLUMNS)
    schema = f"mkt string, panel_role string, province string, city string, district string, pchc string, {month_fields}"
    january_rows = [
        ("train", "A", 0.0),
        ("train", "B", 10.0),
        ("train", "C", 20.0),
        ("test", "T", -10.0),
    ]
    other_months = {"train": [0.1] * 11, "test": [99.0] * 11}
    rows = [
        ("CA", role, None, "x", None, code, january, *other_months[role])
        for role, code, january in january_rows
    ]
    actual_df = imputation.find_outlet_neighbours(
        table(schema, *rows), DEFAULT_SETTINGS, workspace
    )
    expected = [(1, "A", 1.0, 6 / 13), (2, "B", 2.0, 4 / 13), (3, "C", 3.0, 3 / 13)]
    assert_rows_equal(
        actual_df.select("knn_level", "knn_pchc", "distance", "weight"), expected
    )


def test_implausible_growth_defaults_to_one(table):
    df = table(
        "a double, b double",
        (5, 0),
        (0, 0),
        (0, 4),
        (8, 4),
        (50, 4),
        (0.2, 4),
        (0.3, 3),
        (-8, -4),
    )
    growth_df = df.select(
        imputation.plausible_growth(col("a"), col("b"), DEFAULT_SETTINGS)
    )
    assert [round(row[0], 9) for row in growth_df.collect()] == [
        1,
        1,
        1,
        2,
        1,
        1,
        0.1,
        2,
    ]


def test_replaces_high_growth_outliers_with_trimmed_mean_per_market(table, workspace):
    rows = [("A", growth) for growth in (0.0, 1.0, 1.0, 2.0, 3.0)] + [
        ("B", 1.0),
        ("B", 2.0),
    ]
    trimmed_df = imputation.trim_growth(
        table("mkt string, growth double", *rows), DEFAULT_SETTINGS, workspace
    )
    assert_rows_equal(trimmed_df, [*rows[:4], ("A", 4 / 3), ("B", 1.0), ("B", None)])


def test_imputes_missing_month_with_mean_of_reported_months(table):
    purchases = [
        ("202002", "H", "a", 6.0),
        ("202002", "H", "b", -2.0),
        ("202003", "H", "a", 2.0),
        ("x", "H", "c", 9.0),
    ]
    df = table(
        "ym string, pchc string, pack_id string, sales double",
        *purchases,
        (None, "silent", "a", 1.0),
    )
    observed_df = df.withColumns(
        {column: lit("?") for column in {"mkt", *FACT_COLUMNS} - {*df.columns}}
        | {"units": lit(1.0)}
    )
    actual_df = panel.fill_gaps(observed_df, replace(DEFAULT_SETTINGS, quarters=[1]))
    assert_rows_equal(
        actual_df.filter("NOT filled").select(*observed_df.columns), observed_df
    )
    imputed_df = actual_df.filter("filled").select(
        "ym", "qtr", "pchc", "pack_id", "units", "sales"
    )
    assert_rows_equal(
        imputed_df,
        [
            ("202001", "2020Q1", "H", "a", 1.0, 4.0),
            ("202001", "2020Q1", "H", "b", 0.5, -1.0),
        ],
    )
