"""Test fit diagnostics and sensitivity metrics against hand-computed values, NumPy, or a known population."""

import math

import numpy as np
import pandas as pd

from panelcast.operators import fits, sensitivity
from panelcast.settings import DEFAULT_SETTINGS
from panelcast.workspace import Workspace
from tests.compare import assert_rows_equal

FRAME_SCHEMA = "pchc string, city string, est_income double, mkt string, seg int, panel_all int, panel int, factor double"
SALES_SCHEMA = (
    "pchc string, mkt string, qtr string, pack_id string, imputed boolean, sales double"
)
GROWTH_VARIANCE_SCHEMA = "qtr string, relative_variance double"


def make_frame_and_sales(table, outlets, factor=1.0):
    """Build frame and sales DataFrames from ``(segment, income, sales or None, imputed)``, with one city per segment."""
    frame_rows, sales_rows = [], []
    for code, (seg, income, sales, imputed) in enumerate(outlets):
        frame_rows.append(
            (
                str(code),
                str(seg),
                income,
                "CA",
                seg,
                int(sales is not None),
                int(sales is not None),
                factor,
            )
        )
        sales_rows += (
            [(str(code), "CA", "2020Q1", "1", imputed, sales)] if sales else []
        )
    return table(FRAME_SCHEMA, *frame_rows), table(SALES_SCHEMA, *sales_rows)


def test_city_standard_error_has_three_components(spark, table):
    """The slope is 2, both residuals are 6, and the predicted outlets have twice the panel's income at factor 1.5."""
    outlets = [
        (1, 10.0, 26.0, False),
        (1, 10.0, 14.0, True),
        (1, 15.0, None, False),
        (1, 25.0, None, False),
    ]
    frame_df, sales_df = make_frame_and_sales(table, outlets, factor=1.5)
    errors_df = sensitivity.compute_city_total_errors(
        frame_df,
        sales_df,
        frame_df,
        table(GROWTH_VARIANCE_SCHEMA, ("2020Q1", 0.25)),
        Workspace(spark),
    )
    slope_error = 3 * 12.0
    residual_error = 1.5 * math.sqrt(2) * 12
    imputation_error = 0.5 * 14 * (1 + 3)
    total_error = math.hypot(slope_error, residual_error, imputation_error)
    assert_rows_equal(
        errors_df,
        [
            (
                "1",
                "2020Q1",
                160.0,
                120.0,
                14.0,
                slope_error,
                residual_error,
                imputation_error,
                total_error,
                total_error / 160,
            )
        ],
    )


def test_confidence_interval_has_95_percent_coverage(spark, table):
    """Each of 400 cities independently samples 60% of its 150 outlets as a panel. A third of panel outlets are imputed."""
    rng = np.random.default_rng(0)
    outlets = []
    true_totals = {}
    for city in range(400):
        incomes = rng.lognormal(4, 0.5, 150)
        true_sales = rng.gamma(incomes / 8, 4.0)
        true_totals[str(city)] = true_sales.sum()
        for income, sales, draw in zip(incomes, true_sales, rng.random(150)):
            panel_sales = sales * rng.normal(1, 0.2) if draw < 0.2 else sales
            outlets.append(
                (city, income, panel_sales if draw < 0.6 else None, bool(draw < 0.2))
            )
    frame_df, sales = make_frame_and_sales(table, outlets)
    errors_df = sensitivity.compute_city_total_errors(
        frame_df,
        sales,
        frame_df,
        table(GROWTH_VARIANCE_SCHEMA, ("2020Q1", 0.04)),
        Workspace(spark),
    )
    errors_df = errors_df.toPandas()
    abs_error = (errors_df.sales - errors_df.city.map(true_totals)).abs()
    assert 0.93 <= (abs_error <= 1.96 * errors_df.standard_error).mean() <= 0.975
    assert (abs_error <= 1.96 * errors_df.slope_error).mean() < 0.85
    assert (errors_df.imputed_sales > 0).all() and (
        errors_df.imputation_error > 0
    ).all()


def test_growth_variance_is_measured_around_pooled_growth(table):
    schema = "pchc string, mkt string, qtr string, sales double"
    base_df = table(
        schema,
        *[(code, "CA", "2018Q1", 10.0) for code in "abc"],
        ("a", "CA", "2018Q2", 1.0),
    )
    observed_df = table(
        schema,
        ("a", "CA", "2020Q1", 26.0),
        ("b", "CA", "2020Q1", 14.0),
        ("a", "CA", "2020Q2", 1.0),
    )
    assert_rows_equal(
        sensitivity.estimate_growth_variance(base_df, observed_df, DEFAULT_SETTINGS),
        [("2020Q1", 0.3**2 * 4 / 3), ("2020Q2", None)],
    )


def test_outlet_influence_is_leave_one_out_slope_change(table):
    frame_df, sales_df = make_frame_and_sales(
        table, [(1, 10.0, 30.0, False), (1, 10.0, 10.0, False), (1, 20.0, 40.0, False)]
    )
    expected = [
        ("0", 3 / 8, 1 / 4, (50 / 30) / 2 - 1),
        ("1", 1 / 8, 1 / 4, (70 / 30) / 2 - 1),
        ("2", 0.5, 0.5, 0.0),
    ]
    assert_rows_equal(
        sensitivity.compute_outlet_influence(sales_df, frame_df).drop("seg"), expected
    )


def test_donor_load_sums_weighted_recipient_sales(table):
    links = [
        ("t1", "a", 0.75),
        ("t1", "b", 0.25),
        ("t2", "a", 1.0),
        ("nothing imputed", "b", 1.0),
    ]
    neighbours_df = table(
        "mkt string, pchc string, knn_pchc string, weight double",
        *[("CA", *link) for link in links],
    )
    sales_rows = [
        ("t1", True, 60.0),
        ("t1", True, 40.0),
        ("t2", True, 8.0),
        ("a", False, 999.0),
    ]
    combined_df = table(
        "mkt string, pchc string, imputed boolean, sales double",
        *[("CA", *row) for row in sales_rows],
    )
    assert_rows_equal(
        sensitivity.compute_donor_load(neighbours_df, combined_df),
        [("a", 2, 1.75, 83.0), ("b", 2, 1.25, 25.0)],
    )


def test_price_override_is_compared_with_replaced_price(table):
    price_schema = "pack_id string, yr string, qtr string, province string, city string, price_level int, price double"
    rows = [("1", 0, 5.0, 60.0), ("1", 0, 5.0, 40.0), ("2", 1, 3.0, 9.0)]
    priced_df = table(
        f"{price_schema}, sales double",
        *[(pack, "2020", "2020Q1", "p", "c", *rest) for pack, *rest in rows],
    )
    impact_df = sensitivity.compute_price_override_impact(
        priced_df, table(price_schema, ("1", "2020", None, None, None, 6, 4.0))
    )
    assert_rows_equal(
        impact_df, [("p", "c", "2020Q1", "1", 100.0, 5.0, 4.0, 6, 20.0, 25.0)]
    )


def make_segment_samples():
    """Return incomes and sales per segment: two small cases, and one with ties, zeros and many outlets."""
    rng = np.random.default_rng(1)
    incomes = rng.integers(1, 20, 120) * 1.0
    sales = np.round(incomes * rng.random(120) / 3) * (rng.random(120) < 0.7)
    return {
        1: ([1.0, 2.0, 3.0], [1.0, 0.0, 5.0]),
        2: ([1.0, 2.0, 3.0], [2.0, 2.0, 2.0]),
        3: (incomes, sales),
    }


def make_fit_inputs(table):
    outlets = [
        (seg, *pair, False)
        for seg, columns in make_segment_samples().items()
        for pair in zip(*columns)
    ]
    frame_df, sales_df = make_frame_and_sales(table, outlets)
    return sales_df, frame_df, fits.build_grid_keys(sales_df)


def test_rank_correlation(table, workspace):
    ranks = [pd.Series(values).rank() for values in make_segment_samples()[3]]
    actual_df = fits.compute_segment_rank_correlation(
        *make_fit_inputs(table), workspace
    ).select("seg", "spearman_cor")
    assert_rows_equal(
        actual_df, [(1, 0.5), (2, None), (3, float(np.corrcoef(ranks)[0, 1]))]
    )


def test_regression(table):
    incomes, sales = make_segment_samples()[3]
    expected_fit = (
        *np.polyfit(incomes, sales, 1).tolist(),
        float(np.corrcoef(incomes, sales)[0, 1] ** 2),
    )
    actual_df = fits.fit_segment_regression(*make_fit_inputs(table)).select(
        "seg", "slope", "intercept", "r_squared"
    )
    assert_rows_equal(
        actual_df, [(1, 2.0, -2.0, 4 / 7), (2, 0.0, 2.0, None), (3, *expected_fit)]
    )
