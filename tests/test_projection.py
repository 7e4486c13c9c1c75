import math
import statistics

from panelcast.jobs import sql
from panelcast.operators import projection
from panelcast.operators.outlets import has_location_and_income, build_outlet_directory
from panelcast.operators.outliers import trim_outliers
from tests.compare import assert_rows_equal, connect

FRAME_SCHEMA = "pchc string, province string, city string, est_income double, mkt string, seg int, panel_all int, panel int"
SALES_SCHEMA = (
    "pchc string, mkt string, qtr string, pack_id string, imputed boolean, sales double"
)


def test_actual_sales_take_precedence_over_predictions(table, workspace):
    outlets = {
        "panel": (70.0, 1, 1, 1),
        "outlier": (1.0, 1, 1, 0),
        "predicted": (30.0, 1, 0, 0),
        "no income but sales": (None, 1, 0, 0),
        "no income": (None, 1, 0, 0),
        "negative income": (-5.0, 1, 0, 0),
        "panel without income": (0.0, None, 1, 1),
        "infinite": (1.0, None, 0, 0),
        "zero times infinite": (0.0, None, 0, 0),
        "panel without factor": (10.0, 3, 1, 1),
        "no factor": (10.0, 3, 0, 0),
    }
    actual_sales = {
        "panel": 7.0,
        "outlier": 900.0,
        "no income but sales": 4.0,
        "panel without income": 1.0,
        "panel without factor": 2.0,
    }
    frame_df = table(
        FRAME_SCHEMA,
        *[
            (code, "p", "c", income, "CA", *flags)
            for code, (income, *flags) in outlets.items()
        ],
    )
    sales_df = table(
        SALES_SCHEMA,
        *[
            (code, "CA", "2020Q1", "1", False, amount)
            for code, amount in actual_sales.items()
        ],
    )
    factors_df = table(
        "mkt string, seg int, factor double", ("CA", 1, 2.0), ("CA", None, 1.0)
    )
    frame_with_factors_df = projection.with_factors(frame_df, factors_df)
    projected_df = projection.build_projected_fact(
        frame_with_factors_df,
        sales_df,
        projection.fit_sparse_slopes(sales_df, frame_df),
        workspace,
    )
    assert_rows_equal(
        projected_df.select("pchc", "sales"),
        [*actual_sales.items(), ("predicted", 6.0), ("infinite", math.inf)],
    )


def test_outlet_directory_uses_first_province_even_if_null_and_first_non_null_city(
    table,
):
    outlet_schema = (
        "pchc string, mkt string, province string, city string, district string"
    )
    reported_df = table(
        f"{outlet_schema}, yr string, ym string, qtr string",
        ("H", "CA", None, "c", None),
    )
    register_schema = (
        f"{outlet_schema}, hospital string, name_source string, drug_income_k double"
    )
    directory_df = build_outlet_directory(
        reported_df,
        table(register_schema, ("H", "CA", "p", None, "d", "n", "outlet_name", 1.0)),
    )
    assert_rows_equal(
        directory_df.select("province", "city", "district", has_location_and_income()),
        [(None, "c", "d", False)],
    )


def compute_removal_rounds(values):
    """Return the 3-sigma trimming round that removes each value, or None if the value is retained."""
    removal_rounds = [None] * len(values)
    for round_number in range(1, len(values)):
        remaining = {
            idx: value
            for idx, value in enumerate(values)
            if removal_rounds[idx] is None
        }
        if (
            len(remaining) < 3
            or (stddev := statistics.stdev(remaining.values())) < 1e-9
        ):
            break
        mean = statistics.fmean(remaining.values())
        outlier_indices = [
            idx for idx, value in remaining.items() if abs(value - mean) > 3 * stddev
        ]
        if not outlier_indices:
            break
        for idx in outlier_indices:
            removal_rounds[idx] = round_number
    return removal_rounds


def test_outlier_trimming_iterates_until_convergence(table):
    segments = {
        1: [0.0, 1.0] * 15 + [8.0**power for power in range(1, 9)],
        None: [0.1] * 20 + [9.0],
        2: [0.0, 99.0],
    }
    ratios_df = table(
        "seg int, log_ratio double",
        *[(seg, value) for seg, values in segments.items() for value in values],
    )
    assert max(filter(None, compute_removal_rounds(segments[1]))) == 8
    expected = [
        (seg, *pair)
        for seg, values in segments.items()
        for pair in zip(values, compute_removal_rounds(values))
    ]
    assert_rows_equal(trim_outliers(ratios_df), expected)
