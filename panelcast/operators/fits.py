"""Ratio estimates for the full grid, and their fit diagnostics.

Each statistic is defined on the dense grid of panel rows, quarters and packs, with missing sales filled with zero.
Only :func:`build_panel_sales_grid` materializes that grid. The other functions read the sparse sales rows and derive
the contribution of the zero rows from segment totals. Those totals are small enough to broadcast: there is one row
per segment, and segments are limited to those defined in the rules and settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from panelcast.columns import FIT_KEY, OUTLET_KEY, SEGMENT_KEY
from panelcast.functions.numeric import is_finite, safe_divide
from panelcast.operators.joins import join_fan_out, join_null_safe
from panelcast.operators.projection import aggregate_panel_outlets, filter_panel_rows
from panelcast.operators.ranking import with_running_totals
from panelcast.workspace import Workspace

# Sales that are equal after rounding to this many decimals are treated as ties.
TIE_DECIMALS = 6
# Relative thresholds below which a standard error, or a total minus one of its terms, is floating-point noise.
MIN_RELATIVE_ERROR = 1e-6
CANCELLATION_TOLERANCE = 1e-14


def build_grid_keys(combined_fact: DataFrame) -> DataFrame:
    """Return ``mkt, qtr, pack_id`` for every combination of a market's packs and quarters in the fact table."""
    fact_keys = combined_fact.select("mkt", "qtr", "pack_id").distinct()
    return (
        fact_keys.select("mkt", "pack_id")
        .distinct()
        .join(fact_keys.select("mkt", "qtr").distinct(), "mkt")
    )


def build_panel_sales_grid(
    sales: DataFrame, frame: DataFrame, grid_keys: DataFrame, workspace: Workspace
) -> DataFrame:
    """Build the dense modelling table for tools that need explicit zero-sales rows."""
    panel = filter_panel_rows(frame).select(*OUTLET_KEY, "seg", "est_income")
    grid = join_fan_out(panel, grid_keys, ["mkt"], ["pchc", "est_income"], workspace)
    grid_with_sales = join_null_safe(
        grid, sales, [*OUTLET_KEY, "qtr", "pack_id"], "left"
    )
    return grid_with_sales.select(
        *panel.columns, "qtr", "pack_id", coalesce("sales", lit(0.0)).alias("sales")
    )


def compute_segment_income_stats(frame: DataFrame) -> DataFrame:
    """Compute the panel row count and income moments for each segment."""
    income = col("est_income")
    by_segment = filter_panel_rows(frame).groupBy(*SEGMENT_KEY)
    return by_segment.agg(
        count("*").alias("panel_rows"),
        F.sum(income).alias("income"),
        F.sum(income * income).alias("income_squares"),
        when(F.min(income) < F.max(income), var_pop(income) * count("*")).alias(
            "income_spread"
        ),
    )


def fit_segment_slopes(
    sales: DataFrame, frame: DataFrame, grid_keys: DataFrame
) -> DataFrame:
    """Estimate sales per unit of income for each quarter, pack and segment with panel rows, even without sales."""
    fits = _fit_ratio_estimators(sales, frame, grid_keys)
    return fits.select(
        *FIT_KEY, "panel_rows", "selling_rows", "slope", lit(0.0).alias("intercept")
    )


def compute_slope_standard_errors(
    sales: DataFrame, frame: DataFrame, grid_keys: DataFrame
) -> DataFrame:
    """Compute the linearised standard error of each ratio estimate, without a finite-population correction."""
    slope = col("slope")
    row_count = col("panel_rows").cast("double")
    residual_sum_squares = (
        col("sales_squares")
        - 2 * slope * col("cross_products")
        + slope * slope * col("income_squares")
    )
    std_error = try_divide(
        sqrt(
            try_divide(
                greatest(residual_sum_squares, lit(0.0)) * row_count, row_count - 1
            )
        ),
        F.abs("income"),
    )
    std_error = when(std_error < MIN_RELATIVE_ERROR * F.abs(slope), 0.0).otherwise(
        std_error
    )
    return (
        _fit_ratio_estimators(sales, frame, grid_keys)
        .select(
            *FIT_KEY,
            "panel_rows",
            "slope",
            when(is_finite(slope), std_error).alias("slope_se"),
        )
        .withColumn("relative_se", try_divide("slope_se", F.abs(slope)))
    )


def fit_segment_regression(
    sales: DataFrame, frame: DataFrame, grid_keys: DataFrame
) -> DataFrame:
    """Fit OLS of sales on income with an intercept, to check the ratio estimator's zero-intercept assumption."""
    mean_incomes = (
        filter_panel_rows(frame)
        .groupBy(*SEGMENT_KEY)
        .agg(avg("est_income").alias("mean_income"))
    )
    panel = join_null_safe(
        aggregate_panel_outlets(frame), broadcast(mean_incomes), SEGMENT_KEY
    )
    # var_pop is numerically stable but unweighted, so aggregate rows of equal weight first and then pool the results.
    partial_stats = sales.join(panel, OUTLET_KEY).groupBy(*FIT_KEY, "copies")
    partial_stats = partial_stats.agg(
        F.sum("copies").alias("rows"),
        avg("sales").alias("mean"),
        var_pop("sales").alias("variance"),
        F.sum(F.expr("sales * (income - copies * mean_income)")).alias("covariation"),
        F.min("sales").alias("lowest"),
        F.max("sales").alias("highest"),
    )
    fit_window = Window.partitionBy(*FIT_KEY)
    partial_stats = partial_stats.withColumn(
        "gap",
        col("mean")
        - F.sum(F.expr("rows * mean")).over(fit_window)
        / F.sum("rows").over(fit_window),
    )
    sparse_sums = partial_stats.groupBy(*FIT_KEY).agg(
        F.sum("rows").alias("selling_rows"),
        F.sum(F.expr("rows * mean")).alias("sales"),
        F.sum(F.expr("rows * (variance + gap * gap)")).alias("selling_spread"),
        F.sum("covariation").alias("covariation"),
        F.round(F.min("lowest"), TIE_DECIMALS).alias("lowest"),
        F.round(F.max("highest"), TIE_DECIMALS).alias("highest"),
    )

    row_count = col("panel_rows")
    selling_count = col("selling_rows")
    total_sales = col("sales")
    is_constant = when(selling_count < row_count, 0.0).otherwise(col("lowest")) == col(
        "highest"
    )
    total_sum_squares = (
        col("selling_spread")
        + try_divide(total_sales * total_sales, selling_count)
        * (row_count - selling_count)
        / row_count
    )
    slope = try_divide("covariation", "income_spread")
    regression_exprs = {
        "slope": when(is_constant, 0.0).otherwise(slope),
        "intercept": when(is_constant, col("highest")).otherwise(
            (total_sales - slope * col("income")) / row_count
        ),
        "r_squared": when(
            ~is_constant,
            least(try_divide(slope * col("covariation"), total_sum_squares), lit(1.0)),
        ),
    }
    regression_cols = [
        when(isnotnull("income_spread"), expr).alias(name)
        for name, expr in regression_exprs.items()
    ]
    return _densify_fit_sums(sparse_sums, frame, grid_keys).select(
        *FIT_KEY, "panel_rows", *regression_cols
    )


def compute_segment_rank_correlation(
    sales: DataFrame, frame: DataFrame, grid_keys: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute Spearman's correlation between the panel's actual and predicted sales for each fit.

    Predictions are monotonic in income, so incomes are ranked once per segment. All zero-sales rows share one rank,
    and since centred ranks sum to zero, their contribution to the covariance can be derived from the rows with sales.
    """
    panel = filter_panel_rows(frame)
    income_ranks = panel.groupBy(*SEGMENT_KEY, "est_income").agg(
        count("*").alias("ties")
    )
    income_ranks = with_running_totals(
        income_ranks, SEGMENT_KEY, ["est_income"], ["ties"], workspace
    )
    income_ranks = income_ranks.select(
        *SEGMENT_KEY, "est_income", "ties", _centred_rank().alias("x")
    )
    x_sum_squares = income_ranks.groupBy(*SEGMENT_KEY).agg(
        F.sum(F.expr("ties * x * x")).alias("x_spread")
    )

    outlets = join_null_safe(panel, income_ranks, ["est_income", *SEGMENT_KEY]).groupBy(
        *OUTLET_KEY, "seg"
    )
    outlets = outlets.agg(count("*").alias("copies"), F.sum("x").alias("x"))
    sales_ranks = sales.join(outlets, OUTLET_KEY).groupBy(
        *FIT_KEY, F.round("sales", TIE_DECIMALS).alias("level")
    )
    sales_ranks = sales_ranks.agg(
        F.sum("copies").alias("ties"), F.sum("x").alias("x")
    ).filter("level > 0")
    sales_ranks = with_running_totals(
        sales_ranks, FIT_KEY, ["level"], ["ties"], workspace
    ).withColumn("y", _centred_rank())
    sparse_sums = sales_ranks.groupBy(*FIT_KEY).agg(
        F.sum("ties").cast("double").alias("sold"),
        F.sum("x").alias("x"),
        F.sum(F.expr("x * y")).alias("xy"),
        F.sum(F.expr("ties * y * y")).alias("yy"),
    )

    # The mean rank of rows with sales exceeds the rank of zero-sales rows by half the group size.
    row_count = col("panel_rows")
    selling_count = col("sold")
    covariation = col("xy") + col("x") * row_count / 2
    y_sum_squares = (
        col("yy") + selling_count * (row_count - selling_count) * row_count / 4
    )
    slope_sign = nullif(signum("income"), lit(0.0))
    correlation = (
        slope_sign * try_divide(covariation, sqrt(col("x_spread") * y_sum_squares))
        + 0.0
    )
    clamped_correlation = when(F.abs(correlation) > 1, signum(correlation)).otherwise(
        correlation
    )
    fits = join_null_safe(
        _densify_fit_sums(sparse_sums, frame, grid_keys),
        broadcast(x_sum_squares),
        SEGMENT_KEY,
    )
    return fits.select(
        *FIT_KEY, "panel_rows", clamped_correlation.alias("spearman_cor")
    )


def backtest_projection(
    sales: DataFrame, frame: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compare each panel outlet's quarterly sales with a leave-one-out prediction from its segment.

    The leave-one-out slope uses the segment totals minus the outlet's contribution, which avoids a self-join.
    """
    actuals = workspace.save(
        sales.groupBy(*OUTLET_KEY, "qtr").agg(F.sum("sales").alias("actual_sales")),
        "actual",
    )
    outlet_quarters = join_fan_out(
        aggregate_panel_outlets(frame),
        actuals.select("mkt", "qtr").distinct(),
        ["mkt"],
        ["pchc"],
        workspace,
    )
    outlets = join_null_safe(
        outlet_quarters, actuals, [*OUTLET_KEY, "qtr"], "left"
    ).fillna(0.0, "actual_sales")
    outlet_sales = col("copies") * col("actual_sales")
    segment_totals = outlets.groupBy(*SEGMENT_KEY, "qtr").agg(
        F.sum(outlet_sales).alias("all_sales"),
        F.sum("income").alias("all_income"),
        F.max(F.abs("income")).alias("largest"),
    )

    remaining_income = col("all_income") - col("income")
    slope = try_divide(col("all_sales") - outlet_sales, remaining_income)
    predicted = greatest(slope * col("income") / col("copies") + 0.0, lit(0.0))
    predicted = when(
        F.abs(remaining_income) > CANCELLATION_TOLERANCE * col("largest"), predicted
    )
    return (
        join_null_safe(outlets, segment_totals, [*SEGMENT_KEY, "qtr"])
        .select(
            "seg", "pchc", "qtr", "actual_sales", predicted.alias("predicted_sales")
        )
        .withColumn("ratio", try_divide("predicted_sales", "actual_sales"))
    )


def _fit_ratio_estimators(
    sales: DataFrame, frame: DataFrame, grid_keys: DataFrame
) -> DataFrame:
    sparse_sums = sales.join(aggregate_panel_outlets(frame), OUTLET_KEY).groupBy(
        *FIT_KEY
    )
    sparse_sums = sparse_sums.agg(
        F.sum("copies").alias("selling_rows"),
        F.sum(F.expr("copies * sales")).alias("sales"),
        F.sum(F.expr("copies * sales * sales")).alias("sales_squares"),
        F.sum(F.expr("sales * income")).alias("cross_products"),
    )
    return _densify_fit_sums(sparse_sums, frame, grid_keys).withColumn(
        "slope", safe_divide("sales", "income")
    )


def _densify_fit_sums(
    sparse_sums: DataFrame, frame: DataFrame, grid_keys: DataFrame
) -> DataFrame:
    """Expand ``sparse_sums`` to all fits, filling those without sales with 0, and add the segment income moments."""
    fits = grid_keys.join(broadcast(compute_segment_income_stats(frame)), "mkt")
    return join_null_safe(fits, sparse_sums, FIT_KEY, "left").fillna(
        0, [name for name in sparse_sums.columns if name not in FIT_KEY]
    )


def _centred_rank() -> Column:
    """Return the average rank of a set of ``ties`` minus the mean rank of its group."""
    return col("running_ties") - (col("ties") + col("total_ties")) / 2
