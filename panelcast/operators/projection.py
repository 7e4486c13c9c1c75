"""Projection of panel sales to every outlet in the sampling frame using a ratio estimator.

The method is defined on the cross join of frame rows, quarters and packs, but that grid is sparse and is never
materialised. Fitting a slope needs only the rows with sales and the segment's income, and only slopes fitted on
nonzero sales yield predictions. Totals need no outlet-level predictions at all: see :func:`projected_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnull, lit, signum, when

from panelcast.columns import FIT_KEY, OUTLET_KEY, SEGMENT_KEY
from panelcast.functions.numeric import nan_to_null, safe_divide
from panelcast.functions.periods import year_of
from panelcast.operators.joins import join_fan_out, join_null_safe, union_all
from panelcast.workspace import Workspace

PROJECTED_COLUMNS = [
    "yr",
    "qtr",
    "province",
    "city",
    "seg",
    "pchc",
    "mkt",
    "pack_id",
    "sales",
    "panel_all",
]
ORIGINS = ["observed", "imputed", "predicted"]


def aggregate_outlet_sales(combined: DataFrame) -> DataFrame:
    """Sum sales per outlet, quarter and pack. ``imputed`` is constant within an outlet."""
    return combined.groupBy(*OUTLET_KEY, "qtr", "pack_id", "imputed").agg(
        F.sum("sales").alias("sales")
    )


def filter_panel_rows(frame: DataFrame) -> DataFrame:
    """Return the frame rows used to fit the slopes."""
    return frame.filter(col("panel") == 1)


def aggregate_panel_outlets(frame: DataFrame) -> DataFrame:
    """Return the frame row count (``copies``) and total ``income`` per panel outlet and segment.

    Every frame row contributes to the fit, but an outlet's sales are joined only once even if it has duplicate rows.
    """
    grouped = filter_panel_rows(frame).groupBy(*OUTLET_KEY, "seg")
    return grouped.agg(count("*").alias("copies"), F.sum("est_income").alias("income"))


def fit_sparse_slopes(
    sales: DataFrame, frame: DataFrame, by: Sequence[str] = tuple(FIT_KEY)
) -> DataFrame:
    """Compute sales per unit of panel income for each quarter, pack and segment that has panel sales."""
    segment_income = (
        filter_panel_rows(frame)
        .groupBy(*SEGMENT_KEY)
        .agg(F.sum("est_income").alias("income"))
    )
    panel_sales = (
        sales.join(aggregate_panel_outlets(frame), OUTLET_KEY)
        .groupBy(*by)
        .agg(F.sum(expr("sales * copies")).alias("sales"))
    )
    return join_null_safe(panel_sales, segment_income, SEGMENT_KEY).select(
        *by, safe_divide("sales", "income").alias("slope")
    )


def with_factors(frame: DataFrame, factors: DataFrame) -> DataFrame:
    """Left-join each segment's ``factor`` to the frame. A row is repeated for each matching factor rule."""
    return join_null_safe(frame, factors, SEGMENT_KEY, "left")


def uses_actual_sales() -> Column:
    """Return whether a frame row uses its outlet's actual sales instead of a prediction."""
    return (col("panel_all") == 1) | isnull("est_income")


def predict_sales() -> Column:
    """Return income * slope * factor, or null unless both the unscaled prediction and the factor are positive."""
    unscaled = nan_to_null(col("est_income") * col("slope"))
    return when((unscaled > 0) & (col("factor") > 0), unscaled * col("factor"))


def build_projected_fact(
    scaled_frame: DataFrame, sales: DataFrame, slopes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return positive sales per frame row, quarter and pack, using actuals where known and predictions otherwise."""
    to_predict = scaled_frame.filter(~uses_actual_sales())
    with_slopes = join_fan_out(
        to_predict, slopes, SEGMENT_KEY, ["pchc", "est_income"], workspace
    )
    projected = _union_actual_and_predicted(scaled_frame, sales, with_slopes)
    return projected.withColumn("yr", year_of("qtr")).select(*PROJECTED_COLUMNS)


def project_outlet_totals(
    scaled_frame: DataFrame, sales: DataFrame, frame: DataFrame
) -> DataFrame:
    """Compute :func:`build_projected_fact` summed over quarters and packs.

    One slope per segment is enough, because a segment's slopes are additive and all have the same sign.
    """
    outlet_sales = sales.groupBy(*OUTLET_KEY).agg(F.sum("sales").alias("sales"))
    segment_slopes = fit_sparse_slopes(outlet_sales, frame, by=SEGMENT_KEY)
    with_slopes = join_null_safe(
        scaled_frame.filter(~uses_actual_sales()),
        broadcast(segment_slopes),
        SEGMENT_KEY,
    )
    projected = _union_actual_and_predicted(scaled_frame, outlet_sales, with_slopes)
    return projected.select(
        "province", "city", "seg", *OUTLET_KEY, "sales", "panel_all"
    )


def projected_totals(
    scaled_frame: DataFrame, sales: DataFrame, slopes: DataFrame
) -> DataFrame:
    """Compute :func:`build_projected_fact` summed over outlets, with the sales ``origin`` and ``row_count``.

    Predictions are proportional to income, so outlets with the same location, segment, factor and income sign are
    pre-aggregated and predicted as a group. The cost is then O(outlets + packs) instead of O(outlets * packs).
    """
    area_keys = ["province", "city", *SEGMENT_KEY, "panel_all"]
    output_keys = [*area_keys, "qtr", "pack_id"]
    frame_row_counts = (
        scaled_frame.filter(uses_actual_sales())
        .groupBy("pchc", *area_keys)
        .agg(count("*").alias("copies"))
    )
    actual = (
        sales.join(frame_row_counts, OUTLET_KEY)
        .groupBy(
            *output_keys,
            when(col("imputed"), "imputed").otherwise("observed").alias("origin"),
        )
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(expr("sales * copies")).alias("sales"),
        )
    )
    income_totals = (
        scaled_frame.filter(~uses_actual_sales())
        .groupBy(*area_keys, "factor", signum("est_income"))
        .agg(count("*").alias("row_count"), F.sum("est_income").alias("est_income"))
    )
    predicted = join_null_safe(slopes, income_totals, SEGMENT_KEY).select(
        *output_keys,
        lit("predicted").alias("origin"),
        "row_count",
        predict_sales().alias("sales"),
    )
    return actual.unionByName(predicted.filter(col("sales") > 0)).withColumn(
        "yr", year_of("qtr")
    )


def _union_actual_and_predicted(
    scaled_frame: DataFrame, sales: DataFrame, with_slopes: DataFrame
) -> DataFrame:
    actual = scaled_frame.filter(uses_actual_sales()).join(sales, OUTLET_KEY)
    return union_all([actual, with_slopes.withColumn("sales", predict_sales())]).filter(
        col("sales") > 0
    )
