"""Forecast sales for a delivered quarter from the preceding quarters.

For each of the last four quarters, the model fits a median growth factor across all series from that quarter to the
forecast quarter. Lags 1 to 3 use the same interval a year earlier, which captures seasonality, and lag 4 uses recent
year-on-year growth. Each factor is adjusted by the series' own growth relative to the median. This gives up to four
candidate forecasts per series. Their median is used, which makes the result robust to one missing or duplicated
quarterly delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from panelcast.functions.numeric import is_finite, sum_or_zero
from panelcast.functions.periods import shift_quarter
from panelcast.operators.ranking import compute_exact_quantiles
from panelcast.operators.trends import SERIES_KEY
from panelcast.workspace import Workspace

LAGS = range(8)
# For each lag, the historical (later lag, earlier lag) pairs used to estimate growth from it to the forecast quarter.
ANALOGOUS_LAG_PAIRS = {
    1: [(4, 5)],
    2: [(4, 6)],
    3: [(4, 7)],
    4: [(1, 5), (2, 6), (3, 7)],
}


def build_lag_features(history: DataFrame, quarter: str) -> DataFrame:
    """Return ``lag0`` to ``lag7`` per series: sales that many quarters before ``quarter``, or null without rows."""
    lag_filters = {lag: col("qtr") == shift_quarter(quarter, -lag) for lag in LAGS}
    recent = history.filter(
        col("qtr").isin([shift_quarter(quarter, -lag) for lag in LAGS])
    )
    lag_sums = [
        when(bool_or(in_quarter), sum_or_zero("sales", where=in_quarter)).alias(
            f"lag{lag}"
        )
        for lag, in_quarter in lag_filters.items()
    ]
    return recent.groupBy(*SERIES_KEY).agg(*lag_sums)


def fit_growth_factors(series: DataFrame) -> dict[int, float]:
    """Return the median growth factor from each lag to the forecast quarter, omitting lags without enough history."""
    change_structs = [
        struct(
            lit(lag).alias("lag"),
            (log(f"lag{later}") - log(f"lag{earlier}")).alias("change"),
        )
        for lag, lag_pairs in ANALOGOUS_LAG_PAIRS.items()
        for later, earlier in lag_pairs
    ]
    log_changes = series.select(inline(array(*change_structs))).filter(
        is_finite("change")
    )
    medians = compute_exact_quantiles(
        log_changes, ["lag"], "change", [0.5], Workspace(series.sparkSession)
    )
    return dict(medians.select("lag", exp(col("quantiles")[0])).collect())


def forecast_sales(series: DataFrame, growth_factors: dict[int, float]) -> DataFrame:
    """Forecast each series with rows in the previous quarter. Without growth factors, carry that quarter forward."""
    sales = {lag: when(col(f"lag{lag}") > 0, col(f"lag{lag}")) for lag in LAGS}
    relative_growth = [
        try_divide(sales[later], sales[earlier]) / growth_factors.get(4, 1.0)
        for later, earlier in ANALOGOUS_LAG_PAIRS[4]
    ]
    candidate_forecasts = [
        sales[lag] * factor * col("trend") ** (lag / 4)
        for lag, factor in growth_factors.items()
    ]
    return (
        series.filter(isnotnull("lag1"))
        .withColumn("trends", _sort_finite_values([lit(1.0), *relative_growth]))
        .withColumn("trend", _median(col("trends")))
        .withColumn("guesses", _sort_finite_values(candidate_forecasts))
        .select(
            *SERIES_KEY,
            col("lag1").alias("last_sales"),
            col("lag0").alias("actual_sales"),
            greatest(coalesce(_median(col("guesses")), "lag1"), lit(0.0)).alias(
                "forecast_sales"
            ),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum the absolute errors of the forecast and of a naive last-quarter baseline over series with actuals."""
    actual = col("actual_sales")
    return forecasts.agg(
        count(actual).alias("series"),
        sum_or_zero(F.abs(col("forecast_sales") - actual)).alias("forecast_error"),
        sum_or_zero(F.abs(col("last_sales") - actual)).alias("repeat_error"),
    ).withColumn("error_ratio", try_divide("forecast_error", "repeat_error"))


def _sort_finite_values(values: list[Column]) -> Column:
    return sort_array(F.filter(array(*values).cast("array<double>"), is_finite))


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
