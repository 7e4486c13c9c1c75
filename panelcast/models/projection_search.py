"""Search for the segments, outlier list and scaling factors that the projection takes as inputs.

Each candidate is a combination of an outlier limit and a segment count. It projects the base-year panel, and its
factors are fitted to the delivered city totals. The best candidate is selected by cross-validation over packs:
holding out a quarter instead would mostly measure seasonal differences between the delivery and the panel. One more
fold of packs is held out from segmentation, outlier detection, fitting and selection to estimate out-of-sample error.

Outlets are aggregated to areas (cities, or the districts of split cities) once per limit. All candidates are then
evaluated as rows of the same small tables, whose size depends only on the number of locations and market packs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    pmod,
    stddev,
    struct,
    try_divide,
    when,
)

from panelcast.columns import LOCATION_COLUMNS
from panelcast.functions.numeric import sum_or_zero
from panelcast.functions.ordering import first_non_null
from panelcast.operators.frame import MANUAL_LIST, get_segment_district
from panelcast.operators.joins import join_null_safe, union_all
from panelcast.settings import Settings
from panelcast.workspace import Workspace, run_concurrently

CANDIDATE_KEY = ["outlier_limit", "segments"]
OUTLIER_LIMITS = (float("inf"), 3.0, 2.5, 2.0)
SEGMENT_COUNTS = (1, 2, 3, 4, 6, 8)
PACK_FOLDS = 5
HELD_OUT_FOLD = 0
ERROR_COLUMNS = ["fit_error", "choice_error", "held_out_error"]
# Ridge strength that shrinks segment factors toward the common factor, and the relative error penalty per segment.
FACTOR_RIDGE = 0.01
SEGMENT_PENALTY = 0.01


@dataclass(frozen=True)
class SearchResult:
    """``scores`` has one row per candidate; ``proposal`` has the best candidate's segment, factor and outlier rules."""

    scores: DataFrame
    proposal: DataFrame


def aggregate_area_delivery(area_delivery: DataFrame) -> DataFrame:
    """Sum a delivery by sales area to ``delivered`` per city, quarter and pack, averaging duplicate rows first."""
    area_sales = area_delivery.groupBy("area_id", "city", "qtr", "pack_id").agg(
        avg("sales").alias("sales")
    )
    return area_sales.groupBy("city", "qtr", "pack_id").agg(
        F.sum("sales").alias("delivered")
    )


def aggregate_history(history: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the market's delivery history to ``delivered`` per city, quarter and pack."""
    market_history = history.where((col("mkt") == settings.market) & (col("sales") > 0))
    return market_history.groupBy("city", "qtr", "pack_id").agg(
        avg("sales").alias("delivered")
    )


def pack_fold() -> Column:
    return pmod(F.hash("pack_id"), lit(PACK_FOLDS)).alias("fold")


def search_projection_model(
    base_fact: DataFrame,
    covariates: DataFrame,
    register: DataFrame,
    listed_outliers: DataFrame,
    delivered: DataFrame,
    settings: Settings,
    workspace: Workspace,
    outlier_limits: Sequence[float] = OUTLIER_LIMITS,
    segment_counts: Sequence[int] = SEGMENT_COUNTS,
) -> SearchResult:
    """Run a grid search on the market's base-year fact, using the target cities' ``covariates``.

    Outlets on the manual outlier list are excluded from every fit, as they are in a pipeline run.
    """
    quarters = [f"{settings.base_year}Q{quarter}" for quarter in (1, 2, 3, 4)]
    panel_sales = base_fact.where(
        col("qtr").isin(quarters) & (col("units") > 0) & (col("sales") > 0)
    )
    panel_sales = workspace.save(
        panel_sales.groupBy("pchc", "qtr", "pack_id").agg(
            F.sum("sales").alias("sales")
        ),
        "sold",
    )
    manual_outliers = listed_outliers.where(col("list_name") == MANUAL_LIST).select(
        "pchc", lit(True).alias("by_hand")
    )
    outlets = _score_outlets(
        panel_sales,
        covariates,
        register,
        manual_outliers.distinct(),
        settings,
        workspace,
    )

    outlets_by_limit = outlets.withColumn(
        "outlier_limit", explode(lit([float(limit) for limit in outlier_limits]))
    )
    outlets_by_limit = outlets_by_limit.withColumn(
        "in_fit", col("eligible") & (F.abs("deviation") <= col("outlier_limit"))
    )
    area_sales = outlets_by_limit.join(panel_sales, "pchc").groupBy(
        "outlier_limit", *LOCATION_COLUMNS, "qtr", "pack_id"
    )
    area_sales = area_sales.agg(
        F.sum("sales").alias("actual"),
        sum_or_zero("sales", col("in_fit")).alias("fit_sales"),
    )
    areas, area_sales = run_concurrently(
        workspace.spark,
        lambda: workspace.save(
            _segment_areas(outlets_by_limit, segment_counts), "areas"
        ),
        lambda: workspace.save(area_sales, "area_sales"),
    )

    delivered = delivered.where(
        col("qtr").isin(quarters) & (col("delivered") > 0)
    ).dropna()
    factors = workspace.save(
        _fit_factors(_aggregate_city_segments(areas, area_sales, delivered)), "factors"
    )

    scores = factors.select(*CANDIDATE_KEY, *ERROR_COLUMNS).distinct()
    penalized_error = col("choice_error") * (1 + SEGMENT_PENALTY * col("segments"))
    best_candidate = broadcast(
        scores.orderBy(
            F.round(penalized_error, 9), "segments", desc("outlier_limit")
        ).limit(1)
    )
    outliers = outlets_by_limit.where(col("eligible") & ~col("in_fit")).join(
        best_candidate, "outlier_limit"
    )
    rules = {
        "segment": areas.join(best_candidate, CANDIDATE_KEY).select(
            *LOCATION_COLUMNS, "seg"
        ),
        "factor": factors.join(best_candidate, CANDIDATE_KEY, "left_semi").select(
            "seg", col("factor").alias("rule_value")
        ),
        "outlier": outliers.select(
            *LOCATION_COLUMNS, "pchc", col("deviation").alias("rule_value")
        ),
    }
    proposal = union_all(df.withColumn("kind", lit(kind)) for kind, df in rules.items())
    columns = [
        "kind",
        lit(settings.market).alias("mkt"),
        *LOCATION_COLUMNS,
        "pchc",
        "seg",
        "rule_value",
    ]
    return SearchResult(scores, proposal.select(columns))


def build_proposed_inputs(
    proposal: DataFrame,
    rules: DataFrame,
    listed_outliers: DataFrame,
    settings: Settings,
) -> dict[str, DataFrame]:
    """Build the ``market_rules`` and ``outlet_outliers`` input tables with the proposal applied.

    Only this market's factors, market-specific segments and model outlier list entries are replaced. Shared
    segments and the manual list are preserved, so other markets are unaffected. An empty proposal leaves this
    market unchanged too.
    """
    kind = col("kind")
    is_updated_market = col("mkt").eqNullSafe(settings.market) & lit(
        not proposal.isEmpty()
    )
    max_rule_no = rules.agg(F.max("rule_no")).first()[0] or 0
    # There is only one rule per area or segment, so a single window partition is safe.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("mkt").orderBy(kind.desc(), *LOCATION_COLUMNS, "seg"))
        .cast("long")
    )
    proposed_rules = proposal.where(kind != "outlier").withColumn(
        "rule_no", row_number + max_rule_no
    )
    proposed_rules = proposed_rules.replace("segment", "market_segment", "kind")
    retained_rules = rules.where(
        ~(is_updated_market & kind.isin("market_segment", "factor"))
    )
    proposed_outliers = (
        proposal.where(kind == "outlier")
        .select("pchc", lit("search").alias("list_name"), "mkt")
        .distinct()
    )
    retained_outliers = listed_outliers.where(
        ~is_updated_market | (col("list_name") == MANUAL_LIST)
    )
    return {
        "market_rules": union_all([retained_rules, proposed_rules]).select(
            *rules.columns
        ),
        "outlet_outliers": retained_outliers.unionByName(proposed_outliers),
    }


def _score_outlets(
    panel_sales: DataFrame,
    covariates: DataFrame,
    register: DataFrame,
    manual_outliers: DataFrame,
    settings: Settings,
    workspace: Workspace,
) -> DataFrame:
    """Return each outlet's area, income and ``deviation``, the within-city z-score of its log sales-to-income ratio."""
    incomes = covariates.where(isnotnull("pchc") & (col("est_income") > 0))
    incomes = incomes.groupBy("pchc", "province", "city").agg(
        avg("est_income").alias("income")
    )
    districts = register.groupBy("pchc").agg(first_non_null("district", col("row_no")))
    annual_sales = panel_sales.groupBy("pchc").agg(
        sum_or_zero("sales", where=pack_fold() != HELD_OUT_FOLD).alias("year_sales")
    )
    outlets = (
        incomes.join(districts, "pchc", "left")
        .join(annual_sales, "pchc", "left")
        .join(manual_outliers, "pchc", "left")
    )
    is_eligible = isnotnull("year_sales") & isnull("by_hand")
    derived_columns = {
        "district": get_segment_district(settings),
        "in_panel": isnotnull("year_sales"),
        "eligible": is_eligible,
        "log_ratio": when(is_eligible, log(col("year_sales") / col("income"))),
    }
    outlets = workspace.save(outlets.withColumns(derived_columns), "outlets")
    city_stats = outlets.groupBy("city").agg(
        avg("log_ratio").alias("mean"), stddev("log_ratio").alias("spread")
    )
    z_score = when(
        col("spread") > 1e-9, (col("log_ratio") - col("mean")) / col("spread")
    ).otherwise(0.0)
    # Safe to broadcast: there is only one row per target city.
    return outlets.join(broadcast(city_stats), "city").withColumn("deviation", z_score)


def _segment_areas(
    outlets_by_limit: DataFrame, segment_counts: Sequence[int]
) -> DataFrame:
    """Rank areas by sales-to-income ratio and bucket them into segments with roughly equal panel outlet counts."""
    in_fit = col("in_fit")
    areas = outlets_by_limit.groupBy("outlier_limit", *LOCATION_COLUMNS).agg(
        count_if(in_fit).alias("fit_outlets"),
        sum_or_zero("income", where=in_fit).alias("fit_income"),
        sum_or_zero("income", where=~col("in_panel")).alias("open_income"),
        try_divide(
            sum_or_zero("year_sales", where=in_fit), sum_or_zero("income", where=in_fit)
        ).alias("intensity"),
    )
    limit_window = Window.partitionBy("outlier_limit")
    midpoint_rank = (
        F.sum("fit_outlets").over(limit_window.orderBy("intensity", *LOCATION_COLUMNS))
        - col("fit_outlets") / 2
    )
    quantile = when(
        col("fit_outlets") > 0,
        try_divide(midpoint_rank, F.sum("fit_outlets").over(limit_window)),
    )
    candidates = areas.withColumn("position", quantile).withColumn(
        "segments", explode(lit(list(segment_counts)))
    )
    segment = (floor(col("position") * col("segments")) + 1).cast("int")
    # Areas without panel outlets default to the segment closest to the median.
    median_segment = F.min(
        when(
            isnotnull("position"),
            struct(F.abs(col("position") - 0.5), segment.alias("seg")),
        )
    )
    return candidates.withColumn(
        "seg",
        coalesce(
            segment, median_segment.over(Window.partitionBy(*CANDIDATE_KEY))["seg"]
        ),
    )


def _aggregate_city_segments(
    areas: DataFrame, area_sales: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Sum actual and unscaled predicted sales per candidate, city, fold and segment, over delivered cells only."""
    segment_key = [*CANDIDATE_KEY, "seg"]
    cell_key = ["qtr", "pack_id"]
    actual = join_null_safe(area_sales, areas, ["outlier_limit", *LOCATION_COLUMNS])
    incomes = areas.groupBy(*segment_key, "city").agg(
        F.sum("open_income").alias("open"), F.sum("fit_income").alias("fit")
    )
    incomes = incomes.withColumn(
        "uplift",
        try_divide("open", F.sum("fit").over(Window.partitionBy(*segment_key))),
    )
    predicted = (
        actual.groupBy(*segment_key, *cell_key)
        .agg(F.sum("fit_sales").alias("fit_sales"))
        .join(incomes, segment_key)
    )
    predicted = predicted.select(
        *segment_key, "city", *cell_key, expr("fit_sales * uplift").alias("predicted")
    )
    segment_sales = union_all([actual, predicted]).join(
        delivered, ["city", *cell_key], "left_semi"
    )
    fold = pack_fold()
    segment_sales = segment_sales.groupBy(*segment_key, "city", fold).agg(
        *[sum_or_zero(name).alias(name) for name in ("actual", "predicted")]
    )
    return segment_sales.join(
        delivered.groupBy("city", fold).agg(F.sum("delivered").alias("delivered")),
        ["city", "fold"],
    )


def _fit_factors(segment_sales: DataFrame) -> DataFrame:
    """Fit each candidate's factors by ridge regression on relative errors, given a row per city, fold and segment."""

    def solve_ridge(predicted: np.ndarray, target: np.ndarray) -> np.ndarray:
        common_factor = target.sum() / predicted.sum() if predicted.sum() > 0 else 1.0
        normal_matrix = predicted.T @ predicted + FACTOR_RIDGE * np.eye(
            predicted.shape[1]
        )
        offsets = np.linalg.solve(
            normal_matrix,
            predicted.T @ (target - common_factor * predicted.sum(axis=1)),
        )
        return np.maximum(common_factor + offsets, 0.0)

    def fit_candidate(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        shares = pdf.assign(
            actual=pdf.actual / pdf.delivered, predicted=pdf.predicted / pdf.delivered
        )
        design = shares.pivot_table(
            "predicted", ["fold", "city"], "seg", aggfunc="sum", fill_value=0.0
        )
        predicted = design.to_numpy()
        folds = design.index.get_level_values("fold").to_numpy()
        target = (
            1
            - shares.groupby(["fold", "city"]).actual.sum().loc[design.index].to_numpy()
        )
        is_train = folds != HELD_OUT_FOLD
        factors = solve_ridge(predicted[is_train], target[is_train])
        cv_factors = {
            f: solve_ridge(
                predicted[is_train & (folds != f)], target[is_train & (folds != f)]
            )
            for f in set(folds)
        }
        fit_sq_errors = pd.Series(predicted @ factors - target) ** 2
        cv_sq_errors = (
            pd.Series(
                (predicted * [cv_factors[fold] for fold in folds]).sum(axis=1) - target
            )
            ** 2
        )
        rmses = [
            sq_errors.mean() ** 0.5
            for sq_errors in (
                fit_sq_errors[is_train],
                cv_sq_errors[is_train],
                fit_sq_errors[~is_train],
            )
        ]
        return pd.DataFrame(
            dict(
                zip(CANDIDATE_KEY + ERROR_COLUMNS, [*key, *rmses]),
                seg=design.columns,
                factor=factors,
            )
        )

    schema = ", ".join(
        [
            "outlier_limit double, segments int, seg int",
            *(f"{n} double" for n in ["factor", *ERROR_COLUMNS]),
        ]
    )
    return (
        segment_sales.where(isnotnull("seg"))
        .groupBy(*CANDIDATE_KEY)
        .applyInPandas(fit_candidate, schema)
    )
