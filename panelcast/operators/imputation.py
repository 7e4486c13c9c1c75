"""Impute sales for outlets that stopped reporting, using the growth of their nearest reporting neighbours.

Every table is keyed by ``mkt`` and markets are independent, so a single pass handles any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    substring,
    try_divide,
    when,
)

from panelcast.columns import FACT_COLUMNS, OUTLET_KEY, LOCATION_COLUMNS
from panelcast.functions.numeric import ROW_TOLERANCE, sum_with_tolerance
from panelcast.functions.ordering import nulls_last
from panelcast.functions.text import lookup_value
from panelcast.operators.joins import join_null_safe, union_all
from panelcast.operators.nearest import SpaceSize, find_nearest_neighbours
from panelcast.operators.outlets import flag_reporting
from panelcast.operators.ranking import compute_exact_quantiles
from panelcast.settings import Settings
from panelcast.workspace import Workspace

MONTH_COLUMNS = [f"m{month:02d}" for month in range(1, 13)]
PROFILE_KEY = [*LOCATION_COLUMNS, "pchc"]

# Tolerances for comparing growth values, so floating-point summation order cannot push one across a threshold.
GROWTH_TOLERANCE = 1e-9
LIMIT_TOLERANCE = 1e-13


def monthly_profiles(base_fact: DataFrame, settings: Settings) -> DataFrame:
    """Pivot base-year sales into twelve monthly columns per outlet and location."""
    sum_exprs = {
        name: f"sum(IF(ym = '{ym}', sales, 0))"
        for name, ym in zip(MONTH_COLUMNS, settings.base_year_months)
    }
    month_cols = [
        expr(f"IF(abs({sum_expr}) >= {ROW_TOLERANCE}, {sum_expr}, 0) AS {name}")
        for name, sum_expr in sum_exprs.items()
    ]
    return base_fact.groupBy(*PROFILE_KEY, "mkt").agg(*month_cols)


def build_outlet_profiles(
    monthly_profiles: DataFrame, observed: DataFrame, settings: Settings
) -> DataFrame:
    """Return the profiles of reporting outlets (``train``) and of outlets to impute (``test``)."""
    profiles = flag_reporting(monthly_profiles, observed)
    role = when(col("reports"), "train").when(
        col("city") == settings.imputed_city, "test"
    )
    return profiles.select(
        "mkt", role.alias("panel_role"), *PROFILE_KEY, *MONTH_COLUMNS
    ).dropna(subset="panel_role")


def find_outlet_neighbours(
    profiles: DataFrame,
    settings: Settings,
    workspace: Workspace,
    slack: float = 0.0,
    rows_per_cell: int | None = None,
) -> DataFrame:
    """Find each test profile's nearest train profiles, with ``1 / (distance + 1)`` weights normalized to sum to 1.

    Each month is scaled by its standard deviation over the market's train profiles; zero-variance months are
    ignored. Scans ``profiles`` several times. See :func:`find_nearest_neighbours` for the search parameters.
    """
    is_train = col("panel_role") == "train"
    train_month_exprs = [
        f"IF(panel_role = 'train', {name}, NULL)" for name in MONTH_COLUMNS
    ]
    stddevs = array(
        *[
            expr(f"IF(min({month}) < max({month}), stddev_samp({month}), 0)")
            for month in train_month_exprs
        ]
    )
    # Collects only one row per market; the counts determine how the search is partitioned.
    market_stats = (
        profiles.groupBy("mkt")
        .agg(count_if(~is_train), count_if(is_train), stddevs)
        .collect()
    )
    space_sizes = {
        market: SpaceSize(test_count, train_count)
        for market, test_count, train_count, _ in market_stats
    }
    market_stddevs = lookup_value(
        "mkt", {market: lit(values) for market, _, _, values in market_stats}
    ).cast("array<double>")

    scaled_features = [
        expr(f"coalesce(try_divide({name}, spread[{i}]), 0)")
        for i, name in enumerate(MONTH_COLUMNS)
    ]
    point_cols = [
        col("mkt").alias("space"),
        nulls_last(*PROFILE_KEY).alias("key"),
        array(*scaled_features).alias("point"),
    ]
    profiles = profiles.withColumn("spread", market_stddevs)
    queries = profiles.filter(~is_train).select(point_cols)
    candidates = profiles.filter(is_train).select(point_cols)
    neighbours = find_nearest_neighbours(
        queries,
        candidates,
        space_sizes,
        settings.neighbours,
        workspace,
        slack,
        rows_per_cell,
    )

    inverse_distance = 1 / (col("distance") + 1)
    return neighbours.select(
        col("space").alias("mkt"),
        *[col("key")[name].alias(name) for name in PROFILE_KEY],
        col("rank").alias("knn_level"),
        col("neighbour.pchc").alias("knn_pchc"),
        "distance",
        (
            inverse_distance
            / F.sum(inverse_distance).over(Window.partitionBy("key", "space"))
        ).alias("weight"),
    )


def base_in_use(
    base_fact: DataFrame, profiles: DataFrame, neighbours: DataFrame, settings: Settings
) -> DataFrame:
    """Keep the base-period rows that downstream steps need: those of the outlets to impute and their neighbours."""
    test_outlets = profiles.filter(col("panel_role") == "test").select(*OUTLET_KEY)
    required_outlets = test_outlets.union(neighbours.select("knn_pchc", "mkt"))
    return base_fact.filter(col("qtr").isin(settings.base_quarters)).join(
        required_outlets, OUTLET_KEY, "left_semi"
    )


def compute_neighbour_growth(
    neighbours: DataFrame,
    observed: DataFrame,
    base_fact: DataFrame,
    labels: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute the growth of weighted neighbour sales per imputed outlet, molecule label and base quarter.

    Undefined or implausible growth defaults to 1.
    """
    quarters = [*settings.base_quarters, *settings.target_quarters]
    sales = union_all(
        fact.select(*OUTLET_KEY, "pack_id", "qtr", "sales")
        for fact in (observed, base_fact)
    )
    sales = sales.join(
        neighbours.select(col("knn_pchc").alias("pchc"), "mkt"), OUTLET_KEY, "left_semi"
    )
    neighbour_sales = (
        join_null_safe(
            sales.filter(col("qtr").isin(quarters)), labels, ["pack_id"], "left"
        )
        .groupBy(col("pchc").alias("knn_pchc"), "mkt", "molecule_desc")
        .agg(
            *[
                sum_with_tolerance(
                    "sales", ROW_TOLERANCE, where=col("qtr") == quarter
                ).alias(quarter)
                for quarter in quarters
            ]
        )
    )
    # If an outlet has profiles in two districts of a city, each neighbour gets the sum of both weights at its rank.
    rank_window = Window.partitionBy(*OUTLET_KEY, "province", "city", "knn_level")
    weights = neighbours.select(
        *OUTLET_KEY, "knn_pchc", F.sum("weight").over(rank_window).alias("weight")
    )
    weighted_sales = (
        weights.join(neighbour_sales, ["knn_pchc", "mkt"])
        .groupBy(*OUTLET_KEY, "molecule_desc")
        .agg(
            *[
                F.sum(col(quarter) * col("weight")).alias(quarter)
                for quarter in quarters
            ]
        )
    )
    quarterly_growth = [
        struct(
            lit(base_qtr).alias("qtr"),
            plausible_growth(col(target_qtr), col(base_qtr), settings).alias("growth"),
        )
        for base_qtr, target_qtr in zip(
            settings.base_quarters, settings.target_quarters
        )
    ]
    return weighted_sales.select(
        *OUTLET_KEY, "molecule_desc", inline(array(*quarterly_growth))
    )


def plausible_growth(
    target_sales: Column, base_sales: Column, settings: Settings
) -> Column:
    """Return ``target_sales / base_sales``, or 1 if the ratio is undefined or outside the plausible range."""
    min_growth, max_growth = settings.plausible_growth
    growth = try_divide(target_sales, base_sales)
    return when(
        growth.between(
            min_growth * (1 - LIMIT_TOLERANCE), max_growth * (1 + LIMIT_TOLERANCE)
        ),
        growth,
    ).otherwise(1.0)


def build_carry_forward_rows(
    base_fact: DataFrame,
    profiles: DataFrame,
    labels: DataFrame,
    growth: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the base-period rows of the outlets to impute with their capped growth, or 0 if growth is missing."""
    test_outlets = profiles.filter(col("panel_role") == "test").select(*OUTLET_KEY)
    base_rows = base_fact.filter(col("qtr").isin(settings.base_quarters)).join(
        test_outlets, OUTLET_KEY, "left_semi"
    )
    with_labels = join_null_safe(base_rows, labels, ["pack_id"], "left")
    capped_growth = least(coalesce("growth", lit(0.0)), lit(float(settings.growth_cap)))
    with_growth = join_null_safe(
        with_labels, growth, [*OUTLET_KEY, "molecule_desc", "qtr"], "left"
    )
    return with_growth.select("mkt", *FACT_COLUMNS, capped_growth.alias("growth"))


def trim_growth(
    carry_forward: DataFrame, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Replace growth above each market's trim quantile with its trimmed mean. Scans ``carry_forward`` several times."""
    probabilities = [*settings.central_quantiles, settings.trim_quantile]
    growth, (lower_bound, upper_bound, trim_cutoff) = col("growth"), [
        col("quantiles")[i] for i in range(3)
    ]
    # Both broadcast DataFrames have one row per market.
    with_quantiles = carry_forward.join(
        broadcast(
            compute_exact_quantiles(
                carry_forward, ["mkt"], "growth", probabilities, workspace
            )
        ),
        "mkt",
    )
    is_central = growth.between(
        lower_bound - GROWTH_TOLERANCE, upper_bound + GROWTH_TOLERANCE
    )
    central_means = with_quantiles.groupBy("mkt").agg(
        avg(when(is_central, growth)).alias("central_mean")
    )
    trimmed_growth = when(
        growth > trim_cutoff + GROWTH_TOLERANCE, col("central_mean")
    ).otherwise(growth)
    return (
        with_quantiles.join(broadcast(central_means), "mkt")
        .withColumn("growth", trimmed_growth)
        .select(*carry_forward.columns)
    )


def apply_growth(df: DataFrame, settings: Settings) -> DataFrame:
    """Shift base-period rows to the target year and multiply their units and sales by ``growth``."""
    target_year = lit(str(settings.target_year))
    return df.withColumns(
        {
            "yr": target_year,
            **{
                name: concat(target_year, substring(name, 5, 2))
                for name in ("ym", "qtr")
            },
            **{name: col(name) * col("growth") + 0.0 for name in ("units", "sales")},
        }
    )


def union_facts(observed: DataFrame, imputed: DataFrame) -> DataFrame:
    """Union the observed and imputed fact tables, adding an ``imputed`` flag."""
    facts_by_flag = {False: observed, True: imputed}
    return union_all(
        fact.select("mkt", *FACT_COLUMNS, lit(is_imputed).alias("imputed"))
        for is_imputed, fact in facts_by_flag.items()
    )


def build_combined_fact(observed: DataFrame, imputed: DataFrame) -> DataFrame:
    """Union the observed and imputed fact tables, keeping rows with positive units and sales."""
    return union_facts(observed, imputed).filter(
        (col("units") > 0) & (col("sales") > 0)
    )


def city_totals(facts: DataFrame) -> DataFrame:
    """Sum the unioned facts by quarter, city and pack, preserving the schema with null month, district and outlet.

    Positive values are aggregated separately from the rest, so the filter in :func:`build_combined_fact` keeps the
    same amounts whether it is applied to these totals or to the underlying rows.
    """
    measures = ["units", "sales"]
    rolled_up_cols = ["ym", "district", "pchc"]
    grouped = facts.groupBy(
        *facts.drop(*measures, *rolled_up_cols).columns,
        *[col(name) > 0 for name in measures],
    )
    totals = grouped.agg(*[F.sum(name).alias(name) for name in measures])
    return totals.withColumns(
        dict.fromkeys(rolled_up_cols, lit(None).cast("string"))
    ).select(*facts.columns)


def compute_approx_growth_cutoffs(
    carry_forward: DataFrame, settings: Settings, accuracy: int = 10_000
) -> DataFrame:
    """Approximate the :func:`trim_growth` quantiles in one pass, with relative rank error at most ``1 / accuracy``."""
    probabilities = [*settings.central_quantiles, settings.trim_quantile]
    approx_quantiles = carry_forward.agg(
        count("*").alias("row_count"),
        percentile_approx("growth", probabilities, accuracy).alias("at"),
    )
    cutoffs = [
        struct(
            lit(round(100 * probability)).alias("pct"),
            "row_count",
            get("at", position).alias("cutoff"),
        )
        for position, probability in enumerate(probabilities)
    ]
    return approx_quantiles.select(inline(array(*cutoffs)))
