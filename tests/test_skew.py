"""Test that a hot key holding a third of the rows is spread across tasks when auto-broadcast is disabled."""

import re

import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from panelcast.columns import DELIVERY_COLUMNS, SKU_DESCRIPTION_COLUMNS
from panelcast.operators import components, delivery, facts, feeds, frame, outlets
from panelcast.plans.estimate import Estimate
from panelcast.settings import DEFAULT_SETTINGS
from panelcast.streaming.alerts import PriceAlerts

NUM_ROWS = 60_000
HOT_KEY_EXPR = "IF(id % 3 = 0, 'hot', CAST(id AS STRING))"
LOCATION_EXPRS = ["'p' AS province", "'c' AS city", "'d' AS district"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a factory that builds DataFrames from SQL expressions over ``id``, in a session with a 1 KB AQE skew threshold."""
    session = spark.newSession()
    options = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    for name, value in options.items():
        session.conf.set(name, value)
    return lambda *exprs, count=NUM_ROWS: session.range(
        count, numPartitions=8
    ).selectExpr(*exprs)


def assert_all_joins_skew_optimized(df):
    df.collect()
    final_plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert set(re.findall(r"SortMergeJoin\S*", final_plan)) == {
        "SortMergeJoin(skew=true)"
    }


def test_hot_sender_is_salted_or_pre_aggregated(rows):
    period_exprs = ["'2020' AS yr", "'202001' AS ym", "'2020Q1' AS qtr"]
    sales_exprs = ["'1' AS pack_id", "1D AS units", "CAST(id AS DOUBLE) AS sales"]
    lines_df = rows(
        f"{HOT_KEY_EXPR} AS hospital",
        "'province' AS feed",
        "'CA' AS mkt",
        *LOCATION_EXPRS,
        *period_exprs,
        *sales_exprs,
    )
    codes_df = rows(
        f"{HOT_KEY_EXPR} AS hospital",
        *LOCATION_EXPRS,
        "IF(id % 3 = 1, 'shared', 'other') AS pchc",
    ).distinct()

    hot_senders = feeds.find_frequent_senders(
        lines_df.withColumnRenamed("hospital", "hospital_name")
    )
    joined_df = feeds.join_outlet_codes(lines_df, codes_df, hot_senders).dropna(
        subset="pchc"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 10
    assert facts.aggregate_by_reported_location(lines_df, codes_df).count() == 2


def test_hot_sku_description_is_salted_in_price_alerts(rows, empty_dir, tmp_path):
    sku_exprs = [f"{HOT_KEY_EXPR} AS {name}" for name in SKU_DESCRIPTION_COLUMNS]
    sender_exprs = [
        "CAST(id % 50 AS STRING) AS hospital_name",
        *LOCATION_EXPRS[:2],
        "'d' AS county",
    ]
    period_exprs = ["2020 AS yr", "202001 AS ym", "'2020Q1' AS qtr"]
    feed_df = rows(
        *sku_exprs, *sender_exprs, *period_exprs, "1D AS volume", "id + 9D AS amount"
    )
    lookup_df = rows(*sku_exprs, "'1' AS pack_id", "1D AS reference_price").distinct()

    anomalies_df = PriceAlerts(
        Estimate.of(feed_df.sparkSession, empty_dir), str(tmp_path)
    ).odd_lines(feed_df, lookup_df)
    partition_sizes_df = anomalies_df.groupBy(spark_partition_id()).count()
    partition_sizes = [row["count"] for row in partition_sizes_df.collect()]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 10
    assert (
        "skew=true"
        not in partition_sizes_df._jdf.queryExecution().executedPlan().toString()
    )


def test_projection_frame_uses_skew_joins_for_hot_outlet_code(rows):
    market_expr = "IF(id < 0, 'other', 'CA') AS mkt"
    covariates_df = rows(
        f"{HOT_KEY_EXPR} AS pchc",
        *LOCATION_EXPRS[:2],
        market_expr,
        "sqrt(id) AS est_income",
    )
    reported_df = rows(
        f"{HOT_KEY_EXPR} AS pchc",
        *LOCATION_EXPRS,
        market_expr,
        "'2020' AS yr",
        "'202001' AS ym",
        "'2020Q1' AS qtr",
    )
    names_df = rows(
        "'1' AS pchc",
        *LOCATION_EXPRS,
        market_expr,
        "'n' AS hospital",
        "'alt_name' AS name_source",
        "1D AS drug_income_k",
    )
    rules_df = broadcast(
        rows(
            "CONCAT('c', REPEAT('x', id)) AS city",
            LOCATION_EXPRS[0],
            LOCATION_EXPRS[2],
            "1 AS seg",
            count=1,
        )
    )
    outliers_df = rows(
        "CAST(id AS STRING) AS pchc",
        "IF(id % 2 = 0, 'manual', 'model1') AS list_name",
        market_expr,
        count=900,
    )

    frame_df = frame.build_projection_frame(
        covariates_df,
        outlets.build_outlet_directory(reported_df, names_df),
        rules_df,
        rules_df,
        DEFAULT_SETTINGS,
    )
    assert_all_joins_skew_optimized(frame.exclude_outliers(frame_df, outliers_df))
    assert_all_joins_skew_optimized(outlets.flag_reporting(covariates_df, reported_df))


def test_delivery_uses_skew_joins_for_hot_pack(rows):
    history_df = rows(
        f"{HOT_KEY_EXPR} AS pack_id",
        *[f"CAST(id AS STRING) AS {name}" for name in DELIVERY_COLUMNS[1:]],
    )
    assert_all_joins_skew_optimized(
        delivery.build_market_delivery(
            history_df.limit(0), history_df, DEFAULT_SETTINGS
        )
    )


def test_connected_components_use_skew_joins_for_high_degree_node(rows):
    assert_all_joins_skew_optimized(
        components.large_star(
            rows("CONCAT('z', id) AS node", f"{HOT_KEY_EXPR} AS parent")
        )
    )
    assert_all_joins_skew_optimized(
        components.small_star(
            rows(f"{HOT_KEY_EXPR} AS node", "CONCAT('!', id) AS parent")
        )
    )
