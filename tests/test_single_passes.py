"""Test that large tables are not shuffled, materialized or recomputed unnecessarily."""

import math
import re
from itertools import product
from pathlib import Path

import pytest
from panelcast.operators import trends
from panelcast.plans.estimate import Estimate, FullEstimate
from panelcast.workspace import Limits, Workspace
from tests.compare import assert_rows_equal
from tests.tables import write_inputs


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_adds_no_extra_shuffle(spark, small_dir):
    plan = get_executed_plan(Estimate.of(spark, small_dir).located)
    shuffle_keys = re.findall(r"Exchange hashpartitioning(.*)", plan)
    assert re.search(r"HashAggregate\(keys=\[[^]]*sales#", plan)
    assert shuffle_keys and not any("sales#" in keys for keys in shuffle_keys)


@pytest.mark.parametrize(("task_rows", "is_sliced"), [(4, False), (3, True)])
def test_corporations_are_sliced_only_if_market_exceeds_task_row_limit(
    spark, table, task_rows, is_sliced
):
    corporations = [
        ("a", 4.0, 0.4, 1),
        (None, 4.0, 0.4, 1),
        ("b", 2.0, 0.2, 3),
        ("c", 0.0, 0.0, 4),
    ]
    expected = [
        ("CA", city, "2020Q1", *corp)
        for city in ("x", "y", None)
        for corp in corporations
    ]
    schema = "mkt string, city string, qtr string, corp_desc string, sales double"
    delivery_df = table(schema, *[row[:5] for row in expected])
    shares_df = trends.compute_corporation_share(
        delivery_df, Workspace(spark, Limits(task_rows=task_rows))
    )
    assert_rows_equal(shares_df, expected)
    assert ("_slice" in get_executed_plan(shares_df)) == is_sliced


def test_name_map_is_computed_once(spark, small_dir):
    estimate = Estimate.of(spark, small_dir)
    assert set(estimate.codes.inputFiles()) == set(
        estimate.saved("name_map").inputFiles()
    )


def test_prices_and_attributes_use_broadcast_joins(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    joins = re.findall(
        r"(\w+Join) \[.*pack_id.*LeftOuter",
        get_executed_plan(Estimate.of(session, small_dir).adjusted),
    )
    assert joins == ["BroadcastHashJoin"] * 2


def test_shared_aggregates_preserve_prices_rates_and_catalogue_on_edge_cases(
    spark, table, tmp_path
):
    # Synthetic edge cases for the measures and lookup tables.
    measures = [*product([None, 0.0, -1.0, 2.0, 2.0], [None, 0.0, -3.0, 5.0])]
    rows = [
        (city, pack, *pair)
        for city, pack, pair in product(["x", None], ["0000001", None], measures)
    ]
    rows += [
        ("y", "0000002", 1.0, 0.1),
        ("y", "0000002", -1.0, -0.1),
        ("y", "0000003", None, None),
    ]
    rows += [("z", "0000001", 1.0, math.inf)]
    audit_rows = [
        {"pack_id": pack, "corp_desc": corp}
        for pack, corp in product(["0000001", None], ["a", "a", None])
    ]
    pack_rows = [
        {"pack_id": pack, "pack_size": size}
        for pack, size in product(["1", "2", "9", None], [6.0, 6.0, None])
    ]
    input_dir = write_inputs(
        tmp_path, market_audit=audit_rows, pack_reference=pack_rows
    )
    dimensions = {
        "mkt": "CA",
        "yr": "2020",
        "ym": "202001",
        "qtr": "2020Q1",
        "province": "p",
        "district": "d",
        "pchc": "H",
    }
    fact_df = table("city string, pack_id string, units double, sales double", *rows)
    fact_df = fact_df.selectExpr(
        "*", *[f"'{value}' AS {name}" for name, value in dimensions.items()]
    )

    base_estimate = Estimate.of(spark, input_dir)
    full_estimate = FullEstimate.of(spark, input_dir)
    for estimate in (base_estimate, full_estimate):
        estimate.use("observed", fact_df.filter("city IS NOT NULL"))
        estimate.use("imputed", fact_df.filter("city IS NULL OR city = 'x'"))
        estimate.use("priced_totals", fact_df)
    for stage in ("ladder", "rates", "catalogue"):
        assert_rows_equal(getattr(full_estimate, stage), getattr(base_estimate, stage))
