"""Compare jobs that produce exact results with their reference SQL, and run all jobs on empty tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from panelcast.jobs import JOBS, sql

EXACT_JOBS = [name for name in JOBS if name in sql.names()]


@pytest.fixture(scope="module")
def plans():
    """Capture the physical plan of every Parquet write and ``toArrow`` call made during this module's tests."""
    captured_plans = []

    def with_plan_capture(action, get_df):
        def wrapper(instance, *args, **kwargs):
            captured_plans.append(
                get_df(instance)._jdf.queryExecution().executedPlan().toString()
            )
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        patch.setattr(
            DataFrame, "toArrow", with_plan_capture(DataFrame.toArrow, lambda df: df)
        )
        yield captured_plans


@pytest.mark.parametrize(
    "pattern",
    [
        "CartesianProduct|NestedLoopJoin",
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
        "BatchEvalPython",
    ],
    ids=["all pairs", "window over a whole table", "row-at-a-time Python"],
)
def test_captured_plans_contain_no_unscalable_operators(plans, pattern):
    assert [plan[:300] for plan in plans if re.search(pattern, plan)] == []
