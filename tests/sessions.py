"""Spark session helpers for running jobs in tests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import pytest
from pyspark.sql import SparkSession

from panelcast.plans.estimate import Estimate
from panelcast.settings import DEFAULT_SETTINGS
from panelcast.workspace import Limits

# Thresholds low enough for a few hundred rows to trigger the execution plans for very large tables.
TINY_LIMITS = Limits(broadcast_rows=3, task_rows=40, output_rows=500, cell_rows=8)
LOW_LIMITS = Limits(
    broadcast_rows=3, broadcast_bytes=0, task_rows=200, output_rows=20_000, cell_rows=8
)


@cache
def with_large_plans(spark: SparkSession) -> SparkSession:
    """Return a separate session that treats every table as too large to broadcast or sort in a single task."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for name, limit in vars(LOW_LIMITS).items():
        session.conf.set(f"spark.panelcast.{name}", limit)
    return session


@contextmanager
def sharing_stages(estimates: dict) -> Iterator[None]:
    """Reuse materialized stages across jobs with the same session, inputs and settings to avoid recomputation."""
    create_estimate = Estimate.of

    def get_cached_estimate(spark, input_dir, settings=DEFAULT_SETTINGS):
        return estimates.setdefault(
            (spark, input_dir, settings.to_json()),
            create_estimate(spark, input_dir, settings),
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Estimate, "of", get_cached_estimate)
        yield


@contextmanager
def recording_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
