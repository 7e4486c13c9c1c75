"""Spark session setup. The recommended configuration affects performance only, not results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Base broadcast decisions on a Parquet table's estimated in-memory size rather than its size on disk.
    "spark.sql.sources.fileCompressionFactor": "4",
    # A full run compiles several hundred classes, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**RECOMMENDED_SPARK_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
