"""Rake delivered sales to the audit's pack mix while preserving city totals (iterative proportional fitting)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelcast.functions.numeric import TOTAL_TOLERANCE
from panelcast.operators.joins import join_skewed, bloom_prefilter
from panelcast.operators.review import unpivot_audit_quarters
from panelcast.workspace import Workspace

RAKING_GROUP_KEY = ["mkt", "qtr"]
CELL_KEY = [*RAKING_GROUP_KEY, "city", "pack_id"]


def build_calibration_cells(
    history: DataFrame, audit: DataFrame, quarters: Sequence[str]
) -> DataFrame:
    """Join delivered ``sales`` per market, quarter, city and pack to ``audited`` sales, where both are positive."""
    audited = unpivot_audit_quarters(
        bloom_prefilter(audit, history, ["pack_id"]), quarters
    )
    audited = audited.groupBy("pack_id", "qtr").agg(F.sum("sales").alias("audited"))
    delivered = (
        history.dropna(subset=["city", "pack_id"])
        .groupBy(*CELL_KEY)
        .agg(F.sum("sales").alias("sales"))
    )
    cells = delivered.join(audited, ["pack_id", "qtr"])
    positive_cells = cells.where(
        (col("sales") > TOTAL_TOLERANCE) & (col("audited") > TOTAL_TOLERANCE)
    )
    return positive_cells.select(*CELL_KEY, "sales", "audited")


def rake(cells: DataFrame, workspace: Workspace, passes: int = 20) -> DataFrame:
    """Add ``calibrated_sales`` by alternately scaling packs and cities ``passes`` times, per market and quarter.

    Cells are counted per market and quarter. Groups that fit in one task are raked in pandas, with a single
    shuffle for all passes; larger groups are raked across the cluster. ``cells`` should be cheap to scan.

    A pack's target is proportional to its audited sales. City scaling cancels the proportionality constant, so
    the audited sales are used directly as targets.
    """
    large_groups = (
        cells.groupBy(*RAKING_GROUP_KEY)
        .count()
        .where(col("count") > workspace.limits.task_rows)
    )
    if large_groups.isEmpty():
        return _rake_in_pandas(cells, passes)
    small_group_cells, large_group_cells = (
        join_skewed(cells, large_groups, RAKING_GROUP_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _rake_in_pandas(small_group_cells, passes).unionByName(
        _rake_distributed(large_group_cells, passes, workspace)
    )


def _rake_in_pandas(cells: DataFrame, passes: int) -> DataFrame:
    def rake_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pack_idx = pd.factorize(pdf["pack_id"])[0]
        city_idx = pd.factorize(pdf["city"])[0]
        sales = pdf["sales"].to_numpy()
        audited = pdf["audited"].to_numpy()
        city_totals = np.bincount(city_idx, sales)
        for _ in range(passes):
            sales = sales * audited / np.bincount(pack_idx, sales)[pack_idx]
            sales = sales * (city_totals / np.bincount(city_idx, sales))[city_idx]
        return pdf.drop(columns="audited").assign(calibrated_sales=sales)

    schema = cells.withColumnRenamed("audited", "calibrated_sales").schema
    return cells.groupBy(*RAKING_GROUP_KEY).applyInPandas(rake_group, schema)


def _rake_distributed(cells: DataFrame, passes: int, workspace: Workspace) -> DataFrame:
    """Rake with the cells cached and partitioned by pack. Only the per-city scale factors change between passes."""
    pack_key = ["pack_id", *RAKING_GROUP_KEY]
    city_key = [*RAKING_GROUP_KEY, "city"]
    cells = cells.repartition(*pack_key).sortWithinPartitions(*pack_key).persist()
    try:
        cells_with_scale = cells.withColumn("scale", lit(1.0))
        for _ in range(passes):
            pack_total = F.sum(col("sales") * col("scale")).over(
                Window.partitionBy(*pack_key)
            )
            pack_adjusted = cells_with_scale.withColumn(
                "mixed", col("sales") * col("audited") / pack_total
            ).drop("scale")
            city_scales = pack_adjusted.groupBy(*city_key).agg(
                (F.sum("sales") / F.sum("mixed")).alias("scale")
            )
            city_scales = workspace.save(city_scales, "city_scales")
            cells_with_scale = cells.join(city_scales, city_key)
        calibrated_sales = (col("mixed") * col("scale")).alias("calibrated_sales")
        return workspace.save(
            pack_adjusted.join(city_scales, city_key).select(
                *CELL_KEY, "sales", calibrated_sales
            ),
            "calibrated",
        )
    finally:
        cells.unpersist()
