"""Check pack labels and market definitions against each pack's molecules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from panelcast.functions.numeric import sum_or_zero
from panelcast.functions.text import pad_pack_code
from panelcast.operators.joins import join_null_safe, join_skewed
from panelcast.operators.products import build_labels_from_counts, build_molecule_labels
from panelcast.operators.review import unpivot_audit_quarters
from panelcast.workspace import Workspace


def refresh_molecule_labels(
    pack_molecules: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Rebuild each pack's label from the dictionary and compare it with the label derived from its own rows.

    Each matching dictionary entry contributes one name, and an unmatched row contributes an unnamed molecule. Both
    sides are pre-aggregated, so duplicates multiply counts instead of fanning out the join.
    """
    molecule_key = struct("molecule_id").alias("molecule")
    pack_counts = pack_molecules.groupBy(
        pad_pack_code("pack_id").alias("pack_id"), molecule_key
    ).agg(count("*").alias("rows"))
    entry_counts = dictionary.groupBy(molecule_key, "molecule_desc").agg(
        count("*").alias("entries")
    )
    joined = join_skewed(pack_counts, entry_counts, ["molecule"], "left")
    labels = build_labels_from_counts(
        joined.withColumn("count", expr("rows * coalesce(entries, 1)"))
    )

    match_counts = joined.groupBy("pack_id", "molecule", "rows").agg(
        F.sum("entries").alias("entries")
    )
    issue_counts = match_counts.groupBy("pack_id").agg(
        F.sum(expr("IF(entries IS NULL, rows, 0)")).alias("unknown_rows"),
        F.sum(expr("IF(entries > 1, rows, 0)")).alias("ambiguous_rows"),
    )
    previous_labels = build_molecule_labels(pack_molecules).withColumnRenamed(
        "molecule_desc", "previous_desc"
    )
    comparison = join_null_safe(
        join_null_safe(labels, issue_counts, ["pack_id"]), previous_labels, ["pack_id"]
    )
    return comparison.withColumn(
        "changed", col("molecule_desc") != col("previous_desc")
    )


def find_market_definition_gaps(
    pack_molecules: DataFrame,
    market_packs: DataFrame,
    audit: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """For each market in ``market_packs`` (``mkt, pack_id``), find packs outside it that share a molecule with it.

    Packs are joined to each market's distinct molecules and molecule sets, which avoids a pack-to-pack self-join.
    """
    normalized = pack_molecules.select(
        pad_pack_code("pack_id").alias("pack_id"), "molecule_id"
    ).dropna()
    molecule_sets = normalized.groupBy("pack_id").agg(
        sort_array(collect_set("molecule_id")).alias("ids")
    )
    signature_cols = {
        "molecules": size("ids").cast("long"),
        "recipe": sha2(col("ids").cast("string"), 256),
    }
    molecule_sets = workspace.save(molecule_sets.withColumns(signature_cols), "recipes")
    exploded = molecule_sets.select(
        "pack_id", *signature_cols, explode("ids").alias("molecule_id")
    )

    market_molecules = (
        exploded.join(market_packs, "pack_id").select("mkt", "molecule_id").distinct()
    )
    related_packs = join_skewed(exploded, market_molecules, ["molecule_id"]).groupBy(
        "mkt", "pack_id", *signature_cols
    )
    non_member_packs = related_packs.agg(count("*").alias("shared_molecules")).join(
        market_packs, ["mkt", "pack_id"], "left_anti"
    )
    market_signatures = (
        molecule_sets.join(market_packs, "pack_id")
        .select("mkt", "recipe", lit(True).alias("same_recipe"))
        .distinct()
    )

    last_sold_qtr = F.max(when(col("sales") > 0, col("qtr"))).alias("last_sold_qtr")
    audit_totals = (
        unpivot_audit_quarters(audit)
        .groupBy("pack_id")
        .agg(sum_or_zero("sales").alias("audit_sales"), last_sold_qtr)
    )
    gaps = join_skewed(
        join_skewed(non_member_packs, market_signatures, ["mkt", "recipe"], "left"),
        audit_totals,
        ["pack_id"],
        "left",
    )
    return gaps.drop("recipe").fillna({"same_recipe": False, "audit_sales": 0.0})
