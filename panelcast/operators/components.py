"""Cluster related outlet codes as connected components of a graph.

Components are found by alternating the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Each step is an aggregation and a join, and neither increases the edge count.
Adjacency lists are never collected, and long paths shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from panelcast.columns import LOCATION_COLUMNS
from panelcast.operators.joins import join_skewed
from panelcast.operators.outlets import unpivot_register_names
from panelcast.workspace import Workspace


def cluster_outlet_codes(
    register: DataFrame, base_feed: DataFrame, workspace: Workspace
) -> DataFrame:
    """Map each code to its cluster's smallest code. Codes are linked by a recoding or a shared name and location."""
    code_pairs = workspace.save(
        base_feed.select("pchc", "pchc_v2").distinct(), "codings"
    )
    names = (
        unpivot_register_names(register)
        .dropna(subset=LOCATION_COLUMNS)
        .select("hospital", *LOCATION_COLUMNS, "pchc")
    )
    # Link each code to the smallest code with the same name and location to avoid generating all pairs.
    min_codes = names.groupBy("hospital", *LOCATION_COLUMNS).agg(
        F.min("pchc").alias("pchc_v2")
    )
    edges = code_pairs.union(
        join_skewed(names, min_codes, ["hospital", *LOCATION_COLUMNS]).select(
            "pchc", "pchc_v2"
        )
    )

    roots = connected_components(edges, workspace).toDF("pchc", "root")
    non_root_counts = roots.groupBy(col("root").alias("cluster_pchc")).agg(
        count("*").alias("others")
    )
    codes = (
        register.select("pchc")
        .union(code_pairs.select(explode(array("pchc", "pchc_v2"))))
        .dropna()
        .distinct()
    )
    clustered = codes.join(roots, "pchc", "left").select(
        "pchc", coalesce("root", "pchc").alias("cluster_pchc")
    )
    cluster_size = (coalesce("others", lit(0)) + 1).alias("cluster_size")
    return join_skewed(clustered, non_root_counts, ["cluster_pchc"], "left").select(
        *clustered.columns, cluster_size
    )


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its component's smallest id as ``parent``.

    The root nodes (the smallest ids) have no row of their own.
    """
    edges = workspace.save(_orient_edges(edges), "links")
    while not _is_star_forest(edges):
        edges = workspace.save(
            small_star(workspace.save(large_star(edges), "links")), "links"
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``parent``, dropping self-loops and duplicates."""
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    return non_loop_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    ).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    return _orient_edges(
        join_skewed(edges, min_neighbours, ["parent"], "left").select(
            "node", coalesce("lowest", "parent")
        )
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return _orient_edges(
        join_skewed(edges, min_neighbours, ["node"])
        .select("parent", "lowest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select("node", lit(True).alias("has_parent")).union(
        edges.select("parent", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("has_parent").alias("has_parent"), count("*").alias("links")
    )
    return degrees.filter("has_parent AND links > 1").isEmpty()
