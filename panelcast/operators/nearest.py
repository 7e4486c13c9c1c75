"""Distributed k-nearest-neighbour search that avoids a full cross join.

Candidates are partitioned into cells by recursively splitting oversized cells with k-d trees. Each query first
searches its own cell to get an upper bound on the distance to its k-th neighbour, then searches only the cells
within that radius. Spark cogroups queries and candidates by cell; each task compares one block of bounded size and
emits at most k rows per query. The root tree of each space is shipped in the task closure, so applying it needs no
shuffle. Deeper trees are stored as DataFrame rows, so the number of cells is not limited.

Both inputs have the columns ``space`` (a string; points are compared only within a space), ``key`` (a sortable
struct that is unique within its space) and ``point`` (an array of finite doubles).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from panelcast.operators.joins import join_skewed
from panelcast.workspace import Workspace

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell is identified by the path of tree nodes that leads to it.
CELL_KEY = ["space", "cell"]
TREE_SCHEMA = "space string, cell string, rotation array<double>, axes array<long>, cuts array<double>"
SAMPLE_POINTS_PER_CELL = 32
# Approximate maximum number of leaves per tree. Leaves that are still oversized are split by their own trees.
CELLS_PER_TREE = 1024
QUERY_BATCH_SIZE = 128
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SpaceSize:
    """The number of query and candidate points in one space."""

    queries: int
    candidates: int


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    space_sizes: Mapping[str, SpaceSize],
    k: int,
    workspace: Workspace,
    slack: float = 0.0,
    cell_rows: int | None = None,
) -> DataFrame:
    """Return each query's k nearest candidates as ``space, key, neighbour, distance, rank``.

    Neighbours are ranked by Euclidean distance, with ties broken by the neighbour's key.

    The search is exact by default. With ``slack``, cells at the edge of a query's radius are skipped, and each
    distance is at most ``1 + slack`` times the exact distance for that rank. The result then depends on the cell
    size, so approximate searches should set ``cell_rows`` explicitly instead of relying on the workspace limits.
    """
    block = workspace.limits.cell_rows
    max_queries = max((size.queries for size in space_sizes.values()), default=0)
    max_candidates = max((size.candidates for size in space_sizes.values()), default=0)
    queries = queries.withColumns({"radius": lit(math.inf), "cell": lit("")})
    candidates = _limit_duplicate_points(candidates, k)
    partitioned, tree_levels = split_into_cells(
        candidates, max_candidates, cell_rows or block, workspace
    )
    if not tree_levels:
        # Each space is a single cell of known size, so there are no neighbouring cells to search.
        part_counts = {
            "query_parts": lit(max(1, math.ceil(max_queries / block))),
            "candidate_parts": lit(max(1, math.ceil(max_candidates / block))),
        }
        return _search_blocks(
            queries.withColumns(part_counts), partitioned.withColumns(part_counts), k
        )

    def search(points: DataFrame, radius_scale: float | None) -> DataFrame:
        for trees in tree_levels:
            points = _assign_to_leaves(points, trees, radius_scale, workspace)
        return _search_cells(points, partitioned, k, block)

    kth_in_own_cell = (
        search(queries, None)
        .filter(col("rank") == k)
        .select("space", "key", "distance")
    )
    bounded_queries = queries.join(
        kth_in_own_cell, ["space", "key"], "left"
    ).withColumn("radius", least("radius", "distance"))
    return search(
        workspace.save(bounded_queries.drop("distance"), "radii"), 1 / (1 + slack)
    )


def split_into_cells(
    candidates: DataFrame, largest_size: int, cell_rows: int, workspace: Workspace
) -> tuple[DataFrame, list[pa.Table | DataFrame]]:
    """Return the candidates with their assigned ``cell``, and the k-d trees used at each level.

    ``largest_size`` is the candidate count of the largest space. Cells are split until none has more than twice
    ``cell_rows`` candidates, or until the remaining oversized cells hold only points that no tree can separate.
    """
    partitioned = candidates.withColumn("cell", lit(""))
    tree_levels = []
    cell_count = 0
    while largest_size > 2 * cell_rows:
        if tree_levels:
            tree_levels.append(
                workspace.save(_build_trees(partitioned, cell_rows), "trees")
            )
        else:
            partitioned = workspace.save(partitioned, "candidates")
            # Safe to collect to the driver: there is one tree of bounded size per space.
            tree_levels.append(_build_trees(partitioned, cell_rows).toArrow())
        partitioned = _assign_to_leaves(partitioned, tree_levels[-1], None, workspace)
        previous_cell_count = cell_count
        cell_count, largest_size = (
            partitioned.groupBy(*CELL_KEY)
            .count()
            .agg(count("*"), F.max("count"))
            .first()
        )
        if cell_count == previous_cell_count:
            break
    return partitioned, tree_levels


@dataclass(frozen=True)
class CellTree:
    """A complete k-d tree over a sample's principal axes. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int) -> CellTree:
        centred = sample - sample.mean(axis=0)
        rotation = np.linalg.eigh(centred.T @ centred)[1]
        axes = []
        thresholds = []
        current_level = [sample @ rotation]
        for _ in range(depth):
            next_level = []
            for points in current_level:
                axis = int(points.var(axis=0).argmax())
                lower, upper = np.array_split(points[points[:, axis].argsort()], 2)
                axes.append(axis)
                thresholds.append((lower[-1, axis] + upper[0, axis]) / 2)
                next_level += [lower, upper]
            current_level = next_level
        return cls(rotation, np.array(axes, dtype=int), np.array(thresholds), depth)

    def cells(
        self, points: np.ndarray, radii: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and leaf nodes.

        Each point maps to its own leaf and, if ``radii`` is given, to every leaf whose bounding box is within range.
        """
        rotated = points @ self.rotation
        if radii is not None:
            radii = radii + ROUNDING_TOLERANCE * (
                radii + np.linalg.norm(points, axis=1)
            )
        point_idx = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        box_offsets = np.zeros_like(rotated)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            split_offsets = rotated[point_idx, axes] - self.cuts[nodes]
            nodes, siblings = 2 * nodes + 1 + (split_offsets > 0), 2 * nodes + 2 - (
                split_offsets > 0
            )
            if radii is not None:
                sibling_offsets = box_offsets.copy()
                sibling_offsets[np.arange(len(point_idx)), axes] = split_offsets
                within_radius = (
                    np.linalg.norm(sibling_offsets, axis=1) <= radii[point_idx]
                )
                point_idx = np.concatenate([point_idx, point_idx[within_radius]])
                nodes = np.concatenate([nodes, siblings[within_radius]])
                box_offsets = np.concatenate(
                    [box_offsets, sibling_offsets[within_radius]]
                )
        return point_idx, nodes


def _limit_duplicate_points(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the first k candidates at each distinct point, since further duplicates can never rank in the top k.

    Spark applies the limit before the shuffle.
    """
    # Leading with a hash lets the sort skip most full-array comparisons.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("point"), "point", "space").orderBy("key")
    )
    return (
        candidates.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k)
        .drop("copy")
    )


def _build_trees(candidates: DataFrame, cell_rows: int) -> DataFrame:
    """Build a k-d tree for each oversized cell from a bounded sample. Sampling affects only the cell boundaries."""
    samples_per_leaf = min(SAMPLE_POINTS_PER_CELL, cell_rows)
    sample_fraction = least(
        lit(samples_per_leaf / cell_rows),
        samples_per_leaf * CELLS_PER_TREE / col("count"),
    )
    oversized_cells = (
        candidates.groupBy(*CELL_KEY).count().filter(col("count") > 2 * cell_rows)
    )
    hashed = join_skewed(candidates, oversized_cells, CELL_KEY).withColumn(
        "draw", pmod(xxhash64("key", "cell"), lit(2**40))
    )

    def build_tree(sample: pa.Table) -> pa.Table:
        depth = int(
            math.log2(min(max(2 * len(sample) / samples_per_leaf, 2), len(sample)))
        )
        tree = CellTree.grow(_to_matrix(sample.sort_by("draw")["point"]), depth)
        tree_columns = {
            "rotation": [tree.rotation.ravel()],
            "axes": [tree.axes],
            "cuts": [tree.cuts],
        }
        return pa.table({name: sample[name][:1] for name in CELL_KEY} | tree_columns)

    sample = hashed.filter(col("draw") < sample_fraction * 2**40).select(
        *CELL_KEY, "draw", "point"
    )
    return sample.groupBy(*CELL_KEY).applyInArrow(build_tree, TREE_SCHEMA)


def _assign_to_leaves(
    points: DataFrame,
    trees: pa.Table | DataFrame,
    radius_scale: float | None,
    workspace: Workspace,
) -> DataFrame:
    """Reassign each point in a split cell to its leaf.

    If ``radius_scale`` is given, replicate the point to every leaf within that fraction of its search radius.
    """

    def assign_leaves(cell_points: pa.Table, cell_tree: pa.Table) -> pa.Table:
        if not cell_points.num_rows or not cell_tree.num_rows:
            return cell_points
        rotation, axes, thresholds = (
            cell_tree[name][0].values.to_numpy()
            for name in ("rotation", "axes", "cuts")
        )
        matrix = _to_matrix(cell_points["point"])
        assigned = []
        tree = CellTree(
            rotation.reshape(matrix.shape[1], -1),
            axes,
            thresholds,
            len(thresholds).bit_length(),
        )
        for start in range(0, len(cell_points), QUERY_BATCH_SIZE):
            batch = cell_points.slice(start, QUERY_BATCH_SIZE)
            radii = (
                None
                if radius_scale is None
                else radius_scale * batch["radius"].to_numpy()
            )
            point_idx, leaves = tree.cells(
                matrix[start : start + QUERY_BATCH_SIZE], radii
            )
            paths = pa.array(
                np.strings.add(f"{cell_points['cell'][0]}/", leaves.astype(str))
            )
            assigned.append(
                batch.take(point_idx).set_column(
                    cell_points.column_names.index("cell"), "cell", paths
                )
            )
        return pa.concat_tables(assigned)

    def apply_root_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in batch["space"].unique():
                space_points, root_tree = (
                    table.filter(pc.equal(table["space"], space))
                    for table in (pa.table(batch), trees)
                )
                yield from assign_leaves(space_points, root_tree).cast(
                    space_points.schema
                ).to_batches()

    if isinstance(trees, pa.Table):
        return workspace.save(
            points.mapInArrow(apply_root_trees, points.schema), "cells"
        )

    part_counts = points.groupBy(*CELL_KEY).agg(
        ceil(count("*") / workspace.limits.cell_rows).alias("parts")
    )
    salted = join_skewed(points, part_counts, CELL_KEY).select(
        *points.columns, expr("pmod(hash(key), parts) AS part")
    )
    replicated_trees = trees.join(part_counts, CELL_KEY).withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    )
    assigned = (
        salted.groupBy(*CELL_KEY, "part")
        .cogroup(replicated_trees.groupBy(*CELL_KEY, "part"))
        .applyInArrow(assign_leaves, salted.schema)
    )
    return workspace.save(assigned.drop("part"), "cells")


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, block: int
) -> DataFrame:
    def count_parts(points: DataFrame, alias: str) -> DataFrame:
        return points.groupBy(*CELL_KEY).agg(
            ceil(count("*") / block).cast("int").alias(alias)
        )

    part_counts = count_parts(queries, "query_parts").join(
        count_parts(candidates, "candidate_parts"), CELL_KEY
    )
    return _search_blocks(
        join_skewed(queries, part_counts, CELL_KEY),
        join_skewed(candidates, part_counts, CELL_KEY),
        k,
    )


def _search_blocks(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Compare every query block with every candidate block in the same cell and keep the top k per query."""

    def group_by_block(
        points: DataFrame, side: str, other_side: str, *value_columns: str
    ) -> GroupedData:
        salted = points.select(
            "space",
            "cell",
            pmod(F.hash("key"), col(f"{side}_parts")).alias(f"{side}_part"),
            explode(sequence(lit(0), col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
            *value_columns,
        )
        return salted.groupBy("cell", "query_part", "candidate_part", "space")

    schema = StructType([queries.schema["space"], queries.schema["key"]])
    schema = schema.add("neighbour", candidates.schema["key"].dataType).add(
        "distance", DoubleType()
    )
    neighbours = (
        group_by_block(queries, "query", "candidate", "key", "point", "radius")
        .cogroup(group_by_block(candidates, "candidate", "query", "key", "point"))
        .applyInArrow(lambda left, right: _search_block(left, right, k), schema)
    )
    rank = row_number().over(
        Window.partitionBy("key", "space").orderBy("distance", "neighbour")
    )
    return neighbours.withColumn("rank", rank).filter(col("rank") <= k)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    index_pairs = [np.empty((2, 0), dtype=np.int64)]
    distances = [np.empty(0)]
    if queries.num_rows and candidates.num_rows:
        key_fields = candidates.select(["key"]).flatten()
        indexed_keys = key_fields.append_column(
            "at", pa.array(np.arange(len(key_fields)))
        )
        candidates = candidates.take(
            indexed_keys.sort_by(
                [(name, "ascending") for name in key_fields.column_names]
            )["at"]
        )
        query_points = _to_matrix(queries["point"])
        candidate_points = _to_matrix(candidates["point"])
        radii = queries["radius"].to_numpy()
        for start in range(0, len(query_points), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            query_idx, candidate_idx, batch_distances = _find_k_nearest(
                query_points[batch], candidate_points, radii[batch], k
            )
            index_pairs.append(np.stack([query_idx + start, candidate_idx]))
            distances.append(batch_distances)
    query_idx, candidate_idx = np.concatenate(index_pairs, axis=1)
    return pa.table(
        {
            "space": queries["space"].take(query_idx),
            "key": queries["key"].take(query_idx),
            "neighbour": candidates["key"].take(candidate_idx),
            "distance": np.concatenate(distances),
        }
    )


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's k nearest ``candidates`` within its radius, ordered by distance and then by index.

    A matrix product prefilters the candidates, with a tolerance for its rounding error. The remaining distances are
    then computed directly, so identical points get identical distances.
    """
    centroid = candidates.mean(axis=0)
    centred_queries = queries - centroid
    centred_candidates = candidates - centroid
    query_sq_norms = (centred_queries**2).sum(axis=1)
    candidate_sq_norms = (centred_candidates**2).sum(axis=1)
    scores = (-2 * centred_queries) @ centred_candidates.T
    scores += candidate_sq_norms
    # The k-th smallest chunk minimum is an upper bound on the k-th smallest score, and is much cheaper to compute.
    chunk_minima = np.minimum.reduceat(
        scores,
        np.arange(0, len(candidates), max(1, len(candidates) // (8 * k))),
        axis=1,
    )
    cutoffs = np.minimum(
        radii**2 - query_sq_norms, np.sort(chunk_minima, axis=1)[:, :k].max(axis=1)
    )
    query_idx, candidate_idx = np.nonzero(
        scores
        <= (cutoffs + ROUNDING_TOLERANCE * (query_sq_norms + candidate_sq_norms.max()))[
            :, None
        ]
    )

    distances = np.sqrt(
        ((queries[query_idx] - candidates[candidate_idx]) ** 2).sum(axis=1)
    )
    order = np.lexsort((candidate_idx, distances, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], candidate_idx[top_k], distances[top_k]


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    points = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    return points.flatten().to_numpy().reshape(len(points), -1 if len(points) else 0)
