"""Test the nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from panelcast.operators import nearest
from panelcast.operators.nearest import CellTree, SpaceSize, find_nearest_neighbours
from panelcast.workspace import Limits, Workspace
from tests.compare import assert_rows_equal

POINTS_SCHEMA = "space string, key struct<id: int>, point array<double>"


def search(table, spaces, workspace, slack=0.0, cell_rows=None):
    queries_df, candidates_df = (
        table(
            POINTS_SCHEMA,
            *[
                (name, {"id": idx}, p)
                for name, point_sets in spaces.items()
                for idx, p in enumerate(point_sets[side])
            ]
        )
        for side in (0, 1)
    )
    sizes = {
        name: SpaceSize(*map(len, point_sets)) for name, point_sets in spaces.items()
    }
    neighbours_df = find_nearest_neighbours(
        queries_df, candidates_df, sizes, 3, workspace, slack, cell_rows
    )
    return sorted(
        map(
            tuple,
            neighbours_df.select(
                "space", "key.id", "rank", "neighbour.id", "distance"
            ).collect(),
        )
    )


def brute_force_neighbours(spaces):
    rows = []
    for name, (queries, candidates) in sorted(spaces.items()):
        for query_id, point in enumerate(queries):
            ranked = sorted(
                (float(np.linalg.norm(point - candidate)), idx)
                for idx, candidate in enumerate(candidates)
            )
            rows += [
                (name, query_id, rank, idx, distance)
                for rank, (distance, idx) in enumerate(ranked[:3], start=1)
            ]
    return rows


def generate_profiles(rng, count):
    return rng.lognormal(size=(count, 1)) * rng.lognormal(sigma=0.4, size=(count, 12))


def test_exact_search_matches_brute_force(table, workspace):
    rng = np.random.default_rng(1)
    skewed_candidates = np.vstack([generate_profiles(rng, 200), np.zeros((100, 12))])
    spaces = {
        "skewed": (
            np.vstack(
                [generate_profiles(rng, 30), np.zeros((20, 12)), np.full((1, 12), 1e9)]
            ),
            rng.permutation(skewed_candidates),
        ),
        "many ties": (
            rng.integers(0, 2, (20, 12)) * 1.0,
            rng.integers(0, 2, (100, 12)) * 1.0,
        ),
        "far from zero": (
            1e8 + rng.normal(size=(10, 12)),
            1e8 + rng.normal(size=(50, 12)),
        ),
        "too few": (generate_profiles(rng, 3), generate_profiles(rng, 2)),
        "no candidates": (generate_profiles(rng, 3), []),
        "no queries": ([], generate_profiles(rng, 3)),
    }
    assert_rows_equal(search(table, spaces, workspace), brute_force_neighbours(spaces))


def test_approximate_search_has_high_recall(spark, table):
    rng = np.random.default_rng(2)
    spaces = {"market": (generate_profiles(rng, 150), generate_profiles(rng, 3000))}
    approx_distances = np.array(
        [
            row[-1]
            for row in search(
                table, spaces, Workspace(spark, Limits(cell_rows=64)), slack=0.75
            )
        ]
    )
    exact_distances = np.array([row[-1] for row in brute_force_neighbours(spaces)])
    assert (approx_distances <= 1.75 * exact_distances + 1e-9).all()
    assert (
        approx_distances <= np.repeat(exact_distances[2::3], 3) + 1e-9
    ).mean() >= 0.9
    assert approx_distances.sum() <= 1.05 * exact_distances.sum()


def test_approximate_search_is_independent_of_workspace_limits(spark, table):
    rng = np.random.default_rng(4)
    spaces = {"market": (generate_profiles(rng, 100), generate_profiles(rng, 600))}
    low_limit_result, high_limit_result = (
        search(table, spaces, Workspace(spark, Limits(cell_rows=limit)), 9.0, 32)
        for limit in (40, 4096)
    )
    assert_rows_equal(low_limit_result, high_limit_result)
    assert [row[:4] for row in high_limit_result] != [
        row[:4] for row in brute_force_neighbours(spaces)
    ]


def test_oversized_cells_are_split_recursively(spark, table, monkeypatch):
    monkeypatch.setattr(nearest, "CELLS_PER_TREE", 4)
    rng = np.random.default_rng(5)
    workspace = Workspace(spark)
    spaces = {"market": (generate_profiles(rng, 40), generate_profiles(rng, 500))}
    points_df = table(
        POINTS_SCHEMA,
        *[
            ("market", {"id": idx}, point)
            for idx, point in enumerate(spaces["market"][1])
        ]
    )
    assigned_df, levels = nearest.split_into_cells(points_df, 500, 16, workspace)
    cell_sizes = [row["count"] for row in assigned_df.groupBy("cell").count().collect()]
    assert len(levels) > 1 and sum(cell_sizes) == 500 and max(cell_sizes) <= 32
    assert_rows_equal(
        search(table, spaces, workspace, cell_rows=16), brute_force_neighbours(spaces)
    )


def test_first_level_cell_assignment_does_not_shuffle(spark, table, monkeypatch):
    rng = np.random.default_rng(6)
    original_save = Workspace.save
    plans = []

    def capture_plan_and_save(workspace, df, name):
        if name == "cells":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(workspace, df, name)

    monkeypatch.setattr(Workspace, "save", capture_plan_and_save)
    spaces = {
        name: (generate_profiles(rng, 10), generate_profiles(rng, size))
        for name, size in [("a", 200), ("b", 150), ("c", 5)]
    }
    assert_rows_equal(
        search(table, spaces, Workspace(spark), cell_rows=32),
        brute_force_neighbours(spaces),
    )
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)


def test_small_radius_query_visits_few_cells():
    points = generate_profiles(np.random.default_rng(3), 4096)
    tree = CellTree.grow(points, depth=7)
    assert np.unique(tree.cells(points, None)[1], return_counts=True)[
        1
    ] == pytest.approx(32)
    query_indices, _ = tree.cells(points[:100], np.full(100, 0.1))
    assert len(query_indices) / 100 < 10
