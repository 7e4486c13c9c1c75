"""Test operators that have an alternative plan for large data against brute-force references, under both plans."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc

from panelcast.jobs import data_quality
from panelcast.operators import joins
from panelcast.operators.calibration import rake
from panelcast.operators.components import connected_components
from panelcast.operators.joins import join_fan_out, bloom_prefilter
from panelcast.operators.ranking import compute_exact_quantiles, with_running_totals
from tests.compare import assert_rows_equal
from tests.tables import read_rows


def test_join_fan_out_matches_null_safe_join(table, workspace):
    left = [(key, i % 7) for i, key in enumerate([1] * 40 + [None, None, 2, 3])]
    right = [(key, i) for i, key in enumerate([1] * 20 + [None, 2, 4])]
    joined_df = join_fan_out(
        table("k int, a int", *left),
        table("k int, b int", *right),
        ["k"],
        ["a"],
        workspace,
    )
    assert_rows_equal(
        joined_df,
        [
            (left_key, a, b)
            for left_key, a in left
            for right_key, b in right
            if left_key == right_key
        ],
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_at_ten_keys_per_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "KEY_BUCKETS", 1024)
    df = spark.range(100_000).selectExpr("id", "nullif(id, 0) AS key")
    filtered_df = bloom_prefilter(df, df.filter("id < 10240"), ["key"])
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 10240)", "count_if(id >= 10240)"
    ).first()
    assert true_positives == 10240 and false_positives < 0.07 * 89_760


def test_running_totals(table, workspace):
    groups = {"hot": list(range(150)), None: list(range(50)), "one": [5]}
    df = table(
        "g string, x int",
        *[(group, x) for group, values in groups.items() for x in values],
    )
    result_df = with_running_totals(df, ["g"], [desc("x")], ["x"], workspace).select(
        "g", "x", "running_x", "total_x"
    )
    expected = [
        (g, x, sum(v for v in values if v >= x), sum(values))
        for g, values in groups.items()
        for x in values
    ]
    assert_rows_equal(result_df, expected)


def test_exact_quantiles(table, workspace):
    groups = {
        "ties": [1.0] * 80 + list(np.random.default_rng(0).random(151)),
        None: [1.0, 2.0, 3.0, 7.0],
        "one": [4.0],
    }
    df = table(
        "g string, x double",
        ("one", None),
        *[(g, x) for g, values in groups.items() for x in values],
    )
    probabilities = [0.0, 0.25, 0.75, 0.9, 1.0]
    actual = dict(
        compute_exact_quantiles(df, ["g"], "x", probabilities, workspace).collect()
    )
    assert actual == {
        group: pytest.approx(list(np.quantile(values, probabilities)))
        for group, values in groups.items()
    }


def brute_force_components(groups):
    """Map each member to its connected component by merging overlapping groups."""
    components = {}
    for group in groups:
        merged = set(group).union(*[components.get(member, ()) for member in group])
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_handles_long_chains_and_hubs(table, workspace):
    shuffled_nodes = random.Random(0).sample([f"s{n:02d}" for n in range(40)], 40)
    edges = [
        *itertools.pairwise(f"c{n:02d}" for n in range(40)),
        *itertools.pairwise(shuffled_nodes),
    ]
    edges += [("zhub", f"h{n}") for n in range(40)] + [
        ("𠀀", "￿"),
        ("", "x"),
        ("x", ""),
        ("y", "y"),
    ]
    result_df = connected_components(
        table("a string, b string", *edges, ("y", None)), workspace
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(members))
            for node, members in brute_force_components(edges).items()
            if node != min(members)
        ],
    )


def test_outlet_code_clusters(spark, rough_dir):
    groups = [
        {row["pchc"], row["pchc_v2"]} - {None}
        for row in read_rows(rough_dir, "base_year_feed")
    ]
    codes_by_name = defaultdict(set)
    for row in read_rows(rough_dir, "outlet_register"):
        groups.append({row["pchc"]} - {None})
        for name_col in ("outlet_name", "alt_name"):
            codes_by_name[
                row["province"], row["city"], row["district"], row[name_col]
            ] |= groups[-1]
    clusters = brute_force_components(
        groups + [codes for key, codes in codes_by_name.items() if None not in key]
    )
    expected = [
        (code, min(members), len(members)) for code, members in clusters.items()
    ]
    assert_rows_equal(data_quality.outlet_code_clusters(spark, rough_dir), expected)


def brute_force_raking(cells, passes):
    """Compute the reference raking result for ``(mkt, qtr, city, pack_id, sales, audited)`` cells."""

    def sum_over_group(values, key_fn):
        totals = defaultdict(float)
        for cell, value in zip(cells, values):
            totals[key_fn(cell)] += value
        return np.array([totals[key_fn(cell)] for cell in cells])

    by_market_quarter = lambda c: c[:2]
    by_city = lambda c: c[:3]
    by_pack = lambda c: (*c[:2], c[3])
    sales, audited = np.array([cell[4:] for cell in cells]).T
    pack_targets = (
        sum_over_group(sales, by_market_quarter)
        * audited
        / sum_over_group(
            audited / sum_over_group(np.ones(len(cells)), by_pack), by_market_quarter
        )
    )
    values = sales
    for _ in range(passes):
        values = values * pack_targets / sum_over_group(values, by_pack)
        values = (
            values * sum_over_group(sales, by_city) / sum_over_group(values, by_city)
        )
    return [(*cell[:5], float(value)) for cell, value in zip(cells, values)]


def test_raking(table, workspace):
    rng = random.Random(0)
    city_pack_pairs = [
        (city, pack) for city in range(5) for pack in range(20) if (city + pack) % 4
    ]
    cells = [
        ("A", "2019Q1", f"c{city}", f"p{pack}", rng.uniform(1, 99), 1.0 + pack)
        for city, pack in city_pack_pairs
    ]
    cells += [
        ("B", "2019Q1", "c0", "p0", 3.0, 1.0),
        ("B", "2019Q1", "c1", "p1", 5.0, 100.0),
    ]
    schema = "mkt string, qtr string, city string, pack_id string, sales double, audited double"
    assert_rows_equal(
        rake(table(schema, *cells), workspace, passes=3), brute_force_raking(cells, 3)
    )
