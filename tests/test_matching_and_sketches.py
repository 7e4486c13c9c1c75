import itertools
import math
from collections import defaultdict

from panelcast.jobs import data_quality, pricing
from panelcast.operators.name_matching import (
    generate_candidate_pairs,
    find_name_candidates,
)
from tests.compare import assert_rows_equal, fetch_sql_rows


def edit_distance(source, target):
    previous = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current = [i]
        for j, target_char in enumerate(target):
            current.append(
                min(
                    previous[j] + (source_char != target_char),
                    previous[j + 1] + 1,
                    current[j] + 1,
                )
            )
        previous = current
    return previous[-1]


def test_finds_all_name_candidates_within_edit_distance_one(table):
    short_names = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product("a𠀀 ", repeat=length)
    ]
    long_name = "卫生服务站abc" * 9
    edits = itertools.product(range(len(long_name) + 1), ("", "x", "xx"), (0, 1))
    typos = [
        long_name[:i] + inserted + long_name[i + n_deleted :]
        for i, inserted, n_deleted in edits
    ]
    input_names = set(short_names + typos)
    reference_names = [*short_names, long_name]
    name_map = [("c", name, "H1") for name in reference_names] + [
        ("c", long_name, "H2"),
        ("other", "a", "H3"),
        (None, "a", "H4"),
    ]
    actual_df = find_name_candidates(
        table(
            "city string, hospital string",
            (None, "a"),
            ("c", None),
            *[("c", name) for name in input_names],
        ),
        table("city string, hospital string, pchc string", *name_map),
    )
    city_candidates = [
        (candidate, code) for city, candidate, code in name_map if city == "c"
    ]
    pairs = [
        ("c", name, candidate, code, edit_distance(name, candidate))
        for name in input_names
        for candidate, code in city_candidates
    ]
    assert_rows_equal(actual_df, [pair for pair in pairs if pair[-1] <= 1])


def test_long_common_suffix_does_not_cause_candidate_pair_explosion(table):
    names = [f"{number:05d}" * 2 + "卫生服务站" * 80 for number in range(2000)]
    input_df = table(
        "city string, hospital string", *[("c", f"x{name[1:]}") for name in names[::10]]
    )
    pairs_df = generate_candidate_pairs(
        input_df,
        table("city string, candidate_name string", *[("c", name) for name in names]),
    )
    assert pairs_df.count() == 200


def test_approx_price_quantiles_are_within_rank_error_tolerance(spark, rough_dir):
    prices = defaultdict(list)
    for row in fetch_sql_rows(rough_dir, "standard_lines"):
        if (
            row["pack_id"] is not None
            and (row["units"] or 0) > 0
            and (row["sales"] or 0) > 0
        ):
            prices[row["pack_id"], row["province"], row["qtr"]].append(
                row["sales"] / row["units"]
            )
    actual = pricing.approx_price_quantiles(spark, rough_dir).collect()
    expected_stats = [
        (*key, len(values), min(values), max(values)) for key, values in prices.items()
    ]
    assert_rows_equal([(*row[:5], row.max_price) for row in actual], expected_stats)
    for row in actual:
        values, count = sorted(prices[row[:3]]), row.row_count
        for quantile, estimate in {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_pack_reach_is_close_to_distinct_outlet_count(
    spark, rough_dir, shared_stages
):
    outlets = defaultdict(set)
    units = defaultdict(float)
    for row in fetch_sql_rows(rough_dir, "observed_fact"):
        grains = {
            "city_quarter": (row["city"], row["qtr"]),
            "quarter": (None, row["qtr"]),
            "total": (None, None),
        }
        for grain, group_key in grains.items() if row["units"] > 0 else ():
            outlets[grain, row["pack_id"], *group_key].add(row["pchc"])
            units[grain, row["pack_id"], *group_key] += row["units"]
    actual = data_quality.approx_pack_reach(spark, rough_dir).collect()
    assert_rows_equal(
        [row[:5] for row in actual],
        [(*key, total_units) for key, total_units in units.items()],
    )
    assert all(
        abs(row.outlets - len(outlets[row[:4]])) <= max(2, 0.05 * len(outlets[row[:4]]))
        for row in actual
    )
