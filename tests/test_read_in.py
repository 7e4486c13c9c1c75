from dataclasses import replace

import pytest

from panelcast.jobs import read_in, sql
from panelcast.operators.feeds import parse_city_lines
from panelcast.operators.products import build_molecule_labels
from panelcast.settings import DEFAULT_SETTINGS
from tests.compare import assert_rows_equal
from tests.tables import utc, write_inputs

# Synthetic edge cases, including deliberately malformed lines.
CITY_LINE_CASES = [
    ("monthly", "2020-1,A,12,3,4.5", "ok", "202001", "A", "12", 3.0, 4.5),
    ("monthly", "2020-10, A ,012,-3,NA", "ok", "202010", " A ", "012", -3.0, None),
    (
        "monthly",
        '"2020-13","A,""B""\nC","",,"NA"',
        "ok",
        "202013",
        'A,"B"\nC',
        None,
        None,
        None,
    ),
    ("daily", '202004031,"""",na,"1",2', "ok", "202004", '"', "na", 1.0, 2.0),
    (
        "daily",
        '202004,"' + 'x""' * 50_000 + '",1,1,1',
        "ok",
        "202004",
        'x"' * 50_000,
        "1",
        1.0,
        1.0,
    ),
    ("daily", '"date",name,pfc,unit,value', "header"),
    ("daily", "period,name", "malformed"),
    ("daily", "", "malformed"),
    ("daily", "202004,A,1,1,1,", "malformed"),
    ("daily", '202004,A"B,1,1,1', "malformed"),
    ("daily", '202004,"A"B,1,1,1', "malformed"),
    ("daily", '202004,"A,1,1,1', "malformed"),
    ("daily", "2020-04,A,1,x,1", "bad_period"),
    ("monthly", ",,,,", "bad_period"),
    ("monthly", "２０２０-1,A,1,1,1", "bad_period"),
    ("monthly", '"2020-1\n",A,1,1,1', "bad_period"),
    ("monthly", "2020-1,A,1,1e3,1", "bad_number"),
    ("monthly", "2020-1,A,1,,1.", "bad_number"),
    ("monthly", "2020-1,A,1, 1,", "bad_number"),
]


def test_every_city_line_gets_a_parse_status(table):
    parsed_df = parse_city_lines(
        table("layout string, raw_line string", *[line[:2] for line in CITY_LINE_CASES])
    )
    assert_rows_equal(
        parsed_df, [line + (None,) * (8 - len(line)) for line in CITY_LINE_CASES]
    )


def test_molecule_labels_keep_duplicates_and_sort_nulls_last(table):
    rows = [("1", "b"), ("01", "a"), ("1", None), ("1", "a"), (None, "Z"), (None, "")]
    labels_df = build_molecule_labels(
        table("pack_id string, molecule_desc string", *rows)
    )
    assert_rows_equal(labels_df, [("0000001", "a+a+b+NA"), (None, "+Z")])


def make_purchase(ym, county, amount, received_at):
    location = {
        "hospital_name": "东站",
        "province": "溪原省",
        "city": "杏洲市",
        "county": county,
    }
    period = {"yr": 2020, "ym": ym, "qtr": "2020Q1", "received_at": received_at}
    return {**location, **period, "prd_desc": "无", "volume": 1.0, "amount": amount}


@pytest.fixture
def late_uploads(tmp_path):
    """Write one outlet's late data: February arrives in March and is resent in April; January arrives last, from another county."""
    register_row = {
        "pchc": "H1",
        "province": "溪原",
        "city": "杏洲",
        "outlet_name": "东站",
    }
    return write_inputs(
        tmp_path / "in",
        province_feed=[
            make_purchase(202002, "南区", 10.0, utc(3, 31, 23)),
            make_purchase(202002, "南区", 10.0, utc(4)),
            make_purchase(202002, "南区", 5.0, utc(5)),
            make_purchase(202001, "北区", 7.0, utc(7)),
        ],
        city_feed_lines=[
            {
                "line_id": 1,
                "file_name": "a.csv",
                "layout": "daily",
                "raw_line": "?",
                "received_at": utc(2),
            },
        ],
        outlet_register=[
            {"row_no": 1, "district": "南区", **register_row},
            {"row_no": 2, "district": "北区", **register_row},
        ],
        sku_lookup=[{"pack_id": "12"}, {"pack_id": "13"}],
        market_rules=[
            {"rule_no": 1, "kind": "market_pack", "pack_id": "0000012"},
            {"rule_no": 2, "kind": "target_city", "city": "杏洲"},
        ],
    )


def test_read_in_overwrites_output_and_quarantines_bad_lines(
    spark, late_uploads, tmp_path
):
    relaxed_settings = replace(
        DEFAULT_SETTINGS, drop_repeated_lines=False, extra_packs=["0000013"]
    )
    february_df = read_in.observed_fact(
        spark, late_uploads, tmp_path, relaxed_settings
    ).filter("ym = '202002'")
    assert_rows_equal(
        february_df.select("pack_id", "sales"), [("0000012", 25.0), ("0000013", 25.0)]
    )

    read_in.observed_fact(spark, late_uploads, tmp_path)
    stored_df = spark.read.parquet(f"{tmp_path}/results/observed_fact")
    assert_rows_equal(
        stored_df.select("ym", "district", "sales"),
        [("202001", "北区", 7.0), ("202002", "北区", 15.0)],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/city_feed_lines")
    assert_rows_equal(
        quarantined_df.select("file_name", "raw_line", "status"),
        [("a.csv", "?", "malformed")],
    )


@pytest.fixture
def odd_loads(table):
    """Build four loads for one outlet with nulls and duplicates. Load 1 is empty; load 3 has an earlier month's location."""
    february_row = ("202002", "south", None, 1.0)
    undated_row = (None, None, 2.0, None)
    rows = [
        (0, *february_row),
        (0, *february_row),
        (0, *undated_row),
        (2, *undated_row),
        (2, "202002", None, 3.0, 4.0),
    ]
    rows.append((3, "202001", "north", 1.0, 8.0))
    sender_exprs = ["'p' AS province", "'c' AS city", "'A' AS hospital"]
    null_exprs = [f"CAST(NULL AS STRING) AS {name}" for name in ("yr", "qtr", "layout")]
    source_exprs = ["'1' AS pack_id", "'CA' AS mkt", "'province' AS feed"]
    lines_df = table(
        "load int, ym string, district string, units double, sales double", *rows
    )
    codes_df = table(
        "pchc string, district string", ("H1", "south"), ("H1", "north"), ("H1", None)
    )
    return (
        lines_df.selectExpr("*", *sender_exprs, *null_exprs, *source_exprs),
        range(4),
        codes_df.selectExpr("*", *sender_exprs),
    )
