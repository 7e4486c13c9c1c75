import csv
import math
from dataclasses import replace

import pytest

from panelcast.columns import DELIVERY_COLUMNS
from panelcast.operators import delivery, pricing, review, trends
from panelcast.plans.delivery_store import DeliveryStore
from panelcast.plans.export import export_delivery
from panelcast.settings import DEFAULT_SETTINGS
from panelcast.sources.outputs import Outputs
from panelcast.sources.schemas import INPUT_SCHEMAS
from tests.compare import assert_rows_equal


@pytest.fixture
def delivered(table):
    """Return a factory that builds a delivery DataFrame from partial rows, filling missing columns with null."""
    schema = INPUT_SCHEMAS["delivery_history"]
    return lambda *rows: table(
        schema, *[[row.get(column) for column in DELIVERY_COLUMNS] for row in rows]
    )


def test_resolve_prices_uses_lowest_level_with_non_null_price(table):
    key_schema = "pack_id string, yr string, qtr string, province string, city string"
    keys_df = table(
        key_schema,
        *[
            (pack, "2020", "2020Q1", None, "c")
            for pack in ("gap", "infinite", "manual", "unknown")
        ],
    )
    level_1_prices = {"gap": None, "infinite": math.inf, "manual": 10.0}
    price_rows = [
        (1, pack, None, "2020Q1", None, "c", price)
        for pack, price in level_1_prices.items()
    ]
    price_rows += [(6, pack, "2020", None, None, None, 3.0) for pack in level_1_prices]
    overrides_df = table(
        "qtr string, city string, pack_id string, price double",
        ("2020Q1", "c", "manual", 41.5),
    )
    price_hierarchy_df = table(
        f"price_level int, {key_schema}, price double", *price_rows
    )
    priced_df = pricing.resolve_prices(
        keys_df, pricing.with_overrides(price_hierarchy_df, overrides_df)
    )
    expected = [
        ("gap", 3.0, 6),
        ("infinite", math.inf, 1),
        ("manual", 41.5, 0),
        ("unknown", None, None),
    ]
    assert_rows_equal(priced_df.select("pack_id", "price", "price_level"), expected)


def test_reconciles_sales_and_units(table):
    df = table(
        "sales double, units double",
        (5, None),
        (5, 0),
        (-1, 2),
        (0, 3),
        (5, -2),
        (5, 2),
    )
    assert_rows_equal(
        delivery.reconcile_measures(df), [(None, None), *[(0.0, 0.0)] * 4, (5.0, 2.0)]
    )


def test_manual_corrections_are_configurable(delivered):
    settings = replace(
        DEFAULT_SETTINGS,
        product_multipliers={"c": {"甲 10": 2.5}},
        renamed_owners={"甲": "NEW"},
        excluded_products=["OLD"],
    )
    row = {
        "city": "c",
        "prod_desc_en": "KEPT",
        "corp_desc": "OWNER",
        "sales": 0.05,
        "units": 1.0,
    }
    df = delivered(
        row,
        row | {"prod_desc_cn": "甲 10"},
        row | {"prod_desc_en": "OLD"},
        row | {"prod_desc_en": None},
    )
    summary_df = delivery.build_market_summary(df, settings).select(
        "corp_desc", "sales", "units", "dosage_units"
    )
    assert_rows_equal(summary_df, [("OWNER", 0.05, 1.0, 0.0), ("NEW", 0.12, 2.0, 0.0)])
    settings_without_rules = replace(
        DEFAULT_SETTINGS,
        product_multipliers={},
        renamed_owners={},
        excluded_products=[],
    )
    assert delivery.build_market_summary(df, settings_without_rules).count() == 3


def test_unpivot_parses_audit_quarters_from_column_names(table):
    audit_df = table(
        "pack_id string, y2031q4_renminbi double, Y2031Q4_UNIT double, y2032q1_unit double",
        ("1", 3, 2, 9),
    )
    expected = [("1", "2031Q4", 2.0, 3.0), ("1", "2032Q1", 9.0, None)]
    assert_rows_equal(
        review.unpivot_audit_quarters(audit_df, ["2031Q4", "2032Q1"]), expected
    )
    assert review.unpivot_audit_quarters(audit_df, ["1999Q1"]).isEmpty()


def test_merge_replaces_rows_by_key_and_recovers_from_interruption(
    spark, delivered, tmp_path, monkeypatch
):
    def create_df(*rows):
        return delivered(*[dict(zip(["qtr", "city", "sales"], row)) for row in rows])

    retained_rows = [
        ("2019Q4", "a", 1.0),
        ("2020Q1", "b", 2.0),
        ("2020Q1", "b", 2.0),
        ("", None, 3.0),
    ]
    new_rows = [
        ("2020Q1", "a", 7.0),
        ("2020Q1", "a", 8.0),
        (None, None, 9.0),
        ("2020Q2", "a", 6.0),
    ]
    store = DeliveryStore(spark, str(tmp_path))
    store.create(create_df(*retained_rows, ("2020Q1", "a", 4.0), (None, None, 5.0)))
    unaffected_files = sorted((tmp_path / "table" / "period=2019Q4").iterdir())

    def truncate_partition_and_fail(self, staged_df):
        staged_df.drop("period").limit(0).write.parquet(
            f"{self.table}/period=2020Q1", "overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DeliveryStore, "_replace_quarters", truncate_partition_and_fail)
        store.merge(create_df(*new_rows))

    expected = [(*row, "history") for row in retained_rows] + [
        (*row, "summary") for row in new_rows
    ]
    for _ in range(2):
        store.merge(create_df(*new_rows))
        assert_rows_equal(
            store.read().select("qtr", "city", "sales", "origin"), expected
        )
    assert sorted((tmp_path / "table" / "period=2019Q4").iterdir()) == unaffected_files
    with pytest.raises(FileExistsError):
        store.create(create_df())


def test_export_writes_standard_csv_and_removes_stale_partitions(delivered, tmp_path):
    row = {
        "pack_id": "0000012",
        "channel": "CHC",
        "mkt": "CA",
        "prod_desc_en": ' A, "B"\n骨澄',
        "sales": 1.5,
    }
    for cities in (["旧城"], ["杏洲", "007", "a/b", "长" * 200, "", None]):
        totals_df = export_delivery(
            delivered(*[row | {"city": city} for city in cities]),
            Outputs(str(tmp_path)),
        )
    expected = [(city, 1, "0000012") for city in cities[:4]] + [(None, 2, "0000012")]
    assert_rows_equal(totals_df.select("city", "row_count", "first_pack"), expected)

    partition_dirs = list((tmp_path / "export" / "delivery" / "market=CA").iterdir())
    assert len(partition_dirs) == 5
    with next(partition_dirs[0].glob("*.csv")).open(
        encoding="utf-8", newline=""
    ) as file:
        record = next(csv.DictReader(file))
    assert (
        list(record) == DELIVERY_COLUMNS
        and record["prod_desc_en"] == row["prod_desc_en"]
    )


def test_price_volume_bridge_uses_only_final_rows_and_preserves_total_sales(delivered):
    def create_df(*rows):
        columns = ("mkt", "city", "pack_id", "qtr", "sales", "units")
        return delivered(*[dict(zip(columns, row), prod_desc_en="X") for row in rows])

    history_df = create_df(
        ("CA", "old", "grows", "2019Q1", 100.0, 10.0),
        ("CA", "old", "grows", "2020Q1", 999.0, 90.0),
        ("CA", "old", "ends", "2019Q1", 30.0, 3.0),
        ("CA", "old", "no units", "2019Q1", 8.0, 2.0),
        ("CA", "gone", "grows", "2019Q1", 7.0, 1.0),
        ("M2", "old", "other", "2019Q1", 500.0, 5.0),
        ("M2", "old", "provisional", "2020Q1", 1.0, 1.0),
    )
    summary_df = create_df(
        ("CA", "old", "grows", "2020Q1", 180.0, 15.0),
        ("CA", "old", "no units", "2020Q1", 11.0, None),
        ("CA", "old", "begins", "2020Q1", 20.0, 4.0),
        ("CA", "new", "grows", "2020Q1", 5.0, 1.0),
    )
    expected = [
        ("CA", "old", "2020Q1", 138.0, 50.0, 30.0, 20.0, -30.0, 3.0, 211.0, 11.0),
        ("CA", "gone", "2020Q1", 7.0, 0.0, 0.0, 0.0, -7.0, 0.0, 0.0, 0.0),
        ("CA", "new", "2020Q1", 0.0, 0.0, 0.0, 5.0, 0.0, 0.0, 5.0, 0.0),
    ]
    assert_rows_equal(
        trends.build_price_volume_bridge(
            delivery.select_final_rows(summary_df, history_df, DEFAULT_SETTINGS)
        ),
        expected,
    )


def test_revisions_include_only_keys_in_both_summary_and_history(delivered):
    def create_df(*rows):
        return delivered(
            *[{"pack_id": pack, "sales": sales, "units": 2.0} for pack, sales in rows]
        )

    summary_df = create_df(("both", 30.0), ("new", 1.0), ("zero", 5.0))
    history_df = create_df(("both", 20.0), ("old", 1.0), ("zero", 0.0))
    actual_df = review.find_delivery_revisions(summary_df, history_df).select(
        "pack_id", "earlier_sales", "new_sales", "sales_change"
    )
    assert_rows_equal(actual_df, [("both", 20.0, 30.0, 0.5), ("zero", 0.0, 5.0, None)])


def test_delivery_uses_earliest_pack_attributes_including_nulls(delivered):
    pack = {"pack_id": "1", "prod_desc_en": "X"}
    history_df = delivered(
        pack | {"qtr": "2018Q1"}, pack | {"qtr": "2018Q2", "molecule_desc": "m"}
    )
    actual_df = delivery.build_market_delivery(
        delivered(), history_df, DEFAULT_SETTINGS
    ).select("qtr", "molecule_desc")
    assert_rows_equal(actual_df, [("2018Q1", None), ("2018Q2", None)])


def test_projection_rates_are_null_when_key_is_missing_from_stage(delivered, table):
    stages = [{"k1": 2.0, "k2": 4.0}, {"k2": 6.0}, {"k2": 9.0}]
    stages = [
        delivered(*[{"pack_id": pack, "sales": sales} for pack, sales in stage.items()])
        for stage in stages
    ]
    rates_df = review.compute_projection_rates(*stages, table("pack_id string"))
    assert_rows_equal(
        rates_df.select("pack_id", "sales_imp_rate", "sales_proj_rate"),
        [("k1", None, None), ("k2", 1.5, 1.5)],
    )


def test_review_period_can_extend_beyond_target_period(table, caplog):
    audit_df = table(
        "pack_id string, y2020q2_unit double, y2020q3_unit double", ("1", 2.0, 3.0)
    )
    assert_rows_equal(
        review.unpivot_audit_quarters(audit_df, DEFAULT_SETTINGS.reviewed_quarters),
        [("1", "2020Q2", 2.0, None)],
    )
    assert "2020Q3" in caplog.text
    extended_settings = replace(DEFAULT_SETTINGS, last_reviewed_quarter="2020Q3")
    assert extended_settings.target_quarters == DEFAULT_SETTINGS.target_quarters
    assert (
        review.unpivot_audit_quarters(
            audit_df, extended_settings.reviewed_quarters
        ).count()
        == 2
    )
