import itertools
import math
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from panelcast.columns import SKU_DESCRIPTION_COLUMNS
from panelcast.jobs import learning
from panelcast.models import forecast, income, projection_search
from panelcast.models.sku_match import propose_packs
from panelcast.plans.estimate import Estimate
from panelcast.sources.inputs import Inputs
from panelcast.workspace import Workspace
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.tables import read_rows, write_inputs


def test_income_model_beats_baseline_and_can_be_reloaded(spark, data_dir, tmp_path):
    predictions = learning.outlet_income_model(spark, data_dir, tmp_path).collect()
    outlet_codes = {row["pchc"] for row in read_rows(data_dir, "outlet_covariates")} - {
        None
    }
    assert sorted(row.pchc for row in predictions) == sorted(outlet_codes)
    assert all(0 < row.predicted_income < math.inf for row in predictions)

    register_incomes = defaultdict(list)
    for row in read_rows(data_dir, "outlet_register"):
        register_incomes[row["pchc"]] += (
            [row["drug_income_k"]] if (row["drug_income_k"] or 0) > 0 else []
        )
    incomes = [
        (*row[1:], np.mean(register_incomes[row.pchc] or [math.nan]))
        for row in predictions
        if row.known_income
    ]
    log_actual, log_predicted, log_registered = np.log(incomes).T
    log_baseline = np.where(
        np.isnan(log_registered),
        log_actual.mean(),
        log_registered + np.nanmean(log_actual - log_registered),
    )
    rmses = [
        float(np.sqrt(np.mean((estimate - log_actual) ** 2)))
        for estimate in (log_predicted, log_baseline)
    ]
    assert rmses[0] < 0.95 * rmses[1]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/review/outlet_income_errors"),
        [(len(log_actual), *rmses)],
    )

    inputs = Inputs(spark, data_dir)
    model = income.IncomeModel.from_table(
        spark.read.parquet(f"{tmp_path}/models/outlet_income")
    )
    features_df = income.build_outlet_features(
        inputs["outlet_covariates"], inputs["outlet_register"], Workspace(spark)
    )
    scored_df = model.predict(features_df)
    assert income.compute_income_errors(scored_df).first().model_error <= rmses[0]


def test_outlet_income_does_not_leak_into_its_own_prediction(
    spark, rough_dir, tmp_path
):
    covariates = read_rows(rough_dir, "outlet_covariates")
    outlet_code = next(row["pchc"] for row in covariates if row["pchc"])
    perturbed_rows = [
        row | {"est_income": 1e12} if row["pchc"] == outlet_code else row
        for row in covariates
    ]
    before_df, after_df = (
        learning.outlet_income_model(spark, input_dir)
        .filter(f"pchc = '{outlet_code}'")
        .select("predicted_income")
        for input_dir in (
            rough_dir,
            write_inputs(tmp_path, rough_dir, outlet_covariates=perturbed_rows),
        )
    )
    assert_rows_equal(after_df, before_df)


def test_misspelt_skus_match_the_correct_pack(spark, rough_dir):
    def normalize_description(row):
        fields = [
            "无" if name == "prd_desc" and row[name] is None else row[name]
            for name in SKU_DESCRIPTION_COLUMNS
        ]
        return [
            text and "".join(unicodedata.normalize("NFKC", text).split()).casefold()
            for text in fields
        ]

    proposals = learning.sku_match_model(spark, rough_dir).collect()
    unresolved_skus = fetch_sql_rows(rough_dir, "unresolved_skus")
    unlisted_skus = [
        [row[name] for name in SKU_DESCRIPTION_COLUMNS]
        for row in unresolved_skus
        if row["reason"] == "not_listed"
    ]
    assert_rows_equal([row[:6] for row in proposals], unlisted_skus)
    labelled_rows = [
        row for row in read_rows(rough_dir, "sku_lookup") if row["pack_id"] is not None
    ]
    examples = [
        (normalize_description(row), row["pack_id"].rjust(7, "0"))
        for row in labelled_rows
    ]
    num_checked = 0
    for row in proposals:
        assert (row.score is None) == (row.proposed_pack_id is None) and 0 <= (
            row.score or 0
        ) <= 1
        *match_key, manufacturer = normalize_description(row)
        candidates = [
            (full_name or "", pack)
            for (*example_key, full_name), pack in examples
            if example_key == match_key
        ]
        matching_packs = {
            pack
            for full_name, pack in candidates
            if manufacturer and full_name.startswith(manufacturer)
        }
        if len(matching_packs) == 1:
            assert {row.proposed_pack_id} == matching_packs
            num_checked += 1
    assert num_checked > 20


def test_sku_matcher_learns_discriminative_fields(spark, table):
    schema = ", ".join(f"{name} string" for name in SKU_DESCRIPTION_COLUMNS)
    # In this lookup the dosage form's wording never changes the pack, while the strength always does.
    variants = itertools.product(range(9), ("1g", "2g"), ("片", "片剂"))
    lookup_rows = [
        (f"m{n}", "无", spec, form, "10", "maker", f"{n}{spec}")
        for n, spec, form in variants
    ]
    unmatched_skus = [
        ("m1", "无", "1g", "薄片", "10", "maker"),
        ("m1", "无", "3g", "片", "10", "maker"),
        (None,) * 6,
    ]
    proposals_df = propose_packs(
        table(schema, *unmatched_skus),
        table(f"{schema}, pack_id string", *lookup_rows),
        Workspace(spark),
    )
    assert_rows_equal(
        proposals_df.drop("score"),
        [(*sku, pack) for sku, pack in zip(unmatched_skus, ["11g", None, None])],
    )


def test_forecast_beats_naive_baseline_without_target_leakage(
    spark, data_dir, tmp_path
):
    history = read_rows(data_dir, "delivery_history")
    sales_totals = defaultdict(float)
    for row in history:
        sales_totals[row["mkt"], row["city"], row["pack_id"], row["qtr"]] += (
            row["sales"] or 0
        )
    forecasts_df = learning.delivery_forecast(spark, data_dir, tmp_path)
    expected = [
        (*key[:3], sales, sales_totals.get((*key[:3], "2019Q4")))
        for key, sales in sales_totals.items()
        if key[3] == "2019Q3"
    ]
    assert_rows_equal(forecasts_df.drop("forecast_sales"), expected)
    previous, actual, predicted = np.array(
        [row[3:] for row in forecasts_df.dropna(subset="actual_sales").collect()]
    ).T
    error_ratio = np.abs(predicted - actual).sum() / np.abs(previous - actual).sum()
    assert error_ratio < 0.5 and (predicted >= 0).all()
    assert spark.read.parquet(
        f"{tmp_path}/review/forecast_errors"
    ).first().error_ratio == pytest.approx(error_ratio)

    training_dir = write_inputs(
        tmp_path / "in",
        delivery_history=[row for row in history if (row["qtr"] or "") < "2019Q4"],
    )
    assert_rows_equal(
        learning.delivery_forecast(spark, training_dir).drop("actual_sales"),
        forecasts_df.drop("actual_sales"),
    )
    cold_start_rows = learning.delivery_forecast(
        spark, training_dir, quarter="2018Q2"
    ).collect()
    assert cold_start_rows and all(
        row.forecast_sales == max(row.last_sales, 0) for row in cold_start_rows
    )


def test_forecast_fits_median_growth_factor(table):
    lag_schema = ", ".join(f"lag{lag} double" for lag in forecast.LAGS)
    series_df = table(
        lag_schema,
        *[
            (None,) * 4 + (factor, 1.0, None, None)
            for factor in (1.0, 2.0, 4.0, 200.0, 300.0, 0.0)
        ],
    )
    assert forecast.fit_growth_factors(series_df) == {1: pytest.approx(4)}


def test_model_search_recovers_synthetic_segments_outliers_and_factors(spark, tmp_path):
    """Two city segments differ in sales-to-income ratio, non-panel outlets buy 20% less, and one outlet is an outlier."""
    sales_ratio_by_city = {"a": 0.01, "b": 0.01, "c": 0.05, "d": 0.05}
    packs = [f"{number:07d}" for number in range(8)]
    covariates, base_year_rows, history = [], [], []
    for city, ratio in sales_ratio_by_city.items():
        covariates += [
            {"pchc": f"{city}{n}", "city": city, "est_income": 1000.0}
            for n in range(60)
        ]
        sales_by_outlet = {
            f"{city}{n}": 1000 * ratio * (0.9 if n % 2 else 1.1) for n in range(20)
        }
        sales_by_outlet |= {"a20": 900.0} if city == "a" else {}
        city_sales = (
            sum(sales_by_outlet.values())
            + 0.8 * (60 - len(sales_by_outlet)) * 1000 * ratio
        )
        for quarter, pack in itertools.product((1, 2, 3, 4), packs):
            line = {
                "ym": f"2018{3 * quarter:02d}",
                "pfc": pack,
                "prd_desc": "X",
                "units": 1.0,
            }
            base_year_rows += [
                line | {"pchc": code, "amount": amount}
                for code, amount in sales_by_outlet.items()
            ]
            history.append(
                {
                    "mkt": "CA",
                    "city": city,
                    "qtr": f"2018Q{quarter}",
                    "pack_id": pack,
                    "sales": city_sales,
                }
            )
    rules = [{"kind": "market_pack", "pack_id": pack} for pack in packs]
    rules += [{"kind": "target_city", "city": city} for city in sales_ratio_by_city]
    input_dir = write_inputs(
        tmp_path / "in",
        outlet_covariates=covariates,
        base_year_feed=base_year_rows,
        delivery_history=history,
        market_rules=rules,
    )

    proposal_df = learning.projection_model_search(spark, input_dir, tmp_path)
    assert_rows_equal(
        proposal_df.filter("kind = 'segment'").select("city", "seg"),
        [("a", 1), ("b", 1), ("c", 2), ("d", 2)],
    )
    assert_rows_equal(
        proposal_df.filter("kind = 'factor'").select("seg", "rule_value"),
        [(1, 0.8), (2, 0.8)],
    )
    assert_rows_equal(proposal_df.filter("kind = 'outlier'").select("pchc"), [("a20",)])
    assert spark.read.parquet(f"{tmp_path}/review/projection_candidates").count() == 24

    proposed_inputs = Inputs(spark, f"{tmp_path}/models/proposed_inputs")
    assert_rows_equal(proposed_inputs.rules.factors(), [("CA", 1, 0.8), ("CA", 2, 0.8)])
    assert_rows_equal(proposed_inputs["outlet_outliers"], [("a20", "search", "CA")])
    assert (
        proposed_inputs.rules.segments(["CA", "M02"]).count()
        == proposed_inputs.rules.target_cities().count()
        == 4
    )


@pytest.fixture(scope="module")
def search(spark, data_dir, tmp_path_factory):
    """Run the model search on the supplied tables and return its proposal and output directory."""
    output_dir = tmp_path_factory.mktemp("search")
    return learning.projection_model_search(spark, data_dir, output_dir), output_dir


def test_held_out_packs_only_affect_held_out_error(spark, data_dir, search, tmp_path):
    folds = (
        Estimate.of(spark, data_dir)
        .market_packs.select("pack_id", projection_search.pack_fold())
        .collect()
    )
    held_out_packs = {
        pack for pack, fold in folds if fold == projection_search.HELD_OUT_FOLD
    }
    rng = np.random.default_rng(0)
    perturbed_tables = {}
    for table_name, pack_col, sales_col in [
        ("base_year_feed", "pfc", "amount"),
        ("base_year_delivery", "pack_id", "sales"),
    ]:
        perturbed_tables[table_name] = read_rows(data_dir, table_name)
        for row in perturbed_tables[table_name]:
            if row[sales_col] and (row[pack_col] or "").zfill(7) in held_out_packs:
                row[sales_col] *= rng.lognormal(0, 2)
    proposal_df = learning.projection_model_search(
        spark, write_inputs(tmp_path / "in", data_dir, **perturbed_tables), tmp_path
    )
    assert_rows_equal(proposal_df, search[0])
    score_dfs = [
        spark.read.parquet(f"{output_dir}/review/projection_candidates")
        for output_dir in (search[1], tmp_path)
    ]
    assert_rows_equal(*[df.drop("held_out_error") for df in score_dfs])
    baseline_errors, perturbed_errors = (
        [row.held_out_error for row in df.collect()] for df in score_dfs
    )
    assert min(perturbed_errors) > 1.5 * min(baseline_errors)
