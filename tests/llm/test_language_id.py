import random

import numpy as np
import pytest

from panelcast.llm import jobs
from panelcast.llm.language_id import identify_languages, train_language_model
from panelcast.llm.tables import sample_per_group
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, generate_prose

# One of the languages is written in two scripts.
LANGUAGE_BY_SCRIPT = {"ka": "two scripts", "zh": "two scripts", "el": "one script"}


def generate_labelled_texts(seed, n_docs):
    rng = random.Random(seed)
    scripts = rng.choices(list(LANGUAGE_BY_SCRIPT), k=n_docs)
    return [
        (
            doc_id,
            generate_prose(rng, rng.randint(3, 200), script),
            LANGUAGE_BY_SCRIPT[script],
        )
        for doc_id, script in enumerate(scripts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_texts(0, 400)
    edge_case_rows = [
        rows[0],
        (None, "no id", "x"),
        (500, None, "x"),
        (501, "123", "x"),
        (502, "no label", None),
    ]
    return train_language_model(
        documents(spark, rows + edge_case_rows), sample_size=150
    )


def test_identifies_language_of_unseen_texts_in_either_script(spark, model):
    rows = [
        *generate_labelled_texts(1, 300),
        (300, generate_prose(random.Random(2), 100_000, "zh"), "two scripts"),
    ]
    predictions_df = identify_languages(
        documents(spark, [(doc_id, text, "misleading") for doc_id, text, _ in rows]),
        model,
    )
    assert_rows_equal(
        predictions_df.drop("score"),
        [(doc_id, language, False) for doc_id, _, language in rows],
    )
    assert (
        model.languages == ["one script", "two scripts"] and model.owners.count(1) > 1
    )
    assert 0.8 < predictions_df.where("doc_id = 300").first().score <= 1


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    unknown_texts = {
        1: generate_prose(random.Random(3), 80, "xq"),
        2: "卫生服务站的药品目录已经更新" * 9,
    }
    predictions = identify_languages(documents(spark, unknown_texts), model).collect()
    assert all(
        row.rejected and row.lang_pred in model.languages and 0 <= row.score < 0.2
        for row in predictions
    )
    no_letter_rows = [(None, None), (1, ""), (1, ""), (2, "12 ?! \n²")]
    assert_rows_equal(
        identify_languages(documents(spark, no_letter_rows), model),
        [(doc_id, "und", 0.0, True) for doc_id, _ in no_letter_rows],
    )
    assert identify_languages(documents(spark, {}), model).isEmpty()


def test_duplicates_of_a_short_training_text_do_not_change_the_model(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, generate_prose(rng, rng.randint(60, 200), "el"), "el")
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, generate_prose(rng, rng.randint(3, 12), "el"), "el")
        for doc_id in range(400, 420)
    ]
    short_text = generate_prose(rng, 5, "el")
    duplicates = [(doc_id, short_text, "el") for doc_id in range(420, 630)]
    baseline_model, duplicates_model = (
        train_language_model(documents(spark, rows + extra_rows), sample_size=150)
        for extra_rows in (duplicates[:1], duplicates)
    )
    clean_df = documents(
        spark,
        {
            doc_id: generate_prose(rng, rng.randint(4, 12), "el")
            for doc_id in range(200)
        },
    )
    assert identify_languages(clean_df, duplicates_model).where("rejected").count() == 0
    assert np.array_equal(
        duplicates_model.centroids, baseline_model.centroids
    ) and np.array_equal(duplicates_model.floors, baseline_model.floors)


def test_threshold_for_unsampled_lengths_uses_all_texts_of_that_length(spark):
    rng = random.Random(5)
    ids_df = documents(spark, [(doc_id, None, "ka") for doc_id in range(300)])
    sampled_ids = {
        row.doc_id for row in sample_per_group(ids_df, ["lang"], 50).collect()
    }
    short_texts = {
        doc_id: "".join(rng.choices("kaotumin", k=20))
        for doc_id in range(60)
        if doc_id not in sampled_ids
    }
    rows = [
        (doc_id, short_texts.get(doc_id) or generate_prose(rng, 100), "ka")
        for doc_id in range(300)
    ]
    model = train_language_model(documents(spark, rows), sample_size=50)
    scores = [
        row.score
        for row in identify_languages(documents(spark, short_texts), model).collect()
    ]
    [(_, thresholds)] = model.floors
    assert thresholds[1] == pytest.approx(0.6 * np.quantile(scores, 0.05), abs=1e-4)


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    tied_df = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    assert_rows_equal(
        identify_languages(tied_df, train_language_model(tied_df)).drop("score"),
        [(1, "a", False), (2, "a", False)],
    )
    empty_model = train_language_model(documents(spark, {}))
    assert_rows_equal(
        identify_languages(tied_df, empty_model),
        [(1, "und", 0.0, False), (2, "und", 0.0, False)],
    )


def test_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="300 languages"):
        train_language_model(
            documents(spark, [(doc_id, "text", str(doc_id)) for doc_id in range(300)])
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(5003).selectExpr(
        "id AS doc_id", "IF(id < 3, 'rare', 'common') AS lang"
    )
    sample_df = sample_per_group(docs_df, ["lang"], 40)
    assert_rows_equal(sample_df.groupBy("lang").count(), [("rare", 3), ("common", 40)])
    assert_rows_equal(sample_per_group(docs_df.repartition(5), ["lang"], 40), sample_df)


def test_held_out_accuracy_on_supplied_documents(spark, data_dir):
    predictions_df = jobs.document_languages(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert 200 < len(held_out) < 300
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.99 and held_out.rejected.mean() < 0.03
