import random

import numpy as np

from panelcast.llm.jobs import read_table
from panelcast.llm.quality_classifier import (
    CoTrainingConfig,
    classify_documents,
    co_train,
    score_views,
)
from panelcast.llm.quality_views import (
    ViewClassifier,
    build_document_views,
    probability,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = classify_documents(docs_df, labels_df.filter("doc_id % 3 != 0"))
    held_out_df = labels_df.filter("doc_id % 3 = 0").join(scores_df, "doc_id")
    y_true, y_score = np.array(
        held_out_df.select("quality", "quality_score").collect()
    ).T
    assert scores_df.count() == docs_df.count()
    assert ((y_score >= 0.5) == y_true).mean() >= 0.96 and (
        y_score[y_true == 0] < 0.5
    ).mean() >= 0.8
    assert (
        abs(y_score.mean() - y_true.mean()) < 0.05
        and ((y_score - y_true) ** 2).mean() < 0.04
    )


def test_co_training_generalizes_to_unlabelled_spam_types(spark, table):
    """Labelled spam has one source and one synthetic keyword. Other spam differs in source, keyword or both."""
    rng, rows = random.Random(0), []
    doc_types = [
        ("fine", "news"),
        ("zork", "farm"),
        ("blip", "farm"),
        ("zork", "mill"),
        ("blip", "mill"),
        ("fine", "blog"),
    ]
    for keyword, source in doc_types:
        for _ in range(150):
            rows.append(
                (
                    len(rows),
                    f"{keyword} {generate_prose(rng, rng.randint(60, 90))}",
                    "ka",
                    source,
                )
            )
    labels_df = table(
        LABELS_SCHEMA,
        *[(doc_id, int(doc_id < 150)) for doc_id in [*range(60), *range(150, 210)]],
    )
    views_df = build_document_views(documents(spark, rows), ["source"]).cache()

    def train_and_measure_spam_rates(rounds):
        classifiers = co_train(
            views_df,
            labels_df,
            ["quality"],
            CoTrainingConfig(rounds=rounds, confidence=0.85),
        )
        scores = dict(score_views(views_df, classifiers, ["quality"]).collect())
        return (
            np.mean(
                np.array([scores[doc_id] for doc_id in range(len(rows))]).reshape(
                    -1, 150
                )
                < 0.5,
                axis=1,
            ),
            classifiers,
        )

    (baseline_rates, _), (co_trained_rates, classifiers) = train_and_measure_spam_rates(
        0
    ), train_and_measure_spam_rates(2)
    assert (
        0.3 < baseline_rates[4] < 0.7
    ), "the labels alone leave the last kind of spam to chance"
    assert co_trained_rates[4] > 0.9
    assert co_trained_rates[0] < 0.05 and co_trained_rates[5] < 0.05
    assert min(classifiers["quality"].taught.values()) > 0


def test_feature_selection_keeps_all_informative_tokens(spark):
    """Each positive text has one of 300 synthetic keywords; each negative has one of 300 words too rare to select."""
    words = [
        f"{'zork' if doc_id < 1500 else 'fine'}{doc_id % 300:03}"
        for doc_id in range(12_000)
    ]
    views = build_document_views(
        documents(spark, dict(enumerate(words))), ["source"]
    ).toArrow()
    labels = (views["doc_id"].to_numpy() < 1500).astype(int)
    classifier = ViewClassifier.fit("content", views, labels)
    scores = probability(classifier.calibrated(views, labels).log_odds(views))
    assert np.count_nonzero((scores > 0.5) != labels) == 0
    assert np.count_nonzero(classifier.token_weights) == 300


def test_scores_edge_case_rows_and_ignores_unusable_labels(spark, table):
    long_text = generate_prose(random.Random(1), 100_000)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, "a b"),
            (4, "a b"),
            (None, "x"),
            (5, "c"),
        ],
    )
    labels_df = table(
        f"{LABELS_SCHEMA}, toxic int",
        (3, 1, None),
        (4, 1, 0),
        (4, 1, 1),
        (None, 0, 1),
        (99, 0, 1),
        (5, None, 7),
    )
    scores_df = classify_documents(
        docs_df, labels_df, ["quality", "toxic"], CoTrainingConfig(rounds=1)
    )
    assert_rows_equal(
        scores_df.select("doc_id", "toxic_score"),
        [(doc_id, 0.5) for doc_id in (1, 2, 3, 4, 4, None, 5)],
    )
    assert all(0.5 < row.quality_score <= 1 for row in scores_df.collect())


def test_empty_input_returns_no_rows(spark, table):
    assert classify_documents(
        documents(spark, []),
        table(LABELS_SCHEMA, (1, 1)),
        settings=CoTrainingConfig(rounds=1),
    ).isEmpty()
