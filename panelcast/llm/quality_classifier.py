"""Semi-supervised document classification from few labels using co-training (Blum and Mitchell, COLT 1998).

One classifier uses a document's content, and the other its metadata and layout. In each round, both score all
unlabelled documents, and a sample of each one's high-confidence predictions becomes pseudo-labels for the other.
The two calibrated views are then combined into a single probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from panelcast.llm.arrays import mix64
from panelcast.llm.quality_views import (
    VIEWS,
    ViewClassifier,
    build_document_views,
    fit_platt,
    probability,
)
from panelcast.llm.tables import ScratchWorkspace, sample_per_group

# Every nth labelled document of each class is held out of training and used to calibrate and combine the views.
CALIBRATION_STEP = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. ``labelled_sample`` is the maximum number of labelled documents used per target.

    In each of the ``rounds``, a view pseudo-labels up to ``pseudo_labels`` documents per class, sampled from those with
    a calibrated probability of at least ``confidence``. ``metadata`` lists the page view's categorical columns.
    """

    labelled_sample: int = 12_000
    rounds: int = 2
    pseudo_labels: int = 300
    confidence: float = 0.95
    metadata: Sequence[str] = ("source", "lang")


@dataclass(frozen=True)
class Classifier:
    """Linear ensemble of the calibrated views' log-odds. ``taught`` counts the pseudo-labels each view trained on."""

    views: Mapping[str, ViewClassifier]
    weights: np.ndarray
    bias: float
    taught: Mapping[str, int]

    @classmethod
    def fit(cls, labelled: pa.Table, pseudo_labelled: pa.Table) -> Classifier:
        """Fit each view on the labelled rows plus the ``pseudo_labelled`` rows whose ``teacher`` is the other view."""
        labelled = labelled.take(
            np.lexsort(
                [mix64(labelled["doc_id"].to_numpy()), labelled["label"].to_numpy()]
            )
        )
        is_holdout = np.arange(len(labelled)) % CALIBRATION_STEP == 1
        train = labelled.filter(~is_holdout)
        holdout = labelled.filter(is_holdout) if is_holdout.any() else labelled
        holdout_labels = holdout["label"].to_numpy()
        views = {}
        pseudo_label_counts = {}
        for view in VIEWS:
            pseudo_rows = pseudo_labelled.filter(pc.field("teacher") != view).sort_by(
                "doc_id"
            )
            rows = pa.concat_tables([train, pseudo_rows], promote_options="default")
            views[view] = ViewClassifier.fit(
                view, rows, rows["label"].to_numpy()
            ).calibrated(holdout, holdout_labels)
            pseudo_label_counts[view] = len(pseudo_rows)
        log_odds = np.column_stack([view.log_odds(holdout) for view in views.values()])
        return cls(views, *fit_platt(log_odds, holdout_labels), pseudo_label_counts)

    def probability(self, rows: pa.RecordBatch) -> np.ndarray:
        weighted_log_odds = (
            weight * view.log_odds(rows)
            for weight, view in zip(self.weights, self.views.values())
        )
        return probability(sum(weighted_log_odds) + self.bias)


def classify_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    targets: Sequence[str] = ("quality",),
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and, for each target, the probability of label 1 as ``<target>_score``.

    ``labels_df`` has ``doc_id`` and one 0/1 column per target. Null labels, labels for unknown documents and
    conflicting labels are ignored, and a target with no labels scores 0.5 for every row. Null text is treated as
    empty, and null metadata as its own category. Every row is scored, including those with null or duplicate ids.
    Other columns are ignored.
    """
    views_df = ScratchWorkspace(docs_df.sparkSession).save(
        build_document_views(docs_df, settings.metadata), "views"
    )
    return score_views(
        views_df, co_train(views_df, labels_df, targets, settings), targets
    )


def score_views(
    views_df: DataFrame, classifiers: Mapping[str, Classifier], targets: Sequence[str]
) -> DataFrame:
    """Apply trained classifiers to the output of ``build_document_views`` for any set of documents."""
    score_schema = ", ".join(f"`{target}_score` double" for target in targets)
    return views_df.mapInArrow(
        partial(_score_batches, classifiers, targets), f"doc_id long, {score_schema}"
    )


def co_train(
    views_df: DataFrame,
    labels_df: DataFrame,
    targets: Sequence[str],
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> dict[str, Classifier]:
    """Train a classifier for each target that has labels. All targets share each scan of the saved ``views_df``."""
    scratch = ScratchWorkspace(views_df.sparkSession)

    def collect_views(sample_df: DataFrame) -> pa.Table:
        """Collect the view features of a bounded sample of documents to the driver, one row per sample row."""
        joined_df = views_df.join(broadcast(sample_df), "doc_id")
        joined_df = joined_df.groupBy(*sample_df.columns).agg(
            F.max(struct(*views_df.columns[1:])).alias("views")
        )
        return joined_df.select(
            "doc_id", "target", "teacher", "label", "views.*"
        ).toArrow()

    def fit_classifiers(pseudo_labelled: pa.Table) -> dict[str, Classifier]:
        filters = {
            target: pc.field("target") == target
            for target in labelled["target"].unique().to_pylist()
        }
        return {
            target: Classifier.fit(labelled.filter(expr), pseudo_labelled.filter(expr))
            for target, expr in filters.items()
        }

    known_labels_df = scratch.save(
        _prepare_seed_labels(labels_df, targets).join(
            views_df.select("doc_id"), "doc_id", "left_semi"
        ),
        "labels",
    )
    labelled = collect_views(
        sample_per_group(known_labels_df, ["target"], settings.labelled_sample)
    )
    pseudo_labelled = labelled.slice(0, 0)
    classifiers = fit_classifiers(pseudo_labelled)
    for _ in range(settings.rounds):
        propose_fn = partial(
            _propose_pseudo_labels,
            classifiers,
            math.log(settings.confidence / (1 - settings.confidence)),
        )
        confident_df = views_df.mapInArrow(
            propose_fn, "doc_id long, target string, teacher string, label int"
        )
        confident_df = scratch.save(
            confident_df.dropna().join(
                known_labels_df, ["doc_id", "target"], "left_anti"
            ),
            "sure",
        )
        sample_df = scratch.save(
            sample_per_group(
                confident_df, ["target", "teacher", "label"], settings.pseudo_labels
            ),
            "chosen",
        )
        pseudo_labelled = pa.concat_tables(
            [pseudo_labelled, collect_views(sample_df)], promote_options="default"
        )
        known_labels_df = known_labels_df.unionByName(sample_df)
        classifiers = fit_classifiers(pseudo_labelled)
    return classifiers


def _prepare_seed_labels(labels_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    typed_df = labels_df.select(
        col("doc_id").cast("long"), *(col(target).cast("int") for target in targets)
    )
    valid_df = typed_df.unpivot("doc_id", list(targets), "target", "label").filter(
        "label IN (0, 1)"
    )
    label_range_df = valid_df.groupBy("doc_id", "target").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return label_range_df.filter("label = most").select(
        "doc_id", "target", lit("given").alias("teacher"), "label"
    )


def _propose_pseudo_labels(
    classifiers: Mapping[str, Classifier],
    least_log_odds: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each view's high-confidence predictions, unless the other view confidently predicts the opposite."""
    for batch in batches:
        for target, classifier in classifiers.items():
            log_odds = np.array(
                [view.log_odds(batch) for view in classifier.views.values()]
            )
            votes = np.sign(log_odds) * (np.abs(log_odds) >= least_log_odds)
            for teacher, teacher_votes in zip(classifier.views, votes):
                confident_idx = np.flatnonzero(teacher_votes * votes.sum(axis=0) > 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(confident_idx),
                        "target": pa.repeat(target, len(confident_idx)),
                        "teacher": pa.repeat(teacher, len(confident_idx)),
                        "label": (teacher_votes[confident_idx] > 0).astype(np.int32),
                    }
                )


def _score_batches(
    classifiers: Mapping[str, Classifier],
    targets: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        default = np.full(len(batch), 0.5)
        scores = [
            classifiers[target].probability(batch) if target in classifiers else default
            for target in targets
        ]
        yield pa.record_batch(
            [batch["doc_id"], *scores],
            ["doc_id", *(f"{target}_score" for target in targets)],
        )
