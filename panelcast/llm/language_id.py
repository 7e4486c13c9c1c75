"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each language's training
texts are clustered with spherical k-means, so different scripts and styles get separate centroids. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    floor,
    inline,
    length,
    log2,
    percentile,
    sha2,
    unhex,
)

from panelcast.llm.arrays import row_sums, run_offsets, unpack_binary
from panelcast.llm.tables import ScratchWorkspace, deduplicate_by_id, sample_per_group
from panelcast.llm.tasks import broadcast, bind_group_function

UNDETERMINED = "und"
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_SIZE = 4
# Caps the model size: each centroid takes 256 KiB and the model is broadcast to every executor.
MAX_CENTROIDS = 1024
# Minimum number of training texts a length bucket needs to add a point to a language's rejection threshold curve.
MIN_TEXTS_PER_THRESHOLD = 20
# Cosine similarities are rounded into a histogram, so quantile memory usage is independent of the number of texts.
COSINE_DECIMALS = 4
FIT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("ngrams", pa.int64()), ("cosine", pa.float64())]
)
PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained model. ``centroids`` has one column per centroid; ``owners`` maps each to an index in ``languages``.

    Short texts are less similar to every centroid than long ones, so ``floors`` holds a rejection threshold curve per
    language: the cosine similarity cutoff as a function of the square root of a text's n-gram count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    owners: list[int]
    languages: list[str]
    floors: list[tuple[np.ndarray, np.ndarray]]

    def cosines(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = _tf_idf(features, counts, self.idf)
        return weights @ self.centroids.take(features, axis=0) / np.linalg.norm(weights)

    def judge(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[str, float, bool]:
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        cosines = self.cosines(features, counts)
        lang_idx = self.owners[cosines.argmax()]
        score = min(float(cosines.max()), 1.0)
        return (
            self.languages[lang_idx],
            score,
            bool(score <= np.interp(counts.sum() ** 0.5, *self.floors[lang_idx])),
        )

    def verdict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``rejected`` for a text column."""
        broadcast_model = broadcast(spark, self)

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_batch(texts: pa.Array) -> pa.Array:
            counter = NgramCounter()
            return pa.array(
                [broadcast_model.value.judge(*counter.count(text)) for text in texts],
                PREDICTION_TYPE,
            )

        return predict_batch(text)


class NgramCounter:
    """Counts hashed character n-grams after lowercasing and collapsing each run of non-letters to one space."""

    def __init__(self) -> None:
        code_points = np.arange(0x110000, dtype="<u4")
        self.letters = np.where(
            np.strings.isalpha(code_points.view("<U1")), code_points, np.uint32(0x20)
        )

    def count(self, text: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indices and their counts. Both are empty if the text has no letters."""
        decoded = str(text.as_buffer() or b"", "utf-8", "replace")
        code_points = self.letters.take(
            np.frombuffer(f" {decoded.lower()} ".encode("utf-32-le"), "<u4")
        )
        keep_mask = code_points != 0x20
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = keep_mask.any()
        code_points = code_points[keep_mask]
        hashes = [code_points * 0x9E3779B1]
        for offset in range(1, MAX_NGRAM_SIZE):
            hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * 0x85EBCA6B)
        features = np.sort(np.concatenate(hashes) >> 32 - FEATURE_BITS)
        run_bounds = run_offsets(features)
        return features[run_bounds[:-1]], (run_bounds[1:] - run_bounds[:-1]).astype(
            np.uint32
        )


def train_language_model(
    labelled_df: DataFrame,
    sample_size: int = 1000,
    num_centroids: int = 4,
    tolerance: float = 0.6,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, fitting centroids on up to ``sample_size`` distinct texts per language.

    The model rejects a text unless its cosine similarity exceeds ``tolerance`` times the 5th percentile over all of
    the language's distinct texts of similar length. Rows with a null id, a null label or no letters are ignored.
    Rows are deduplicated by id, and by text within each language.
    """
    scratch = ScratchWorkspace(labelled_df.sparkSession)
    labelled_df = deduplicate_by_id(
        labelled_df.filter(col("lang").isNotNull()), "doc_id", "text", "lang"
    )
    min_ids_df = labelled_df.groupBy("lang", unhex(sha2("text", 256))).agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_df = scratch.save(min_ids_df.select("doc_id", "lang"), "distinct")
    sample_ids_df = scratch.save(
        sample_per_group(distinct_df, ["lang"], sample_size), "drawn"
    )
    num_sampled, num_languages = sample_ids_df.agg(
        F.count("*"), count_distinct("lang")
    ).first()
    if num_languages * num_centroids > MAX_CENTROIDS:
        raise ValueError(
            f"{num_languages} languages with {num_centroids} centroids each exceed {MAX_CENTROIDS} centroids"
        )
    sample_df = scratch.look_up(
        labelled_df,
        sample_ids_df.select("doc_id"),
        ["doc_id"],
        "left_semi",
        num_sampled,
    )
    ngrams_df = sample_df.mapInArrow(
        _count_ngrams, "doc_id long, lang string, features binary, counts binary"
    )
    ngrams_df = scratch.save(ngrams_df.filter(length("features") > 0), "ngrams")

    doc_counts = ngrams_df.select("features").mapInArrow(
        _count_document_frequencies, "feature long, texts long"
    )
    doc_counts = (
        doc_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freq = np.zeros(NUM_FEATURES)
    doc_freq[doc_counts["feature"].to_numpy()] = doc_counts["texts"].to_numpy()
    idf = (1 + np.log((1 + num_sampled) / (1 + doc_freq))).astype(np.float32)

    schema = "lang string, centroids binary, sampled array<struct<doc_id: long, left_out: double>>"
    fits_df = scratch.save(
        ngrams_df.groupBy("lang").applyInArrow(
            bind_group_function(_fit_language, idf, num_centroids), schema
        ),
        "fits",
    )
    centroid_rows = sorted(fits_df.select("lang", "centroids").collect())
    centroid_blocks = [
        np.frombuffer(row.centroids, np.float32).reshape(-1, NUM_FEATURES)
        for row in centroid_rows
    ]
    model = LanguageModel(
        idf,
        np.vstack([np.empty((0, NUM_FEATURES), np.float32), *centroid_blocks]).T.copy(),
        [lang_idx for lang_idx, block in enumerate(centroid_blocks) for _ in block],
        [row.lang for row in centroid_rows],
        [],
    )

    # Score duplicates too and drop them afterwards, to avoid shuffling the text column.
    score_fn = partial(
        _score_labelled_texts, broadcast(labelled_df.sparkSession, model)
    )
    scored_df = labelled_df.mapInArrow(
        score_fn, "doc_id long, ngrams long, cosine double"
    ).join(distinct_df, "doc_id")
    # A sampled text biases its centroid towards itself, so use its leave-one-out similarity instead.
    scored_df = scratch.look_up(
        scored_df, fits_df.select(inline("sampled")), ["doc_id"], "left", num_sampled
    )
    thresholds = _fit_rejection_thresholds(
        scored_df.withColumn("cosine", coalesce("left_out", "cosine")),
        tolerance,
        scratch,
    )
    return replace(model, floors=[thresholds[language] for language in model.languages])


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language, cosine similarity ``score`` and ``rejected`` flag.

    Predictions use the full text and nothing else. Null texts and texts without letters are labelled 'und' and
    rejected. Ties are broken by language name. A model with no languages predicts 'und' for every text and rejects
    only null texts and texts without letters. Rows are scored independently without a shuffle, so null and duplicate
    ids pass through. Other columns are ignored.
    """
    prediction = model.verdict(docs_df.sparkSession, "text")
    return docs_df.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root TF. Unlike log TF, this keeps the vector's direction independent of length."""
    return np.sqrt(counts.astype(np.float32)) * idf.take(features)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = NgramCounter()
    for batch in batches:
        ngram_counts = [counter.count(text) for text in batch["text"]]
        packed = [
            pa.array([pair[i].tobytes() for pair in ngram_counts], pa.binary())
            for i in (0, 1)
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["lang"], *packed],
            ["doc_id", "lang", "features", "counts"],
        )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freq = np.zeros(NUM_FEATURES, np.int64)
    for batch in batches:
        doc_freq += np.bincount(
            unpack_binary(batch["features"], np.uint32)[0], minlength=NUM_FEATURES
        )
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freq), "texts": doc_freq[doc_freq > 0]}
    )


def _fit_language(idf: np.ndarray, clusters: int, sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("doc_id")
    features, offsets = unpack_binary(sample["features"], np.uint32)
    counts, _ = unpack_binary(sample["counts"], np.uint32)
    weights = _tf_idf(features, counts, idf).astype(np.float64)
    weights /= np.repeat(np.sqrt(row_sums(weights**2, offsets)), np.diff(offsets))
    centroids, cosines = _spherical_k_means(
        features.astype(np.int64), weights, offsets, clusters
    )
    scores = [
        {"doc_id": doc_id, "left_out": cosine}
        for doc_id, cosine in zip(sample["doc_id"].to_pylist(), cosines)
    ]
    centroid_bytes = centroids.astype(np.float32).tobytes()
    return pa.table(
        {"lang": sample["lang"][:1], "centroids": [centroid_bytes], "sampled": [scores]}
    )


def _score_labelled_texts(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each text with letters, yield its n-gram count and cosine similarity to its label's nearest centroid."""
    model, counter = shared.value, NgramCounter()
    centroid_masks = {
        language: np.equal(model.owners, lang_idx)
        for lang_idx, language in enumerate(model.languages)
    }
    for batch in batches:
        rows = []
        for doc_id, text, language in zip(
            batch["doc_id"].to_pylist(), batch["text"], batch["lang"].to_pylist()
        ):
            features, counts = counter.count(text)
            if len(features) and language in centroid_masks:
                cosine = model.cosines(features, counts)[centroid_masks[language]].max()
                rows.append(
                    {
                        "doc_id": doc_id,
                        "ngrams": int(counts.sum()),
                        "cosine": float(cosine),
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, FIT_SCHEMA)


def _fit_rejection_thresholds(
    scored_df: DataFrame, tolerance: float, scratch: ScratchWorkspace
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Fit each language's threshold curve, with one point per log2 length bucket that has enough texts.

    If no bucket has enough texts, fall back to a single point computed over all of the language's texts.
    """
    bucket_cols = floor(log2("ngrams")).alias("octave"), F.round(
        "cosine", COSINE_DECIMALS
    ).alias("cosine")
    max_ngrams = F.max("ngrams").alias("ngrams")
    histogram_df = scratch.save(
        scored_df.groupBy("lang", *bucket_cols).agg(
            F.count("*").alias("texts"), max_ngrams
        ),
        "tally",
    )
    aggs = (
        F.sum("texts").alias("texts"),
        max_ngrams,
        percentile("cosine", 0.05, col("texts")).alias("cosine"),
    )
    points = (
        histogram_df.groupBy("lang", "octave")
        .agg(*aggs)
        .filter(col("texts") >= MIN_TEXTS_PER_THRESHOLD)
        .collect()
    )
    thresholds = {}
    for lang_stats in histogram_df.groupBy("lang").agg(*aggs).collect():
        lang_points = [point for point in points if point.lang == lang_stats.lang] or [
            lang_stats
        ]
        ngrams, cosines = np.array(
            [(0, 0.0), *sorted((point.ngrams, point.cosine) for point in lang_points)]
        ).T
        thresholds[lang_stats.lang] = np.sqrt(ngrams), tolerance * cosines
    return thresholds


def _spherical_k_means(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster sparse unit vectors. Return the centroids and each vector's leave-one-out similarity to its centroid.

    Clusters are added one at a time, each seeded around the worst-fitting vector and refined until convergence.
    """

    def dot_products(centroid: np.ndarray) -> np.ndarray:
        return row_sums(centroid.take(features) * weights, offsets)

    def sum_by_cluster(labels: np.ndarray) -> np.ndarray:
        flat_indices = np.repeat(labels * NUM_FEATURES, np.diff(offsets)) + features
        return np.bincount(
            flat_indices, weights, (labels.max() + 1) * NUM_FEATURES
        ).reshape(-1, NUM_FEATURES)

    labels, best_cosines = np.zeros(len(offsets) - 1, np.int64), None
    for cluster in range(min(clusters, len(labels))):
        if cluster:
            is_seed = np.arange(len(labels)) == best_cosines.argmin()
            seed_affinity = (
                dot_products(sum_by_cluster(is_seed.astype(np.int64))[1]) / best_cosines
            )
            labels[
                np.argsort(-seed_affinity)[: max(1, len(labels) // (2 * clusters))]
            ] = cluster
        objective, improvement = 0.0, np.inf
        while improvement > 1e-4 * len(labels):
            assignments = np.unique(labels, return_inverse=True)[1]
            cluster_sums = sum_by_cluster(assignments)
            norms = np.linalg.norm(cluster_sums, axis=1)
            cosines = (
                np.array([dot_products(row) for row in cluster_sums]) / norms[:, None]
            )
            labels, best_cosines = cosines.argmax(axis=0), cosines.max(axis=0)
            objective, improvement = best_cosines.sum(), best_cosines.sum() - objective

    dots = cosines[assignments, np.arange(len(assignments))] * norms[assignments]
    leave_one_out_norms = np.sqrt(
        np.maximum(norms[assignments] ** 2 - 2 * dots + 1, 1e-6)
    )
    return cluster_sums / norms[:, None], np.maximum(dots - 1, 0) / leave_one_out_norms
