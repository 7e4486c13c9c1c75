import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import shingle_weights
from panelcast.llm.arrays import mix64, row_sums
from panelcast.llm.near_dedup import find_near_duplicate_classes
from panelcast.llm.tables import ScratchWorkspace
from panelcast.llm.weighted_minhash import WeightedSampler
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, apply_random_edits, generate_prose


def count_shingles(text):
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(texts):
    """Yield (doc_id, cluster_id, kept) using the weighted Jaccard similarity of all pairs of distinct texts."""
    shingle_counts = {text or "": count_shingles(text or "") for text in texts.values()}
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: (1 + math.log(len(shingle_counts) / doc_freq)) ** 0.5
        for shingle, doc_freq in doc_freqs.items()
    }
    total_weights = {
        text: sum(idf[shingle] * count for shingle, count in counts.items())
        for text, counts in shingle_counts.items()
    }
    clusters = {text: {text} for text in shingle_counts}
    for left, right in itertools.combinations(shingle_counts, 2):
        intersection = sum(
            idf[shingle] * count
            for shingle, count in (shingle_counts[left] & shingle_counts[right]).items()
        )
        if (
            intersection
            and intersection
            / (total_weights[left] + total_weights[right] - intersection)
            >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    for doc_id, text in texts.items():
        cluster_id = min(
            other_id
            for other_id, other_text in texts.items()
            if (other_text or "") in clusters[text or ""]
        )
        yield doc_id, cluster_id, doc_id == cluster_id


@pytest.mark.parametrize(
    "task_shingles", [400_000, 9_000], ids=["whole clusters", "split clusters"]
)
def test_clusters_match_brute_force(spark, task_shingles):
    rng = random.Random(0)
    original = generate_prose(rng, 200)
    long_text = generate_prose(rng, 30_000)
    repeated_phrase = generate_prose(rng, 12)
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: apply_random_edits(rng, text, 2),
            initial=original,
        )
    )
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(60)),
        *[original] * 50,
    ]
    texts += [
        original.upper(),
        long_text,
        apply_random_edits(rng, long_text, 200),
        *(generate_prose(rng, 50) for _ in range(20)),
    ]
    texts += [f"{repeated_phrase} " * n_repeats for n_repeats in (2, 10, 11)]
    texts += [None, "", " ", "one", "One", "one two", "two one", "one two three four"]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    docs_df = documents(
        spark, [*texts.items(), next(iter(texts.items())), (None, original)]
    )
    expected = list(brute_force_clusters(texts))
    assert 40 < sum(kept for *_, kept in expected) < 80
    assert_rows_equal(
        find_near_duplicate_classes(docs_df, task_shingles=task_shingles), expected
    )


@pytest.mark.parametrize(
    "blank_form", [False, True], ids=["filled forms only", "with the blank form"]
)
def test_templated_texts_are_candidates_only_if_a_match_is_possible(
    spark, monkeypatch, blank_form
):
    """Filled forms share LSH buckets at about 0.75 similarity, but each is a near duplicate of only the blank form."""
    rng = random.Random(2)
    candidates = []
    original_save = ScratchWorkspace.save

    def save_and_record_candidates(scratch, df, name):
        saved_df = original_save(scratch, df, name)
        candidates.extend(saved_df.collect() if name == "members" else [])
        return saved_df

    monkeypatch.setattr(ScratchWorkspace, "save", save_and_record_candidates)
    template = generate_prose(rng, 200)
    texts = {
        doc_id: f"{template} ref{doc_id} {generate_prose(rng, 11)}"
        for doc_id in range(300)
    } | ({300: template} if blank_form else {})
    expected = [(doc_id, 0 if blank_form else doc_id) for doc_id in texts]
    assert_rows_equal(
        find_near_duplicate_classes(documents(spark, texts)).drop("kept"), expected
    )
    assert len(candidates) == (len(texts) if blank_form else 0)


@pytest.mark.parametrize("texts", [{}, {1: None}], ids=["no documents", "no words"])
def test_handles_empty_input_and_null_text(spark, texts):
    assert_rows_equal(
        find_near_duplicate_classes(documents(spark, texts)),
        [(doc_id, doc_id, True) for doc_id in texts],
    )


def test_shingles_are_counted_exactly_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 500)
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randint(0, 40)))
        for doc_id in range(100)
    }
    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )

    def sum_doc_freqs(block):
        return pa.table(
            {"doc_id": block.doc_ids, "holders": row_sums(block.holders, block.offsets)}
        )

    docs_df = documents(spark, texts).select("doc_id", "text")
    total_bytes = sum(map(len, texts.values()))
    schema = "doc_id long, holders long"
    result_df = shingle_weights.map_counted_shingles(
        docs_df, 100, total_bytes, 5, sum_doc_freqs, schema, ScratchWorkspace(spark)
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, sum(doc_freqs[shingle] for shingle in counts.elements()))
            for doc_id, counts in shingle_counts.items()
        ],
    )


@pytest.mark.parametrize("size", [3, 300, 20_000])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(1500)
    elements = mix64(np.arange(size) + 1)
    weights = rng.lognormal(size=size)
    for sigma in (0.0, 0.3, 2.0):
        noisy_weights = weights * rng.lognormal(sigma=sigma, size=size)
        similarity = (
            np.minimum(weights, noisy_weights).sum()
            / np.maximum(weights, noisy_weights).sum()
        )
        collision_rate = np.mean(
            sampler.sample(elements, weights)
            == sampler.sample(elements[::-1], noisy_weights[::-1])
        )
        assert collision_rate == pytest.approx(similarity, abs=0.04)
