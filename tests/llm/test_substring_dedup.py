import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import substring_dedup
from panelcast.llm.substring_dedup import HOT_KEY_THRESHOLD, remove_repeated_spans
from panelcast.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, apply_random_edits, generate_prose

PARAMETRIZE_PLANS = pytest.mark.parametrize(
    "broadcast_words", [10**9, -1], ids=["broadcast", "routed"]
)


def brute_force_dedup(texts, window_size):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        yield doc_id, len(words), sorted(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, texts, window_size, **options):
    docs_df = documents(
        spark, [*texts.items(), next(iter(texts.items())), (None, "no id " * 30)]
    )
    actual = []
    for row in remove_repeated_spans(docs_df, window_size, **options).collect():
        removed = [i for span in row.spans for i in range(*span)]
        assert len(removed) == row.n_removed and all(
            prev.end < curr.start for prev, curr in zip(row.spans, row.spans[1:])
        )
        actual.append(
            (row.doc_id, row.n_words, removed, (row.text or "").encode().split())
        )
    assert sorted(actual) == list(brute_force_dedup(texts, window_size))


@PARAMETRIZE_PLANS
def test_deduplicates_copies_shared_passages_and_periodic_texts(spark, broadcast_words):
    rng = random.Random(0)
    passage = generate_prose(rng, 55)
    original = generate_prose(rng, 700)
    long_text = generate_prose(rng, 40_000)
    texts = [
        original,
        original,
        original.upper(),
        original.replace(" ", "\t "),
        None,
        "",
        " ",
        "short",
    ]
    texts += [apply_random_edits(rng, original, 9) for _ in range(5)] + [
        long_text,
        f"{long_text[100_000:]} {long_text[:5000]}",
    ]
    texts += [
        f"{generate_prose(rng, 15)} {passage} {generate_prose(rng, 15)}"
        for _ in range(2 * HOT_KEY_THRESHOLD)
    ]
    texts += [" ".join(passage.split()[7 : 7 + n_words]) for n_words in (19, 20, 21)]
    texts += ["a " * 20, "b " * 21, "c d " * 13, "e " * 3000]
    doc_ids = rng.sample(range(-500, 500), len(texts) - 1) + [2**62]
    assert_matches_brute_force(
        spark,
        dict(zip(doc_ids, texts)),
        20,
        shard_words=20_000,
        broadcast_words=broadcast_words,
    )


@pytest.mark.parametrize("size, broadcast_words", [(1, -1), (9, -1), (12, 10**9)])
def test_deduplicates_random_texts_with_small_vocabulary(spark, size, broadcast_words):
    rng = random.Random(size)
    texts = {
        doc_id: " ".join(rng.choices(["x", "y é"], k=rng.randint(0, 50)))
        for doc_id in range(80)
    }
    assert_matches_brute_force(
        spark, texts, size, shard_words=3000, broadcast_words=broadcast_words
    )


def test_hot_key_windows_are_matched_only_once(spark, monkeypatch):
    original_match_shard = substring_dedup._match_shard
    window_count = spark.sparkContext.accumulator(0)

    def match_shard_spy(window_words, shard):
        window_count.add(sum(shard["windows"].to_pylist()))
        return original_match_shard(window_words, shard)

    monkeypatch.setattr(substring_dedup, "_match_shard", match_shard_spy)
    duplicates = dict.fromkeys(
        range(2 * HOT_KEY_THRESHOLD), generate_prose(random.Random(1), 55)
    )
    assert_matches_brute_force(spark, duplicates, 20, broadcast_words=-1)
    assert window_count.value == 55 - 20 + 1


def test_removes_only_repeated_span_and_preserves_passthrough_columns(spark):
    docs_df = documents(
        spark, [(1, " a b c\n", "ka"), (2, "é\n\na  b\tc\nz ", None), (3, None, "el")]
    )
    actual_df = remove_repeated_spans(docs_df, 3, carry=["lang"]).select(
        "doc_id", "text", "lang"
    )
    assert_rows_equal(
        actual_df, [(1, " a b c\n", "ka"), (2, "é\n\n\nz ", None), (3, None, "el")]
    )


@PARAMETRIZE_PLANS
def test_empty_input_returns_no_rows(spark, broadcast_words):
    assert remove_repeated_spans(
        documents(spark, {}), broadcast_words=broadcast_words
    ).isEmpty()


@given(st.lists(st.text("abc", max_size=14), max_size=5))
@settings(deadline=None, database=None)
def test_matching_statistics_return_longest_prior_match_lengths(texts):
    automaton = SuffixAutomaton((text, 100 * i) for i, text in enumerate(texts))
    assert len(automaton.moves) <= 2 * sum(map(len, texts)) + 1
    for i, text in enumerate(texts):
        expected = []
        for end in range(1, len(text) + 1):
            prior_text = "|".join([*texts[:i], text[: end - 1]])
            expected.append(
                max(
                    length
                    for length in range(end + 1)
                    if text[end - length : end] in prior_text
                )
            )
        assert automaton.matching_statistics(text, 100 * i) == expected
