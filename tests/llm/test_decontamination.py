import random
import re

from panelcast.llm.decontamination import (
    build_index,
    measure_contamination,
    find_matches,
)
from panelcast.sources.outputs import create_small_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns
from tests.sessions import with_large_plans

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window_words):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in items
    ):
        ngram_size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions),
    )


def test_contamination_report_matches_brute_force(spark):
    rng = random.Random(0)
    session = with_large_plans(spark)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 9))) for item_id in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "Solo"),
        (23, "x " * 6),
        (23, "two words"),
        (24, "x x x x"),
        items[0],
    ]
    items += [(None, "nameless item"), (25, "never seen a b")]
    texts = {doc_id: generate_text(rng.randint(0, 60)) for doc_id in range(60)}
    texts |= {
        70: None,
        71: "",
        72: "SOLO!",
        73: "two words, two-words",
        74: "x " * 30_000,
        75: "nameless item",
    }
    docs_df = documents(session, [*texts.items(), (72, "SOLO!"), (None, "solo")])
    report_df = measure_contamination(
        docs_df,
        with_conflicting_columns(create_small_table(session, items, ITEMS_SCHEMA)),
        window_words=4,
    )
    assert_rows_equal(
        report_df.drop("near_items"),
        [
            (doc_id, *brute_force_contamination(text, items, 4))
            for doc_id, text in texts.items()
        ],
    )


def test_proximity_matching_tolerates_a_few_inserted_or_transposed_words(spark, table):
    texts = {
        1: "so one two three four five",
        2: "one two and three four five",
        3: "one three two four five",
        4: "one two a b c d e three four five",
        5: "one two three four six",
        6: "five " * 9,
    }
    index_df = build_index(documents(spark, texts))
    assert_rows_equal(index_df.filter("term = 'and'"), [("and", 2, 2)])
    benchmark_df = table(ITEMS_SCHEMA, (7, "One two three four five"))
    assert_rows_equal(
        find_matches(index_df, benchmark_df),
        [(1, 7, 1, 5, True), (2, 7, 0, 5, False), (3, 7, 0, 5, False)],
    )
    assert_rows_equal(
        find_matches(index_df, benchmark_df, slop=0), [(1, 7, 1, 5, True)]
    )


def test_handles_empty_benchmark_or_documents(spark, table):
    text = generate_prose(random.Random(1), 12)
    assert_rows_equal(
        measure_contamination(documents(spark, {1: text}), table(ITEMS_SCHEMA)),
        [(1, 12, 0, [], [], False)],
    )
    assert measure_contamination(
        documents(spark, {}), table(ITEMS_SCHEMA, (1, text))
    ).isEmpty()
