import random
import re
from collections import Counter

from panelcast.llm.repetition import RepetitionLimits, measure_repetition
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, generate_prose

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_repetition_metrics(text, ngram_sizes):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    metrics = [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines),
        len(duplicate_lines),
    ]
    metrics.append(len("".join(WORD_PATTERN.findall(" ".join(duplicate_lines)))))
    for size in ngram_sizes:
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        counts = Counter(ngrams)
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }
        metrics += [
            len(duplicate_positions),
            sum(len(words[i]) for i in duplicate_positions),
        ]
    return metrics


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "bé ", "𠀀 ", "# | ", "\n", "\n", "\r\n", "\t"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 150))))
        for doc_id in range(150)
    ]
    rows += [
        (None, None),
        (0, ""),
        (0, " \n \n"),
        rows[5],
        (7, "x " * 1000),
        (8, generate_prose(rng, 60_000) * 2),
    ]
    result_df = measure_repetition(
        documents(spark, rows), RepetitionLimits({2: 1, 5: 1, 6: 1, 10: 1})
    )
    expected = [
        (doc_id, *brute_force_repetition_metrics(text or "", [2, 5, 6, 10]))
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.drop("broken_rules", "kept"), expected)


def test_reports_rules_whose_thresholds_are_exceeded(spark):
    clean_text = generate_prose(random.Random(1), 120)
    texts = {
        1: clean_text,
        2: None,
        3: clean_text + "\nok" * 6,
        4: clean_text + "\nok" * 5,
    }
    texts |= {5: "a b c d e x a b c d e", 6: "a b c d e"}
    result_df = measure_repetition(documents(spark, texts)).select(
        "doc_id", "broken_rules", "kept"
    )
    violations = {3: ["n_dup_lines"], 5: ["dup_5gram_chars"]}
    assert_rows_equal(
        result_df,
        [
            (doc_id, violations.get(doc_id, []), doc_id not in violations)
            for doc_id in texts
        ],
    )
    assert measure_repetition(documents(spark, {})).isEmpty()
