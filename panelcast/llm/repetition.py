"""Repetition quality filters based on the fraction of a document in duplicate word n-grams or lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, try_divide, when

from panelcast.llm.arrays import (
    GOLDEN_GAMMA,
    interval_mask,
    mix64,
    duplicate_mask,
    row_sums,
)
from panelcast.llm.words import Words, rolling_hashes, slice_batches

SYMBOLS = b"#*$%&|<>"
# Maximum fraction of characters in duplicate n-grams, keyed by n-gram size (Rae et al., 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionLimits:
    """Maximum duplicate fractions a document may have and still pass the filter."""

    ngram_chars: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)
    lines: float = 0.30
    line_chars: float = 0.20


def measure_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return repetition metrics, violated rules and a ``kept`` flag for each row of ``doc_id`` and ``text``.

    Character counts are code points within words. ``dup_<n>gram_words`` and ``dup_<n>gram_chars`` cover the words in
    any n-gram that occurs more than once in the document, including its first occurrence. ``n_dup_lines`` and
    ``dup_line_chars`` cover non-blank lines that duplicate an earlier line. Null or empty text gets zero for every
    metric and violates no rule. Rows are evaluated independently, without a shuffle, so null and duplicate ids pass
    through. Other columns are ignored.
    """
    sizes = sorted(limits.ngram_chars)
    names = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "dup_line_chars",
    ]
    names += [f"dup_{size}gram_{unit}" for size in sizes for unit in ("words", "chars")]
    texts = docs.select(col("doc_id").cast("long"), "text")
    metrics = texts.mapInArrow(
        partial(_measure_batches, sizes, names),
        ", ".join(f"{name} long" for name in names),
    )

    rules = {
        "n_dup_lines": ("n_lines", limits.lines),
        "dup_line_chars": ("word_chars", limits.line_chars),
    }
    rules |= {
        f"dup_{size}gram_chars": ("word_chars", limits.ngram_chars[size])
        for size in sizes
    }
    violations = [
        when(try_divide(metric, total) > limit, lit(metric))
        for metric, (total, limit) in rules.items()
    ]
    evaluated = metrics.withColumn("broken_rules", array_compact(array(*violations)))
    return evaluated.withColumn("kept", F.size("broken_rules") == 0)


def find_repeated_words(
    words: Words, word_hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield, for each n-gram size, a mask of the words in n-grams that repeat within their document.

    ``sizes`` must be ascending. An n-gram can repeat only if its (n-1)-gram prefix does, so each iteration extends
    the rolling hashes of only the previous iteration's duplicates.
    """
    if not sizes:
        return
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    starts = words.window_starts(sizes[0])
    hashes = mix64(rolling_hashes(word_hashes, sizes[0])[starts]) + text_indices[
        starts
    ].astype(np.uint64)
    for size in range(sizes[0], sizes[-1] + 1):
        is_duplicate = duplicate_mask(hashes)
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        if size in sizes:
            yield interval_mask(starts, starts + size, len(words))
        can_extend = starts + size < words.offsets[text_indices[starts] + 1]
        starts = starts[can_extend]
        hashes = hashes[can_extend] * GOLDEN_GAMMA + word_hashes[starts + size]


def _measure_batches(
    sizes: list[int], names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        lengths = words.lengths()
        line_text_indices, line_offsets, is_dup_line = words.lines()
        text_offsets = np.searchsorted(line_text_indices, np.arange(len(batch) + 1))
        line_chars = row_sums(lengths, line_offsets)
        columns = [
            batch["doc_id"],
            words.counts,
            words.per_text(lengths),
            words.count_bytes(SYMBOLS),
        ]
        columns += [
            np.diff(text_offsets),
            row_sums(is_dup_line, text_offsets),
            row_sums(line_chars * is_dup_line, text_offsets),
        ]
        for is_repeated in find_repeated_words(words, words.hashes(), sizes):
            columns += [
                words.per_text(is_repeated),
                words.per_text(lengths * is_repeated),
            ]
        yield pa.record_batch(columns, names)
