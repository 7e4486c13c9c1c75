"""Exact substring deduplication by matching text against suffix automata built from a sharded reference set.

An automaton of the whole corpus would not fit in memory, so the reference set holds only candidate duplicates. Each
window of words has an anchor (minimizer): the smallest hash among its n-grams of half the window length. Identical
windows have identical anchors, so only windows whose anchor occurs more than once are candidates, and sharding by
anchor co-locates all copies of a window. Hashes are used only for routing. The automata compare the actual words,
so the result is exact.

If the measured reference set is small, its automata are broadcast and documents are matched against all of them.
Otherwise each automaton stays in the task that builds it, and each candidate passage is matched only against the
automaton of its own shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from panelcast.llm.arrays import (
    interval_mask,
    mix64,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    run_offsets,
)
from panelcast.llm.suffix_automaton import Passage, SuffixAutomaton
from panelcast.llm.tables import ScratchWorkspace, deduplicate_by_id
from panelcast.llm.tasks import broadcast, bind_group_function
from panelcast.llm.words import WHITESPACE_PATTERN, Words, rolling_hashes, slice_batches
from panelcast.operators.joins import join_skewed

# An anchor's shard key (the ``home`` column) identifies one of the segments of this many words in which it occurs.
# Adjacent anchors usually share a key, so a long duplicate passage is not fragmented.
SHARD_KEY_WORDS = 512
# Anchors with more occurrences than this are hot keys and get no shard key. Their windows are sharded individually.
HOT_KEY_THRESHOLD = 64
# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
SHARDS_PER_TASK = 8
SPANS_TYPE = "array<struct<start: int, end: int>>"
RepeatFinder = Callable[[pa.RecordBatch, Words], np.ndarray]


def remove_repeated_spans(
    docs: DataFrame,
    window_words: int = 20,
    carry: Sequence[str] = (),
    shard_words: int = 100_000,
    broadcast_words: int = 300_000,
) -> DataFrame:
    """Remove from each ``text`` every window of ``window_words`` words that also occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same document. Windows are
    matched against the original input, and words are compared without normalization. Everything outside the removed
    spans is preserved, so null, empty or short texts are unchanged. Rows are first deduplicated by ``doc_id`` with
    ``deduplicate_by_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as half-open
    ranges of word indices, and the pass-through columns in ``carry``. ``shard_words`` (the shard size) and
    ``broadcast_words`` (the broadcast threshold) do not affect the result.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word")
    scratch = ScratchWorkspace(docs.sparkSession)
    docs = deduplicate_by_id(docs, "doc_id", "text", *carry)
    texts = docs.select("doc_id", "text")
    candidates = scratch.save(
        _find_candidate_spans(texts, window_words, scratch), "suspects"
    )
    scratch.discard("anchors", "homes")
    passages = scratch.save(
        _extract_distinct_passages(texts, candidates, window_words), "passages"
    )
    cold_passages = passages.filter("home IS NOT NULL")
    hot_windows = _extract_distinct_windows(
        passages.filter("home IS NULL"), window_words
    )
    cold_words = F.sum(when(col("home").isNotNull(), col("windows") + window_words - 1))
    hot_words = F.sum(when(col("home").isNull(), col("windows") * window_words))
    reference = cold_passages.unionByName(hot_windows)
    reference_words = sum(
        subtotal or 0 for subtotal in passages.agg(cold_words, hot_words).first()
    )

    def assign_shards(min_shards: int = 1) -> DataFrame:
        return reference.withColumn(
            "shard",
            pmod(
                "home", lit(max(min_shards, math.ceil(reference_words / shard_words)))
            ),
        )

    df = docs.select("doc_id", "text", struct("doc_id", *carry).alias("carried")).join(
        candidates, "doc_id", "left"
    )
    if reference_words <= broadcast_words:
        sharded = assign_shards().toArrow()
        shard_tables = [
            sharded.filter(pc.field("shard") == shard)
            for shard in sharded["shard"].unique()
        ]
        automata = broadcast(
            docs.sparkSession,
            [SuffixAutomaton(_load_shard_passages(table)[1]) for table in shard_tables],
        )
        find = partial(_match_documents, automata, window_words)
    else:
        shard_groups = assign_shards(SHARDS_PER_TASK * scratch.tasks).groupBy("shard")
        first_occurrences = shard_groups.applyInArrow(
            bind_group_function(_match_shard, window_words),
            "doc_id long, start int, end int",
        )
        first_occurrences = first_occurrences.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("firsts")
        )
        df = df.join(scratch.save(first_occurrences, "firsts"), "doc_id", "left")
        find = _exclude_first_occurrences
    scratch.discard("passages")

    schema = StructType.fromDDL(
        f"text string, n_words long, n_removed long, spans {SPANS_TYPE}"
    )
    deduplicated = df.mapInArrow(
        partial(_remove_repeats, find, window_words), schema.add(df.schema["carried"])
    )
    passthrough_columns = [col("carried")[name].alias(name) for name in carry]
    return deduplicated.select(
        "carried.doc_id", "text", "n_words", "n_removed", "spans", *passthrough_columns
    )


def _find_candidate_spans(
    texts: DataFrame, window_words: int, scratch: ScratchWorkspace
) -> DataFrame:
    """Return each document's ranges of window starts whose anchor also occurs elsewhere, with their shard keys."""
    anchors = texts.mapInArrow(
        partial(_find_anchors, window_words),
        "anchor long, doc_id long, start int, end int",
    )
    anchors = scratch.save(anchors, "anchors")
    shard_key = F.min(F.hash("doc_id", floor(col("start") / SHARD_KEY_WORDS))).alias(
        "home"
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("occurrences"), shard_key)
        .filter("occurrences > 1")
    )
    shard_keys = repeated_anchors.select(
        "anchor",
        when(col("occurrences") <= HOT_KEY_THRESHOLD, col("home")).alias("home"),
    )
    candidates = join_skewed(anchors, scratch.save(shard_keys, "homes"), ["anchor"])
    sorted_spans = sort_array(collect_list(struct("start", "end", "home")))
    return candidates.groupBy("doc_id").agg(sorted_spans.alias("suspects"))


def _extract_distinct_passages(
    texts: DataFrame, candidates: DataFrame, window_words: int
) -> DataFrame:
    schema = "home int, passage string, windows int, doc_id long, start int"
    return _deduplicate_passages(
        texts.join(candidates, "doc_id").mapInArrow(
            partial(_extract_passage_texts, window_words), schema
        )
    )


def _extract_distinct_windows(passages: DataFrame, window_words: int) -> DataFrame:
    split_passages = passages.select(
        "doc_id",
        "start",
        "windows",
        split("passage", f"{WHITESPACE_PATTERN}+").alias("words"),
    )
    split_passages = split_passages.withColumn(
        "step", explode(sequence(lit(0), col("windows") - 1))
    )
    window_text = array_join(F.slice("words", col("step") + 1, window_words), " ")
    windows = split_passages.withColumns(
        {"passage": window_text, "windows": lit(1), "start": col("start") + col("step")}
    )
    return _deduplicate_passages(windows.withColumn("home", F.hash("passage")))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the first occurrence of each passage. Map-side aggregation merges duplicates before the shuffle."""
    first_position = F.min(struct("doc_id", "start")).alias("place")
    return (
        passages.groupBy("passage", "home", "windows")
        .agg(first_position)
        .select("home", "passage", "windows", "place.*")
    )


def _find_anchors(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor position."""
    ngram_size = (window_words + 1) // 2
    ngrams_per_window = window_words - ngram_size + 1
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        ngram_hashes = mix64(rolling_hashes(words.hashes(), ngram_size))
        # Pack the word index into the low 32 bits so that the minimum includes its position and the leftmost wins ties.
        rolling_min = ngram_hashes >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
        width = 1
        while step := min(width, ngrams_per_window - width):
            rolling_min[:-step], width = (
                np.minimum(rolling_min[:-step], rolling_min[step:]),
                width + step,
            )
        starts = words.window_starts(window_words)
        anchor_positions = rolling_min[starts] & 0xFFFFFFFF
        runs = run_offsets(anchor_positions)
        text_indices = words.text_of(starts[runs[:-1]])
        span_starts = (starts[runs[:-1]] - words.offsets[text_indices]).astype(np.int32)
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_positions[runs[:-1]]].view(np.int64),
                "doc_id": batch["doc_id"].take(text_indices),
                "start": span_starts,
                "end": span_starts + np.diff(runs).astype(np.int32),
            }
        )


def _spans_to_word_ranges(
    spans: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Convert document-relative spans to batch-wide start and end word indices."""
    text_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    return (
        text_offsets + flat_spans.field("start").to_numpy(),
        text_offsets + flat_spans.field("end").to_numpy(),
    )


def _extract_passage_texts(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each candidate span, merging adjacent spans with the same shard key into one passage."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        starts, ends = _spans_to_word_ranges(batch["suspects"], words)
        shard_keys = batch["suspects"].flatten().field("home")
        gap_counts = np.cumsum(starts != np.roll(ends, 1))
        # A null shard key becomes NaN, and NaN != NaN, so hot-key spans are never merged.
        runs = run_offsets(gap_counts, shard_keys.to_numpy(zero_copy_only=False))
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1]
        text_indices, data = words.text_of(starts), words.data.tobytes()
        byte_ranges = zip(
            words.starts[starts].tolist(), words.ends[ends + window_words - 2].tolist()
        )
        yield pa.record_batch(
            {
                "home": shard_keys.take(runs[:-1]),
                "passage": pa.array(
                    [data[start:end] for start, end in byte_ranges], pa.binary()
                ).view(pa.string()),
                "windows": (ends - starts).astype(np.int32),
                "doc_id": batch["doc_id"].take(text_indices),
                "start": (starts - words.offsets[text_indices]).astype(np.int32),
            }
        )


def _corpus_position(doc_id: int, word: int) -> int:
    return (doc_id << 32) + word


def _load_shard_passages(shard: pa.Table) -> tuple[pa.Table, list[Passage]]:
    """Return the shard sorted in corpus order, along with each passage's words and start position."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    positions = map(
        _corpus_position,
        shard["doc_id"].to_numpy().tolist(),
        shard["start"].to_numpy().tolist(),
    )
    return shard, list(
        zip(map(bytes.split, shard["passage"].cast(pa.binary()).to_numpy()), positions)
    )


def _match_shard(window_words: int, shard: pa.Table) -> pa.Table:
    """Return the ranges of window starts in a shard's passages that have no earlier match."""
    shard, passages = _load_shard_passages(shard)
    automaton = SuffixAutomaton(passages)
    match_lengths = np.fromiter(
        chain.from_iterable(
            automaton.matching_statistics(*passage) for passage in passages
        ),
        int,
    )
    window_counts = shard["windows"].to_numpy()
    is_first = (
        match_lengths[
            concat_ranges(
                counts_to_offsets(window_counts + window_words - 1)[1:] - window_counts,
                window_counts,
            )
        ]
        < window_words
    )
    doc_ids = np.repeat(shard["doc_id"].to_numpy(), window_counts)[is_first]
    starts = concat_ranges(shard["start"].to_numpy(), window_counts)[is_first].astype(
        np.int32
    )
    runs = run_offsets(doc_ids, starts - np.arange(len(starts)))
    return pa.table(
        {
            "doc_id": doc_ids[runs[:-1]],
            "start": starts[runs[:-1]],
            "end": starts[runs[1:] - 1] + 1,
        }
    )


def _exclude_first_occurrences(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    is_candidate, is_first = (
        interval_mask(*_spans_to_word_ranges(batch[name], words), len(words))
        for name in ("suspects", "firsts")
    )
    return np.flatnonzero(is_candidate & ~is_first)


def _match_documents(
    automata: Broadcast, window_words: int, batch: pa.RecordBatch, words: Words
) -> np.ndarray:
    """Match each document that has candidate spans against every automaton and return the duplicate window starts."""
    match_lengths = np.zeros(len(words), np.int64)
    for text_index in pc.indices_nonzero(batch["suspects"].is_valid()).to_pylist():
        doc_words = (
            words.data[words.bounds[text_index] : words.bounds[text_index + 1]]
            .tobytes()
            .split()
        )
        longest_matches = match_lengths[
            words.offsets[text_index] : words.offsets[text_index + 1]
        ]
        for automaton in automata.value:
            np.maximum(
                longest_matches,
                automaton.matching_statistics(
                    doc_words, _corpus_position(batch["doc_id"][text_index].as_py(), 0)
                ),
                longest_matches,
            )
    return np.flatnonzero(match_lengths >= window_words) - window_words + 1


def _remove_repeats(
    find: RepeatFinder, window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        repeat_starts = find(batch, words)
        is_removed = interval_mask(
            repeat_starts, repeat_starts + window_words, len(words)
        )
        removed_indices = np.flatnonzero(is_removed)
        runs = run_offsets(
            removed_indices - np.arange(len(removed_indices)),
            words.text_of(removed_indices),
        )
        starts, ends = removed_indices[runs[:-1]], removed_indices[runs[1:] - 1] + 1
        span_offsets, text_offsets = (
            np.searchsorted(starts, words.offsets),
            words.offsets[words.text_of(starts)],
        )
        spans = pa.StructArray.from_arrays(
            [(indices - text_offsets).astype(np.int32) for indices in (starts, ends)],
            ["start", "end"],
        )

        byte_bounds = np.column_stack(
            [words.starts[starts], words.ends[ends - 1]]
        ).ravel()
        segment_lengths = np.diff(byte_bounds, prepend=0, append=len(words.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        keep_mask[words.bounds[1:] - 1] = False
        remaining_text = pack_binary(
            words.data[keep_mask],
            counts_to_offsets(
                np.diff(words.bounds)
                - 1
                - row_sums(segment_lengths[1::2], span_offsets)
            ),
        )
        yield pa.record_batch(
            {
                "text": pc.if_else(
                    batch["text"].is_valid(), remaining_text.view(pa.string()), None
                ),
                "n_words": words.counts,
                "n_removed": row_sums(ends - starts, span_offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "carried": batch["carried"],
            }
        )
