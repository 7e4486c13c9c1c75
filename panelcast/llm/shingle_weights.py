"""TF-IDF weights for word shingles, based on exact corpus-wide document frequencies.

A corpus has about as many distinct shingles as words, far too many for a row-level join, so documents are grouped
into blocks. Each block sends its distinct shingles and their local counts, as packed arrays, to hash buckets. Each
bucket sums the counts and responds with the totals for the few shingles that occur in more than one document. Even
a shingle in a billion documents is sent only once per block, and responses go only to the requesting blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, make_valid_utf8

from panelcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    run_offsets,
    unpack_binary,
)
from panelcast.llm.tables import ScratchWorkspace
from panelcast.llm.words import Words, rolling_hashes, slice_batches

BLOCK_BYTES = 4 * 1024 * 1024
# Maximum documents per block. Bounds the block size when documents are very short.
BLOCK_TEXTS = 20_000


@dataclass(frozen=True)
class CountedShingles:
    """The shingles in a block, including duplicates, with their corpus-wide document frequencies (``holders``)."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased ``size``-word shingles and their per-text offsets.

    A text with at least one but fewer than ``size`` words produces a single shingle.
    """
    words = Words(pc.utf8_lower(texts))
    word_hashes = words.hashes()
    hashes = rolling_hashes(word_hashes, size)
    for length in range(1, size):
        starts = words.offsets[:-1][words.counts == length]
        hashes[starts] = rolling_hashes(
            word_hashes[concat_ranges(starts, np.full_like(starts, length))], length
        )[::length]
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    return mix64(hashes[concat_ranges(words.offsets[:-1], counts)]), counts_to_offsets(
        counts
    )


def map_counted_shingles(
    texts: DataFrame,
    count: int,
    total_bytes: int,
    size: int,
    func: Callable[[CountedShingles], pa.Table],
    columns: str,
    scratch: ScratchWorkspace,
) -> DataFrame:
    """Apply ``func`` to each block's ``size``-word shingles and document frequencies, and return the saved result.

    ``columns`` is the output schema. ``texts`` has ``count`` rows of ``doc_id`` and ``text``, totalling
    ``total_bytes``. Its row order must be independent of text length.
    """
    buckets = max(1, math.ceil(total_bytes / BLOCK_BYTES))
    block_id = expr(
        f"monotonically_increasing_id() div {min(max(1, count // buckets), BLOCK_TEXTS)}"
    )
    blocks = scratch.save(
        texts.withColumns({"text": make_valid_utf8("text"), "block": block_id}),
        "blocks",
    )
    requests = blocks.mapInArrow(
        partial(_emit_frequency_requests, size, buckets),
        "bucket long, block long, shingles binary, holders binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _aggregate_document_frequencies, "block long, shingles binary, holders binary"
    )
    cogrouped = blocks.groupBy("block").cogroup(
        scratch.save(responses, "answers").groupBy("block")
    )
    mapped = cogrouped.applyInArrow(
        lambda texts, responses: func(_build_counted_shingles(texts, responses, size)),
        columns,
    )
    mapped = scratch.save(mapped, "vectors")
    scratch.discard("blocks", "answers")
    return mapped


def _emit_frequency_requests(
    size: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_batches = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["block"].to_numpy()))
    )
    for chunk in slice_batches(block_batches, size=2 * BLOCK_BYTES):
        hashes, offsets = hash_shingles(chunk["text"], size)
        doc_shingle_keys = hashes + np.repeat(
            np.arange(len(chunk), dtype=np.uint64) * GOLDEN_GAMMA, np.diff(offsets)
        )
        order = np.argsort(doc_shingle_keys)
        shingles, doc_freqs = np.unique(
            hashes[order[run_offsets(doc_shingle_keys[order])[:-1]]], return_counts=True
        )
        bucket_ids = ((shingles >> 32) * np.uint64(buckets) >> 32).astype(np.int64)
        bucket_offsets = run_offsets(bucket_ids)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_offsets[:-1]],
                "block": pa.repeat(chunk["block"][0], len(bucket_offsets) - 1),
                "shingles": pack_binary(shingles, bucket_offsets),
                "holders": pack_binary(doc_freqs.astype(np.uint16), bucket_offsets),
            }
        )


def _aggregate_document_frequencies(asked: pa.Table) -> pa.Table:
    shingles, offsets = unpack_binary(asked["shingles"], np.uint64)
    order = np.argsort(shingles)
    runs = run_offsets(shingles[order])
    doc_freqs = np.empty(len(shingles), np.int64)
    doc_freqs[order] = np.repeat(
        row_sums(unpack_binary(asked["holders"], np.uint16)[0][order], runs),
        np.diff(runs),
    )
    is_shared = doc_freqs > 1
    offsets = counts_to_offsets(row_sums(is_shared, offsets))
    responses = {
        "block": asked["block"],
        "shingles": pack_binary(shingles[is_shared], offsets),
    }
    return pa.table(
        responses | {"holders": pack_binary(doc_freqs[is_shared], offsets)}
    ).filter(np.diff(offsets) > 0)


def _build_counted_shingles(
    texts: pa.Table, responses: pa.Table, size: int
) -> CountedShingles:
    shingles, offsets = hash_shingles(texts["text"], size)
    response_indices = pc.index_in(
        shingles, value_set=pa.array(unpack_binary(responses["shingles"], np.uint64)[0])
    )
    doc_freqs = np.append(unpack_binary(responses["holders"], np.int64)[0], 1)[
        response_indices.fill_null(-1).to_numpy()
    ]
    return CountedShingles(texts["doc_id"].to_numpy(), offsets, shingles, doc_freqs)
