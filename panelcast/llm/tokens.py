"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelcast.llm.arrays import counts_to_offsets, pack_binary, concat_ranges
from panelcast.llm.tables import deduplicate_by_id
from panelcast.llm.tasks import broadcast
from panelcast.llm.words import Words, slice_batches

TOKEN_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Maximum combined number of words and token ids in each worker's encoding cache.
MAX_CACHE_SIZE = 7_000_000
# Uncached words are encoded in batches, each word followed by a control character whose token id marks its end.
WORDS_PER_CALL, WORD_END = 256, b" \x1a "


@dataclass(frozen=True)
class EncodedWords:
    """Token ids keyed by sorted 64-bit word ``hashes``. ``starts`` and ``counts`` give each word's slice of ``ids``."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    ids: np.ndarray

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.hashes, hashes) == np.searchsorted(
            self.hashes, hashes, side="right"
        )

    def extended(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> EncodedWords:
        insert_indices = np.searchsorted(self.hashes, hashes)
        starts = len(self.ids) + counts_to_offsets(counts)[:-1]
        columns = zip((self.hashes, self.starts, self.counts), (hashes, starts, counts))
        return EncodedWords(
            *(np.insert(old, insert_indices, new) for old, new in columns),
            np.concatenate([self.ids, ids]),
        )


class Encoder:
    """Encodes texts with a tokenizer saved in the ``tokenizers`` library format.

    If the tokenizer marks word ends and drops whitespace, a text's token ids are the concatenation of its words' ids.
    In that case each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        marks_word_ends = bool(
            getattr(self.tokenizer.model, "end_of_word_suffix", None)
        )
        plain_ids, spaced_ids, self.word_end = map(
            self._ids, (b"a b", b" a \t\n\v\f\r b ", WORD_END)
        )
        self.by_word = (
            marks_word_ends and plain_ids == spaced_ids and len(self.word_end) == 1
        )
        self.known = EncodedWords(
            np.zeros(0, np.uint64),
            *np.zeros((2, 0), np.uint32),
            np.zeros(0, TOKEN_DTYPE),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null texts have no tokens."""
        if not self.by_word:
            return self._encode_each(texts.cast(pa.binary()).fill_null(b"").to_pylist())
        words, cache = Words(texts), self.known
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        representative_indices = np.empty(len(hashes), np.int64)
        representative_indices[inverse] = np.arange(len(words))
        if (is_uncached := cache.lacks(hashes)).any():
            data = words.data.tobytes()
            uncached_indices = representative_indices[is_uncached]
            uncached_words = (
                data[start:end]
                for start, end in zip(
                    words.starts[uncached_indices].tolist(),
                    words.ends[uncached_indices].tolist(),
                )
            )
            encoded_batches = map(
                self._encode_together, batched(uncached_words, WORDS_PER_CALL)
            )
            cache = cache.extended(
                hashes[is_uncached], *map(np.concatenate, zip(*encoded_batches))
            )
        if len(cache.hashes) + len(cache.ids) <= MAX_CACHE_SIZE:
            self.known = cache
        cache_indices = np.searchsorted(cache.hashes, hashes)
        starts = cache.starts[cache_indices][inverse]
        counts = cache.counts[cache_indices][inverse]
        return cache.ids[concat_ranges(starts, counts)], words.per_text(counts)

    def _encode_together(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in one call, falling back to one call per word if any contains the delimiter token."""
        ids = np.array(self._ids(WORD_END.join([*words, b""])), TOKEN_DTYPE)
        ends = np.flatnonzero(ids == self.word_end[0])
        if len(ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(self._ids, texts))
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), np.fromiter(
            map(len, ids), np.int64
        )

    def _ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of ``capacity`` tokens.

    Each row has the chunk's zero-based index (``piece``), its ``start`` offset in the document's tokens, its
    ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. The last chunk may be shorter, and a null or
    empty text produces one chunk containing only ``end_id``. Rows are first deduplicated by ``doc_id`` with
    ``deduplicate_by_id``. The tokenizer file only needs to exist on the driver.
    """
    encoder = broadcast(docs.sparkSession, Encoder(tokenizer_file))
    return deduplicate_by_id(docs, "doc_id", "text").mapInArrow(
        partial(_tokenize_batches, encoder, capacity, end_id), PIECES_SCHEMA
    )


def _tokenize_batches(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core, so tokenizer threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in slice_batches(batches):
        ids, token_counts = encoder.value.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id)
        token_counts = token_counts + 1
        chunk_counts = -(-token_counts // capacity)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(
            np.repeat(token_counts, chunk_counts) - chunk_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": pack_binary(ids, counts_to_offsets(lengths)),
            }
        )
