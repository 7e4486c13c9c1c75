"""Vectorized word tokenization. Words are stored as UTF-8 byte offsets, so no Python object is created per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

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

# Approximate bytes of text a task processes at a time. This bounds array sizes regardless of the Arrow batch size.
SLICE_BYTES = 2 * 1024 * 1024
# Word delimiters: space and the ASCII control characters from tab to carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes of ``column``, not counting each slice's last row."""
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // size)):
            yield batch.slice(start, end - start)


class Words:
    """A text column split into words on ``WHITESPACE_PATTERN``. A null text has no words.

    Words are indexed consecutively across all texts. Text ``i`` spans bytes ``bounds[i]:bounds[i + 1]`` of ``data``,
    including an appended line feed, and words ``offsets[i]:offsets[i + 1]``. An optional ``translation`` table, in
    ``bytes.translate`` format, is applied before splitting.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
    ) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.bounds = unpack_binary(terminated_texts, np.uint8)
        if translation:
            self.data = np.frombuffer(
                self.data.tobytes().translate(translation), np.uint8
            )
        in_word = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_idx, side="right") - 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return row_sums(values, self.offsets)

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that match any of ``byte_values``."""
        mask = self.data.tobytes().translate(
            bytes(byte in byte_values for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), self.bounds)
        )

    def lengths(self) -> np.ndarray:
        """Return the number of code points in each word."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        word_idx = np.searchsorted(self.starts, continuations, side="right") - 1
        return self.ends - self.starts - np.bincount(word_idx, minlength=len(self))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks. Words are read in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets = counts_to_offsets(chunk_counts)
        chunk_starts = np.repeat(
            self.starts - 8 * offsets[:-1], chunk_counts
        ) + np.arange(0, 8 * offsets[-1], 8)
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - chunk_starts).view(
            np.uint64
        )
        chunks = uint64_view[chunk_starts] << 8 * (8 - np.minimum(remaining_bytes, 8))
        return np.diff(
            np.cumsum(mix64(chunks ^ remaining_bytes * GOLDEN_GAMMA))[offsets[1:] - 1],
            prepend=np.uint64(0),
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of every window of ``size`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each non-blank line's text index, word offsets, and whether it repeats an earlier line of its text."""
        bounds = np.concatenate([[0], np.flatnonzero(self.data == 0x0A) + 1])
        offsets = np.searchsorted(self.starts, bounds)
        non_blank_idx = np.flatnonzero(np.diff(offsets))
        text_idx = self.text_of(offsets[non_blank_idx])
        line_codes = (
            pack_binary(self.data, bounds)
            .dictionary_encode()
            .indices.to_numpy()[non_blank_idx]
        )
        is_duplicate = np.ones(len(non_blank_idx), bool)
        is_duplicate[
            np.unique(text_idx * len(bounds) + line_codes, return_index=True)[1]
        ] = False
        return text_idx, np.append(offsets[non_blank_idx], len(self)), is_duplicate


def rolling_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a polynomial hash of the ``size`` words starting at each word. Only hashes at window starts are valid."""
    hashes = word_hashes.copy()
    for step in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += word_hashes[step:]
    return hashes
