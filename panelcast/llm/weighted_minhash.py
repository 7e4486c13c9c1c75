"""MinHash LSH banding of weighted sets, and clustering by exact weighted Jaccard similarity, within a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    concat_ranges,
    row_sums,
)

TABLE_BITS = 12
BLOCK_ELEMENTS = 256


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, ICDM 2010).

    Two weighted sets produce the same sample with a probability equal to their weighted Jaccard similarity. Each
    element needs three random variables per sample. They come from lookup tables indexed by separate bits of the
    element's hash, which keeps them consistent across tasks at the cost of a memory read.
    """

    def __init__(self, num_samples: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shape = (2**TABLE_BITS, num_samples)
        self.rate = rng.standard_gamma(2.0, shape, np.float32)
        self.log_scale = np.log(rng.standard_gamma(2.0, shape, np.float32))
        self.shift = rng.random(shape, np.float32)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: per sample, a hash of the selected element and its quantized weight level."""
        sample_idx = np.arange(self.rate.shape[1])
        min_keys = np.full(len(sample_idx), np.inf, np.float32)
        signature = np.zeros(len(sample_idx), np.uint64)
        table_rows = (elements >> np.array([[0], [20], [40]], np.uint64)).astype(
            np.int64
        ) % 2**TABLE_BITS
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(elements), BLOCK_ELEMENTS):
            block = slice(start, start + BLOCK_ELEMENTS)
            rate = self.rate.take(table_rows[0, block], 0)
            shift = self.shift.take(table_rows[1, block], 0)
            levels = np.floor(log_weights[block] / rate + shift)
            keys = self.log_scale.take(table_rows[2, block], 0) - rate * (
                levels - shift + 1
            )
            min_idx = keys.argmin(axis=0)
            is_new_min = keys[min_idx, sample_idx] < min_keys
            min_keys[is_new_min] = keys[min_idx, sample_idx][is_new_min]
            level = levels[min_idx, sample_idx].astype(np.int64).view(np.uint64)
            signature[is_new_min] = (elements[block][min_idx] + level * GOLDEN_GAMMA)[
                is_new_min
            ]
        return signature

    def bands(
        self, elements: np.ndarray, weights: np.ndarray, num_bands: int
    ) -> np.ndarray:
        """Hash each of ``num_bands`` equal signature bands to an LSH bucket. Different bands never share a bucket."""
        signature = self.sample(elements, weights)
        return (
            mix64(signature ^ mix64(np.arange(len(signature))))
            .reshape(num_bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )


@dataclass(frozen=True)
class WeightedSets:
    """Weighted sets in CSR layout.

    Set ``i`` has the distinct ``elements[offsets[i]:offsets[i + 1]]``, their weights, and row ``i`` of ``bands``.
    """

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    bands: np.ndarray

    def groups(self, threshold: float) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Two sets are linked if they share a band and their similarity is at least ``threshold``. Components are built
        one at a time and only unlabeled sets are candidates, so ``n`` near-duplicates take about ``n`` comparisons.
        """
        unique_elements, columns = np.unique(self.elements, return_inverse=True)
        sizes = np.diff(self.offsets)
        totals = row_sums(self.weights, self.offsets)
        dense_weights = np.zeros(len(unique_elements), self.weights.dtype)
        labels = np.full(len(sizes), -1)
        for root in range(len(sizes)):
            if labels[root] >= 0:
                continue
            labels[root], stack = root, [root]
            while stack and len(candidates := np.flatnonzero(labels < 0)):
                member = stack.pop()
                candidates = candidates[
                    (self.bands[candidates] == self.bands[member]).any(axis=1)
                ]
                member_slice = slice(*self.offsets[member : member + 2])
                candidate_idx = concat_ranges(
                    self.offsets[candidates], sizes[candidates]
                )
                dense_weights[columns[member_slice]] = self.weights[member_slice]
                intersection = row_sums(
                    np.minimum(
                        dense_weights[columns[candidate_idx]],
                        self.weights[candidate_idx],
                    ),
                    counts_to_offsets(sizes[candidates]),
                )
                dense_weights[columns[member_slice]] = 0
                neighbors = candidates[
                    intersection
                    >= (threshold - 1e-9)
                    * (totals[member] + totals[candidates] - intersection)
                ]
                labels[neighbors] = root
                stack.extend(neighbors)
        return labels
