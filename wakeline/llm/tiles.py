"""Task-level logic of the similarity join: verify candidate pairs between two blocks of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakeline.llm.corpus import flatten_bytes, matrix_to_binary, slices
from wakeline.llm.words import shingle_sets

_SHINGLE_BATCH_SIZE = 1 << 14
_PAIR_BATCH_SIZE = 1 << 11


class Links(NamedTuple):
    """Verified similar pairs, identified by their row indices in a tile."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray

    @classmethod
    def none(cls) -> "Links":
        return cls(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))

    def and_more(self, other: "Links") -> "Links":
        return Links(*map(np.append, self, other))

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each row's neighbors."""
        totals = np.zeros_like(weights)
        np.add.at(totals, self.left, weights[self.right])
        np.add.at(totals, self.right, weights[self.left])
        return totals

    def roots(self, num_rows: int) -> np.ndarray:
        """Return the smallest row index in each row's connected component."""
        roots = np.arange(num_rows)
        while (
            (left_roots := roots[self.left]) != (right_roots := roots[self.right])
        ).any():
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return roots


class Tile:
    """A left and a right block of texts to compare. A block may be paired with itself.

    Attributes:
        rows: The texts of both blocks.
        signatures: The signature bytes of each row.
        candidates: Left-by-right mask of the pairs that share a bucket and are assigned to this
            tile. A pair is assigned to its first shared bucket, so it is verified only once.
    """

    def __init__(
        self,
        rows: pa.Table,
        bucket_fields: Sequence[slice],
        shingle_words: int,
        threshold: float,
    ):
        self.rows = rows
        self._threshold = threshold
        block_ids = self.rows["block"].to_numpy()
        self._left = np.flatnonzero(block_ids == rows["left_block"][0].as_py())
        self._right = np.flatnonzero(block_ids == rows["right_block"][0].as_py())
        signatures, _ = flatten_bytes(self.rows["signature"].combine_chunks())
        self.signatures = signatures.reshape(len(block_ids), -1)
        self.candidates = self._own_pairs(bucket_fields)
        if rows["left_block"][0] == rows["right_block"][0]:
            self.candidates = np.triu(self.candidates, 1)
        self._index_shingles(self.rows["text"].combine_chunks(), shingle_words)

    def agreements(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of which per-row keys match for every pair of left and right rows."""
        return keys[self._left, None] == keys[self._right]

    def verify(self, pair_mask: np.ndarray) -> Links:
        """Return the pairs in `pair_mask` whose exact Jaccard similarity meets the threshold."""
        left_positions, right_positions = np.nonzero(pair_mask)
        left = self._left[left_positions]
        right = self._right[right_positions]
        intersection_sizes = self._common_shingles(left, right)
        similarity = intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )
        is_similar = similarity >= self._threshold
        return Links(left[is_similar], right[is_similar], similarity[is_similar])

    def _own_pairs(self, bucket_fields: Sequence[slice]) -> np.ndarray:
        bands = np.stack([self.signatures[:, band] for band in bucket_fields], axis=1)
        buckets = (
            matrix_to_binary(bands.reshape(-1, bands.shape[2]))
            .dictionary_encode()
            .indices
        )
        band_matches = self.agreements(buckets.to_numpy().reshape(bands.shape[:2]))
        assigned_bands = self.rows["fields"].to_numpy()[self._left, None]
        return band_matches.any(axis=2) & (
            assigned_bands >> band_matches.argmax(axis=2) & 1 == 1
        )

    def _index_shingles(self, texts: pa.Array, shingle_words: int) -> None:
        """Build an inverted index of the shingles that occur in more than one text."""
        batch_slices = slices(texts)
        hash_sets = [
            hashes
            for batch_slice in batch_slices
            for hashes in shingle_sets(texts[batch_slice], shingle_words)
        ]
        self._sizes = np.array([len(hashes) for hashes in hash_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(hash_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shingle_ids = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
        order = shingle_ids.argsort()
        self._shingles = shingle_ids[order]
        self._owners = np.repeat(np.arange(len(hash_sets)), self._sizes)[is_shared][
            order
        ]

    def _common_shingles(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count shared shingles using bitsets, batching both bits and pairs to bound memory."""
        intersection_sizes = np.zeros(len(left), np.int64)
        num_shingles = self._shingles.max(initial=-1) + 1 if len(left) else 0
        for shingle_start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
            index_slice = slice(
                *np.searchsorted(
                    self._shingles, [shingle_start, shingle_start + _SHINGLE_BATCH_SIZE]
                )
            )
            bits = (self._shingles[index_slice] - shingle_start).astype(np.uint64)
            bitsets = np.zeros((len(self._sizes), int(bits[-1]) // 64 + 1), np.uint64)
            np.add.at(
                bitsets,
                (self._owners[index_slice], bits >> 6),
                np.uint64(1) << (bits & 63),
            )
            for pair_start in range(0, len(left), _PAIR_BATCH_SIZE):
                pair_slice = slice(pair_start, pair_start + _PAIR_BATCH_SIZE)
                intersections = bitsets[left[pair_slice]] & bitsets[right[pair_slice]]
                intersection_sizes[pair_slice] += np.bitwise_count(intersections).sum(
                    axis=1, dtype=np.int64
                )
        return intersection_sizes
