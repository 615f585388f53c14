"""Jaccard similarity self-join on word n-grams, using a forest of MinHash prefix tries.

Each tree maps a text to a path of MinHash labels. Texts with similarity s share the first d labels
with probability s ** d, so long prefixes find highly similar pairs cheaply and shorter ones find
the rest (Bawa, Condie and Ganesan, "LSH Forest"). The search shortens the prefixes until it reaches
the target recall, and verifies every match exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wakeline.llm.minhash import compute_minhashes
from wakeline.llm.similarity_join import SimilarityJoin
from wakeline.llm.tiles import Links, Tile
from wakeline.llm.words import HASH_MULTIPLIER, Hashes

_LABEL_DTYPE = np.dtype(">u2")


@dataclass(frozen=True)
class LshForest:
    """Finds document pairs whose shingle sets have a Jaccard similarity of at least `threshold`.

    Attributes:
        recall: The expected fraction of qualifying pairs found. There are no false positives.
        trees: More trees reach the target recall at longer prefixes, with fewer false candidates.
        depth: The number of labels in each path.
    """

    threshold: float = 0.8
    recall: float = 0.9999999
    trees: int = 48
    depth: int = 8
    shingle_words: int = 5
    seed: int = 1

    def join(self, docs: DataFrame, **options) -> SimilarityJoin:
        """Self-join the documents by similarity. See `SimilarityJoin` for the results."""
        return SimilarityJoin(docs, self, self.threshold, **options)

    def miss_chance(
        self, similarity: float | np.ndarray, prefix_len: int
    ) -> float | np.ndarray:
        """Return the probability that a pair shares its first `prefix_len` labels in no tree."""
        return (1 - similarity**prefix_len) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The prefix length that meets the target recall even if all pairs are at the threshold."""
        for prefix_len in range(self.depth, 0, -1):
            if self.miss_chance(self.threshold, prefix_len) <= 1 - self.recall:
                return prefix_len
        raise ValueError(
            f"{self.trees} trees are too few for a recall of {self.recall}"
        )

    @property
    def bucket_fields(self) -> list[slice]:
        """The byte range of each tree's shortest prefix within a signature.

        The search never uses a shorter prefix, so Spark can partition the subtries by this key.
        """
        path_bytes = self.depth * _LABEL_DTYPE.itemsize
        prefix_bytes = self.shortest_prefix * _LABEL_DTYPE.itemsize
        return [
            slice(tree * path_bytes, tree * path_bytes + prefix_bytes)
            for tree in range(self.trees)
        ]

    def signatures(self, shingles: Hashes) -> np.ndarray:
        """Return each text's label paths, concatenated in tree order."""
        minhashes = compute_minhashes(shingles, self.trees * self.depth, self.seed)
        return (minhashes * HASH_MULTIPLIER >> (64 - 8 * _LABEL_DTYPE.itemsize)).astype(
            _LABEL_DTYPE
        )

    def search(self, tile: Tile) -> Links:
        """Search all tries bottom-up until the estimated recall reaches the target."""
        unmatched = tile.candidates.copy()
        links = Links.none()
        for prefix_len, node_ids in self._levels(tile.signatures):
            matched = unmatched & tile.agreements(node_ids).any(axis=2)
            links = links.and_more(tile.verify(matched))
            unmatched &= ~matched
            current_recall = (
                self.estimated_recall(links.similarity, prefix_len)
                if unmatched.any()
                else 1
            )
            if current_recall >= self.recall:
                break
        return links

    def estimated_recall(self, similarities: np.ndarray, prefix_len: int) -> float:
        """Estimate recall by weighting each link found by its inverse detection probability.

        An extra link is assumed at the threshold, so that a small sample cannot end a search early.
        """
        miss_probs = self.miss_chance(
            np.append(similarities, self.threshold), prefix_len
        )
        return len(miss_probs) / (1 / (1 - miss_probs)).sum()

    def _levels(self, signatures: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length, longest first, with the trie node ID of each text in each tree.

        A trie is represented by its sorted paths, and a node by a run of paths sharing the prefix.
        """
        paths = signatures.view(_LABEL_DTYPE).reshape(-1, self.trees, self.depth)
        order = signatures.view(f"S{self.depth * _LABEL_DTYPE.itemsize}").argsort(
            axis=0
        )
        tree_indices = np.arange(self.trees)
        sorted_paths = paths[order, tree_indices]
        prefix_differs = np.logical_or.accumulate(
            sorted_paths[1:] != sorted_paths[:-1], axis=2
        )
        for prefix_len in range(self.depth, self.shortest_prefix - 1, -1):
            node_ids = np.zeros(order.shape, np.int32)
            node_ids[order[1:], tree_indices] = prefix_differs[
                :, :, prefix_len - 1
            ].cumsum(axis=0)
            yield prefix_len, node_ids
