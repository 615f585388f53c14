"""MinHash document fingerprints and near-duplicate detection with LSH banding.

Under a random permutation of the hash space, two texts have the same minimum shingle hash with
probability equal to their Jaccard similarity (Broder, "On the Resemblance and Containment of
Documents").
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import let, matrix_to_binary, slices, sanitized_text
from wakeline.llm.similarity_join import SimilarityJoin
from wakeline.llm.tiles import Links, Tile
from wakeline.llm.words import HASH_MULTIPLIER, Hashes, shingle_hashes

_HASH_DTYPE = np.dtype("<u4")


def compute_minhashes(shingles: Hashes, n_permutations: int, seed: int) -> np.ndarray:
    """Return each text's minimum shingle hash under each permutation `a * x + b` modulo 2 ** 32."""
    # Derive the coefficients from a hash function so they are stable across NumPy versions.
    coeff_bytes = hashlib.shake_128(str(seed).encode()).digest(
        2 * n_permutations * _HASH_DTYPE.itemsize
    )
    values = (shingles.values >> 32).astype(np.uint32)
    starts = shingles.starts()
    permuted = np.empty_like(values)
    minhashes = np.empty((n_permutations, len(starts)), _HASH_DTYPE)
    for row, (a, b) in zip(
        minhashes, np.frombuffer(coeff_bytes, _HASH_DTYPE).reshape(-1, 2)
    ):
        np.multiply(values, a | 1, out=permuted)
        permuted += b
        np.minimum.reduceat(permuted, starts, out=row)
    return np.ascontiguousarray(minhashes.T)


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of `bands * band_rows` MinHash values from lowercased word shingles.

    Identical texts have identical fingerprints. A text with fewer than `shingle_words` words forms
    a single shingle, so empty texts match each other and nothing else. With the defaults, a pair
    with similarity 0.8 has a probability of about 3e-6 of sharing no band.
    """

    bands: int = 32
    band_rows: int = 5
    shingle_words: int = 5
    seed: int = 0

    def fingerprint(self, text: Column) -> Column:
        """Compute the binary fingerprint of a non-null text column."""

        # Unlike with `map_text_batches`, Spark runs several of these UDFs in one Python process.
        @F.arrow_udf("binary")
        def fingerprint_udf(texts: pa.Array) -> pa.Array:
            batches = (
                shingle_hashes(texts[batch_slice], self.shingle_words)
                for batch_slice in slices(texts)
            )
            return pa.concat_arrays(
                [matrix_to_binary(self._least(shingles)) for shingles in batches]
            )

        return fingerprint_udf(text)

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add the `fingerprint` of each row's full text, overwriting any column with that name.

        Null text is treated as empty. Duplicate rows are preserved; empty input gives empty output.
        """
        return docs.withColumn("fingerprint", self.fingerprint(sanitized_text()))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two fingerprints, or return null if either is null."""
        n_hashes = self.bands * self.band_rows
        width = F.lit(_HASH_DTYPE.itemsize)
        starts = F.sequence(F.lit(1), width * n_hashes, width)

        def estimate_jaccard(pair: Column) -> Column:
            lhs, rhs = pair[0], pair[1]
            matches = F.filter(
                starts, lambda pos: lhs.substr(pos, width) == rhs.substr(pos, width)
            )
            return F.when(lhs.isNotNull() & rhs.isNotNull(), F.size(matches) / n_hashes)

        return let(F.array(left, right), estimate_jaccard)

    def near_duplicates(
        self, docs: DataFrame, threshold: float = 0.8, **options
    ) -> SimilarityJoin:
        """Join the documents that share a band, and verify their exact Jaccard similarity."""
        return SimilarityJoin(docs, self, threshold, **options)

    @property
    def bucket_fields(self) -> list[slice]:
        """The byte range of each band's hash within a signature."""
        return [slice(8 * band, 8 * band + 8) for band in range(self.bands)]

    def signatures(self, shingles: Hashes) -> np.ndarray:
        """Return one hash per band of each text's fingerprint."""
        bands = self._least(shingles).reshape(-1, self.bands, self.band_rows)
        hashes = np.zeros(bands.shape[:2], np.uint64)
        for row in range(self.band_rows):
            hashes = (hashes + bands[:, :, row]) * HASH_MULTIPLIER
        return hashes

    def search(self, tile: Tile) -> Links:
        """Verify every candidate pair that shares a band."""
        return tile.verify(tile.candidates)

    def _least(self, shingles: Hashes) -> np.ndarray:
        return compute_minhashes(shingles, self.bands * self.band_rows, self.seed)
