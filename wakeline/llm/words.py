"""Vectorized hashing of the words and word n-grams in a batch of texts into flat 64-bit arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with evenly mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Hashes(NamedTuple):
    """The concatenated hashes of a batch of texts, and the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray

    def starts(self) -> np.ndarray:
        """Return the start offset of each text's hashes in `values`."""
        return np.cumsum(self.counts) - self.counts

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def word_hashes(texts: pa.Array) -> Hashes:
    """Tokenize each text on ASCII whitespace and hash the words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    hashes = map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    token_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[token_ids]
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    return Hashes(
        np.fromiter(hashes, np.uint64, len(vocabulary))[token_ids[is_word]],
        np.bincount(text_indices[is_word], minlength=len(texts)),
    )


def ngram_hashes(words: Hashes, size: int) -> Hashes:
    """Hash each text's n-grams of `size` words, in order. Shorter texts produce no n-grams."""
    num_windows = max(len(words.values) - size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(size):
        hashes += words.values[offset : offset + num_windows]
        hashes *= HASH_MULTIPLIER
    text_indices = words.owners()
    within_text = text_indices[:num_windows] == text_indices[size - 1 :]
    return Hashes(hashes[within_text], np.maximum(words.counts - size + 1, 0))


def shingle_hashes(texts: pa.Array, size: int) -> Hashes:
    """Hash the n-grams of the lowercased texts, padding short or empty texts to one shingle."""
    words = word_hashes(pc.utf8_lower(texts))
    pad_counts = np.maximum(size - words.counts, 0)
    padded = np.insert(words.values, np.repeat(words.starts(), pad_counts), 0)
    return ngram_hashes(Hashes(padded, words.counts + pad_counts), size)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    shingles = shingle_hashes(texts, size)
    return [
        distinct(hashes) for hashes in np.split(shingles.values, shingles.starts()[1:])
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate a non-empty array."""
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
