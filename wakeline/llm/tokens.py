"""Tokenize whole texts using a vocabulary file from the `tokenizers` library.

A document's token ids are packed into one binary value of little-endian unsigned 32-bit integers,
which Spark can slice, concatenate and checksum without unpacking.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wakeline.llm.corpus import unflatten_bytes, flatten_bytes, map_text_batches

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TEXT_BATCH_BYTES = 8 << 20

# Column UDFs share executor memory with the rest of the job, so they use smaller batches.
_COLUMN_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Encodes texts as token ids. The only special token added is `end_id`, after each document.

    Attributes:
        path: The vocabulary file. Defaults to `DEFAULT_VOCABULARY` in the directory given by the
            TOKENIZER_DIR environment variable. The file does not need to exist on executors.
    """

    path: str | None = None
    end_id: int = 0

    def ids(self, spark: SparkSession, text: Column) -> Column:
        """Return the token ids of a non-null text, including `end_id`."""
        return map_text_batches(
            text, self.encoder(spark), pa.binary(), _COLUMN_SLICE_BYTES
        )

    def count(self, spark: SparkSession, text: Column) -> Column:
        """Return the token count of a non-null text, including `end_id`."""
        encode = self.encoder(spark)

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pc.divide(
                pc.binary_length(encode(texts)).cast(pa.int64()), ID_TYPE.itemsize
            )

        return map_text_batches(text, count_tokens, pa.int64(), _COLUMN_SLICE_BYTES)

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
        """Return the executor-side function behind `ids`. Use batches of about `TEXT_BATCH_BYTES`."""
        path = Path(self.path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
        broadcast_state = spark.sparkContext.broadcast(
            {"definition": path.read_text(encoding="utf-8")}
        )
        end_token = np.array(self.end_id, ID_TYPE).tobytes()

        def encode(texts: pa.Array) -> pa.Array:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = Encoder(
                    broadcast_state.value["definition"]
                )
            return pc.binary_join_element_wise(
                broadcast_state.value["encoder"].encode(texts), end_token, b""
            )

        return encode


class Encoder:
    """Wraps a tokenizer with a word-level cache while producing identical token ids.

    A byte-level tokenizer never merges across word boundaries, so a text's ids are the
    concatenation of its words' ids. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str, memory_bytes: int = 32 << 20):
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        self._unsplit = _without_pretokenization(self._tokenizer)
        all_ids = range(self._tokenizer.get_vocab_size())
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(token_id) or "") for token_id in all_ids]
        )
        self._memory_bytes = memory_bytes
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if not self._by_word:
            ids = [
                _encode_with_tokenizer(self._tokenizer, [text]).tobytes()
                for text in texts.to_pylist()
            ]
            return pa.array(ids, pa.binary())
        words, first_word_indices = _split_words(texts)
        ids, offsets = flatten_bytes(self._looked_up(words))
        return unflatten_bytes(ids, offsets[first_word_indices])

    def _looked_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary
        word_indices = dict_encoded.indices.to_numpy()
        # The cache is the larger side, so probe the batch's words with it rather than the reverse.
        batch_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        (hits,) = (batch_indices >= 0).nonzero()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[batch_indices[hits]] = hits
        (misses,) = (cache_indices < 0).nonzero()
        uncached_words = unique_words.take(misses).cast(pa.string())
        is_plain = np.array(pc.match_substring_regex(uncached_words, _PLAIN_WORD), bool)
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = unique_words.take(misses[is_plain])
        other_words = unique_words.take(misses[~is_plain])
        new_ids = [
            self._tokenized(plain_words, self._unsplit),
            self._tokenized(other_words, self._tokenizer),
        ]
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        token_ids = self._ids.take(cache_indices).take(word_indices)

        self._uses = np.pad(0.9 * self._uses, (0, len(misses)))
        self._uses[cache_indices] += np.bincount(word_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._memory_bytes
        ):
            eviction_cutoff = len(self._words) // 4
            retained_indices = np.argpartition(self._uses, eviction_cutoff)[
                eviction_cutoff + 1 :
            ]
            self._words, self._ids = self._words.take(retained_indices), self._ids.take(
                retained_indices
            )
            self._uses = self._uses[retained_indices]
        return token_ids

    def _tokenized(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Tokenize words in concatenated chunks for speed, then split the ids by token byte length."""
        data, offsets = flatten_bytes(words)
        is_chunk_start = ~_is_word_end(data, offsets[:-1])
        is_chunk_start[::256] = True
        chunks = unflatten_bytes(data, offsets[np.append(is_chunk_start, True)])
        ids = _encode_with_tokenizer(tokenizer, chunks.cast(pa.string()).to_pylist())
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return unflatten_bytes(ids, token_offsets * ID_TYPE.itemsize)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries. Return the words and the word index of each text boundary."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.append(data <= max(_WORD_DELIMITERS), True)
    candidate_offsets = np.flatnonzero(is_boundary[:-1])
    is_boundary[candidate_offsets] = _is_word_end(data, candidate_offsets)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    ids = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    return np.fromiter(chain.from_iterable(ids), ID_TYPE)


def _without_pretokenization(tokenizer: Tokenizer) -> Tokenizer:
    """Return a tokenizer for plain words that skips regex splitting, which is half the cost.

    Falls back to the original tokenizer if a token could span two words.
    """
    no_split_tokenizer = Tokenizer(tokenizer.model)
    no_split_tokenizer.pre_tokenizer = ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    space_symbol = no_split_tokenizer.pre_tokenizer.pre_tokenize_str(" ")[0][0]
    spanning_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if space_symbol in token[1:]
    ]
    return (
        no_split_tokenizer
        if all(tokenizer.decode([token_id]).isspace() for token_id in spanning_ids)
        else tokenizer
    )


def _byte_lookup_table(values) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
_BLANKS, _MARKS = b" \t\r\n", b",."
_WORD_DELIMITERS = _BLANKS + _MARKS
_IS_BLANK = _byte_lookup_table(_BLANKS)
_IS_MARK = _byte_lookup_table(_MARKS)
_IS_ALPHANUMERIC = _byte_lookup_table(
    code for code in range(128) if chr(code).isalnum()
)
_MAY_END_SPACE = _byte_lookup_table(
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
)
# UTF-8 encodes accented Latin-1 letters as this lead byte plus one continuation byte.
_ACCENT_LEAD_BYTE = 0xC3
_ENDS_ACCENTED = _byte_lookup_table(
    chr(code).encode()[-1] for code in range(0xC0, 0x100) if chr(code).isalpha()
)


def _is_word_end(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag guaranteed word boundaries: whitespace after non-space, or `,`/`.` after an alphanumeric."""
    current_byte, prev_byte, lead_byte = (
        data.take(offsets - lag, mode="clip") for lag in range(3)
    )
    follows_accented = (lead_byte == _ACCENT_LEAD_BYTE) & _ENDS_ACCENTED.take(prev_byte)
    return (
        _IS_BLANK.take(current_byte)
        & (follows_accented | ~_MAY_END_SPACE.take(prev_byte))
    ) | (
        _IS_MARK.take(current_byte)
        & (follows_accented | _IS_ALPHANUMERIC.take(prev_byte))
    )


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not definition["model"].get("dropout")
        and all(
            token["content"].isascii()
            and not token["content"].isalpha()
            and set(token["content"].encode()).isdisjoint(_WORD_DELIMITERS)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
