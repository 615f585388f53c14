"""Test that range-coded blocks and token files round-trip token IDs exactly or raise an error."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.compare import rows
from tests.llm.samples import documents, reference_token_ids, generate_text
from wakeline.llm import token_files
from wakeline.llm.queries import token_file_contents
from wakeline.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from wakeline.llm.tokens import ID_TYPE


def round_trip(blocks) -> list[bytes]:
    arrays = [np.array(ids, ID_TYPE) for ids in blocks]
    encoded = encode_blocks(arrays)
    assert [ids.tolist() for ids in decode_blocks(encoded)] == [
        ids.tolist() for ids in arrays
    ]
    return encoded


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 300_000), min_size=1), min_size=1
    )
)
def test_arbitrary_short_blocks_round_trip(blocks):
    round_trip(blocks)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    pairs = [
        id for first in range(1, 9) for second in range(9, 17) for id in (first, second)
    ]
    blocks = {
        "noise": rng.integers(0, 16, BLOCK_IDS),
        "skewed": rng.choice(16, BLOCK_IDS, p=[0.85, *[0.01] * 15]),
        "follows_one": np.resize(rng.permutation(64), BLOCK_IDS),
        "follows_two": np.resize(pairs, BLOCK_IDS),
        "all_different": rng.permutation(50_000)[:BLOCK_IDS],
    }
    encoded = round_trip(blocks.values())
    bits = {name: 8 * len(block) / BLOCK_IDS for name, block in zip(blocks, encoded)}
    # The entropy per token is 4 bits for "noise" and 1.2 bits for "skewed".
    assert 4 < bits["noise"] < 4.3
    assert (
        bits["skewed"] < 1.5 and bits["follows_one"] < 0.7 and bits["follows_two"] < 1.2
    )


def test_blocks_are_encoded_independently():
    blocks = [
        reference_token_ids(generate_text(n_words, n_words))[:BLOCK_IDS]
        for n_words in (3000, 1, 700)
    ]
    assert round_trip(blocks) == [round_trip([ids])[0] for ids in blocks]


def test_corrupt_blocks_never_decode_to_wrong_ids():
    ids = reference_token_ids(generate_text(20, 1))
    (block,) = round_trip([ids])
    # Corrupt each byte in turn, and also test truncated blocks.
    mutated = [
        block[:i] + bytes([block[i] ^ 0x55]) + block[i + 1 :] for i in range(len(block))
    ]
    n_detected = 0
    for corrupted in [*mutated, block[:5], block[:-8]]:
        try:
            assert decode_blocks([corrupted, block])[0].tolist() == ids
        except CorruptBlockError:
            n_detected += 1
    # The trailing bits of an encoded block are redundant, so changing them may have no effect.
    assert n_detected >= len(block) - 4


def test_token_files_contain_all_documents_in_order(spark, corpus_dir, texts):
    contents_df = token_file_contents(spark, str(corpus_dir))
    actual = rows(contents_df, "start", "doc_id", "n_tokens", "ids_crc32")
    encoded = [
        (doc_id, np.array(reference_token_ids(text), ID_TYPE)) for doc_id, text in texts
    ]
    expected = Counter((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded)
    assert Counter(row[1:] for row in actual) == expected
    assert [row[0] for row in actual] == [
        *accumulate([row[2] for row in actual], initial=0)
    ][:-1]
    sort_keys = [(row[1] is not None, row[1] or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_long_documents_and_duplicate_rows_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "_BLOCKS_AT_ONCE", 2)
    monkeypatch.setattr(token_files, "_SEGMENT_BLOCKS", 1)
    corpus = [
        (1, generate_text(9000, 1)),
        *[(2, "again")] * 300,
        (3, generate_text(2500, 2)),
    ]
    docs = documents(spark, corpus).selectExpr(
        "*", "'x' AS ids", "'y' AS row", "'z' AS shard"
    )
    token_files.write_token_files(docs, str(tmp_path))
    token_rows = rows(
        token_files.read_token_files(spark, str(tmp_path)), "start", "ids"
    )
    actual_ids = np.frombuffer(b"".join(ids for _, ids in token_rows), ID_TYPE)
    assert actual_ids.tolist() == [
        id for _, text in corpus for id in reference_token_ids(text)
    ]
    assert len(list(tmp_path.glob("segments/*.parquet"))) == 4


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, [(1, generate_text(99, 1))]), str(tmp_path)
    )
    table = pq.read_table(tmp_path / "segments")
    (segment,) = table.to_pylist()
    segment["blocks"] = [segment["blocks"][0][:-40] + bytes(40)]
    pq.write_table(
        pa.Table.from_pylist([segment], table.schema), tmp_path / "segments/x.parquet"
    )
    with pytest.raises(PythonException, match="checksum"):
        token_files.read_token_files(spark, str(tmp_path)).collect()
