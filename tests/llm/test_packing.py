"""Tests that sum-of-squares bin packing assigns each token once and uses near-minimal sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import records, rows
from tests.llm.samples import documents, reference_token_ids, generate_text
from tests.samples import make_df
from wakeline.llm.corpus import sanitized_text
from wakeline.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    pack_sum_of_squares,
)
from wakeline.llm.queries import packed_sequences
from wakeline.llm.tokens import ID_TYPE, Vocabulary


def assert_valid_packing(packed_df, texts) -> None:
    expected = Counter()
    for doc_id, text in texts:
        token_ids = np.array(reference_token_ids(text), ID_TYPE)
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected[
                doc_id,
                chunk_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    actual = rows(
        packed_df,
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
    )
    assert Counter(row[2:] for row in actual) == expected
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, *_, length, _ in actual:
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 2


def test_packs_every_chunk_with_high_utilization(spark, corpus_dir, texts):
    assert_valid_packing(packed_sequences(spark, str(corpus_dir)), texts)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_assignment_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps, (assignments, _) = {}, pack_sum_of_squares(np.array(lengths), 12)
    for chunk_index, (length, assigned_sequence_id) in enumerate(
        zip(lengths, assignments)
    ):
        candidates = {
            sequence_id: gaps | {sequence_id: gap - length}
            for sequence_id, gap in (gaps | {chunk_index: 12}).items()
            if gap >= length
        }
        gaps = candidates[assigned_sequence_id]
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidates.values()))


def test_assembled_sequences_contain_chunk_token_ids(spark):
    input_rows = [
        (doc_id, generate_text(3 * doc_id, doc_id)) for doc_id in range(40)
    ] + [(7, "again")] * 30
    docs = documents(spark, input_rows).selectExpr(
        "*", "'x' AS ids", "1 AS Offset", "2 AS `a.b`"
    )
    chunks_df = split_into_chunks(
        docs, Vocabulary().ids(spark, sanitized_text()), capacity=64
    )
    packed_df = pack_chunks(chunks_df, capacity=64, pieces_per_group=20)
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    for chunk in records(packed_df):
        token_ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], ID_TYPE)[
            chunk["offset"] :
        ]
        expected = reference_token_ids(chunk["text"])[chunk["start"] :]
        assert token_ids[: chunk["length"]].tolist() == expected[: chunk["length"]]
        assert chunk["a.b"] == 2
    total_bytes = sum(len(sequence["ids"]) for sequence in sequences.values())
    assert total_bytes == 4 * sum(
        len(reference_token_ids(text)) for _, text in input_rows
    )


def test_chunks_with_invalid_length_are_unassigned(spark):
    packed_df = pack_chunks(
        make_df(spark, [(None,), (0,), (3,), (8,), (9,)], "length int"), capacity=8
    )
    assert rows(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (3, 0),
        (8, 0),
        (9, None),
    ]
