"""Read and write a corpus as compressed, checksummed token ids in ascending `doc_id` order.

A token folder consists of two Parquet tables, so Spark can commit them on any file system:

- `segments` has one file per shard (a range of documents). Each row holds a batch of whole
  documents: their `doc_ids`, `lengths`, and concatenated token ids as range-coded `blocks`.
- `shards` holds each shard's global token offset. It is written last and marks the folder complete.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import unflatten_bytes, flatten_bytes, slices, sanitized_text
from wakeline.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from wakeline.llm.tokens import ID_TYPE, TEXT_BATCH_BYTES, Vocabulary
from wakeline.operators.joins import dimension_join
from wakeline.session import get_shuffle_partitions
from wakeline.sources.files import read_table

_SEGMENT_SCHEMA = (
    "start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " blocks array<binary>"
)
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
_SEGMENT_BLOCKS = 64
_BLOCKS_AT_ONCE = 2048
# The blocks are already compressed, and small row groups keep read batches small.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 32 << 20,
}

T = TypeVar("T")


class _Segment(NamedTuple):
    doc_ids: list[int | None]
    lengths: np.ndarray
    blocks: list[np.ndarray]


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary = Vocabulary()
) -> None:
    """Tokenize all texts and write them to a new token folder.

    Null `doc_id`s sort first. Rows with the same `doc_id` are all written, in no particular order,
    and may span shards. If duplicate ids are possible, pass a materialized table so that retried
    tasks read rows in the same order. At most one shard is written per shuffle partition. An empty
    or null text is encoded as just the end-of-document token, an empty table produces an empty
    folder, and other columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.monotonically_increasing_id().alias("row"),
    )
    shards = rows.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), "doc_id", "row"
    )
    texts = shards.sortWithinPartitions("doc_id", "row").withColumn(
        "text", sanitized_text()
    )
    # Tokenize and compress in a single UDF, since each UDF in a task needs its own Python worker.
    compress = partial(_compress, encode=vocabulary.encoder(docs.sparkSession))
    segments = texts.mapInArrow(compress, _SEGMENT_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    segments.write.options(**_FILE_OPTIONS).parquet(f"{folder}/segments")
    _write_shard_starts(docs.sparkSession, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Every block is validated against its checksum. A corrupt block fails the job.
    """
    shards = read_table(spark, f"{folder}/shards", _SHARD_SCHEMA)
    segments_with_offsets = dimension_join(
        _read_segments(spark, folder), shards, ["shard"], ["start"]
    )
    return segments_with_offsets.select(
        (F.col("shard_start") + F.col("start")).alias("start"),
        "doc_ids",
        "lengths",
        "blocks",
    ).mapInArrow(
        _decompress, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, f"{folder}/segments", f"{_SEGMENT_SCHEMA}, shard int")


def _write_shard_starts(spark: SparkSession, folder: str) -> None:
    sizes = sorted(
        _read_segments(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    offsets = accumulate((size for _, size in sizes), initial=0)
    shards = [(shard, offset, size) for (shard, size), offset in zip(sizes, offsets)]
    spark.createDataFrame(shards, _SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/shards"
    )


def _compress(
    batches: Iterator[pa.RecordBatch], encode: Callable
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for segments in _batch_segments(
        _iter_segments(batches, encode), lambda segment: len(segment.blocks)
    ):
        encoded = _apply_codec_in_batches(
            encode_blocks, [ids for segment in segments for ids in segment.blocks]
        )
        for segment in segments:
            num_tokens = int(segment.lengths.sum())
            yield pa.record_batch(
                {
                    "start": [offset],
                    "n_tokens": [num_tokens],
                    "doc_ids": pa.array([segment.doc_ids], pa.list_(pa.int64())),
                    "lengths": [segment.lengths],
                    "blocks": [list(islice(encoded, len(segment.blocks)))],
                }
            )
            offset += num_tokens


def _iter_segments(
    batches: Iterator[pa.RecordBatch], encode: Callable
) -> Iterator[_Segment]:
    doc_batches = (
        batch[batch_slice]
        for batch in batches
        for batch_slice in slices(batch["text"], TEXT_BATCH_BYTES)
    )
    for docs in filter(len, doc_batches):
        encoded = encode(docs["text"])
        for batch_slice in slices(
            encoded, _SEGMENT_BLOCKS * BLOCK_IDS * ID_TYPE.itemsize
        ):
            data, offsets = flatten_bytes(encoded[batch_slice])
            ids = data.view(ID_TYPE)
            yield _Segment(
                docs["doc_id"][batch_slice].to_pylist(),
                np.diff(offsets) // ID_TYPE.itemsize,
                [
                    ids[start : start + BLOCK_IDS]
                    for start in range(0, len(ids), BLOCK_IDS)
                ],
            )


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for segments in _batch_segments(rows, lambda row: len(row["blocks"])):
        decoded = _apply_codec_in_batches(
            decode_blocks, [block for row in segments for block in row["blocks"]]
        )
        for row in segments:
            ids = np.concatenate(list(islice(decoded, len(row["blocks"]))))
            offsets = np.cumsum([0, *row["lengths"]])
            if offsets[-1] != len(ids):
                raise CorruptBlockError("A segment's blocks do not hold its documents")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["start"] + offsets[:-1],
                    "n_tokens": row["lengths"],
                    "ids": unflatten_bytes(ids, offsets * ID_TYPE.itemsize),
                }
            )


def _batch_segments(
    segments: Iterable[T], count_blocks: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group segments into batches up to the codec's block limit."""
    batch, num_blocks = [], 0
    for segment in segments:
        if batch and num_blocks + count_blocks(segment) > _BLOCKS_AT_ONCE:
            yield batch
            batch, num_blocks = [], 0
        batch.append(segment)
        num_blocks += count_blocks(segment)
    if batch:
        yield batch


def _apply_codec_in_batches(codec: Callable[[list], list], blocks: list) -> Iterator:
    """Apply `codec` in batches, since a single very long document can exceed the block limit."""
    for start in range(0, len(blocks), _BLOCKS_AT_ONCE):
        yield from codec(blocks[start : start + _BLOCKS_AT_ONCE])
