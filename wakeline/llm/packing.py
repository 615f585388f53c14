"""Pack documents into fixed-capacity training sequences using sum-of-squares bin packing.

Open sequences are counted by their remaining capacity (gap). Each chunk is placed to minimize the
sum of the squared counts, which keeps gaps of every size available (Csirik et al., "On the
Sum-of-Squares Algorithm for Bin Packing"). Only documents longer than a sequence are split.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import floor_div
from wakeline.llm.corpus import let, stored, unique_column_name
from wakeline.llm.tokens import ID_TYPE

SEQUENCE_TOKENS = 2048

_INFINITE_COST = 1 << 29


def split_into_chunks(
    docs: DataFrame, token_ids: Column, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Explode each document into one row per chunk, with `piece`, `start`, `length` and `ids`.

    Every chunk after the first has exactly `capacity` tokens. Null or empty `token_ids` produce no
    chunks; an empty text still has its end-of-text token, so it produces one. Existing columns with
    these four names are overwritten; all others are copied to each chunk.
    """

    def build_chunks(all_ids: Column) -> Column:
        n_tokens = floor_div(F.length(all_ids), ID_TYPE.itemsize)
        last_index = floor_div(n_tokens - 1, capacity)

        def build_chunk(index: Column) -> Column:
            end = n_tokens - (last_index - index) * capacity
            start = F.greatest(end - capacity, F.lit(0))
            chunk = all_ids.substr(
                start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
            )
            return F.struct(
                index.cast("int").alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                chunk.alias("ids"),
            )

        return F.when(
            n_tokens > 0, F.transform(F.sequence(F.lit(0), last_index), build_chunk)
        )

    ids_col = unique_column_name(docs, "all_ids")
    encoded = docs.withColumn(ids_col, token_ids).drop(
        "piece", "start", "length", "ids"
    )
    return encoded.select("*", F.inline(let(F.col(ids_col), build_chunks))).drop(
        ids_col
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_group: int = 50_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, based on its `length`.

    Chunks are hash-partitioned by row ID into evenly sized groups that are packed independently, so
    data skew cannot overload a task. Larger groups pack slightly more efficiently. Duplicate rows
    are each placed once, and chunks of equal length are placed in row order. Rows whose length is
    null or outside 1 to `capacity` get nulls, and empty input gives empty output. Existing columns
    with the two names are overwritten; all others pass through unchanged, including nulls.
    """
    row_id = F.col("sequence_id")
    # A sequence takes the row ID of its first chunk, so groups need not coordinate their IDs.
    indexed_chunks = chunks.withColumn("sequence_id", F.monotonically_increasing_id())
    chunks = stored(indexed_chunks.drop("offset"))
    partial_chunks = chunks.filter(F.col("length").between(1, capacity - 1)).select(
        row_id, "length"
    )
    n_groups = max(-(-partial_chunks.count() // pieces_per_group), 1)
    row_id_col = unique_column_name(chunks, "row")
    bin_id_col = unique_column_name(chunks, "opener")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("sequence_id", "ascending")])
        row_ids = group["sequence_id"].to_numpy()
        bin_ids, offsets = place(group["length"].to_numpy(), capacity)
        return pa.table(
            {row_id_col: row_ids, bin_id_col: row_ids[bin_ids], "offset": offsets}
        )

    placements = partial_chunks.groupBy(
        F.pmod(F.xxhash64(row_id), n_groups)
    ).applyInArrow(
        pack_group, f"{row_id_col} bigint, {bin_id_col} bigint, offset bigint"
    )
    is_full = F.col("length") == capacity
    placement_columns = {
        "sequence_id": F.when(is_full, row_id).otherwise(F.col(bin_id_col)),
        "offset": F.when(is_full, 0).otherwise(F.col("offset")),
    }
    packed = chunks.join(placements, row_id == F.col(row_id_col), "left")
    return packed.withColumns(placement_columns).drop(row_id_col, bin_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with `ids`, `doc_ids` and `offsets`.

    The offsets mark document boundaries for attention masking. Unassigned chunks are dropped.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(chunks.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin ID and offset of each chunk, given `lengths` in descending order.

    Each bin is one sequence, identified by the index of its first chunk. Sum-of-squares packing
    reserves gaps for future chunks, so a second pass repacks the underfilled bins with the same
    algorithm, opening a new bin only if no existing one has room.
    """
    bin_ids, offsets = pack_sum_of_squares(lengths, capacity)
    underfilled = np.flatnonzero(np.bincount(bin_ids, lengths)[bin_ids] < capacity)
    new_bin_ids, new_offsets = pack_sum_of_squares(
        lengths[underfilled], capacity, open_freely=False
    )
    if np.count_nonzero(new_offsets == 0) < np.count_nonzero(offsets[underfilled] == 0):
        bin_ids[underfilled], offsets[underfilled] = (
            underfilled[new_bin_ids],
            new_offsets,
        )
    return bin_ids, offsets


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, open_freely: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order by the sum-of-squares rule, breaking ties by tightest fit."""
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from adding or removing one bin with a given gap, indexed by gap.
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost = np.full(capacity + 1, _INFINITE_COST, np.int32)
    add_cost[0], remove_cost[capacity] = 0, 0 if open_freely else _INFINITE_COST // 2

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        add_cost[gap], remove_cost[gap] = 2 * count + 1, (
            1 - 2 * count if count else _INFINITE_COST
        )

    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for chunk_index, length in enumerate(lengths.tolist()):
        new_gap = int(
            (add_cost[: capacity + 1 - length] + remove_cost[length:]).argmin()
        )
        gap, bin_id = new_gap + length, chunk_index
        if gap < capacity:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            bins_by_gap[new_gap].append(bin_id)
            update_costs(new_gap)
        bin_ids[chunk_index], offsets[chunk_index] = bin_id, capacity - gap
    return bin_ids, offsets
