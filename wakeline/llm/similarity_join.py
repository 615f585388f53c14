"""Near-duplicate detection and clustering with locality-sensitive hashing (LSH).

1. Collapse documents with identical shingle sets into one node, so duplicates add no extra work.
2. Treat nodes that share an LSH bucket as candidates. All other nodes need no comparison.
3. Group overlapping buckets into neighborhoods, so each text is shuffled once per neighborhood
   rather than once per bucket or per pair.
4. Split large neighborhoods into bounded-size blocks. Each pair of blocks forms a tile, whose
   candidates are verified by one task. It emits a count and one edge per node, not every pair.
5. Compute the connected components of those edges to get the clusters.

Only step 4 can scale superlinearly: counting the links within a group of distinct near duplicates
requires an all-pairs comparison. That work is evenly distributed and uses bounded memory.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.corpus import (
    map_text_batches,
    matrix_to_binary,
    stored,
    unique_column_name,
    sanitized_text,
)
from wakeline.llm.tiles import Links, Tile
from wakeline.llm.words import Hashes, shingle_sets
from wakeline.operators.graph import connected_components
from wakeline.operators.joins import salted_join
from wakeline.session import get_shuffle_partitions

# Maximum number of 8-byte keys to broadcast when filtering out unneeded texts before a shuffle.
MAX_BROADCAST_KEYS = 4_000_000

_SMALL_BLOCK_SIZE = 100
_ROW_KEY_TYPE = "struct<has_no_id: boolean, doc_id: bigint, text_hash: bigint>"
_SKETCH_TYPE = pa.struct({"digest": pa.binary(), "signature": pa.binary()})


class HashingStrategy(Protocol):
    """An LSH scheme for generating candidate pairs."""

    shingle_words: int

    @property
    def bucket_fields(self) -> Sequence[slice]:
        """Up to 64 equal-length signature bands. Texts that match in any band share a bucket."""

    def signatures(self, shingles: Hashes) -> np.ndarray:
        """Compute the signature matrix, with one row per text."""

    def search(self, tile: Tile) -> Links:
        """Find the similar pairs among a tile's candidates."""


class SimilarityJoin:
    """Finds documents whose word shingles have a Jaccard similarity of at least `threshold`.

    Words are lowercased and shingles are compared by 64-bit hash. Documents with identical shingle
    sets count as duplicates; this includes repeated rows and all empty and null texts. The "first"
    document in a group has the smallest `doc_id`, with nulls last and ties broken by text hash.

    Args:
        block_texts, block_bytes: Upper bounds on the average text count and byte size of a block.
        scratch: A `scratch_folder` for intermediate tables. Materialize results before it exits.
    """

    def __init__(
        self,
        docs: DataFrame,
        hashing: HashingStrategy,
        threshold: float,
        block_texts: int = 768,
        block_bytes: int = 4 << 20,
        max_broadcast_keys: int = MAX_BROADCAST_KEYS,
        scratch: str | None = None,
    ):
        if len(hashing.bucket_fields) > 64:
            raise ValueError("A signature has at most 64 buckets")
        self._docs = docs
        self._hashing = hashing
        self._threshold = threshold
        self._block_share = F.greatest(
            F.col("bytes") / block_bytes, F.lit(1 / block_texts)
        )
        self._max_broadcast_keys = max_broadcast_keys
        self._stored = partial(stored, scratch=scratch)

    def classes(self) -> DataFrame:
        """Assign each document to a near-duplicate cluster, returning one row per document.

        Columns are `doc_id`, `class_id` (the first document in the connected component), `n_links`
        (the number of other similar documents, including duplicates) and `copy_of` (the first
        document with the same shingle set). Both ids may refer to the document itself.
        """
        return self._members().select(
            "row.doc_id",
            F.coalesce("component", "row")["doc_id"].alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("node", "row")["doc_id"].alias("copy_of"),
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair once, using the first document of each distinct shingle set.

        Columns are `left_id`, `right_id` and `jaccard`. Use `classes` to look up their duplicates.
        """

        def build_pairs_table(tile: Tile, links: Links) -> pa.Table:
            nodes = tile.rows["node"]
            endpoints = {
                "left": nodes.take(links.left),
                "right": nodes.take(links.right),
            }
            return pa.table({**endpoints, "jaccard": links.similarity})

        return self._searched(
            build_pairs_table,
            f"left {_ROW_KEY_TYPE}, right {_ROW_KEY_TYPE}, jaccard double",
        ).select(
            F.least("left", "right")["doc_id"].alias("left_id"),
            F.greatest("left", "right")["doc_id"].alias("right_id"),
            "jaccard",
        )

    def first_of_each_class(self) -> DataFrame:
        """Deduplicate the input to one row per cluster, preserving all columns."""
        key = unique_column_name(self._docs, "row")
        representatives = self._members().filter(
            F.col("row") == F.coalesce("component", "row")
        )
        keyed_docs = self._docs.withColumn(key, _row_key()).dropDuplicates([key])
        deduplicated = keyed_docs.join(
            representatives.select(F.col("row").alias(key)).distinct(), key, "left_semi"
        )
        return deduplicated.drop(key)

    @cached_property
    def _sketches(self) -> DataFrame:
        hashing = self._hashing

        def compute_sketches(texts: pa.Array) -> pa.Array:
            hash_sets = shingle_sets(texts, hashing.shingle_words)
            sizes = np.array([len(hashes) for hashes in hash_sets])
            digests = pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary())
            signatures = matrix_to_binary(
                hashing.signatures(Hashes(np.concatenate(hash_sets), sizes))
            )
            return pa.StructArray.from_arrays(
                [digests, signatures], fields=list(_SKETCH_TYPE)
            )

        sketches = self._docs.select(
            _row_key().alias("row"),
            F.octet_length(sanitized_text()).alias("bytes"),
            map_text_batches(sanitized_text(), compute_sketches, _SKETCH_TYPE).alias(
                "sketch"
            ),
        )
        return self._stored(sketches.select("row", "bytes", "sketch.*"))

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per shingle set. `node` is its first row key and `number` is a surrogate key."""
        nodes = self._sketches.groupBy("digest", "signature").agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
        )
        return self._stored(nodes.withColumn("number", F.monotonically_increasing_id()))

    @cached_property
    def _residents(self) -> DataFrame:
        """Nodes by `neighborhood`. `fields` is a bitmask of the bands that assigned them to it."""
        bucket_keys = [_bucket_key(band) for band in self._hashing.bucket_fields]
        entries = self._nodes.select(
            "number", F.posexplode(F.array(bucket_keys)).alias("field", "bucket")
        )
        buckets = entries.groupBy("bucket").agg(F.min("number").alias("least"), _size())
        collisions = _salted_join(
            entries, self._stored(buckets.filter("size > 1")), "bucket", "number"
        )
        # A node has at most one row per band. Assign each bucket to the minimum node within two hops.
        min_neighbor = F.min("least").over(Window.partitionBy("number"))
        collisions = self._stored(
            collisions.select("number", "field", "bucket", min_neighbor.alias("reach"))
        )
        assignments = collisions.groupBy("bucket").agg(
            F.min("reach").alias("neighborhood"), _size()
        )
        return self._stored(
            _salted_join(collisions, assignments, "bucket", "number")
            .groupBy("neighborhood", "number")
            .agg(F.bit_or(F.expr("shiftleft(1L, field)")).alias("fields"))
            .join(self._nodes.drop("digest"), "number")
        )

    def _searched(
        self, build_output: Callable[[Tile, Links], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the texts into tiles and apply `build_output` to each tile's verified links."""
        hashing = self._hashing
        threshold = self._threshold

        def search_tile(rows: pa.Table) -> pa.Table:
            tile = Tile(rows, hashing.bucket_fields, hashing.shingle_words, threshold)
            return build_output(tile, hashing.search(tile))

        sizes = self._residents.groupBy("neighborhood").agg(
            self._blocks().alias("blocks"), _size()
        )
        candidate_nodes = _salted_join(self._residents, sizes, "neighborhood", "number")
        tile_rows = (
            candidate_nodes.join(self._texts_of(self._residents), "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(
                F.least("block", "other").alias("left_block"),
                F.greatest("block", "other").alias("right_block"),
                *[
                    "neighborhood",
                    "block",
                    "node",
                    "copies",
                    "fields",
                    "signature",
                    "text",
                ],
            )
        )
        tiles = tile_rows.groupBy("neighborhood", "left_block", "right_block")
        return tiles.applyInArrow(search_tile, schema)

    def _blocks(self) -> Column:
        """Return the block count: enough to fit in memory, or more to give every task a tile."""
        blocks_for_memory = F.ceil(F.sum(F.least(self._block_share, F.lit(1))))
        blocks_for_parallelism = F.lit(
            math.isqrt(2 * get_shuffle_partitions(self._docs.sparkSession))
        )
        return F.greatest(
            blocks_for_memory,
            F.least(F.floor(F.count("*") / _SMALL_BLOCK_SIZE), blocks_for_parallelism),
        )

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        texts = self._docs.select(
            _row_key().alias("node"), sanitized_text().alias("text")
        )
        if nodes.count() <= self._max_broadcast_keys:
            node_hashes = F.broadcast(nodes.select(F.xxhash64("node").alias("wanted")))
            texts = texts.join(
                node_hashes, F.xxhash64("node") == F.col("wanted"), "left_semi"
            )
        return texts.dropDuplicates(["node"])

    @cached_property
    def _classified(self) -> DataFrame:
        """The nodes that have duplicates or links, with their `component` and `n_links`."""

        def summarize_links(tile: Tile, links: Links) -> pa.Table:
            nodes = tile.rows["node"]
            neighbor_counts = links.totals(tile.rows["copies"].to_numpy())
            roots = nodes.take(links.roots(len(nodes)))
            edges = pa.table(
                {"left": nodes, "right": roots, "partners": neighbor_counts}
            )
            return edges.filter(neighbor_counts > 0)

        schema = f"left {_ROW_KEY_TYPE}, right {_ROW_KEY_TYPE}, partners bigint"
        edges = self._stored(self._searched(summarize_links, schema))
        neighbor_totals = edges.groupBy("left").sum("partners").toDF("node", "partners")
        return self._stored(
            self._nodes.join(neighbor_totals, "node", "left")
            .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("partners"))
            .filter("n_links > 0")
            .join(connected_components(edges), "node", "left")
            .select(
                *["digest", "node", "n_links"],
                F.col("copies").alias("size"),
                F.coalesce("component", "node").alias("component"),
            )
        )

    def _members(self) -> DataFrame:
        """Return each document's `row`, with its node's columns if it has duplicates or links."""
        members = self._sketches.select("row", "digest", "_metadata.row_index")
        return _salted_join(members, self._classified, "digest", "row_index", "left")


def _row_key() -> Column:
    """Build a sortable row key that is unique except for exact duplicates."""
    return F.struct(
        F.col("doc_id").isNull().alias("has_no_id"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _bucket_key(band: slice) -> Column:
    band_bytes = F.substring("signature", band.start + 1, band.stop - band.start)
    return F.xxhash64(F.lit(band.start), band_bytes)


def _size() -> Column:
    return F.count("*").alias("size")


def _salted_join(
    df: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `groups`, salting the keys of groups with a large `size` to mitigate skew."""
    sizes = groups.select(key, F.col("size").alias("left_rows"))
    return salted_join(df, groups.drop("size"), [key], [salt_by], how, 1000, sizes)
