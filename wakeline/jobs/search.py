"""Search a stored index or an external search service, or export an index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.operators.documents import to_json_columns, live
from wakeline.operators.entries import METADATA_COLUMNS, entry_schema
from wakeline.operators.mapping import parse_json_fields
from wakeline.operators.search import Step, bool_must
from wakeline.operators.terms import search_postings
from wakeline.sinks.files import write_table
from wakeline.sinks.index import DocumentIndex
from wakeline.sources.captured import PRODUCT_MAPPING
from wakeline.sources.files import read_table
from wakeline.sources.service import Client, scan_service


def scan_index(
    spark: SparkSession, index: str, mapping: StructType = PRODUCT_MAPPING
) -> DataFrame:
    """Read the live documents from a `DocumentIndex` or a plain Parquet table."""
    document_index = DocumentIndex(spark, index, mapping)
    if document_index.was_started():
        return document_index.documents()
    return live(read_table(spark, index, entry_schema(mapping)).drop(*METADATA_COLUMNS))


def search(
    spark: SparkSession,
    index: str,
    clauses: Sequence[Column],
    result_dir: str,
    step: Step | None = None,
    mapping: StructType = PRODUCT_MAPPING,
) -> DataFrame:
    """Write the documents that match all clauses to `result_dir` and return the written table.

    If given, `step` transforms the hits before they are written. A compacted index needs only a
    scan. Otherwise, ids updated since the last compaction are merged first, and the clauses are
    pushed down to the scan of the remaining documents.
    """
    hits = bool_must(scan_index(spark, index, mapping), clauses)
    return write_table(hits.transform(step) if step else hits, result_dir)


def search_service(
    spark: SparkSession,
    client: Client,
    index: str,
    query: dict,
    result_dir: str,
    step: Step | None = None,
    mapping: StructType = PRODUCT_MAPPING,
    tasks: int = 8,
) -> DataFrame:
    """Like `search`, but read an external service's index in pages of 100 using `tasks` tasks.

    Each hit has an `id`, the JSON `document` and the mapped fields. Fields that do not match the
    mapping are null.
    """
    raw_hits = scan_service(spark, client, index, query, tasks)
    hits = parse_json_fields(raw_hits, "document", mapping).select(
        *raw_hits.columns, *mapping.names
    )
    return write_table(hits.transform(step) if step else hits, result_dir)


def search_terms(
    spark: SparkSession, postings_path: str, clauses: Sequence[Sequence[str]]
) -> DataFrame:
    """Search the inverted index stored at `postings_path`. See `search_postings`."""
    postings = read_table(
        spark, postings_path, "term string, id string, frequency bigint"
    )
    return search_postings(postings, clauses)


def export(
    spark: SparkSession,
    index: str,
    export_dir: str,
    mapping: StructType = PRODUCT_MAPPING,
) -> DataFrame:
    """Export all live documents as JSON Lines, then read back and return the exported data."""
    documents = to_json_columns(scan_index(spark, index, mapping), mapping)
    documents.write.json(export_dir, ignoreNullFields=False)
    return spark.read.json(export_dir, schema=documents.schema, mode="FAILFAST")
