"""Shared inputs for the built-in queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from wakeline.operators.documents import live
from wakeline.operators.envelopes import (
    decode_changes,
    deduplicate_changes,
    build_snapshot_changes,
)
from wakeline.operators.search import has_term
from wakeline.sinks.index import DocumentIndex
from wakeline.sources.captured import (
    CUSTOMERS,
    PRODUCT_MAPPING,
    PRODUCTS,
    to_product_row_images,
)
from wakeline.sources.tables import (
    CUSTOMER_TOPIC,
    INDEX_DOCS,
    PRODUCT_ROWS,
    PRODUCT_TOPIC,
)

SEARCH_TERM = "product"


def mentions_product(text_col: str = "description") -> Column:
    """Return the shared search predicate: `text_col` contains the token `product`."""
    return has_term(text_col, [SEARCH_TERM])


def read_product_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product topic as a stream, repartitioned for parallel decoding."""
    return PRODUCT_TOPIC.stream(spark, data_dir, spread=True)


def read_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product topic's change records without deduplicating them."""
    return decode_changes(PRODUCT_TOPIC.read(spark, data_dir, spread=True), PRODUCTS)


def read_deduplicated_product_changes(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Read the product topic with one record per database change. See `deduplicate_changes`."""
    return deduplicate_changes(read_product_changes(spark, data_dir), **options)


def read_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product table's rows from before the topic's first record, as row images."""
    return to_product_row_images(PRODUCT_ROWS.read(spark, data_dir))


def read_product_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product table's initial rows as snapshot change records."""
    return build_snapshot_changes(read_product_table(spark, data_dir), PRODUCTS)


def read_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer topic's change records without deduplicating them."""
    return decode_changes(CUSTOMER_TOPIC.read(spark, data_dir), CUSTOMERS)


def read_live_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live (non-deleted) documents from the input index."""
    return live(INDEX_DOCS.read(spark, data_dir))


def open_product_index(spark: SparkSession, work_dir: str) -> DocumentIndex:
    """Open the product index in `work_dir`. A new index starts empty."""
    return DocumentIndex(spark, f"{work_dir}/index", PRODUCT_MAPPING)


def open_index_copy(spark: SparkSession, data_dir: str, work_dir: str) -> DocumentIndex:
    """Open the product index in `work_dir`, initializing it from the input index if new."""
    index = open_product_index(spark, work_dir)
    if index.is_new():
        index.load(INDEX_DOCS.read(spark, data_dir), "copy")
    return index
