"""Full-text search queries on product descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.jobs.search import search as run_search
from wakeline.jobs.search import search_terms
from wakeline.operators import saved_queries, search, terms
from wakeline.plans.inputs import (
    SEARCH_TERM,
    read_live_documents,
    mentions_product,
    read_product_stream,
)
from wakeline.session import resolve_work_folder
from wakeline.sinks.files import write_sorted_table, write_table
from wakeline.sources.captured import PRODUCTS
from wakeline.sources.filesystem import is_file
from wakeline.sources.tables import CLICK_LOG, INDEX_DOCS, LONG_TEXTS, SAVED_QUERIES
from wakeline.streaming.search import PercolationJob, TermIndexingJob

PAGE_SIZE = 100


def search_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export every live document whose description contains the term "product"."""
    result_dir = f"{resolve_work_folder(spark, work_dir)}/hits"
    return run_search(
        spark, INDEX_DOCS.path(data_dir), [mentions_product()], result_dir
    )


def bool_must_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents matching every clause of a query on text, boolean and numeric fields."""
    clauses = [
        search.has_value("is_deleted", [False]),
        search.in_range("value", at_least=10, below=500),
        search.has_term("description", ["product", "products"]),
        search.has_term("description", ["steel", "copper", "oak", "Glass"]),
    ]
    hits = search.bool_must(INDEX_DOCS.read(spark, data_dir), clauses)
    return hits.select("id", "description", "value")


def fetch_documents_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the document for each clicked product and flag the ids that are not found."""
    clicked_ids = CLICK_LOG.read(spark, data_dir).select(
        F.col("product_id").alias("id")
    )
    lookup_results = search.fetch_by_id(INDEX_DOCS.read(spark, data_dir), clicked_ids)
    return lookup_results.select("id", "found", "description", "value", "derived")


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain the phrase "stainless steel"."""
    documents = INDEX_DOCS.read(spark, data_dir)
    hits = search.find_phrase_matches(documents, "description", ["stainless", "steel"])
    return hits.select("id", "description", "occurrences", "first_position")


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain a token within edit distance 2 of "product"."""
    hits = search.find_fuzzy_matches(
        INDEX_DOCS.read(spark, data_dir), "description", SEARCH_TERM
    )
    return hits.select("id", "matched_term", "distance")


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet the hits for "product" by value range, month and the top 20 co-occurring terms."""
    hits = read_live_documents(spark, data_dir).filter(mentions_product())
    facets = {
        "value": search.range_bucket("value", {"low": 10, "mid": 100}, top="high"),
        "month": search.month_bucket("ts"),
    }
    return search.compute_bucket_facets(hits, facets, average="derived").union(
        search.compute_term_facet(
            hits, "description", average="derived", size=20, without=[SEARCH_TERM]
        )
    )


def paged_search_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all hits for "product" in stable, numbered pages of 100."""
    hits = read_live_documents(spark, data_dir).filter(mentions_product())
    pages = search.paginate_hits(hits.select("id", "description", "value"), PAGE_SIZE)
    return write_table(pages, f"{resolve_work_folder(spark, work_dir)}/pages")


def build_term_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an inverted index of descriptions, with frequencies and positions, sorted by term."""
    postings = terms.build_postings(read_live_documents(spark, data_dir), "description")
    return write_sorted_table(
        postings, f"{resolve_work_folder(spark, work_dir)}/terms", ["term", "id"]
    )


def search_term_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Search the stored inverted index for steel or copper products without scanning documents.

    Reuses the index that `build_term_index` wrote to `work_dir`, building it only if missing.
    """
    work_path = resolve_work_folder(spark, work_dir)
    if not is_file(spark, f"{work_path}/terms/_SUCCESS"):
        build_term_index(spark, data_dir, work_path)
    return search_terms(
        spark, f"{work_path}/terms", [[SEARCH_TERM], ["steel", "copper"]]
    )


def long_text_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a term dictionary from a corpus of long texts, without truncating them."""
    texts = LONG_TEXTS.read(spark, data_dir, spread=True)
    return terms.build_term_dictionary(
        terms.compute_term_frequencies(texts, "text", "doc_id")
    )


def standard_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize descriptions at Unicode word boundaries, preserving apostrophes and decimals."""
    return terms.tokenize_words(read_live_documents(spark, data_dir), "description")


def saved_query_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and latest hit for each saved query across the whole index."""
    documents = read_live_documents(spark, data_dir)
    queries = SAVED_QUERIES.read(spark, data_dir)
    return saved_queries.count_hits(documents, queries, "description", time="ts")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each saved query, ranked by BM25."""
    documents = read_live_documents(spark, data_dir)
    queries = SAVED_QUERIES.read(spark, data_dir)
    return saved_queries.rank_top_matches(documents, queries, "description", size=10)


def percolate_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match streamed product changes against the saved queries and emit an alert per match."""
    queries = SAVED_QUERIES.read(spark, data_dir)
    job = PercolationJob(
        spark, resolve_work_folder(spark, work_dir), PRODUCTS, "description", queries
    )
    job.catch_up(read_product_stream(spark, data_dir))
    return job.alerts.read().drop("broker_ts")


def maintain_term_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep an inverted index in sync with the product topic, including updates and deletes."""
    job = TermIndexingJob(
        spark, resolve_work_folder(spark, work_dir), PRODUCTS, "description"
    )
    job.catch_up(read_product_stream(spark, data_dir))
    return job.terms.read()
