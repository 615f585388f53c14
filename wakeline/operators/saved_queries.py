"""Match a large table of saved queries against a large table of documents.

A saved query has a `query_id` and `clauses`. It matches a document that contains at least one term
from every clause. An empty clause list matches all documents; a null list, or a null or empty
clause, matches none.

Joining on all terms would pair every document containing a common term with every query using it.
Instead, each query is joined only on its most selective clause (the anchor), and the remaining
clauses filter the resulting candidates. Identical queries share a hash of their normalized clauses
(`form`) and are evaluated once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.text import tokens
from wakeline.operators.joins import salted_join, two_sided_salted_join
from wakeline.session import checkpoint_dataframe

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Tokens are never empty, so the empty string is a safe match-all sentinel.
_MATCH_ALL_TERM = ""
# Maximum number of frequent non-anchor terms to broadcast for filtering before the shuffle.
_IDLE_TERMS = 10_000


def matches(
    documents: DataFrame, queries: DataFrame, text: str, key: Sequence[str]
) -> DataFrame:
    """Return one row per matching document-query pair, with all columns but `text` and `clauses`.

    `key` lists the columns that identify a document.
    """
    unique_queries, query_mapping = _deduplicate_queries(queries)
    pairs = _pairs(_tokenize_documents(documents, text), unique_queries, key)
    hits = checkpoint_dataframe(pairs.select("form", *documents.drop(text).columns))
    hit_counts = hits.groupBy("form").agg(F.count("*").alias("left_rows"))
    key_counts = hit_counts.join(
        query_mapping.groupBy("form").agg(F.count("*").alias("right_rows")), "form"
    )
    return two_sided_salted_join(
        hits, query_mapping, ["form"], key, ["query_id"], key_counts
    ).drop("form")


def count_hits(
    documents: DataFrame, queries: DataFrame, text: str, time: str
) -> DataFrame:
    """Return each query's match count as `hits` and latest matching `time` as `newest_<time>`."""
    unique_queries, query_mapping = _deduplicate_queries(queries)
    pairs = _pairs(
        _tokenize_documents(documents.select("id", text, time), text),
        unique_queries,
        ["id"],
    )
    counts = pairs.groupBy("form").agg(
        F.count("*").alias("hits"), F.max(time).alias("newest")
    )
    return salted_join(
        query_mapping, counts, ["form"], spread_by=["query_id"], how="left"
    ).select(
        "query_id",
        F.zeroifnull("hits").alias("hits"),
        F.col("newest").alias(f"newest_{time}"),
    )


def rank_top_matches(
    documents: DataFrame, queries: DataFrame, text: str, size: int
) -> DataFrame:
    """Return each query's top `size` matches by BM25: `query_id`, `hit_rank`, `id`, `score`.

    Scores are compared to six decimals, with ties broken by id. Documents without tokens and
    queries without clauses cannot be scored and are excluded.
    """
    tokenized = _tokenize_documents(documents.select("id", text), text).filter(
        F.size("tokens") > 0
    )
    total_docs, avg_doc_length = tokenized.agg(
        F.count("*"), F.avg(F.size("tokens"))
    ).first()
    unique_queries, query_mapping = _deduplicate_queries(
        queries.filter(F.size("clauses") > 0)
    )
    scored = _pairs(tokenized, unique_queries, ["id"]).select(
        "form", "id", _bm25_score(total_docs, avg_doc_length or 1.0).alias("score")
    )
    # Spark also applies the row_number limit within each task, before the shuffle.
    rank_window = Window.partitionBy("form").orderBy(F.round("score", 6).desc(), "id")
    ranked = scored.withColumn("hit_rank", F.row_number().over(rank_window))
    top_hits = ranked.filter(F.col("hit_rank") <= size)
    return salted_join(
        query_mapping, top_hits, ["form"], spread_by=["query_id"]
    ).select("query_id", "hit_rank", "id", "score")


def triggers(queries: DataFrame) -> DataFrame:
    """Index each query by the terms of one required clause.

    Document frequencies are not known yet, so the clause whose terms occur least across queries is
    chosen. Returns the query columns plus `term`. Use `extract_trigger_terms` for the lookup terms.
    """
    clauses = _normalize_queries(queries).select(
        "query_id", F.posexplode("clauses").alias("at", "terms")
    )
    query_terms = checkpoint_dataframe(
        clauses.select("query_id", "at", F.explode("terms").alias("term"))
    )
    trigger_clauses = (
        salted_join(
            query_terms,
            query_terms.groupBy("term").count(),
            ["term"],
            spread_by=["query_id"],
        )
        .repartition("query_id")
        .groupBy("query_id", "at")
        .agg(F.sum("count").alias("count"), F.collect_list("term").alias("terms"))
        .groupBy("query_id")
        .agg(F.min_by("terms", F.struct("count", "at")).alias("terms"))
    )
    return (
        queries.join(trigger_clauses, "query_id")
        .withColumn("term", F.explode("terms"))
        .drop("terms")
    )


def extract_trigger_terms(documents: DataFrame, text: str) -> DataFrame:
    """Return the distinct terms used to look up the documents' candidate queries in `triggers`."""
    doc_terms = F.array_append(tokens(text), _MATCH_ALL_TERM)
    return documents.select(F.explode(doc_terms).alias("term")).distinct()


def _bm25_score(total_docs: int, avg_doc_length: float) -> Column:
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.size("tokens") / avg_doc_length)

    def add_term_score(score: Column, term_stats: Column) -> Column:
        doc_freq = term_stats["doc_count"]
        idf = F.log(1 + (total_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        term_freq = F.size("tokens") - F.size(
            F.array_remove("tokens", term_stats["term"])
        )
        return score + idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)

    matched_terms = F.filter(
        "known_terms", lambda stats: F.array_contains("tokens", stats["term"])
    )
    return F.aggregate(
        F.sort_array(F.array_distinct(matched_terms)), F.lit(0.0), add_term_score
    )


def _tokenize_documents(documents: DataFrame, text: str) -> DataFrame:
    return checkpoint_dataframe(documents.withColumn("tokens", tokens(text)).drop(text))


def _normalize_queries(queries: DataFrame) -> DataFrame:
    """Sort and deduplicate terms and clauses, and replace an empty clause list with match-all."""

    def normalize_clause(clause: Column) -> Column:
        return F.sort_array(
            F.array_distinct(F.filter(clause, lambda term: term != _MATCH_ALL_TERM))
        )

    normalized = F.sort_array(
        F.array_distinct(F.transform("clauses", normalize_clause))
    )
    match_all = F.array(F.array(F.lit(_MATCH_ALL_TERM)))
    return queries.withColumn(
        "clauses", F.when(F.size("clauses") == 0, match_all).otherwise(normalized)
    )


def _deduplicate_queries(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct (`form`, `clauses`) rows, and the queries with `form` replacing `clauses`."""
    query_hash = F.unhex(F.sha2(F.to_json(F.struct("clauses")), 256))
    hashed = checkpoint_dataframe(
        _normalize_queries(queries).withColumn("form", query_hash)
    )
    return hashed.select("form", "clauses").distinct(), hashed.drop("clauses")


def _pairs(
    tokenized: DataFrame, unique_queries: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return matching pairs, with the document's `tokens` and the query's `known_terms`."""
    doc_terms = F.array_union("tokens", F.array(F.lit(_MATCH_ALL_TERM)))
    postings = tokenized.select(*key, F.explode(doc_terms).alias("term"))
    doc_counts = checkpoint_dataframe(
        postings.groupBy("term").agg(F.count("*").alias("doc_count"))
    )
    anchors = _explode_anchor_terms(
        checkpoint_dataframe(_rank_clauses(unique_queries, doc_counts))
    )
    key_counts = anchors.groupBy("term").agg(
        F.max("doc_count").alias("left_rows"), F.count("*").alias("right_rows")
    )
    # Most postings belong to frequent non-anchor terms, so filter them out before the shuffle.
    non_anchors = doc_counts.join(key_counts, "term", "left_anti").orderBy(
        F.desc("doc_count"), "term"
    )
    pruned = postings.join(
        F.broadcast(non_anchors.limit(_IDLE_TERMS)), "term", "left_anti"
    )
    candidates = two_sided_salted_join(
        pruned, anchors, ["term"], key, ["form"], key_counts
    )

    other_clauses_match = F.forall(
        "others", lambda clause: F.arrays_overlap(clause, "tokens")
    )
    matched = candidates.join(tokenized, list(key)).filter(other_clauses_match)
    # A document appears once per matching anchor term. The join has already co-located these
    # rows, so deduplicating them needs no extra shuffle.
    return matched.drop("term", "doc_count", "others").dropDuplicates([*key, "form"])


def _rank_clauses(unique_queries: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """Collect each query's clauses into `ranked`, most selective first.

    Terms absent from the corpus are dropped, as are queries with a clause no document satisfies.
    Each collected array is bounded by the size of a single query.
    """
    group_cols = ["form", "clause_count"]
    terms = (
        unique_queries.withColumn("clause_count", F.size("clauses"))
        .select(*group_cols, F.posexplode("clauses").alias("clause", "terms"))
        .select(*group_cols, "clause", F.explode("terms").alias("term"))
    )
    return (
        salted_join(terms, doc_counts, ["term"], spread_by=["form"])
        .repartition("form")
        .groupBy(*group_cols, "clause")
        .agg(
            F.sum("doc_count").alias("reach"),
            F.collect_list(F.struct("term", "doc_count")).alias("terms"),
        )
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(F.struct("reach", "terms"))).alias("ranked"))
        .filter(F.size("ranked") == F.col("clause_count"))
    )


def _explode_anchor_terms(ranked: DataFrame) -> DataFrame:
    """Return one row per query and anchor term, with the columns needed to evaluate candidates."""
    anchor_terms = F.get("ranked", 0)["terms"]
    other_clauses = F.slice("ranked", 2, F.size("ranked"))
    return ranked.select("*", F.explode(anchor_terms).alias("anchor")).select(
        "form",
        "anchor.*",
        F.transform(other_clauses, lambda clause: clause["terms"]["term"]).alias(
            "others"
        ),
        F.flatten("ranked.terms").alias("known_terms"),
    )
