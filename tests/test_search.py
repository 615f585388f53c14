"""Tests for search clauses and the physical plans of search queries."""

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.samples import executed_plan, make_df
from wakeline.functions.words import standard_words
from wakeline.operators import saved_queries, search
from wakeline.plans.inputs import read_product_changes
from wakeline.plans.search import queries

TEXTS = [
    "Product A",
    "Products",
    "by-product",
    "Número 1",
    "product's",
    "a a a",
    "",
    None,
]


@pytest.fixture(scope="module")
def documents(spark):
    data = [(str(i), None, text) for i, text in enumerate(TEXTS)] + [
        ("9", True, "product")
    ]
    return make_df(spark, data, "id string, is_deleted boolean, text string")


def ids(hits_df) -> str:
    return "".join(doc_id for (doc_id,) in rows(hits_df, "id"))


@pytest.mark.parametrize(
    ("clauses", "expected"),
    [
        ([["product"]], "024"),
        ([["Product"]], ""),
        ([["b", "a"]], "05"),
        ([["product"], ["b"]], ""),
        ([["número"]], "3"),
        ([["product a", "", None]], ""),
        ([[]], ""),
        ([], "01234567"),
    ],
)
def test_every_clause_must_match_at_least_one_term(documents, clauses, expected):
    must_clauses = [search.has_term("text", terms) for terms in clauses]
    assert ids(search.bool_must(documents, must_clauses)) == expected


def test_standard_tokenizer_does_not_split_possessives(documents):
    clause = search.has_term("text", ["product"], tokenizer=standard_words)
    assert ids(search.bool_must(documents, [clause])) == "02"


def test_phrase_search_counts_overlapping_matches(documents):
    matches_df = search.find_phrase_matches(documents, "text", ["a", "a"])
    assert rows(matches_df, "id", "occurrences", "first_position") == [("5", 2, 0)]


def test_common_terms_do_not_cause_join_explosion(spark):
    # Joining on all terms would produce 2.5 billion query-document pairs here.
    codes_df = spark.range(50_000).withColumn("code", F.concat(F.lit("m"), "id"))
    documents_df = codes_df.select(
        "id", F.concat(F.lit("common "), "code").alias("text")
    )
    clauses = F.array(F.array(F.lit("common")), F.array("code"))
    queries_df = codes_df.select(
        F.col("id").alias("query_id"), clauses.alias("clauses")
    )
    matches_df = saved_queries.matches(documents_df, queries_df, "text", key=["id"])
    assert rows(matches_df) == [(i, i) for i in range(50_000)]


@pytest.mark.parametrize(
    "query", [queries.bool_must_search, queries.phrase_search, queries.fuzzy_search]
)
def test_scan_avoids_shuffles_python_udfs_and_unused_columns(spark, data_dirs, query):
    plan = executed_plan(query(spark, str(data_dirs["sample"])))
    assert not any(unwanted in plan for unwanted in ("Exchange", "Python", "note"))


def test_term_filter_is_pushed_down_to_file_scan(spark, data_dirs):
    plan = executed_plan(queries.search_term_index(spark, str(data_dirs["sample"])))
    assert "PushedFilters: [In(term" in plan


def test_filters_on_decoded_fields_do_not_reparse_json(spark, data_dirs):
    changes_df = read_product_changes(spark, str(data_dirs["odd"])).filter(
        "row.value > 1 AND log_pos > 1"
    )
    from_json_lines = [
        line for line in executed_plan(changes_df).splitlines() if "from_json" in line
    ]
    assert len(from_json_lines) == 1 and "Generate" in from_json_lines[0]
