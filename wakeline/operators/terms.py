"""Build and search an inverted index of document text."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import all_of
from wakeline.functions.text import tokens
from wakeline.functions.words import standard_words, word_type

Tokenizer = Callable[[str], Column]


def analyze_text(
    documents: DataFrame, text: str, key: str = "id", tokenizer: Tokenizer = tokens
) -> DataFrame:
    """Tokenize the text and return one row per document and distinct `term`."""
    return documents.select(
        key, F.explode(F.array_distinct(tokenizer(text))).alias("term")
    )


def compute_term_frequencies(
    documents: DataFrame, text: str, key: str = "id", tokenizer: Tokenizer = tokens
) -> DataFrame:
    """Return one row per document and distinct `term`, with its `frequency`."""
    grouped = _group_terms_within_row(
        documents, key, tokenizer(text), lambda token: token
    )
    return grouped.select("term", key, "frequency")


def build_postings(
    documents: DataFrame, text: str, key: str = "id", tokenizer: Tokenizer = tokens
) -> DataFrame:
    """Return the rows of `compute_term_frequencies` with ascending, 0-based term `positions`."""
    indexed_tokens = F.transform(
        tokenizer(text),
        lambda term, pos: F.struct(term.alias("term"), pos.alias("position")),
    )
    grouped = _group_terms_within_row(
        documents, key, indexed_tokens, lambda token: token["term"], with_members=True
    )
    return grouped.select(
        "term", key, "frequency", F.col("members.position").alias("positions")
    )


def _group_terms_within_row(
    documents: DataFrame,
    key: str,
    items: Column,
    get_term: Callable[[Column], Column],
    with_members: bool = False,
) -> DataFrame:
    """Sort each document's `items` array and emit one row per run of equal terms.

    This groups by document and term without a shuffle.
    """

    def is_run_end(end: Column) -> Column:
        return ~get_term(F.get("sorted", end - 1)).eqNullSafe(
            get_term(F.get("sorted", end))
        )

    def summarize_run(end: Column, run_index: Column) -> Column:
        start = F.zeroifnull(F.get("ends", run_index - 1))
        fields = [
            get_term(F.get("sorted", end - 1)).alias("term"),
            (end - start).cast("bigint").alias("frequency"),
        ]
        if with_members:
            fields.append(F.slice("sorted", start + 1, end - start).alias("members"))
        return F.struct(*fields)

    return (
        documents.select(key, F.sort_array(items).alias("sorted"))
        .withColumn(
            "ends", F.filter(F.sequence(F.lit(1), F.size("sorted") + 1), is_run_end)
        )
        .select(key, F.inline(F.transform("ends", summarize_run)))
    )


def build_term_dictionary(term_postings: DataFrame) -> DataFrame:
    """Compute each term's document count, total occurrences and maximum per-document frequency."""
    return term_postings.groupBy("term").agg(
        F.count("*").alias("doc_count"),
        F.sum("frequency").alias("occurrences"),
        F.max("frequency").alias("max_frequency"),
    )


def tokenize_words(documents: DataFrame, text: str, key: str = "id") -> DataFrame:
    """Split on Unicode word boundaries into one row per word: `position`, `term`, `word_type`."""
    words = documents.select(
        key, F.posexplode(standard_words(text)).alias("position", "term")
    )
    return words.withColumn("word_type", word_type("term"))


def search_postings(
    term_postings: DataFrame, clauses: Sequence[Sequence[str]]
) -> DataFrame:
    """Return documents with a term from every clause, and their total query term occurrences.

    The term filter can be pushed down, so a table sorted by term reads only the relevant files.
    """
    if not clauses:
        raise ValueError(
            "An inverted index cannot list the documents that have no terms"
        )
    term_col = F.col("term")
    all_clauses_match = all_of(F.bool_or(term_col.isin(*clause)) for clause in clauses)
    return (
        term_postings.filter(
            term_col.isin(*[term for clause in clauses for term in clause])
        )
        .groupBy("id")
        .agg(
            F.sum("frequency").alias("occurrences"), all_clauses_match.alias("matches")
        )
        .filter("matches")
        .drop("matches")
    )
