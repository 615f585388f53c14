"""Scan-based document search. A clause is a boolean column, so any Spark predicate can be used."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import all_of, any_of, finite_or_null, floor_div
from wakeline.functions.text import tokens
from wakeline.functions.times import utc_date
from wakeline.operators.documents import live
from wakeline.operators.ordered import with_row_number
from wakeline.operators.terms import Tokenizer

Step = Callable[[DataFrame], DataFrame]

_SMALL_TERM_LIST_SIZE = 4


def has_term(text: str, terms: Sequence[str], tokenizer: Tokenizer = tokens) -> Column:
    """Return a predicate that checks whether the text contains any of the terms.

    Only the text is tokenized, so terms with uppercase letters or spaces never match.
    """
    contains_term = F.arrays_overlap(
        tokenizer(text), F.lit(list(terms)).cast("array<string>")
    )
    if tokenizer is not tokens or len(terms) > _SMALL_TERM_LIST_SIZE:
        return contains_term
    # Prefilter with a few substring checks: much cheaper than tokenizing, and excludes most rows.
    lower_text = F.lower(F.coalesce(text, F.lit("")))
    return any_of(lower_text.contains(term) for term in terms) & contains_term


def has_value(field: str, values: Sequence[object]) -> Column:
    """Return a predicate that checks whether a keyword, numeric or boolean field is in `values`."""
    return F.col(field).isin(*values)


def in_range(
    field: str, at_least: float | None = None, below: float | None = None
) -> Column:
    """Return a predicate for the half-open range [`at_least`, `below`). NaN never matches."""
    value = F.col(field)
    conditions = [value.isNotNull(), ~F.isnan(value)]
    if at_least is not None:
        conditions.append(value >= at_least)
    if below is not None:
        conditions.append(value < below)
    return all_of(conditions)


def bool_must(documents: DataFrame, clauses: Sequence[Column] = ()) -> DataFrame:
    """Return the live documents that match every clause, or all of them if there are no clauses."""
    return live(documents).filter(all_of(clauses))


def fetch_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per distinct, non-null `id`, with its live document and a `found` flag.

    The requested `ids` are a DataFrame and may be as large as the index.
    """
    requested = ids.select("id").dropna().distinct()
    fetched = requested.join(
        live(documents).withColumn("found", F.lit(True)), "id", "left"
    )
    return fetched.withColumn("found", F.isnotnull("found"))


def find_phrase_matches(
    documents: DataFrame, text: str, phrase: Sequence[str]
) -> DataFrame:
    """Return the live documents that contain the phrase as consecutive tokens.

    Adds the number of `occurrences` and the `first_position` at which the phrase starts.
    """
    lower_text = F.lower(text)
    candidates = bool_must(documents, [lower_text.contains(term) for term in phrase])

    def match_position(_: Column, pos: Column) -> Column:
        return F.when(
            F.slice("_tokens", pos + 1, len(phrase)) == F.lit(list(phrase)), pos
        )

    return (
        candidates.withColumn("_tokens", F.explode(F.array(tokens(text))))
        .withColumn("_starts", F.array_compact(F.transform("_tokens", match_position)))
        .filter(F.size("_starts") > 0)
        .select(
            *documents.columns,
            F.size("_starts").cast("bigint").alias("occurrences"),
            F.get("_starts", 0).alias("first_position"),
        )
    )


def find_fuzzy_matches(
    documents: DataFrame, text: str, term: str, max_edits: int = 2
) -> DataFrame:
    """Return the live documents with a token within Levenshtein distance `max_edits` of `term`.

    Adds the closest token as `matched_term`, with its `distance`. Ties are broken by byte order.
    """

    def score_token(token: Column) -> Column:
        distance = F.levenshtein(token, F.lit(term), max_edits)
        return F.struct(distance.alias("distance"), token.alias("matched_term"))

    matches = F.filter(
        F.transform(tokens(text), score_token), lambda match: match["distance"] >= 0
    )
    return live(documents).select("*", F.inline(F.slice(F.sort_array(matches), 1, 1)))


def range_bucket(field: str, upper_bounds: Mapping[str, float], top: str) -> Column:
    """Return the first facet bucket whose upper bound exceeds the value, or `top` if none does.

    Null and NaN map to `missing`.
    """
    value = F.col(field)
    bucket = F.when(value.isNull() | F.isnan(value), "missing")
    for name, bound in upper_bounds.items():
        bucket = bucket.when(value < bound, name)
    return bucket.otherwise(top)


def month_bucket(field: str) -> Column:
    """Return a timestamp's UTC month as a facet bucket, such as `2024-03`, or `missing` if null."""
    month = F.regexp_replace(utc_date(field).cast("string"), r"-\d\d$", "")
    return F.coalesce(month, F.lit("missing"))


def compute_bucket_facets(
    hits: DataFrame, facets: Mapping[str, Column], average: str
) -> DataFrame:
    """Count the hits per `facet` and `bucket` in one pass, and average a field's finite values."""
    buckets = F.create_map(
        *[expr for name in facets for expr in (F.lit(name), facets[name])]
    )
    return _aggregate_buckets(
        hits.select(average, F.explode(buckets).alias("facet", "bucket")), average
    )


def compute_term_facet(
    hits: DataFrame, text: str, average: str, size: int, without: Sequence[str] = ()
) -> DataFrame:
    """Compute the `term` facet: the top `size` tokens by hit count, ties broken by byte order."""
    terms = F.array_except(tokens(text), F.lit(list(without)).cast("array<string>"))
    buckets = hits.select(
        average, F.lit("term").alias("facet"), F.explode(terms).alias("bucket")
    )
    return (
        _aggregate_buckets(buckets, average)
        .orderBy(F.desc("doc_count"), "bucket")
        .limit(size)
    )


def _aggregate_buckets(buckets: DataFrame, average: str) -> DataFrame:
    return buckets.groupBy("facet", "bucket").agg(
        F.count("*").alias("doc_count"),
        F.avg(finite_or_null(average)).alias(f"avg_{average}"),
    )


def paginate_hits(hits: DataFrame, page_size: int) -> DataFrame:
    """Paginate hits in id order, adding a 1-based `page_number` and `page_slot`."""
    row_index = F.col("_place") - 1
    return with_row_number(hits, [], ["id"], "_place").select(
        (floor_div(row_index, page_size) + 1).alias("page_number"),
        (row_index % page_size + 1).cast("int").alias("page_slot"),
        *hits.columns,
    )
