"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of name. Text is never truncated,
null text is treated as empty but remains null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import presets
from wakeline.llm.corpus import DOCUMENTS, stored, sanitized_text
from wakeline.llm.lsh_forest import LshForest
from wakeline.llm.personal_data import SpanClassifier, redact_spans
from wakeline.llm.tokens import Vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in `sf_dir`.

    Scores depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    scored_df = presets.train_toxicity_lexicon(spark, sf_dir).score(
        _select_inputs_with_row(docs, "text")
    )
    return scored_df.filter(~presets.TOXICITY.is_positive()).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates.

    Identical rows count as duplicates, as do all empty texts. Null IDs sort last.
    """
    return LshForest().join(docs).first_of_each_class()


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars` for modified texts.

    No rows are dropped, and rows without PII are left unchanged.
    """
    spans_df = SpanClassifier.train(docs).find(_select_inputs_with_row(docs, "text"))
    redacted_df = spans_df.select(
        "row", redact_spans(F.col("text"), F.col("spans")).alias("text")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        row = row.withField("n_chars", F.coalesce(redacted_length, "row.n_chars"))
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture of domains, languages and sources.

    A document sampled twice yields two rows. A null language or source forms its own group, and
    duplicate rows are sampled together.
    """
    inputs_df = _select_inputs_with_row(docs, "doc_id", "text", "lang", "source")
    return (
        presets.default_mixture()
        .mix(inputs_df, Vocabulary().count(spark, sanitized_text()))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence, including duplicate rows and null IDs."""
    return presets.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir, spread=True)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _select_inputs_with_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs, plus the full row as a `row` struct to avoid name collisions."""
    return docs.select(*input_cols, F.struct("*").alias("row"))
