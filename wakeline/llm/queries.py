"""Built-in queries that run the corpus operators on a directory with `documents` and `labels`.

Each query returns a compact report covering every document, with metrics, checksums and flags
instead of the full texts, token ids and spans that the operators produce.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import presets
from wakeline.llm.corpus import DOCUMENTS, sanitized_text
from wakeline.llm.licenses import (
    COMMON_NOTICES,
    distinct_license_families,
    scan_licenses,
)
from wakeline.llm.line_rules import QualityRules
from wakeline.llm.lsh_forest import LshForest
from wakeline.llm.mixing import content_key
from wakeline.llm.personal_data import SpanClassifier
from wakeline.llm.span_labelers import PII_KINDS
from wakeline.llm.token_files import read_token_files, write_token_files
from wakeline.llm.tokens import Vocabulary
from wakeline.session import materialize_to_parquet, resolve_work_folder


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position."""
    return presets.build_packing_plan(_read_documents(spark, data_dir))


def token_file_contents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all token ids to range-coded files, read them back, and summarize their contents."""
    output_dir = resolve_work_folder(spark, work_dir)
    write_token_files(DOCUMENTS.read(spark, data_dir), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its count of similar documents."""
    return LshForest().join(_read_documents(spark, data_dir)).classes()


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and reuse restriction score.

    Matches of the four common notices are also summarized in separate columns.
    """
    common_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*COMMON_NOTICES)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(common_findings).alias("n_base"),
        F.array_min(common_findings["word"]).alias("first_word"),
        F.array_max(common_findings["word"]).alias("last_word"),
        F.array_join(distinct_license_families(common_findings), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, and count those marked `certain` by format validation."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_certain_spans(kind: str) -> Column:
        return _count(F.filter(certain_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    docs = _read_documents(spark, data_dir)
    certain_spans = F.filter("spans", lambda span: span["certain"])
    docs_with_spans = SpanClassifier.train(docs).find(docs)
    return docs_with_spans.select(
        "doc_id",
        *[count_certain_spans(kind.name) for kind in PII_KINDS if kind.certain],
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample by domain, language and source, returning one row per sampled document and epoch."""
    token_counts = materialize_to_parquet(
        _read_documents(spark, data_dir).select(
            "doc_id",
            presets.domain().alias("domain"),
            "lang",
            "source",
            Vocabulary().count(spark, sanitized_text()).alias("n_tokens"),
            content_key().alias("key"),
        )
    )
    mixture = presets.default_mixture()
    sampled = mixture.mix(token_counts, F.col("n_tokens"), F.col("key"))
    return sampled.withColumn("position", mixture.position(F.col("key"))).drop("key")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line, and report whether it is kept and any rejection reason."""
    cleaned = QualityRules().clean(_read_documents(spark, data_dir))
    return cleaned.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        F.col("rejected")
        .isin("too_short", "repetitive")
        .eqNullSafe(True)
        .alias("base_failed"),
        F.col("rejected").isNull().alias("kept"),
        "rejected",
        _count(F.col("removed_lines")).alias("n_removed_lines"),
        "lost_share",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on four fifths of the labels, and score every document."""
    scored = presets.train_quality_classifier(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return _select_predictions(scored, presets.QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity lexicon on two thirds of the labels, and score every document."""
    scored = presets.train_toxicity_lexicon(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return _select_predictions(scored, presets.TOXICITY)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, data_dir, spread=True)


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _select_predictions(
    scored: DataFrame, task: presets.ClassificationTask
) -> DataFrame:
    predicted = task.is_positive().cast("int").alias("predicted")
    return scored.select(
        "doc_id", task.is_held_out().alias("held_out"), "score", predicted
    )
