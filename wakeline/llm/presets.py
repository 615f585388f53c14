"""Default settings and trained models shared by the built-in queries and the corpus pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import map_lookup
from wakeline.llm.corpus import DOCUMENTS, LABELS, sanitized_text
from wakeline.llm.mixing import Level, Mixture
from wakeline.llm.packing import split_into_chunks, pack_chunks
from wakeline.llm.quality_classifier import QualityClassifier
from wakeline.llm.tokens import Vocabulary
from wakeline.llm.toxicity import ToxicityLexicon
from wakeline.llm.training import sample_labelled_examples

# Sources by domain. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "news": ("src10", "src11", "src12", "src13", "src14"),
    "books": ("src15", "src16", "src17", "src18"),
    "encyclopedia": ("src19",),
}
DOMAIN_WEIGHTS = {"web": 0.45, "news": 0.2, "books": 0.2, "encyclopedia": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.02


@dataclass(frozen=True)
class ClassificationTask:
    """Binary classification of one `labels` column, with one fold of ids held out from training."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a row is in the held-out test fold. Null ids belong to no fold."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def is_positive(self) -> Column:
        """Return whether a row's `score` meets the threshold for the positive class."""
        return F.col("score") >= self.threshold

    def examples(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the training examples, excluding the held-out fold."""
        labels = LABELS.read(spark, data_dir).filter(~self.is_held_out())
        return sample_labelled_examples(
            DOCUMENTS.read(spark, data_dir), labels, self.label
        )


QUALITY = ClassificationTask("quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY = ClassificationTask("toxic", folds=3, held_out_fold=1, threshold=0.7)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labels in `data_dir`."""
    return QualityClassifier.train(QUALITY.examples(spark, data_dir))


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> ToxicityLexicon:
    """Train the toxicity lexicon on the labels in `data_dir`."""
    return ToxicityLexicon().learn(TOXICITY.examples(spark, data_dir))


def domain() -> Column:
    """Map a document's `source` to its domain."""
    domain_by_source = {
        source: name for name, sources in DOMAIN_SOURCES.items() for source in sources
    }
    return F.coalesce(map_lookup("source", domain_by_source), F.lit("web"))


def default_mixture() -> Mixture:
    """Return a mixture with a token budget of 80% of the corpus and equally weighted sources."""
    levels = [
        Level(domain(), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]
    return Mixture(levels, budget_share=0.8, max_epochs=2)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk to a packed sequence, replacing its token ids with a checksum."""
    chunks = split_into_chunks(
        docs, Vocabulary().ids(docs.sparkSession, sanitized_text())
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(chunks.select("doc_id", "piece", "start", "length", checksum))
