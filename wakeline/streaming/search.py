"""Search jobs that consume a change topic: inverted indexing and alerts for saved queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wakeline.operators import entries, saved_queries
from wakeline.operators.documents import build_documents, live
from wakeline.operators.envelopes import RECORD_ID, decode_changes
from wakeline.operators.terms import compute_term_frequencies
from wakeline.session import cached
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.keyed import CounterTable, KeyedTable
from wakeline.sinks.ledger import DeduplicatedTable
from wakeline.sources.captured import CapturedTable
from wakeline.streaming.job import BatchId, StreamJob

TERM_SCHEMA = "term string, id string, frequency bigint"
ALERT_SCHEMA = (
    "partition_id bigint, record_offset bigint, id string, query_id bigint, subscriber string,"
    " broker_ts timestamp"
)


class TermIndexingJob(StreamJob):
    """Keeps the inverted index of one text field in sync with a change topic.

    Attributes:
        terms: The `frequency` of every term in every live document.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, table: CapturedTable, text_field: str
    ):
        super().__init__(spark, state_dir)
        self.table = table
        self.text = text_field
        self.terms = CounterTable(
            spark, f"{state_dir}/terms", TERM_SCHEMA, ["term", "id"]
        )
        mapping = StructType().add(text_field, StringType())
        self._texts = DocumentIndex(
            spark, f"{state_dir}/texts", mapping, for_lookups=True
        )

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Add the new term frequencies of changed documents and retract the old ones."""
        documents = entries.build_versioned_documents(
            decode_changes(rows, self.table), self.table
        )
        with (
            cached(
                entries.build_upsert_entries(documents, self._texts.mapping)
            ) as incoming,
            cached(self._texts.lookup(incoming)) as before,
        ):
            after = self._texts.merge(before.unionByName(incoming))
            self.terms.update(
                self._counted(after, 1).union(self._counted(before, -1)), batch.label
            )
            # Write the texts last so that a retry can still read the previous versions.
            self._texts.append(incoming, batch.label)

    def _counted(self, documents: DataFrame, sign: int) -> DataFrame:
        signed_frequency = (F.col("frequency") * sign).alias("frequency")
        return compute_term_frequencies(documents, self.text).select(
            "term", "id", signed_frequency
        )


class PercolationJob(StreamJob):
    """Matches every upserted document against a table of saved queries.

    Each version of that table is indexed by term once, so a batch reads only the queries whose
    trigger terms appear in its documents.

    Attributes:
        alerts: One row per change and matching saved query.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: CapturedTable,
        text_field: str,
        queries: DataFrame,
    ):
        super().__init__(spark, state_dir)
        self.table = table
        self.text = text_field
        index_schema = StructType([StructField("term", StringType()), *queries.schema])
        checksum = queries.select(
            F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
        ).first()[0]
        path = f"{state_dir}/queries-{(checksum or 0) % 2**64:016x}"
        self._queries = KeyedTable(
            spark, path, index_schema, ["term"], _identity, for_lookups=True
        )
        if self._queries.is_new():
            self._queries.append(saved_queries.triggers(queries), "indexed")
        alert_key = [*RECORD_ID, "query_id"]
        self.alerts = DeduplicatedTable(
            spark, f"{state_dir}/alerts", ALERT_SCHEMA, alert_key, "broker_ts"
        )

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Emit alerts for the batch's changes, skipping any that were already emitted."""
        metadata_cols = [*RECORD_ID, "broker_ts"]
        documents = live(
            build_documents(
                decode_changes(rows, self.table), self.table, *metadata_cols
            )
        )
        with (
            cached(
                documents.select(*metadata_cols, "id", self.text).distinct()
            ) as upserts,
            cached(saved_queries.extract_trigger_terms(upserts, self.text)) as terms,
        ):
            candidate_queries = (
                self._queries.lookup(terms).drop("term").dropDuplicates(["query_id"])
            )
            matches = saved_queries.matches(
                upserts, candidate_queries, self.text, key=RECORD_ID
            )
            self.alerts.add(matches, batch.label)


def _identity(rows: DataFrame) -> DataFrame:
    return rows
