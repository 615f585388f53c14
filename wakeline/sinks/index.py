"""A persistent search index keyed by document id, with upserts, deletes and partial updates."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.operators import entries
from wakeline.operators.documents import live
from wakeline.sinks.keyed import KeyedTable


class DocumentIndex(KeyedTable):
    """A search index whose fields are defined by `mapping`.

    `read` returns entries with delete markers and versions; `documents` returns only searchable
    documents. Writes are idempotent: a write is skipped if its label is already committed.
    """

    def __init__(self, spark: SparkSession, path: str, mapping: StructType, **options):
        merge = partial(entries.merge_entries, mapping=mapping)
        super().__init__(
            spark, path, entries.entry_schema(mapping), ["id"], merge, **options
        )
        self.mapping = mapping

    def documents(self) -> DataFrame:
        """Return the live documents without metadata columns."""
        return live(self.read()).drop(*entries.METADATA_COLUMNS)

    def load(self, documents: DataFrame, label: str) -> None:
        """Overwrite the index. `documents` must have unique ids and all mapped fields."""
        self.replace(entries.build_initial_entries(documents, self.mapping), label)

    def upsert(
        self, documents: DataFrame, label: str, spare: Sequence[str] = ()
    ) -> None:
        """Upsert versioned documents and delete markers. Deletes preserve the fields in `spare`."""
        self.append(entries.build_upsert_entries(documents, self.mapping, spare), label)

    def patch(self, patches: DataFrame, label: str) -> None:
        """Apply versioned patches, updating only the fields present in each patch."""
        self.update(entries.build_patch_entries(patches, self.mapping), label)

    def edit(self, edits: DataFrame, label: str) -> None:
        """Update selected fields without creating or restoring documents. Ids must be unique."""
        self.append(entries.build_edit_entries(edits, self.mapping), label)
