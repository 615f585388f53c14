"""Replicate a table with schema evolution: columns can be added, dropped or change type."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wakeline.functions.json_values import is_json_integer, json_type
from wakeline.operators import envelopes
from wakeline.operators.envelopes import TOPIC_ORDER, is_delete
from wakeline.operators.keyed import latest
from wakeline.session import cached
from wakeline.sinks.keyed import KeyedTable
from wakeline.sinks.stored import Commit
from wakeline.sources.captured import CapturedTable
from wakeline.streaming.job import BatchId, StreamJob
from wakeline.streaming.replication import create_quarantine_table

# Column types for fields with a single observed JSON type. All other fields are stored as strings.
_COLUMN_TYPES = {("integer",): "bigint", ("number",): "double", ("boolean",): "boolean"}

FieldKinds = Mapping[str, Sequence[str]]


def field_to_column_name(field: str) -> str:
    """Return a field's column name, sanitizing unsafe names and adding a hash to avoid clashes."""
    if re.fullmatch(r"[a-z][a-z0-9_]*", field):
        return field
    sanitized = re.sub(r"[^a-z0-9]+", "_", field.lower())
    return f"field_{sanitized}_{hashlib.sha256(field.encode()).hexdigest()[:8]}"


class SchemaEvolvingTable(KeyedTable):
    """A keyed table stored with one column per observed field, with no limit on the field count.

    Each commit keeps the schema it was written with, and column metadata records the source field
    name and its observed JSON types, so schema changes require no rewrites. Between reads and
    writes, each row holds only its own fields, in the maps `_texts` and `_sent_as`.
    """

    def __init__(self, spark: SparkSession, path: str, key: StructField):
        internal_columns_ddl = (
            "_deleted boolean, _version array<bigint>, _sent_as map<string, string>,"
            " _texts map<string, string>"
        )
        schema = StructType([key, *StructType.fromDDL(internal_columns_ddl)])
        latest_per_key = partial(latest, keys=[key.name], order=["_version"])
        super().__init__(spark, path, schema, [key.name], latest_per_key)
        self._fields_to_write: FieldKinds | None = None

    def fields(self) -> FieldKinds:
        """Return a mapping from each field seen so far to its observed JSON types."""
        last_commits = self._live()[-1:]
        return (
            _field_kinds_from_metadata(self.spark.read.parquet(last_commits[0].path))
            if last_commits
            else {}
        )

    def update(self, rows: DataFrame, label: str) -> None:
        """Upsert the latest row for each key, evolving the schema as needed."""
        if not self.has(label):
            with cached(self.merge(rows)) as latest_rows:
                self._fields_to_write = _merge_field_kinds(self.fields(), latest_rows)
                self.append(latest_rows, label)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return super()._scan(commits)
        commit_dfs = [
            self._packed(self.spark.read.parquet(commit.path)) for commit in commits
        ]
        return reduce(DataFrame.union, commit_dfs)

    def _packed(self, df: DataFrame) -> DataFrame:
        map_entries = [
            f"{_to_sql_literal(name)}, string(`{field_to_column_name(name)}`)"
            for name in _field_kinds_from_metadata(df)
        ]
        all_fields = F.expr(f"map({', '.join(map_entries)})").cast(
            "map<string, string>"
        )
        non_null_fields = F.map_filter(all_fields, lambda _, value: value.isNotNull())
        return df.select(*self.schema.names[:-1], non_null_fields.alias("_texts"))

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return expand_fields_to_columns(
            super()._arrange(rows), self._fields_to_write or self.fields()
        )


def expand_fields_to_columns(df: DataFrame, fields: FieldKinds) -> DataFrame:
    """Expand `_texts` into one typed column per field, with metadata. Missing fields are null."""

    def build_typed_column(field: str, kinds: Sequence[str]) -> Column:
        column_type = _COLUMN_TYPES.get(tuple(kinds), "string")
        value = F.expr(f"CAST(_texts[{_to_sql_literal(field)}] AS {column_type})")
        return value.alias(
            field_to_column_name(field),
            metadata={"field": field, "kinds": " ".join(kinds)},
        )

    return df.select(
        *df.drop("_texts").columns,
        *[build_typed_column(*field) for field in fields.items()],
    )


class SchemaEvolvingReplicationJob(StreamJob):
    """Stores each row with exactly the fields of its latest change. Only the key is declared.

    Attributes:
        quarantine: Records that are not change events or have no valid key.
    """

    def __init__(self, spark: SparkSession, state_dir: str, table: CapturedTable):
        super().__init__(spark, state_dir)
        key_field = table.row[table.key]
        self.table = replace(table, row=StructType([key_field]))
        self.quarantine = create_quarantine_table(spark, state_dir)
        self._rows = SchemaEvolvingTable(spark, f"{state_dir}/rows", key_field)

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Merge the batch's changes, adding columns and widening types as needed."""
        after_fields = F.when(~is_delete(), _parse_after_fields(self.table.key)).alias(
            "sent"
        )
        with cached(envelopes.decode(rows, self.table, after_fields)) as decoded:
            changes = envelopes.filter_valid_changes(decoded).select(
                F.col("id").alias(self.table.key),
                is_delete().alias("_deleted"),
                F.array(*TOPIC_ORDER).alias("_version"),
                F.transform_values("sent", lambda _, value: value["kind"]).alias(
                    "_sent_as"
                ),
                F.transform_values("sent", lambda _, value: value["text"]).alias(
                    "_texts"
                ),
            )
            self._rows.update(changes, batch.label)
            self.quarantine.add(envelopes.rejects(decoded), batch.label)

    def rows(self) -> DataFrame:
        """Return the non-deleted rows, with one column per field seen so far."""
        packed_rows = self._live().select(self.table.key, "_texts")
        return expand_fields_to_columns(packed_rows, self._rows.fields())

    def field_values(self) -> DataFrame:
        """Unpivot non-null fields of live rows to `field_name`, `kind` and a string `field_value`.

        `kind` is one of string, integer, big_integer, number, boolean, object or array.
        """
        exploded_fields = F.explode_outer("_texts").alias("field_name", "field_value")
        kind = F.try_element_at("_sent_as", "field_name").alias("kind")
        return (
            self._live()
            .select(self.table.key, "_sent_as", exploded_fields)
            .filter(F.isnotnull("field_value"))
            .select(self.table.key, "field_name", kind, "field_value")
        )

    def _live(self) -> DataFrame:
        return self._rows.read().filter("NOT _deleted")


def _parse_after_fields(key: str) -> Column:
    """Parse a record's `after` image into a map of each non-key field to its `kind` and `text`."""
    envelope = F.from_json(
        "record_value", "payload struct<after: map<string, variant>>"
    )
    fields = F.map_filter(envelope["payload"]["after"], lambda name, _: name != key)

    def tag_with_kind(_: Column, value: Column) -> Column:
        kind = (
            F.when(F.schema_of_variant(value) == "BIGINT", "integer")
            .when(is_json_integer(value), "big_integer")
            .otherwise(json_type(value))
        )
        return F.struct(kind.alias("kind"), value.cast("string").alias("text"))

    return F.transform_values(fields, tag_with_kind)


def _field_kinds_from_metadata(df: DataFrame) -> FieldKinds:
    column_metadata = [
        column.metadata for column in df.schema if "field" in column.metadata
    ]
    return {
        metadata["field"]: metadata["kinds"].split() for metadata in column_metadata
    }


def _merge_field_kinds(known_fields: FieldKinds, df: DataFrame) -> FieldKinds:
    """Merge the fields and JSON types found in `df` with the known ones. New fields go last."""
    kind = F.nullif(F.col("value"), F.lit("null"))
    observed_kinds = (
        df.select(F.explode("_sent_as")).groupBy("key").agg(F.collect_set(kind))
    )
    fields = dict(known_fields)
    for field, kinds in sorted(observed_kinds.collect()):
        fields[field] = sorted({*fields.get(field, ()), *kinds})
    return fields


def _to_sql_literal(text: str) -> str:
    """Encode text as a SQL literal. Thousands of expressions build far faster in SQL than Columns."""
    return f"string(X'{text.encode().hex()}')"
