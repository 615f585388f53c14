"""The index matches an in-order replay regardless of write order, duplicates or batching."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.compare import rows
from tests.samples import make_df
from wakeline.operators import entries
from wakeline.operators.documents import live

FIELDS = ("first", "second", "note")
WRITE_SCHEMA = (
    "id string, _version array<bigint>, _written_at timestamp, is_patch boolean,"
    " is_deleted boolean, named array<string>, first long, second long, note long"
)

values = st.none() | st.integers(0, 3)
upserts = st.tuples(
    st.just(False), st.fixed_dictionaries({"first": values, "second": values})
)
patches = st.tuples(st.just(True), st.dictionaries(st.sampled_from(FIELDS), values))
deletes = st.tuples(st.booleans(), st.none())
histories = st.lists(
    st.lists(upserts | patches | deletes, max_size=6), min_size=25, max_size=25
)


def replay_history(history) -> dict | None:
    document = None
    for _, fields in history:
        document = None if fields is None else (document or {}) | fields
    return document


def make_write_row(
    doc_id: int, version: int, is_patch: bool, fields: dict | None
) -> tuple:
    payload = fields or {}
    return (
        str(doc_id),
        [version],
        None,
        is_patch,
        fields is None,
        list(payload),
        *map(payload.get, FIELDS),
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(histories, st.randoms(use_true_random=True))
def test_merged_entries_match_in_order_replay(spark, all_histories, rng):
    mapping = StructType.fromDDL("first long, second long, note long")
    writes = [
        make_write_row(doc_id, version, *write)
        for doc_id, history in enumerate(all_histories)
        for version, write in enumerate(history)
    ]
    shuffled = rng.sample(writes + writes[::3], len(writes + writes[::3]))

    def merge_batch(batch_rows):
        batch_df = make_df(spark, batch_rows, WRITE_SCHEMA)
        upserts_df = entries.build_upsert_entries(
            batch_df.filter("NOT is_patch").drop("note"), mapping
        )
        patches_df = entries.build_patch_entries(batch_df.filter("is_patch"), mapping)
        return entries.merge_entries(upserts_df.union(patches_df), mapping)

    index_df = entries.merge_entries(
        merge_batch(shuffled[::2]).union(merge_batch(shuffled[1::2])), mapping
    )
    expected_docs = {
        str(doc_id): replay_history(history)
        for doc_id, history in enumerate(all_histories)
    }
    assert rows(live(index_df), "id", *FIELDS) == [
        (doc_id, *map(fields.get, FIELDS))
        for doc_id, fields in sorted(expected_docs.items())
        if fields is not None
    ]
