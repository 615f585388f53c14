"""Corpus table definitions and shared Spark utilities for the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.session import materialize_to_parquet
from wakeline.sources.files import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
# Labels for a subset of the documents. Each label is 1, 0, or null if unknown.
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")

SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it only once regardless of downstream use."""
    fields = F.inline(F.array(struct_col))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def stored(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Call `materialize_to_parquet` with immediate cleanup of the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_to_parquet(rows, scratch)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_text_batches(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF that maps an array of texts to an array of `return_type`.

    To bound memory usage, `func` receives about `slice_bytes` of whole texts per call, and each
    result is yielded immediately.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slices(texts, slice_bytes):
                yield func(texts[batch_slice])
            # Workers are reused across tasks and would otherwise retain their peak allocation.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(text)


def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into even slices of about `slice_bytes` of whole values."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    n_slices = max(round(sizes.sum() / slice_bytes), 1)
    slice_ids = (np.cumsum(sizes) - sizes) // (sizes.sum() // n_slices + 1)
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and value offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to a binary value."""
    return unflatten_bytes(matrix, np.arange(len(matrix) + 1) * matrix[:1].nbytes)
