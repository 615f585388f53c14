"""Result folders of batch jobs. A folder that already exists is an error, never overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions.columns import ColumnOrName
from wakeline.session import cached
from wakeline.sources.files import read_table


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a new Parquet table and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return read_table(df.sparkSession, path, df.schema).select(*df.columns)


def write_sorted_table(
    df: DataFrame, path: str, sort_by: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like `write_table`, but range-partition and sort by `sort_by` into evenly sized files.

    Filters on the leading sort column can then skip most files using Parquet statistics. The input
    is cached because sampling the range boundaries would otherwise compute it twice.
    """
    with cached(df):
        sorted_df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        return write_table(sorted_df, path, partition_by)


def write_json_lines(df: DataFrame, json_col: ColumnOrName, path: str) -> None:
    """Write a column of JSON strings to a new folder, one line per row."""
    df.select(json_col).write.text(path)


def append_stream(stream: DataFrame, state_dir: str) -> DataFrame:
    """Append a stream's new rows to `<state_dir>/table` exactly once and return that table."""
    path = f"{state_dir}/table"
    writer = stream.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(path, checkpointLocation=f"{state_dir}/checkpoint").awaitTermination()
    return read_table(stream.sparkSession, path, stream.schema)
