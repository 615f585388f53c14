"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists as a file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """Return the sorted entry names starting with `prefix`, or [] if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if name.startswith(prefix))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, unless the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its read parallelism."""
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
