"""Kafka source for CDC topics. Requires the `spark-sql-kafka-0-10` package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Split a large backlog into several micro-batches, so that a failure reprocesses at most one.
RECORDS_PER_BATCH = 10_000_000


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    records_per_batch: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Stream a topic from its earliest offsets, with the same schema as a file-based topic."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        # Split a hot partition's offset range across several tasks.
        .option("minPartitions", spark.sparkContext.defaultParallelism)
        .option("maxOffsetsPerTrigger", records_per_batch)
    )
    return as_topic_records(reader.load())


def as_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the columns of Spark's Kafka source. Keys and values are decoded as UTF-8."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        "topic",
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.col("timestamp").alias("broker_ts"),
    )
