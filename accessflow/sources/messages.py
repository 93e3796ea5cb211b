"""The request topic: message-log records, read in batch or as a stream.

A record has the columns of a message-log source (key, value, topic, partition,
offset, timestamp, timestampType). Its position ``(topic, partition, offset)``
identifies it; a record delivered twice has the same position and equal columns.
The schema is always declared, never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("key STRING, value STRING, topic STRING, partition INT, offset BIGINT, "
                  "timestamp TIMESTAMP, timestampType INT")
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
POSITION = ["topic", "partition", "offset"]

# The topic the request producers write to.
REQUEST_TOPIC = "gdpr_requests"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump of the topic (Parquet files) with the declared record schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_messages_from_files(spark: SparkSession, path: str, topic: str = REQUEST_TOPIC,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet record files as an unbounded stream of one topic's records.

    ``path`` is a landing folder (every file in it, now and later), a glob
    such as ``landing/*`` (files in its subfolders) or a single file. Files are
    picked up once each, all files present at the first start
    included (the earliest position); the query's checkpoint records which
    ones were processed, so a restart reads only new files. Records of other
    topics are left out, as a subscription to ``topic`` would.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not any(ch in path for ch in "*?[{") and not _is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).where(F.col("topic") == F.lit(topic))


def stream_messages_from_kafka(spark: SparkSession, bootstrap_servers: str,
                               topic: str = REQUEST_TOPIC,
                               starting_offsets: str = "earliest",
                               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic and return records with the declared schema.

    ``startingOffsets`` applies only when the query has no stored progress; after
    a restart the checkpoint's offsets win. Needs the Spark Kafka connector on
    the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("timestampType").cast("int").alias("timestampType"),
    )


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record position; copies of a record collapse to one."""
    return messages.dropDuplicates(POSITION)
