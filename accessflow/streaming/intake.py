"""Continuous intake and streaming monitors of the request topic.

The intake runs the batch intake on every micro-batch through ``foreachBatch``:
rejects and accepted requests are appended to the request store, and
Spark records the batch as processed only after that function returns. A
restart on the same checkpoint therefore continues after the last recorded
batch and may repeat one batch, which is harmless: repeated rows collapse on
read by their message position.

Stateful monitors (deduplication, counts) keep their state in Spark's state
store under the query checkpoint; results that change over time are appended
to a table together with the batch id, and readers take the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accessflow.functions.timecols import utc_hour_start
from accessflow.operators import intake
from accessflow.plans.request_jobs import run_batch_intake
from accessflow.sources.messages import POSITION
from accessflow.sources.store import RequestStore

# How often the production intake looks for new records.
INTAKE_TRIGGER = {"processingTime": "10 seconds"}
# Run until everything available now has been processed, then stop.
AVAILABLE_NOW = {"availableNow": True}
# Batches between two refreshes of the compacted state: ten minutes of intake.
REFRESH_BATCHES = 60


def start_intake(source: DataFrame, store: RequestStore, checkpoint: str,
                 trigger: dict | None = None,
                 after_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the continuous intake of ``source`` records into ``store``.

    Empty micro-batches are skipped. ``after_batch`` runs after the batch's
    writes, before Spark records the batch as processed.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        run_batch_intake(batch, store)
        if after_batch is not None:
            after_batch(batch, batch_id)

    return (source.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or INTAKE_TRIGGER))
            .start())


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_record_copy(source: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append every record, as delivered, to Parquet files at ``path``."""
    return (source.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def deduplicated(source: DataFrame) -> DataFrame:
    """Records once per position; later copies of a position are dropped.

    Every position seen stays in the state store, which is exact for copies that
    arrive at any distance and grows with the topic.
    """
    return source.dropDuplicates(POSITION)


def start_latest_values(updates: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's changed aggregate rows, tagged with the batch id."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return (updates.writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def read_latest_values(spark: SparkSession, path: str, keys: list[str], values: list[str],
                       schema: str) -> DataFrame:
    """The latest value of each key from a table written by ``start_latest_values``."""
    table = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)
    latest = F.max(F.struct("batch_id", *values)).alias("v")
    return table.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def reject_counts(source: DataFrame) -> DataFrame:
    """Running counts of rejected records per reason, each position once.

    Records are parsed first, so copies are removed among the rejected ones only
    and without their payloads.
    """
    rejects = intake.rows_where(intake.classify(source), F.col("reason").isNotNull())
    return (deduplicated(rejects.select(*POSITION, "reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("messages")))


def requests_per_hour(source: DataFrame) -> DataFrame:
    """Running counts of accepted records per UTC hour and raw role.

    No watermark: a late record still counts in its own hour, however late.
    """
    accepted = intake.rows_where(intake.classify(source), F.col("reason").isNull())
    return (deduplicated(accepted.select(*POSITION, "timestamp", "role"))
            .groupBy(utc_hour_start(F.col("timestamp")).alias("window_start"), "role")
            .agg(F.count(F.lit(1)).alias("requests")))


def record_times(source: DataFrame) -> DataFrame:
    """Position and time of each record, all that a check of the log's order needs.

    Whether a record is late depends on lower offsets, which may arrive after it.
    So the stream only collects these narrow rows, and ``late_records`` runs over
    them whenever the report is read.
    """
    return source.select(*POSITION, "timestamp")


def refreshing(store: RequestStore, every: int = REFRESH_BATCHES) -> Callable[[DataFrame, int], None]:
    """An ``after_batch`` step that folds new records into the compacted state every few batches.

    Readers add the records appended since, so the state they see is always current.
    """
    def refresh(_batch: DataFrame, batch_id: int) -> None:
        if batch_id % every == 0:
            store.refresh()

    return refresh
