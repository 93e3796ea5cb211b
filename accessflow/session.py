"""Session helpers: a tuned session builder and the shared work folder.

Jobs that write (state tables, deliveries, stream progress) do so below one work
folder. On a cluster that folder is the shared location named by
``spark.checkpoint.dir``; it is only invented locally (``local[...]`` masters),
for tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"

# Settings that matter for the access-request jobs at scale: adaptive execution
# re-plans joins from measured sizes, splits skewed join partitions (the fleet
# account and the corporate client own a large share of all rides) and
# coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "accessflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, which is also the checkpoint folder.

    It is read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own; a cluster session must name one,
    since a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(WORK_DIR_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {WORK_DIR_CONF} to a shared folder before running accessflow jobs")
        configured = tempfile.mkdtemp(prefix="accessflow-work-")
        spark.conf.set(WORK_DIR_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(configured, "checkpoints"))
    return configured


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where a result is read several times and must stay the same across
    reads (a pending-request snapshot), or where a long lineage should not be
    recomputed after an executor is lost.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_reread(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    Like ``cut_lineage``, but Spark knows the size of the result, can prune its
    columns, and adaptive joins over it start from measured sizes.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
