"""The request store: append-only Parquet tables below one folder.

* ``requests``: all accepted requests, written only by the intake;
* ``rejects``: rejected records with their reason, written only by the intake;
* ``completions``: status writes of the fulfilment, each naming the request it
  answers, appended only after the delivery was written;
* ``status_writes``: status writes that other programs made;
* ``state``: versions of the compacted state (see ``sources.state_table``).

Appends never rewrite earlier files, so a crash leaves either a complete file
set or nothing new, and a repeated batch only adds rows that collapse on read
(same message position, same record position). ``refresh`` folds what was appended
since the last version into a new one; ``state`` and ``lookup`` read the newest
version and the records appended since.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.operators import state as st
from accessflow.sources.messages import POSITION
from accessflow.sources.state_table import KEYS_PER_FILE, StateTable, path_exists

REJECT_SCHEMA = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING, "
                 "reason STRING")


class RequestStore:
    """Append-only request history, rejects and completions in ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys_per_file: int = KEYS_PER_FILE):
        self.spark = spark
        self.root = root
        self.state_table = StateTable(spark, self.path("state"), keys_per_file)

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _read(self, table: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    # -- writes -------------------------------------------------------------

    def append_requests(self, rows: DataFrame) -> bool:
        """Append every accepted request of ``rows``; skip when there is none.

        ``rows`` is in the state layout (``state.request_rows``). The history
        keeps all messages, also those that a newer one replaces; the latest per
        key is taken on read and by ``compact``.
        """
        if rows.isEmpty():
            return False
        rows.write.mode("append").parquet(self.path("requests"))
        return True

    def append_rejects(self, rejects: DataFrame) -> bool:
        out = rejects.select(*POSITION, "timestamp", "value", "reason")
        if out.isEmpty():
            return False
        out.write.mode("append").parquet(self.path("rejects"))
        return True

    def append_completions(self, completions: DataFrame) -> None:
        st.normalize_writes(completions).write.mode("append").parquet(self.path("completions"))

    def append_status_writes(self, writes: DataFrame) -> None:
        """Take over status writes that another program made."""
        st.normalize_writes(writes).write.mode("append").parquet(self.path("status_writes"))

    # -- reads --------------------------------------------------------------

    def request_rows(self) -> DataFrame:
        return self._read("requests", st.REQUEST_ROW_SCHEMA)

    def rejects(self) -> DataFrame:
        """Rejected records, each once even if a batch was written twice."""
        return self._read("rejects", REJECT_SCHEMA).dropDuplicates(POSITION)

    def completions(self) -> DataFrame:
        return self._read("completions", st.WRITE_SCHEMA)

    def writes(self, external: DataFrame | None = None) -> DataFrame:
        """All status writes: this store's completions, those taken over and ``external`` ones."""
        own = self.completions().unionByName(self._read("status_writes", st.WRITE_SCHEMA))
        if external is None:
            return own
        return st.normalize_writes(external).unionByName(own)

    def latest_requests(self) -> DataFrame:
        return st.latest_request_per_key(self.request_rows())

    # -- the compacted state --------------------------------------------------

    def _records(self, folded: set[str]) -> tuple[DataFrame, list[str]]:
        """Summaries of all records outside the ``folded`` files, and the files read."""
        parts, files = [], []
        for table, schema in (("requests", st.REQUEST_ROW_SCHEMA), ("completions", st.WRITE_SCHEMA),
                              ("status_writes", st.WRITE_SCHEMA)):
            new = [file for file in self._read(table, schema).inputFiles() if file not in folded]
            files += new
            parts.append(self.spark.read.schema(schema).parquet(*new) if new
                         else self.spark.createDataFrame([], schema))
        requests, completions, taken_over = parts
        return st.key_summaries(requests, completions.unionByName(taken_over)), files

    def refresh(self) -> None:
        """Fold the records appended since the newest version of the state into a new one.

        Reads that version and the new files only. Without new files nothing is written.
        """
        version = self.state_table.newest()
        records, files = self._records(version.folded)
        if files:
            self.state_table.write(st.merge_summaries(version.rows().unionByName(records)),
                                   version, files)

    def _newest_summaries(self, keys: DataFrame | None = None) -> DataFrame:
        version = self.state_table.newest()
        known, (records, files) = version.rows(keys), self._records(version.folded)
        if keys is not None:
            records = records.join(keys, "rowkey", "left_semi")
        # Without newer records every key has one row already.
        return st.merge_summaries(known.unionByName(records)) if files else known

    def state(self, external_writes: DataFrame | None = None) -> DataFrame:
        """The current state from the newest version and the records appended since."""
        summaries = self._newest_summaries()
        if external_writes is not None:
            no_requests = self.spark.createDataFrame([], st.REQUEST_ROW_SCHEMA)
            summaries = st.merge_summaries(summaries.unionByName(
                st.key_summaries(no_requests, external_writes)))
        return st.summarised_state(summaries)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The current state of the listed keys; files whose key range holds none are not read.

        ``keys`` has a column ``rowkey``. Keys match as exact strings; null, repeated and
        unknown ones give no row of their own.
        """
        listed = keys.where(F.col("rowkey").isNotNull()).select("rowkey").distinct()
        return st.summarised_state(self._newest_summaries(listed))

    def compact(self, target: str, external_writes: DataFrame | None = None) -> DataFrame:
        """Write the current state to a new folder ``target`` and read it back.

        ``target`` must not exist yet: compaction never replaces files. Readers
        switch to the new folder once it is complete.

        The state has one row per key, so range partitioning on the key gives
        balanced files with disjoint key ranges; a lookup by key then skips
        files by their min/max statistics.
        """
        state = self.state(external_writes)
        (state.repartitionByRange("rowkey").sortWithinPartitions("rowkey")
         .write.mode("errorifexists").parquet(target))
        return self.spark.read.parquet(target)


def completion_rows(answered: DataFrame, written_at=None) -> DataFrame:
    """Status writes ``completed`` for answered pending requests (state layout)."""
    at = written_at if written_at is not None else F.current_timestamp()
    return answered.select(
        "rowkey", F.lit("completed").alias("status"), at.alias("written_at"),
        F.col("msg_timestamp").alias("answers_timestamp"),
        F.col("msg_partition").alias("answers_partition"),
        F.col("msg_offset").alias("answers_offset"))
