"""Shared inputs of the jobs: tables of one data folder and the derived state."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.operators import intake, state
from accessflow.session import cut_lineage
from accessflow.sources import tables
from accessflow.sources.messages import read_messages
from accessflow.sources.store import RequestStore


class Inputs:
    """Lazily built DataFrames over the tables below ``data_dir``.

    ``store`` adds the completions written by this library's fulfilment to the
    external status writes, so that a request answered here is no longer
    pending for later runs. With ``requests_from_store`` the requests are read
    from the store the intake wrote instead of
    parsing the whole message log again, which is how scheduled exports run
    next to a continuous intake.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: RequestStore | None = None,
                 requests_from_store: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store
        self.requests_from_store = requests_from_store and store is not None

    @cached_property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, tables.table_path(self.data_dir, "request_messages"))

    @cached_property
    def status_updates(self) -> DataFrame:
        return tables.read_status_updates(self.spark, self.data_dir)

    @cached_property
    def tables(self) -> tables.BusinessTables:
        return tables.load_business_tables(self.spark, self.data_dir)

    def accepted(self, distinct: bool = True) -> DataFrame:
        """Accepted messages (position, record time, four fields)."""
        return intake.accepted_messages(self.messages, distinct=distinct)

    def request_rows(self) -> DataFrame:
        """Keyed accepted messages in the state layout; copies need no removal."""
        if self.requests_from_store:
            return self.store.request_rows()
        return state.request_rows(intake.request_keying(self.accepted(distinct=False)))

    def writes(self) -> DataFrame:
        if self.store is None:
            return self.status_updates
        return self.store.writes(self.status_updates)

    def state(self) -> DataFrame:
        if self.requests_from_store:
            return self.store.state(self.status_updates)
        return state.request_state(self.request_rows(), self.writes())

    def latest_requests(self) -> DataFrame:
        return state.latest_request_per_key(self.request_rows())

    def pending(self) -> DataFrame:
        return state.pending_requests(self.state())

    @cached_property
    def pending_snapshot(self) -> DataFrame:
        """The pending requests, materialised once (lineage cut in the work folder).

        Jobs that export both roles read the message log once through this
        snapshot instead of once per role.
        """
        return cut_lineage(self.pending())

    def pending_of(self, role: str) -> DataFrame:
        return self.pending_snapshot.where(F.col("role") == F.lit(role))
