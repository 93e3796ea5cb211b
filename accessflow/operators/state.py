"""Request state: the latest request per key, overlaid with status writes.

The state is never updated in place. It is a query over two append-only inputs:

* request rows, one per accepted message (or per key and intake batch), with
  the message position ``msg_timestamp, msg_partition, msg_offset``;
* status writes ``rowkey, status, written_at``. Writes made by this library's
  fulfilment also name the message they answer (``answers_*``), so a request
  that arrives while an export runs is not closed by it.

Latest-per-key is a grouped ``max`` over a struct that starts with the message
position. Unlike a window it aggregates partially before the shuffle, so a key
that sends a large share of all messages costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions.timecols import utc_instant

STATE_COLUMNS = ["rowkey", "customerId", "role", "status", "requestDateTime",
                 "msg_timestamp", "msg_partition", "msg_offset"]
REQUEST_ROW_SCHEMA = ("rowkey STRING, customerId STRING, role STRING, status STRING, "
                      "requestDateTime STRING, msg_timestamp TIMESTAMP, msg_partition INT, "
                      "msg_offset BIGINT")
WRITE_COLUMNS = ["rowkey", "status", "written_at", "answers_timestamp", "answers_partition",
                 "answers_offset"]
WRITE_SCHEMA = ("rowkey STRING, status STRING, written_at TIMESTAMP, answers_timestamp TIMESTAMP, "
                "answers_partition INT, answers_offset BIGINT")

# The served roles and the request filter both shipped export specs use.
SERVED_ROLES = ("client", "driver")
PENDING_FILTER = "status = 'new' AND role IN ('client', 'driver')"


def request_rows(keyed: DataFrame) -> DataFrame:
    """Keyed accepted messages in the state's column layout."""
    return keyed.select("rowkey", "customerId", "role", "status", "requestDateTime",
                        F.col("timestamp").alias("msg_timestamp"),
                        F.col("partition").alias("msg_partition"),
                        F.col("offset").alias("msg_offset"))


def latest_request_per_key(rows: DataFrame) -> DataFrame:
    """One row per key: the request with the greatest (timestamp, partition, offset).

    The newer message replaces the older one whole, nulls included; the
    producer's ``requestDateTime`` is never compared. Replayed rows change
    nothing because they carry the same position.
    """
    latest = F.max(F.struct("msg_timestamp", "msg_partition", "msg_offset", "customerId",
                            "role", "status", "requestDateTime")).alias("latest")
    return (rows.groupBy("rowkey").agg(latest)
            .select("rowkey", *[F.col(f"latest.{c}").alias(c) for c in STATE_COLUMNS[1:]]))


def normalize_writes(writes: DataFrame) -> DataFrame:
    """Status writes with the ``answers_*`` columns, null for external writes."""
    types = {"answers_timestamp": "timestamp", "answers_partition": "int",
             "answers_offset": "bigint"}
    cols = [F.col(c) if c in writes.columns else F.lit(None).cast(types[c]).alias(c)
            for c in WRITE_COLUMNS]
    return writes.select(*cols)


def latest_writes_per_key(writes: DataFrame) -> DataFrame:
    """Per key, the latest external write and the latest write naming a message."""
    w = normalize_writes(writes)
    external = F.max(F.when(F.col("answers_timestamp").isNull(),
                            F.struct("written_at", "status"))).alias("ext")
    answering = F.max(F.when(F.col("answers_timestamp").isNotNull(),
                             F.struct("answers_timestamp", "answers_partition", "answers_offset",
                                      "written_at", "status"))).alias("own")
    return w.groupBy("rowkey").agg(external, answering)


def overlay_status(latest: DataFrame, writes_per_key: DataFrame, how: str = "full") -> DataFrame:
    """Combine latest requests with status writes; adds ``updated_at``.

    An external write takes effect when written at or after the request's
    record time; a write of this library when it answers the current request
    (or a later one). Of the effective writes the later one wins. Keys that only
    have writes keep null request fields and the latest write's status.
    """
    return effective_status(latest.join(writes_per_key, "rowkey", how))


def effective_status(j: DataFrame) -> DataFrame:
    """``overlay_status`` for rows that already hold a key's latest request, ``ext`` and ``own``."""
    msg_ts = F.col("msg_timestamp")
    ext_ok = F.col("ext").isNotNull() & (msg_ts.isNull() | (F.col("ext.written_at") >= msg_ts))
    own_ok = F.col("own").isNotNull() & (
        msg_ts.isNull()
        | (F.struct(F.col("own.answers_timestamp"), F.col("own.answers_partition"),
                    F.col("own.answers_offset"))
           >= F.struct(msg_ts, F.col("msg_partition"), F.col("msg_offset"))))
    ext = F.when(ext_ok, F.struct(F.col("ext.written_at").alias("at"), F.col("ext.status").alias("s")))
    own = F.when(own_ok, F.struct(F.col("own.written_at").alias("at"), F.col("own.status").alias("s")))
    chosen = F.greatest(ext, own)
    return j.select(
        "rowkey", "customerId", "role",
        F.when(chosen.isNotNull(), chosen["s"]).otherwise(F.col("status")).alias("status"),
        "requestDateTime", "msg_timestamp", "msg_partition", "msg_offset",
        chosen["at"].alias("updated_at"))


_MESSAGE = ("STRUCT<msg_timestamp: TIMESTAMP, msg_partition: INT, msg_offset: BIGINT, customerId: STRING, "
            "role: STRING, status: STRING, requestDateTime: STRING>")
_EXTERNAL = "STRUCT<written_at: TIMESTAMP, status: STRING>"
_ANSWERING = ("STRUCT<answers_timestamp: TIMESTAMP, answers_partition: INT, answers_offset: BIGINT, "
              "written_at: TIMESTAMP, status: STRING>")
SUMMARY_SCHEMA = f"rowkey STRING, latest {_MESSAGE}, ext {_EXTERNAL}, own {_ANSWERING}"


def key_summaries(rows: DataFrame, writes: DataFrame) -> DataFrame:
    """Requests and status writes as rows that ``merge_summaries`` combines per key."""
    w = normalize_writes(writes)
    named = F.col("answers_timestamp").isNotNull()
    message = F.struct("msg_timestamp", "msg_partition", "msg_offset", "customerId", "role", "status",
                       "requestDateTime")
    requests = rows.select("rowkey", message.cast(_MESSAGE).alias("latest"),
                           F.lit(None).cast(_EXTERNAL).alias("ext"), F.lit(None).cast(_ANSWERING).alias("own"))
    answers = w.select(
        "rowkey", F.lit(None).cast(_MESSAGE).alias("latest"),
        F.when(~named, F.struct("written_at", "status")).cast(_EXTERNAL).alias("ext"),
        F.when(named, F.struct("answers_timestamp", "answers_partition", "answers_offset", "written_at",
                               "status")).cast(_ANSWERING).alias("own"))
    return requests.unionByName(answers)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per key: its latest message and its latest status writes.

    The state of a key depends on nothing else, and each part is a maximum. So
    summaries of any records can be merged in any order, and repeated ones change
    nothing.
    """
    return summaries.groupBy("rowkey").agg(*[F.max(part).alias(part) for part in ("latest", "ext", "own")])


def summarised_state(summaries: DataFrame) -> DataFrame:
    """The current state that merged summaries stand for, row by row."""
    return effective_status(summaries.select("rowkey", "latest.*", "ext", "own")).select(*STATE_COLUMNS)


def request_state(rows: DataFrame, writes: DataFrame) -> DataFrame:
    """The current state: one row per key seen in requests or in status writes."""
    state = overlay_status(latest_request_per_key(rows), latest_writes_per_key(writes), "full")
    return state.select(*STATE_COLUMNS)


def with_later_writes(state: DataFrame, writes: DataFrame) -> DataFrame:
    """A stored state, brought up to date by status writes made since."""
    return overlay_status(state, latest_writes_per_key(writes), "left").select(*STATE_COLUMNS)


def status_update_view(rows: DataFrame, writes: DataFrame) -> DataFrame:
    """Per key with status writes: effective status, when it was written, request fields."""
    state = overlay_status(latest_request_per_key(rows), latest_writes_per_key(writes), "right")
    return state.select("rowkey", "status", "updated_at", "customerId", "role", "requestDateTime")


def pending_requests(state: DataFrame, request_filter: str = PENDING_FILTER) -> DataFrame:
    """Requests selected by a SQL predicate, applied to the latest row per key.

    The stock predicate keeps status exactly ``new`` and the served roles;
    comparisons are case-sensitive and nulls fail.
    """
    return state.where(F.expr(request_filter))


def pending_of_role(state: DataFrame, role: str) -> DataFrame:
    return pending_requests(state).where(F.col("role") == F.lit(role))


def pending_request_count(pending: DataFrame, roles: tuple[str, ...] = SERVED_ROLES) -> DataFrame:
    """One row per served role with its number of pending requests (0 if none)."""
    counts = pending.agg(*[F.count_if(F.col("role") == F.lit(r)).alias(f"n{i}")
                           for i, r in enumerate(roles)])
    pairs = ", ".join(f"'{r}', n{i}" for i, r in enumerate(roles))
    return counts.select(F.expr(f"stack({len(roles)}, {pairs}) AS (role, pending)")).select(
        "role", F.col("pending").cast("bigint").alias("pending"))


def state_as_of(rows: DataFrame, writes: DataFrame, moment: str) -> DataFrame:
    """The state as it stood at a past UTC moment (``yyyy-MM-dd HH:mm:ss``)."""
    t = utc_instant(moment)
    return request_state(rows.where(F.col("msg_timestamp") < t),
                         writes.where(F.col("written_at") < t))


def rename_key(pending: DataFrame, key: str) -> DataFrame:
    """Rename the row key to the subject key name of an export spec."""
    return pending.withColumnRenamed("rowkey", key)
