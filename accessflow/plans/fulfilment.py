"""Fulfilment: deliver each pending subject's export, then complete the request.

One run works in its own folder:

1. snapshot the pending requests of the role (written and read back, so every
   later step sees the same set);
2. build the export from the snapshot and check it has the key and contact
   columns before anything is written;
3. write the records of every delivery, grouped by recipient, without the
   contact columns, and one letter per delivery;
4. only then append completions to the request store, derived from the
   letters actually written (each written after all records). Each
   completion names the request it answers.

A run that stops before step 4 has completed nothing; running again delivers
again (a delivery may be repeated, never lost). A run with nothing pending
stops after its snapshot, so a second run right after a finished one writes
no delivery.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from accessflow.operators import delivery as dl
from accessflow.operators import export as ex
from accessflow.operators.state import pending_of_role, pending_requests
from accessflow.plans import exports as xp
from accessflow.session import write_and_reread
from accessflow.sources.state_table import path_exists
from accessflow.sources.store import RequestStore, completion_rows
from accessflow.sources.tables import BusinessTables

log = logging.getLogger(__name__)

SPREAD = "_spread"
# Far more than one subject has files, yet small enough to take little room beside each row.
SPREAD_VALUES = 1 << 15
# JSON lines repeat every field name and id in each record, so they shrink to a
# fraction even at the fastest level.
RECORD_FORMAT_OPTIONS = {"ignoreNullFields": "false", "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def delivered_rows(export: DataFrame, contact: Sequence[str] = ex.CONTACT_COLUMNS) -> DataFrame:
    """Delivered rows with a small hash of each, which orders the rows of one subject.

    It is cheap to read once stored, so choosing file borders does not read whole rows.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in export.columns]), F.lit(SPREAD_VALUES)).cast("int")
    return dl.deliverable(export, contact[0]).withColumn(SPREAD, spread)


def write_records(export: DataFrame, key: str, path: str,
                  contact: Sequence[str] = ex.CONTACT_COLUMNS, gathered: bool = False) -> None:
    """Write delivered records as compressed JSON lines, each recipient's rows together.

    Rows are range-partitioned on the key plus a hash of the row and
    sorted by key and address, so files are balanced even when one recipient owns a
    large share of the rows (its rows spread over consecutive files), and each
    file holds whole runs of a recipient. The long delivery id is only added then.
    Nulls are written as JSON null and strings are kept byte for byte. ``export``
    may be stored ``delivered_rows``. With ``gathered`` it has each recipient's rows
    together already, so they are only sorted where they are.
    """
    address = contact[0]
    columns = [c for c in export.columns if c not in (SPREAD, *contact)]
    if gathered:
        rows = dl.deliverable(export, address).select(*columns, address)
    else:
        rows = export if SPREAD in export.columns else delivered_rows(export, contact)
        rows = rows.select(*columns, address, SPREAD).repartitionByRange(key, SPREAD)
    ordered = rows.sortWithinPartitions(key, address)
    (dl.with_delivery_id(ordered, key, address).select(dl.DELIVERY_ID, *columns)
     .write.options(**RECORD_FORMAT_OPTIONS).mode("errorifexists").json(path))


def write_letters(export: DataFrame, key: str, path: str,
                  contact: Sequence[str] = ex.CONTACT_COLUMNS) -> None:
    """Write one letter per delivery; the contact columns get their usual names."""
    named = export.select(key, *[F.col(c).alias(usual) for c, usual in zip(contact, ex.CONTACT_COLUMNS)])
    letters = dl.recipient_letters(dl.recipient_names(named, key), key)
    (dl.with_delivery_id(letters, key)
     .write.options(**RECORD_FORMAT_OPTIONS).mode("errorifexists").json(path))


def read_records(spark: SparkSession, path: str, export_schema: str) -> DataFrame:
    return spark.read.schema(f"{dl.DELIVERY_ID} STRING, {export_schema}").json(path)


def read_letters(spark: SparkSession, path: str, key: str) -> DataFrame:
    schema = (f"{key} STRING, email STRING, first_name STRING, second_name STRING, letter STRING, "
              f"{dl.DELIVERY_ID} STRING")
    return spark.read.schema(schema).json(path)


def record_schema(export: DataFrame) -> str:
    kept = [f for f in export.schema.fields if f.name not in ex.CONTACT_COLUMNS]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)


def delivery_files(spark: SparkSession, run_dir: str, key: str) -> DataFrame:
    """Index a run: ``key, email, rows, files`` of each delivery, written as ``index``.

    ``files`` lists the record files that hold rows of the delivery, so a mailer reads
    those alone (``read_delivery``). Only the delivery id of each record is read. A run
    that delivered nothing has an empty index.
    """
    schema = f"{key} STRING, email STRING, {dl.DELIVERY_ID} STRING, rows BIGINT, files ARRAY<STRING>"
    records, index = os.path.join(run_dir, "records"), os.path.join(run_dir, "index")
    if not path_exists(spark, records):
        return spark.createDataFrame([], schema)
    per_file = (spark.read.schema(f"{dl.DELIVERY_ID} STRING").json(records)
                .groupBy(dl.DELIVERY_ID, F.col("_metadata.file_path").alias("file"))
                .agg(F.count(F.lit(1)).alias("rows")))
    found = per_file.groupBy(dl.DELIVERY_ID).agg(F.sum("rows").alias("rows"),
                                                 F.sort_array(F.collect_list("file")).alias("files"))
    letters = read_letters(spark, os.path.join(run_dir, "letters"), key)
    (letters.select(key, "email", dl.DELIVERY_ID).join(found, dl.DELIVERY_ID)
     .select(key, "email", dl.DELIVERY_ID, "rows", "files").write.mode("errorifexists").parquet(index))
    return spark.read.schema(schema).parquet(index)


def read_delivery(spark: SparkSession, delivery: Row, record_schema: str) -> DataFrame:
    """All records of one delivery, given its row of the index; no other file is read."""
    records = spark.read.schema(f"{dl.DELIVERY_ID} STRING, {record_schema}").json(delivery["files"])
    return records.where(F.col(dl.DELIVERY_ID) == delivery[dl.DELIVERY_ID]).drop(dl.DELIVERY_ID)


def fulfil(spark: SparkSession, *, role: str, key: str, state: DataFrame,
           build_export: Callable[[DataFrame], DataFrame], reachable: DataFrame,
           store: RequestStore, run_dir: str, stop_before_completions: bool = False,
           build_subjects: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run one fulfilment for ``role``; returns the completions it appended.

    ``build_subjects`` is explained at ``deliver``.

    Pending requests whose key is not in ``reachable`` (an unknown id, or no
    address) cannot be served. They stay pending and are left out before the
    export is built, so a run that has only those reads no rides.
    """
    pending = pending_of_role(state, role).join(reachable, "rowkey", "left_semi")
    return deliver(spark, name=role, key=key, pending=pending, build_export=build_export, store=store,
                   run_dir=run_dir, stop_before_completions=stop_before_completions,
                   build_subjects=build_subjects)


def fulfil_spec(spark: SparkSession, spec: ex.ExportSpec, tables: BusinessTables, state: DataFrame,
                store: RequestStore, run_dir: str) -> DataFrame:
    """Deliver and complete the requests of any export spec; returns the run's ``delivery_files``.

    The spec's join chain runs over empty tables first: an export without its key,
    address or name columns fails there, before anything is read or written.
    """
    dry_run = xp.export_from_spec(spec, tables.emptied(), spark.createDataFrame([], state.schema))
    ex.require_columns(dry_run, [spec.key, *spec.contact])
    known = tables.by_name()[spec.subject_table].select(F.col(spec.key).alias("rowkey"))
    pending = pending_requests(state, spec.request_filter).join(known, "rowkey", "left_semi")
    deliver(spark, name=spec.subject_table, key=spec.key, pending=pending, contact=spec.contact, store=store,
            run_dir=run_dir, build_export=lambda snapshot: xp.export_from_spec(spec, tables, snapshot))
    return delivery_files(spark, run_dir, spec.key)


def deliver(spark: SparkSession, *, name: str, key: str, pending: DataFrame,
            build_export: Callable[[DataFrame], DataFrame], store: RequestStore, run_dir: str,
            contact: Sequence[str] = ex.CONTACT_COLUMNS, stop_before_completions: bool = False,
            build_subjects: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Export, deliver and complete the ``pending`` requests; returns the completions.

    With ``build_subjects``, that function stores the subject rows of the requests, and
    ``build_export`` gets those. Its export must have each of them at least once, with
    the contact columns unchanged, and the rows of each subject together.
    """
    snapshot_path = os.path.join(run_dir, "pending")
    pending.write.mode("errorifexists").parquet(snapshot_path)
    snapshot = spark.read.parquet(snapshot_path)
    if snapshot.isEmpty():
        log.info("fulfilment %s: nothing pending, no export built", name)
        return spark.createDataFrame([], "rowkey STRING, status STRING")

    gathered = build_subjects is not None
    subjects = build_subjects(snapshot) if gathered else snapshot
    export = build_export(subjects)
    ex.require_columns(export, [key, *contact])
    # Stored, the export outlives a lost executor. A gathered one feeds the records alone, as
    # its subjects, which are far fewer rows, tell the letters. Any other one also feeds the
    # range sampling and the letters, which read only their columns.
    rows = dl.deliverable(export, contact[0]).drop(*contact[1:]) if gathered else delivered_rows(export, contact)
    export = write_and_reread(rows, f"{name}-export")
    write_records(export, key, os.path.join(run_dir, "records"), contact, gathered)
    letters_path = os.path.join(run_dir, "letters")
    write_letters(subjects if gathered else export, key, letters_path, contact)
    letters = read_letters(spark, letters_path, key)
    log.info("fulfilment %s: %d letters written", name, letters.count())

    completions_path = os.path.join(run_dir, "completions")
    if stop_before_completions:
        return spark.createDataFrame([], "rowkey STRING, status STRING")
    # A letter is written only after all records were, so the letters (one
    # per delivery, far fewer than records) tell which subjects were served.
    delivered = letters.select(F.col(key).alias("rowkey")).distinct()
    answered = snapshot.join(delivered, "rowkey", "left_semi")
    completion_rows(answered).write.mode("errorifexists").parquet(completions_path)
    appended = spark.read.parquet(completions_path)
    store.append_completions(appended)
    log.info("fulfilment %s: %d requests completed", name, appended.count())
    return appended.select("rowkey", "status")
