"""Jobs that set up the business tables in the catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from accessflow.session import new_run_dir
from accessflow.sources import tables

# Catalog database of the jobs; each run gets one of its own, so no live table is dropped.
DATABASE_PREFIX = "accessflow_tables"
TABLES = list(tables.BUSINESS_SCHEMAS)


def _create_tables(spark: SparkSession, database: str | None) -> str:
    """Reset the five tables in ``database``, by default a new one; returns its name."""
    run_dir = new_run_dir(spark, "business-tables")
    database = database or f"{DATABASE_PREFIX}_{run_dir.rsplit('-', 1)[1]}"
    tables.create_database(spark, database, os.path.join(run_dir, "database"))
    for name in TABLES:
        tables.reset_table(spark, database, name, os.path.join(run_dir, name))
    return database


def _load_all(spark: SparkSession, data_dir: str, database: str) -> None:
    for name in TABLES:
        tables.load_if_empty(spark, f"`{database}`.`{name}`",
                             tables.read_table(spark, data_dir, name))


def business_tables_setup(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Drop and create the five tables, then load each only when empty (twice).

    The tables live in a fresh folder of the work folder; dropping a table
    removes it from the catalog and leaves earlier files alone. The second
    load finds every table filled and inserts nothing. Name a ``database`` to reset
    its tables; without one a new database is made.
    """
    database = _create_tables(spark, database)
    _load_all(spark, data_dir, database)
    _load_all(spark, data_dir, database)
    return tables.table_row_counts(spark, database, TABLES)


def table_load_if_empty(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the given rows into existing tables by position, only when empty."""
    database = _create_tables(spark, database)
    for _ in range(2):
        _load_all(spark, data_dir, database)
    return tables.table_row_counts(spark, database, TABLES)
