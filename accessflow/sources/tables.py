"""Business tables: schemas, loading by name, catalog setup and guarded loads.

The service keeps five business tables (clients, drivers, rides, cars and car
ownership periods) plus two operational ones (the request message log and the
status writes of earlier exports). Each is one Parquet dataset named after the
table below a data folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and types of the business tables, in stored order.
BUSINESS_SCHEMAS: dict[str, str] = {
    "client": "clientID STRING, email STRING, second_name STRING, first_name STRING",
    "driver": ("driverID STRING, email STRING, second_name STRING, first_name STRING, "
               "driver_licence_ISS STRING, driver_licence_EXP STRING"),
    "ride": ("driverID STRING, clientID STRING, amount INT, duration STRING, distance FLOAT, "
             "send_request_time STRING, ride_start_time STRING"),
    "cars": ("carID STRING, registration_number STRING, type STRING, seats_number INT, "
             "region STRING, colour STRING, country STRING"),
    "driver_cars_mapping": ("carID STRING, driverID STRING, belonging_from STRING, "
                            "belonging_until STRING"),
}

# Earlier status writes of the export job (the request table's status column).
STATUS_UPDATE_SCHEMA = "rowkey STRING, status STRING, written_at TIMESTAMP"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` below ``data_dir``, aliased by its bare name.

    The alias lets join conditions and column lists refer to ``name.column``,
    as export specs do (``ride.driverID = driver.driverID``).
    """
    schema = BUSINESS_SCHEMAS.get(name)
    if name == "status_updates":
        schema = STATUS_UPDATE_SCHEMA
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name)).alias(name)


def catalog_table_scan(spark: SparkSession, name: str, data_dir: str | None = None) -> DataFrame:
    """Scan a business table by name: from the catalog, or from ``data_dir``.

    Columns keep their names, order, types and values; rows are not
    deduplicated. The result is aliased so that ``name.column`` resolves.
    """
    if data_dir is None:
        bare = name.split(".")[-1]
        return spark.table(name).alias(bare)
    return read_table(spark, data_dir, name)


@dataclass(frozen=True)
class BusinessTables:
    """The five business tables, each aliased by its bare name."""

    client: DataFrame
    driver: DataFrame
    ride: DataFrame
    cars: DataFrame
    driver_cars_mapping: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "client": self.client,
            "driver": self.driver,
            "ride": self.ride,
            "cars": self.cars,
            "driver_cars_mapping": self.driver_cars_mapping,
        }

    def emptied(self) -> BusinessTables:
        """The same tables without rows, to try a plan on."""
        return BusinessTables(**{name: table.sparkSession.createDataFrame([], table.schema).alias(name)
                                 for name, table in self.by_name().items()})


def load_business_tables(spark: SparkSession, data_dir: str) -> BusinessTables:
    return BusinessTables(**{name: read_table(spark, data_dir, name) for name in BUSINESS_SCHEMAS})


def read_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_updates")


# --- catalog setup ---------------------------------------------------------


def reset_table(spark: SparkSession, database: str, name: str, location: str) -> None:
    """Drop ``database.name`` if present and create it empty, stored as Parquet."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({BUSINESS_SCHEMAS[name]}) "
        f"USING parquet LOCATION '{location}'")


def load_if_empty(spark: SparkSession, qualified_name: str, rows: DataFrame) -> bool:
    """Insert ``rows`` by column position, but only when the table has no rows.

    Returns whether rows were inserted. The emptiness check reads at most one
    row, so it costs the same on an empty and a large table.
    """
    if not spark.table(qualified_name).isEmpty():
        return False
    rows.write.insertInto(qualified_name)
    return True


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def table_row_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``, counted in one job."""
    parts = [spark.table(f"`{database}`.`{n}`").select(F.lit(n).alias("table_name"))
             for n in names]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
