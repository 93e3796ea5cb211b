"""The compacted request state, as versions of a key-sorted table.

Each version is a folder with two parts. ``rows`` holds one mergeable summary per
key (see ``operators.state.key_summaries``), sorted by key over all files, so every
file covers a key range of its own. ``contents`` is written last and makes the
version valid: it lists the key range of each file, and the files of appended
records that the version has taken in. Versions are never changed; a reader keeps
the one it started with, and versions that no reader needs can be removed.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.operators.state import SUMMARY_SCHEMA

# Keys per file: small enough that a lookup of few keys reads little.
KEYS_PER_FILE = 250_000
CONTENTS_SCHEMA = "kind STRING, file STRING, first_key STRING, last_key STRING"


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    files, folder = _file_system(spark, path)
    return files.exists(folder)


def _child_names(spark: SparkSession, path: str) -> list[str]:
    files, folder = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []


@dataclass(frozen=True)
class StateVersion:
    """One version; number 0 is the empty state before the first."""

    spark: SparkSession
    number: int = 0
    # Key range and name of each file of rows, in key order.
    ranges: list[tuple[str, str, str]] = field(default_factory=list)
    folded: set[str] = field(default_factory=set)

    def files_with(self, keys: DataFrame) -> list[str]:
        """Files whose key range holds one of ``keys``; at most all file names reach the driver."""
        firsts, lasts = [r[0] for r in self.ranges], [r[1] for r in self.ranges]

        def place(batch: pd.Series) -> pd.Series:
            found = (bisect_right(firsts, key) - 1 for key in batch)
            return pd.Series([at if at >= 0 and key <= lasts[at] else None for at, key in zip(found, batch)],
                             dtype="Int64")

        place_of = F.pandas_udf(place, "long")
        places = keys.select(place_of("rowkey").alias("at")).where(F.col("at").isNotNull()).distinct()
        return [self.ranges[row["at"]][2] for row in places.collect()]

    def rows(self, keys: DataFrame | None = None) -> DataFrame:
        """All summaries, or those of the listed distinct keys."""
        files = [r[2] for r in self.ranges] if keys is None or not self.ranges else self.files_with(keys)
        if not files:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        rows = self.spark.read.schema(SUMMARY_SCHEMA).parquet(*files)
        return rows if keys is None else rows.join(keys, "rowkey", "left_semi")


class StateTable:
    """All versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys_per_file: int = KEYS_PER_FILE):
        self.spark, self.root, self.keys_per_file = spark, root, keys_per_file

    def _path(self, number: int, part: str) -> str:
        return os.path.join(self.root, f"version-{number:010d}", part)

    def _numbers(self) -> list[int]:
        return sorted(int(name.rsplit("-", 1)[1]) for name in _child_names(self.spark, self.root))

    def newest(self) -> StateVersion:
        """The newest complete version; a version without ``contents`` was never finished."""
        number = next((n for n in reversed(self._numbers())
                       if path_exists(self.spark, self._path(n, "contents/_SUCCESS"))), None)
        if number is None:
            return StateVersion(self.spark)
        contents = self.spark.read.schema(CONTENTS_SCHEMA).parquet(self._path(number, "contents")).collect()
        ranges = sorted((r["first_key"], r["last_key"], r["file"]) for r in contents if r["kind"] == "rows")
        return StateVersion(self.spark, number, ranges, {r["file"] for r in contents if r["kind"] == "folded"})

    def write(self, summaries: DataFrame, before: StateVersion, new_files: list[str]) -> None:
        """Write the version that follows ``before`` and has taken in ``new_files``."""
        number = max([0, *self._numbers()]) + 1
        rows = self._path(number, "rows")
        (summaries.repartitionByRange("rowkey").sortWithinPartitions("rowkey")
         .write.option("maxRecordsPerFile", self.keys_per_file).mode("errorifexists").parquet(rows))
        ranges = (self.spark.read.schema(SUMMARY_SCHEMA).parquet(rows)
                  .groupBy(F.col("_metadata.file_path").alias("file"))
                  .agg(F.min("rowkey").alias("first_key"), F.max("rowkey").alias("last_key"))
                  .select(F.lit("rows").alias("kind"), "file", "first_key", "last_key"))
        folded = self.spark.createDataFrame(
            [("folded", file, None, None) for file in sorted(before.folded | set(new_files))], CONTENTS_SCHEMA)
        ranges.unionByName(folded).coalesce(1).write.mode("errorifexists").parquet(self._path(number, "contents"))
