"""Reading the stored tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of a warehouse folder, one Parquet dataset each.
TABLES = (
    "ais_frames",
    "raw_vessel_records",
    "mid_countries",
    "country_codes",
    "nav_statuses",
    "ship_types",
    "port_codes",
    "port_code_lines",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None, key: str | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores).

    A table stored as few large row groups scans in few tasks, and every
    row-wise step before the first shuffle (JSON parsing of frames) would
    run in those tasks alone.  Spark may plan more tasks than there are row
    groups, but the others stay empty, so the files are counted: a table
    stored as many files scans in many tasks, and then this adds nothing.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= target:
        return df
    # Hashing a key is deterministic on retry without the sort that
    # round-robin repartitioning needs.
    return df.repartition(target, key) if key else df.repartition(target)


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed frames, spread so that parsing runs on every core."""
    return spread(read_table(spark, tables_dir, "ais_frames"), key="seq")


class Lookups:
    """The lookup tables of a warehouse folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def ship_types(self) -> DataFrame:
        return self._read("ship_types")

    @property
    def mid_countries(self) -> DataFrame:
        return self._read("mid_countries")

    @property
    def country_codes(self) -> DataFrame:
        return self._read("country_codes")

    @property
    def nav_statuses(self) -> DataFrame:
        return self._read("nav_statuses")

    @property
    def port_codes(self) -> DataFrame:
        return self._read("port_codes")
