"""Jobs running the data-quality assertions of the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality_report
from tidewater.operators.quality import (
    check_between,
    check_eta_clock,
    check_not_null,
    check_pattern,
    check_unique,
)
from tidewater.plans.chain import Chain
from tidewater.plans.refresh import layer_checks
from tidewater.sources.tables import read_table

# Inclusive plausible ranges of the wide bronze table: column -> (name, low, high).
COORDINATE_RANGES = {
    "Latitude": ("latitude", -90.0, 90.0),
    "Longitude": ("longitude", -180.0, 180.0),
    "Sog": ("speed_over_ground", 0.0, 300.0),
}


def gold_not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = Chain.from_tables(spark, tables_dir).gold
    return check_not_null(gold, ["unique_row_id", "user_id"], ["user_id", "unique_row_id"])


def unique_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of gold's row id and of the MID lookup key."""
    gold = Chain.from_tables(spark, tables_dir).gold
    mids = read_table(spark, tables_dir, "mid_countries")
    parts = [
        ("gold", "unique_row_id", check_unique(gold, "unique_row_id")),
        ("mid_countries", "mid", check_unique(mids, "mid")),
    ]
    out = None
    for table, column, rows in parts:
        shaped = rows.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            "occurrences",
        )
        out = shaped if out is None else out.unionByName(shaped)
    return out


def coordinate_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = Chain.from_tables(spark, tables_dir).bronze_wide
    hits = check_between(wide, COORDINATE_RANGES, "UserID")
    return hits.withColumnRenamed("UserID", "user_id")


def eta_clock_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    dest = Chain.from_tables(spark, tables_dir).bronze_destinations
    bad = check_eta_clock(dest, F.col("eta.Hour"), F.col("eta.Minute"))
    return bad.select(
        "user_id", F.col("eta.Hour").alias("eta_hour"), F.col("eta.Minute").alias("eta_minute")
    )


def eta_pattern_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    dest = Chain.from_tables(spark, tables_dir).bronze_destinations
    bad = check_pattern(dest, F.col("eta.estimatedTime"))
    return bad.select("user_id", F.col("eta.estimatedTime").alias("estimated_time"))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every layer assertion with its failure count and whether it passed."""
    chain = Chain.from_tables(spark, tables_dir)
    tables = {
        name: getattr(chain, name)
        for name in ("silver", "stg_destinations", "stg_messages", "stg_status",
                     "stg_positions", "stg_ships", "ports", "gold")
    }
    return quality_report(layer_checks(tables))
