"""Bringing a stored warehouse up to date with the loads since its last run.

A run reads only raw records newer than the stored silver table and leaves the tables as
if they had been refreshed after each load.  Below the warehouse folder every table has
one folder per run:

- ``vessels``: per vessel its newest message with position and status, and the last
  destination that it declared in a usable form
- ``ships``: the ships of each vessel, from its last load that named any
- ``silver``: the records added by each run; all folders together are the table
- ``gold``: the current state of every vessel

A run is complete once its folder in ``runs`` is written.  A run that fails before that
is done again from the tables of the run before it, which no run changes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import upsert_by_key
from tidewater.plans import bronze, gold as gold_plan, silver as silver_plan, staging
from tidewater.plans.records import newest_messages
from tidewater.plans.staging import DEFAULT_AS_OF, STG_JOINS_COLUMNS
from tidewater.sources.tables import Lookups

# Loads start every half hour.
LOAD_SECONDS = 1800

DESTINATION_COLUMNS = ["destination", "eta", "eta_month", "eta_day", "eta_hour", "eta_minute", "eta_timestamp"]


def _vessels(loads: DataFrame, as_of: dt.date) -> DataFrame:
    """Each vessel's message of its last load, with the last destination of any load."""
    per_load = newest_messages(loads, as_of, by=["load"])
    message = [c for c in per_load.columns if c not in ("load", "user_id", *DESTINATION_COLUMNS)]
    last = per_load.groupBy("user_id").agg(
        F.max_by(F.struct(*message), "load").alias("__message"),
        F.max_by(F.struct(*DESTINATION_COLUMNS), F.when(F.col("destination").isNotNull(), F.col("load"))).alias("__declared"),
    )
    return last.select("user_id", "__message.*", "__declared.*")


def _ships(loads: DataFrame) -> DataFrame:
    """Each vessel's named ships in its last load that has any."""
    ships = staging.stg_ships(bronze.bronze_ships(loads, by=["load"]), by=["load"])
    newest = F.rank().over(Window.partitionBy("user_id").orderBy(F.col("load").desc()))
    return ships.withColumn("__rank", newest).where("__rank = 1").drop("__rank", "load", "extracted_at")


def _keep_destinations(vessels: DataFrame, stored: DataFrame) -> DataFrame:
    """Vessels that declare no destination keep the stored one."""
    earlier = stored.select("user_id", F.struct(*DESTINATION_COLUMNS).alias("__earlier"))
    kept = {
        c: F.when(F.col("destination").isNotNull(), F.col(c)).otherwise(F.col("__earlier")[c]) for c in DESTINATION_COLUMNS
    }
    return vessels.join(earlier, "user_id", "left").withColumns(kept).drop("__earlier")


def catch_up(raw: DataFrame, lookups: Lookups, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add the loads of ``raw`` that the warehouse in folder ``root`` has not seen; returns gold.

    How loads are spread over calls changes nothing, as long as each call holds whole
    loads.  Without new records the stored gold table comes back unchanged.
    """
    spark = raw.sparkSession

    def path(table: str, run: int) -> str:
        return os.path.join(root, table, f"run={run}")

    def store(df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path(table, run))
        return spark.read.parquet(path(table, run))

    def stored(table: str) -> DataFrame:
        return spark.read.parquet(path(table, run - 1))

    # Run 0 stands for the warehouse without any record.
    spark.range(1).select(F.lit(None).cast("long").alias("mark")).write.mode("ignore").parquet(path("runs", 0))
    runs = spark.read.schema("mark long, run int").parquet(os.path.join(root, "runs"))
    last = runs.orderBy(F.col("run").desc()).first()
    run = last["run"] + 1

    new = raw.where(F.col("UserID").isNotNull() & F.col("extracted_at").isNotNull())
    if last["mark"] is not None:
        new = new.where(F.col("extracted_at") > F.timestamp_micros(F.lit(last["mark"])))
    if run > 1 and new.isEmpty():
        return stored("gold")

    loads = new.withColumn("load", F.floor(F.unix_seconds("extracted_at") / F.lit(LOAD_SECONDS)))
    vessels, ships = _vessels(loads, as_of), _ships(loads)
    if run > 1:
        vessels = upsert_by_key(stored("vessels"), _keep_destinations(vessels, stored("vessels")), "user_id")
        ships = upsert_by_key(stored("ships"), ships, "user_id")
    vessels, ships = store(vessels, "vessels"), store(ships, "ships")

    changed = vessels
    if last["mark"] is not None:
        changed = vessels.where(F.col("extracted_at") > F.timestamp_micros(F.lit(last["mark"])))
    joined = changed.join(ships, "user_id", "left").select(*STG_JOINS_COLUMNS)
    enriched = silver_plan.silver_enriched(joined, lookups.ship_types, lookups.mid_countries)
    ports = silver_plan.build_ports(lookups.port_codes)
    silver = store(silver_plan.silver(enriched, ports, lookups.country_codes, lookups.nav_statuses), "silver")

    gold = gold_plan.gold(silver)
    if run > 1:
        gold = stored("gold").join(silver.select("user_id"), "user_id", "left_anti").unionByName(gold)
    gold = store(gold.select(*gold_plan.GOLD_COLUMNS), "gold")
    mark = silver.agg(F.coalesce(F.max(F.unix_micros("extracted_at")), F.lit(last["mark"]).cast("long")).alias("mark"))
    mark.write.mode("overwrite").parquet(path("runs", run))
    return gold
