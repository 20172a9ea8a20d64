"""Jobs over the raw history: daily states, day heat maps, completeness, ETAs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import HashedTable, after_high_water_mark
from tidewater.plans import history
from tidewater.plans.bronze import latest_records
from tidewater.plans.destinations import trade_lanes
from tidewater.plans.silver import build_ports
from tidewater.plans.voyages import port_calls
from tidewater.session import run_folder
from tidewater.sources.tables import Lookups, read_table

# Load time splitting the raw table into an earlier target and later arrivals.
DEFAULT_SPLIT = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_vessel_records")


def daily_vessel_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_vessel_state(_raw(spark, tables_dir))


def heat_map_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.heat_map_by_load_day(history.daily_vessel_state(_raw(spark, tables_dir)))


def heat_map_by_load_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.heat_map_by_load_day_approx(_raw(spark, tables_dir))


def raw_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.raw_field_completeness(_raw(spark, tables_dir))


def ship_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.ship_identity_conflicts(_raw(spark, tables_dir))


def eta_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.eta_timestamps(_raw(spark, tables_dir))


def _split(raw: DataFrame, split: dt.datetime) -> tuple[DataFrame, DataFrame]:
    before = F.col("extracted_at") < F.lit(split)
    return raw.where(before), raw.where(~before)


def upserted_raw(
    spark: SparkSession, tables_dir: str, split: dt.datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Raw records loaded before ``split``, upserted by vessel with the later ones in a stored table."""
    existing, incoming = _split(_raw(spark, tables_dir), split)
    table = HashedTable(spark, os.path.join(run_folder(spark, "upsert"), "records"), "UserID", existing.schema)
    table.create(existing)
    table.upsert(incoming)
    return table.rows().select("raw_id", "UserID", "extracted_at")


def records_after_mark(
    spark: SparkSession, tables_dir: str, split: dt.datetime = DEFAULT_SPLIT
) -> DataFrame:
    """All raw records newer than the latest load time of those before ``split``."""
    raw = _raw(spark, tables_dir)
    target, _ = _split(raw, split)
    return after_high_water_mark(raw, target, "extracted_at").select(
        "raw_id", "UserID", "extracted_at"
    )


def latest_vessel_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest raw record per vessel over all loads so far, every column kept."""
    return latest_records(_raw(spark, tables_dir))


def stale_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels not heard from in the last six hours of the feed, per flag and ship group."""
    lk = Lookups(spark, tables_dir)
    return history.stale_vessels(_raw(spark, tables_dir), lk.ship_types, lk.mid_countries)


def observed_port_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port calls seen in the vessel history, whatever destinations were declared."""
    return port_calls(_raw(spark, tables_dir), build_ports(Lookups(spark, tables_dir).port_codes))


def observed_trade_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where vessels were bound for when they left each port."""
    ports = build_ports(Lookups(spark, tables_dir).port_codes)
    return trade_lanes(_raw(spark, tables_dir), ports, observed_port_calls(spark, tables_dir))


def vessel_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type, size and flag of every vessel, from its whole history."""
    lk = Lookups(spark, tables_dir)
    return history.vessel_register(_raw(spark, tables_dir), lk.ship_types, lk.mid_countries)
