"""Jobs publishing the bronze, staging, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import gold as gold_plan
from tidewater.plans import silver as silver_plan
from tidewater.plans.chain import Chain
from tidewater.plans.destinations import standardize_destinations


def bronze_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).bronze_messages


def bronze_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).bronze_positions


def bronze_ships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).bronze_ships


def bronze_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).bronze_status


def bronze_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).bronze_destinations


def bronze_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).bronze_wide


def stg_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).stg_messages


def stg_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).stg_positions


def stg_ships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).stg_ships


def stg_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).stg_status


def stg_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).stg_destinations


def stg_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).stg_joins


def silver_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).silver_enriched


def ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).ports


def port_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register port whose name equals each record's cleaned destination."""
    chain = Chain.from_tables(spark, tables_dir)
    matched = silver_plan.match_port_by_name(chain.silver_enriched, chain.ports)
    return matched.select(
        "unique_row_id",
        "destination_clean",
        matched["p1_port_name"].alias("port_name"),
        matched["p1_country_code"].alias("country_code"),
        matched["p1_location_code"].alias("location_code"),
        matched["p1_latitude"].alias("latitude_destination"),
        matched["p1_longitude"].alias("longitude_destination"),
    )


def resolved_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One resolved destination port per record (row ids collapsed)."""
    chain = Chain.from_tables(spark, tables_dir)
    resolved = silver_plan.resolve_destination(
        chain.silver_enriched, chain.ports, chain.lookups.country_codes
    )
    one = silver_plan.collapse_matches(resolved)
    return one.select("unique_row_id", "destination_clean", *silver_plan.RESOLVED_COLUMNS)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).silver


def gold_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).gold


def silver_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived silver: named vessels with a destination, every candidate port kept."""
    chain = Chain.from_tables(spark, tables_dir)
    lk = chain.lookups
    return silver_plan.silver_complete(
        chain.bronze_wide, lk.ship_types, lk.mid_countries, chain.ports,
        lk.country_codes, lk.nav_statuses, chain.as_of,
    )


def gold_with_eta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived gold: latest row per vessel among rows with an ETA."""
    return gold_plan.gold_with_eta(Chain.from_tables(spark, tables_dir).silver)



def unmatched_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current destination texts no register port matches, with vessel counts."""
    chain = Chain.from_tables(spark, tables_dir)
    return silver_plan.unmatched_destinations(chain.silver_enriched, chain.ports)


def standardized_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every destination text ever declared with the register ports that it names."""
    chain = Chain.from_tables(spark, tables_dir)
    return standardize_destinations(chain.raw, chain.ports)
