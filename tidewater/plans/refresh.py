"""Whole-pipeline runs: full refresh, incremental silver and mart publication.

Each layer is written once to the run's folder and the next layer reads
the written copy: every table is computed once, and a lost executor only
recomputes work since the last written layer.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import (
    TableChecks,
    after_high_water_mark,
    latest_per_key,
    quality_report,
    upsert_by_key,
)
from tidewater.plans import bronze, gold as gold_plan, silver as silver_plan, staging
from tidewater.plans.kpis import CURRENT_MARTS
from tidewater.plans.staging import DEFAULT_AS_OF
from tidewater.sinks.publish import publish
from tidewater.sources.tables import Lookups


def store(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``root/name`` (replacing it) and read it back."""
    path = os.path.join(root, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class RefreshResult:
    """What a refresh produced: stored tables, the check report, published marts."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    checks: DataFrame | None = None
    failed_checks: list[tuple[str, str, str, int]] = field(default_factory=list)
    published: list[str] = field(default_factory=list)


STAGING_NAMES = ("stg_messages", "stg_positions", "stg_ships", "stg_status", "stg_destinations")


def _staging(raw: DataFrame, root: str, as_of: dt.date, result: RefreshResult) -> dict[str, DataFrame]:
    t = result.tables
    # One shuffle for the newest record per vessel feeds four bronze tables.
    latest = store(bronze.latest_records(raw), root, "raw_latest")
    t["bronze_messages"] = store(bronze.messages_of_latest(latest), root, "bronze_messages")
    t["bronze_status"] = store(bronze.status_of_latest(latest), root, "bronze_status")
    t["bronze_destinations"] = store(bronze.destinations_of_latest(latest), root, "bronze_destinations")
    t["bronze_wide"] = store(bronze.wide_of_latest(latest), root, "bronze_wide")
    t["bronze_positions"] = store(bronze.bronze_positions(raw), root, "bronze_positions")
    t["bronze_ships"] = store(bronze.bronze_ships(raw), root, "bronze_ships")
    return {
        "stg_messages": staging.stg_messages(t["bronze_messages"]),
        "stg_positions": staging.stg_positions(t["bronze_positions"]),
        "stg_ships": staging.stg_ships(t["bronze_ships"]),
        "stg_status": staging.stg_status(t["bronze_status"]),
        "stg_destinations": staging.stg_destinations(t["bronze_destinations"], as_of),
    }


def _silver(stg: dict[str, DataFrame], lookups: Lookups, ports: DataFrame) -> tuple[DataFrame, DataFrame]:
    joins = staging.stg_joins(
        stg["stg_messages"], stg["stg_positions"], stg["stg_ships"],
        stg["stg_status"], stg["stg_destinations"],
    )
    enriched = silver_plan.silver_enriched(joins, lookups.ship_types, lookups.mid_countries)
    return joins, silver_plan.silver(enriched, ports, lookups.country_codes, lookups.nav_statuses)


def layer_checks(t: dict[str, DataFrame]) -> list[TableChecks]:
    """The assertions every refresh runs before publishing marts."""
    return [
        TableChecks("silver", t["silver"], ("unique_row_id",), ("unique_row_id",)),
        TableChecks("stg_destinations", t["stg_destinations"], ("unique_row_id", "destination"), ("unique_row_id",)),
        TableChecks("stg_messages", t["stg_messages"], ("unique_row_id", "extracted_at"), ("unique_row_id",)),
        TableChecks("stg_status", t["stg_status"], ("unique_row_id",), ("unique_row_id",)),
        TableChecks("stg_positions", t["stg_positions"], ("extracted_at",)),
        TableChecks("stg_ships", t["stg_ships"], ("name",)),
        TableChecks("ports", t["ports"], ("port_name",)),
        TableChecks("gold", t["gold"], ("unique_row_id", "user_id"), ("unique_row_id",)),
    ]


def current_marts(gold: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The twelve current KPI marts of ``gold`` by name."""
    dated = ("kpi_arrival_by_destination", "kpi_performance")
    return {name: build(gold, as_of) if name in dated else build(gold) for name, build in CURRENT_MARTS.items()}


def publish_marts(gold: DataFrame, as_of: dt.date, kind: str = "view", root: str | None = None) -> list[str]:
    """Publish the twelve current KPI marts of ``gold`` as views or tables."""
    names = []
    for name, mart in current_marts(gold, as_of).items():
        publish(mart, name, kind, os.path.join(root, "marts", name) if (root and kind == "table") else None)
        names.append(name)
    return names


def full_refresh(
    raw: DataFrame,
    lookups: Lookups,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    mart_kind: str = "view",
) -> RefreshResult:
    """Raw table to bronze, staging, silver, gold, checks and marts.

    Checks of every layer are reported, and any failure stops the marts from
    being published.
    """
    result = RefreshResult()
    t = result.tables
    stg = _staging(raw, root, as_of, result)
    for name in STAGING_NAMES:
        t[name] = store(stg[name], root, name)
    t["ports"] = store(silver_plan.build_ports(lookups.port_codes), root, "ports")
    joins, silver_df = _silver({n: t[n] for n in STAGING_NAMES}, lookups, t["ports"])
    t["stg_joins"] = store(joins, root, "stg_joins")
    t["silver"] = store(silver_df, root, "silver")
    t["gold"] = store(gold_plan.gold(t["silver"]), root, "gold")
    report = quality_report(layer_checks(t))
    result.checks = store(report, root, "quality_report")
    failed = result.checks.where(~F.col("passed")).collect()
    result.failed_checks = [(r.table_name, r.column_name, r.check_name, r.failures) for r in failed]
    if not result.failed_checks:
        result.published = publish_marts(t["gold"], as_of, mart_kind, root)
    return result


def _latest_by_vessel(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["user_id"], [F.col("extracted_at").desc()] + _tie(df))


def _tie(df: DataFrame) -> list[Column]:
    return [F.col("unique_row_id").desc()] if "unique_row_id" in df.columns else []


# Upsert keys of the staging tables in incremental runs.
STAGING_KEYS = {
    "stg_messages": ["unique_row_id"],
    "stg_positions": ["user_id", "extracted_at"],
    "stg_ships": ["user_id"],
    "stg_status": ["unique_row_id"],
    "stg_destinations": ["unique_row_id"],
}


def _upsert(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    if len(keys) == 1:
        return upsert_by_key(existing, incoming, keys[0])
    key_cols = incoming.select(*keys).where(F.col(keys[0]).isNotNull()).distinct()
    kept = existing.join(key_cols, keys, "left_anti")
    return kept.unionByName(incoming)


def incremental_silver(
    earlier_raw: DataFrame,
    raw: DataFrame,
    lookups: Lookups,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Two runs: silver from ``earlier_raw``, then only newer rows from ``raw``.

    Run 2 upserts each staging table by its key, so a vessel's earlier name
    and destination survive a later position-only record.  Each right-hand
    staging table is reduced to the vessel's newest row before the joins,
    so accumulated history never multiplies rows.  Silver rows newer than
    run 1's high-water mark are upserted into run 1's silver by row id.
    """
    ports = store(silver_plan.build_ports(lookups.port_codes), root, "ports")
    first = RefreshResult()
    stg1 = _staging(earlier_raw, os.path.join(root, "run1"), as_of, first)
    stg1 = {n: store(stg1[n], os.path.join(root, "run1"), n) for n in STAGING_NAMES}
    _, silver1 = _silver(stg1, lookups, ports)
    silver1 = store(silver1, os.path.join(root, "run1"), "silver")

    second = RefreshResult()
    stg2_new = _staging(raw, os.path.join(root, "run2"), as_of, second)
    stg2 = {
        n: store(_upsert(stg1[n], stg2_new[n], STAGING_KEYS[n]), os.path.join(root, "run2"), n)
        for n in STAGING_NAMES
    }
    messages = after_high_water_mark(stg2["stg_messages"], silver1, "extracted_at")
    reduced = {
        "stg_messages": messages,
        "stg_positions": _latest_by_vessel(stg2["stg_positions"]),
        "stg_ships": stg2["stg_ships"],
        "stg_status": _latest_by_vessel(stg2["stg_status"]),
        "stg_destinations": _latest_by_vessel(stg2["stg_destinations"]),
    }
    _, silver2 = _silver(reduced, lookups, ports)
    newer = after_high_water_mark(silver2, silver1, "extracted_at")
    # Records without a vessel id share the null row id, which is replaced like any other.
    again = newer.select(F.col("unique_row_id").alias("__id")).distinct()
    kept = silver1.join(again, F.col("unique_row_id").eqNullSafe(F.col("__id")), "left_anti")
    return store(kept.unionByName(newer), root, "silver")
