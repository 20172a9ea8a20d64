"""Whole-pipeline jobs: refreshes, publication, quality gate, approximate counts."""

import os

from pyspark.sql import functions as F

from tests.compare import duckdb_over
from tidewater.jobs import history, kpis, pipelines, quality, warehouse
from tidewater.jobs.reference_sql import reference_query
from tidewater.plans import refresh
from tidewater.session import run_folder
from tidewater.sources.tables import Lookups, read_table


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_approximate_heat_map_is_close(spark, sf_dir):
    got = {(str(r.day), r.lat_cell, r.lon_cell): r.vessels_estimate
           for r in history.heat_map_by_load_day_approx(spark, sf_dir).collect()}
    con = duckdb_over(sf_dir)
    exact = {(str(d), a, b): n for d, a, b, n in con.execute(reference_query("distinct_vessels_by_load_day")).fetchall()}
    assert got.keys() == exact.keys()
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.1 * n)
    assert close >= 0.95 * len(exact)


def test_warehouse_refresh_returns_gold(spark, sf_dir):
    got = pipelines.warehouse_refresh(spark, sf_dir)
    want = warehouse.gold_current_state(spark, sf_dir)
    cols = ["unique_row_id", "user_id", "name", "port_name", "eta_date", "navigation_status"]
    assert _rows(got, cols) == _rows(want, cols)


def test_any_failed_check_stops_the_marts(spark, sf_dir):
    raw, lookups = read_table(spark, sf_dir, "raw_vessel_records"), Lookups(spark, sf_dir)
    blocked = refresh.full_refresh(raw, lookups, run_folder(spark, "blocked"))
    assert {r[0] for r in blocked.failed_checks} == {"silver", "stg_messages", "stg_status"}
    assert blocked.published == [] and blocked.tables["gold"].count() > 0
    clean = refresh.full_refresh(raw.where("UserID IS NOT NULL"), lookups, run_folder(spark, "clean"))
    assert clean.failed_checks == [] and len(clean.published) == 12
    assert spark.table("kpi_avg_speed_country").count() > 0


def test_publish_lists_twelve_marts(spark, sf_dir):
    spark.range(3).createOrReplaceTempView("kpi_performance")  # a view must not hide the table
    rows = {r.mart_name: r.row_count for r in pipelines.publish_kpis(spark, sf_dir).collect()}
    assert len(rows) == 12 and rows["kpi_avg_speed_country"] == 10
    assert rows["kpi_performance"] == kpis.kpi_performance(spark, sf_dir).count()


def test_quality_gate_counts(spark, sf_dir):
    gate = {(r.table_name, r.column_name, r.check_name): r for r in quality.quality_gate(spark, sf_dir).collect()}
    assert len(gate) == 16
    silver = warehouse.silver(spark, sf_dir)
    assert gate[("silver", "unique_row_id", "not_null")].failures == silver.where("unique_row_id is null").count()
    dup = silver.where("unique_row_id is not null").groupBy("unique_row_id").count().where("count > 1").count()
    assert gate[("silver", "unique_row_id", "unique")].failures == dup
    assert all(r.passed == (r.failures == 0) for r in gate.values())


def test_incremental_silver(spark, sf_dir):
    got = pipelines.incremental_silver(spark, sf_dir)
    assert got.groupBy("unique_row_id").count().where("count > 1").count() == 0
    raw = spark.read.parquet(os.path.join(sf_dir, "raw_vessel_records.parquet"))
    latest_load = raw.agg(F.max("extracted_at")).first()[0]
    vessels_in_second_run = raw.where(F.col("extracted_at") >= F.lit("2024-03-16")).select("UserID").distinct().count()
    assert got.where(F.col("extracted_at") == F.lit(latest_load)).count() >= 1
    assert got.count() >= vessels_in_second_run
