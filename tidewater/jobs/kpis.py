"""Jobs publishing the KPI marts of the current vessel state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import kpis
from tidewater.plans.chain import Chain


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain.from_tables(spark, tables_dir).gold


def kpi_arrival_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_arrival_by_destination(_gold(spark, tables_dir))


def kpi_avg_distance_to_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_avg_distance_to_destination(_gold(spark, tables_dir))


def kpi_avg_speed_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_avg_speed_country(_gold(spark, tables_dir))


def kpi_data_quality_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_data_quality_nulls(_gold(spark, tables_dir))


def kpi_fleet_distribution_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_fleet_distribution_by_type(_gold(spark, tables_dir))


def kpi_heat_map_coordinate_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_heat_map_coordinate_density(_gold(spark, tables_dir))


def kpi_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_performance(_gold(spark, tables_dir))


def kpi_port_vessel_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_port_vessel_traffic(_gold(spark, tables_dir))


def kpi_speed_size_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_speed_size_corr(_gold(spark, tables_dir))


def kpi_unusual_traffic_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_unusual_traffic_area(_gold(spark, tables_dir))


def kpi_vessel_flag_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_vessel_flag_country(_gold(spark, tables_dir))


def kpi_vessel_type_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_vessel_type_by_destination(_gold(spark, tables_dir))


def kpi_speed_country_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_speed_country_day(_gold(spark, tables_dir))


def kpi_vessel_type_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_vessel_type_per_country(_gold(spark, tables_dir))


def kpi_daily_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_daily_arrivals(_gold(spark, tables_dir))


def kpi_port_distinct_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_port_distinct_vessels(_gold(spark, tables_dir))


def expected_arrivals_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.expected_arrivals_by_port(_gold(spark, tables_dir))
