"""Reference SQL (DuckDB dialect) stating what the published tables contain.

Each ``sql/<name>.sql`` file holds one SELECT over the stored tables
(registered as views under their table names) and, through a leading
``-- uses: a, b`` line, over other files' results.  ``reference_query``
inlines those dependencies as common table expressions, so every query is
one self-contained statement.  The tests run them with DuckDB and compare
the Spark jobs against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)

# Published query name -> reference SQL file.
QUERY_SQL = {
    "bronze_messages": "bronze_messages",
    "bronze_positions": "bronze_positions",
    "bronze_ships": "bronze_ships",
    "bronze_status": "bronze_status",
    "bronze_destinations": "bronze_destinations",
    "bronze_wide": "bronze_wide",
    "stg_messages": "stg_messages",
    "stg_positions": "stg_positions",
    "stg_ships": "stg_ships",
    "stg_status": "stg_status",
    "stg_destinations": "stg_destinations",
    "silver_enriched": "silver_enriched",
    "match_port_by_name": "match_port_by_name",
    "resolve_destination": "resolve_destination",
    "silver": "silver",
    "gold_current_state": "gold_current_state",
    "silver_complete": "silver_complete",
    "gold_with_eta": "gold_with_eta",
    "kpi_arrival_by_destination": "kpi_arrival_by_destination",
    "kpi_avg_distance_to_destination": "kpi_avg_distance_to_destination",
    "kpi_avg_speed_country": "kpi_avg_speed_country",
    "kpi_data_quality_nulls": "kpi_data_quality_nulls",
    "kpi_fleet_distribution_by_type": "kpi_fleet_distribution_by_type",
    "kpi_heat_map_coordinate_density": "kpi_heat_map_coordinate_density",
    "kpi_performance": "kpi_performance",
    "kpi_port_vessel_traffic": "kpi_port_vessel_traffic",
    "kpi_speed_size_corr": "kpi_speed_size_corr",
    "kpi_unusual_traffic_area": "kpi_unusual_traffic_area",
    "kpi_vessel_flag_country": "kpi_vessel_flag_country",
    "kpi_vessel_type_by_destination": "kpi_vessel_type_by_destination",
    "kpi_speed_country_day": "kpi_speed_country_day",
    "kpi_vessel_type_per_country": "kpi_vessel_type_per_country",
    "kpi_daily_arrivals": "kpi_daily_arrivals",
    "kpi_port_distinct_vessels": "kpi_port_distinct_vessels",
    "expected_arrivals_by_port": "expected_arrivals_by_port",
    "daily_vessel_state": "daily_vessel_state",
    "heat_map_by_load_day": "heat_map_by_load_day",
    "raw_field_completeness": "raw_field_completeness",
    "ship_identity_conflicts": "ship_identity_conflicts",
    "eta_timestamps": "eta_timestamps",
    "upsert_by_key": "upsert_by_key",
    "after_high_water_mark": "after_high_water_mark",
    "load_snapshot_records": "load_snapshot_records",
    "check_gold_not_null": "check_gold_not_null",
    "check_unique_keys": "check_unique_keys",
    "check_coordinate_ranges": "check_coordinate_ranges",
    "check_eta_clock": "check_eta_clock",
    "check_eta_pattern": "check_eta_pattern",
    "stale_vessels": "stale_vessels",
    "vessel_register": "vessel_register",
    "unmatched_destinations": "unmatched_destinations",
}

# Tables that further statements start from; whoever runs those registers them first.
GIVEN = ("stg_joins", "build_ports")


@cache
def _source(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    m = _USES.search(_source(name))
    return [u.strip() for u in m.group(1).split(",")] if m else []


def _body(name: str) -> str:
    lines = [ln for ln in _source(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _dependency_order(name: str) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order and dep not in GIVEN:
                visit(dep)
                order.append(dep)

    visit(name)
    return order


def reference_query(name: str) -> str:
    """One self-contained statement for SQL file ``name``."""
    deps = _dependency_order(name)
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n)"


def reference_queries(given: bool = False) -> dict[str, str]:
    """Reference SQL of the published queries over the stored tables alone.

    With ``given``, also that of the queries which start from ``GIVEN`` tables.
    """
    return {
        query: reference_query(sql)
        for query, sql in QUERY_SQL.items()
        if given or not any(dep in GIVEN for n in [sql, *_dependency_order(sql)] for dep in _uses(n))
    }
