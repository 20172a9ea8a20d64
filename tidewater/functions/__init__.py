"""Column expressions shared by the layer models (all JVM-side built-ins)."""

from tidewater.functions.columns import (
    add_hours,
    clean_destination,
    destination_token,
    dimension_length,
    dimension_width,
    eta_parts,
    eta_timestamp,
    great_circle_km,
    haversine_km,
    knots_to_kmh,
    mid_of,
    port_axis,
    row_id,
    utc_date,
    utc_wall_clock,
)

__all__ = [
    "add_hours",
    "clean_destination",
    "destination_token",
    "dimension_length",
    "dimension_width",
    "eta_parts",
    "eta_timestamp",
    "great_circle_km",
    "haversine_km",
    "knots_to_kmh",
    "mid_of",
    "port_axis",
    "row_id",
    "utc_date",
    "utc_wall_clock",
]
