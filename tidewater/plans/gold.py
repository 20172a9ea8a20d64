"""Gold layer: the current state of every vessel, with units and distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import great_circle_km, knots_to_kmh
from tidewater.operators import latest_per_key
from tidewater.schemas import GOLD_COLUMNS

# Speeds at or above this many knots are treated as sensor errors.
MAX_PLAUSIBLE_KNOTS = 58.0



def current_order() -> list:
    """Sort order that puts the newest row first."""
    return [F.col("extracted_at").desc(), F.col("unique_row_id").desc()]


def drop_speed_outliers(df: DataFrame, column: str, max_knots: float = MAX_PLAUSIBLE_KNOTS) -> DataFrame:
    """Keep speeds strictly below ``max_knots``; a null speed is dropped too."""
    return df.where(F.col(column) < F.lit(max_knots))


def gold_projection(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Silver columns renamed and derived into the published gold shape, after those of ``by``."""
    return df.select(
        *by,
        "unique_row_id",
        "user_id",
        "name",
        "imo_number",
        "latitude",
        "longitude",
        F.col("speed_over_ground").alias("speed_over_ground_knots"),
        knots_to_kmh("speed_over_ground").alias("speed_over_ground_kmh"),
        F.col("course_over_ground").alias("course_over_ground_degrees"),
        "navigation_status",
        F.col("dimension_length").alias("dimension_length_meters"),
        F.col("dimension_width").alias("dimension_width_meters"),
        F.to_date("eta_timestamp").alias("eta_date"),
        "type",
        "extracted_at",
        F.upper("vessel_description").alias("vessel_description"),
        F.col("flag_country").alias("vessel_flag_country"),
        F.col("destination_country").alias("destination_country_code"),
        F.col("country_name").alias("destination_country"),
        F.col("matched_port").alias("port_name"),
        "latitude_destination",
        "longitude_destination",
        great_circle_km(
            "latitude", "longitude", "latitude_destination", "longitude_destination"
        ).alias("distance_to_destination_kilometers"),
    ).select(*by, *GOLD_COLUMNS)


def gold(silver: DataFrame, max_knots: float = MAX_PLAUSIBLE_KNOTS, by: Sequence[str] = ()) -> DataFrame:
    """Latest silver row per vessel, *then* the speed filter.

    The filter runs after the choice, so a vessel whose latest speed is
    implausible or missing disappears instead of falling back to an older
    row.  ``by`` names further columns whose values each give their own gold rows.
    """
    latest = latest_per_key(silver, [*by, "user_id"], current_order())
    return gold_projection(drop_speed_outliers(latest, "speed_over_ground", max_knots), by)


def gold_with_eta(silver: DataFrame, key: str = "user_id") -> DataFrame:
    """Archived gold: latest row per ``key`` among rows with an ETA, no speed filter.

    With the default key one row per vessel comes out, so no output row
    repeats; ``key='unique_row_id'`` keeps every load of a vessel (history).
    """
    with_eta = silver.where(F.col("eta_timestamp").isNotNull())
    latest = latest_per_key(with_eta, [key], current_order())
    return gold_projection(latest)
