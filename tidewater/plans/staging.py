"""Staging layer: typed, filtered subject tables and the rebuilt vessel record."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import eta_parts, eta_timestamp, mid_of

DEFAULT_AS_OF = dt.date(2024, 4, 15)


def stg_messages(bronze_messages: DataFrame) -> DataFrame:
    """Row id, vessel, load time and maritime identification digits."""
    return bronze_messages.select(
        "unique_row_id",
        "user_id",
        mid_of("user_id").alias("mid"),
        "extracted_at",
    )


def stg_positions(bronze_positions: DataFrame) -> DataFrame:
    """Typed latest position per vessel; nothing is filtered."""
    return bronze_positions.select(
        "extracted_at",
        "user_id",
        "imo_number",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("speed_over_ground").cast("double").alias("speed_over_ground"),
        F.col("course_over_ground").cast("double").alias("course_over_ground"),
    )


def stg_ships(bronze_ships: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Named ships: null names dropped, names trimmed of spaces, int sizes."""
    return bronze_ships.where(F.col("name").isNotNull()).select(
        *by,
        "user_id",
        "extracted_at",
        F.trim(F.col("name")).alias("name"),
        F.col("dimension_length").cast("int").alias("dimension_length"),
        F.col("dimension_width").cast("int").alias("dimension_width"),
        F.col("type").cast("int").alias("type"),
        "imo_number",
    )


def stg_status(bronze_status: DataFrame) -> DataFrame:
    """Integer navigation status per vessel."""
    return bronze_status.select(
        "unique_row_id",
        "user_id",
        "extracted_at",
        F.col("navigational_status").cast("int").alias("navigational_status"),
    )


def with_eta(df: DataFrame, as_of: dt.date, eta: str = "eta") -> DataFrame:
    """Add ETA parts and the ETA timestamp in ``as_of``'s year."""
    parts = eta_parts(eta)
    df = df.withColumns(parts)
    return df.withColumn(
        "eta_timestamp",
        eta_timestamp(
            F.col("eta_month"), F.col("eta_day"), F.col("eta_hour"),
            F.col("eta_minute"), as_of,
        ),
    )


def stg_destinations(bronze_destinations: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Destinations with an ETA hour in 0..24, plus ETA parts and timestamp.

    A missing ETA (or hour) drops the row, and with it the destination.
    """
    kept = bronze_destinations.where(
        F.col("destination").isNotNull() & F.col("eta.Hour").between(0, 24)
    ).select("unique_row_id", "user_id", "extracted_at", "destination", "eta")
    return with_eta(kept, as_of)


STG_JOINS_COLUMNS = [
    "unique_row_id", "user_id", "name", "latitude", "longitude",
    "speed_over_ground", "course_over_ground", "navigational_status",
    "destination", "dimension_length", "dimension_width", "mid", "eta",
    "eta_month", "eta_day", "eta_hour", "eta_minute", "eta_timestamp",
    "type", "imo_number", "extracted_at",
]


def stg_joins(
    messages: DataFrame,
    positions: DataFrame,
    ships: DataFrame,
    status: DataFrame,
    destinations: DataFrame,
) -> DataFrame:
    """Rebuild the vessel record from the latest message by four left joins.

    Every input is at most one row per vessel except ships (one per IMO
    number), so the joins never fan out beyond the ship rows of a vessel.
    The message, position, status and destination tables all come out of a
    window partitioned by vessel, so Spark joins them on that partitioning.
    A null vessel id matches nothing.
    """
    m = messages.select("unique_row_id", "user_id", "mid", "extracted_at")
    p = positions.select(
        "user_id", "latitude", "longitude", "speed_over_ground", "course_over_ground"
    )
    s = ships.select(
        "user_id", "name", "dimension_length", "dimension_width", "type", "imo_number"
    )
    st = status.select("user_id", "navigational_status")
    d = destinations.select(
        "user_id", "destination", "eta", "eta_month", "eta_day", "eta_hour",
        "eta_minute", "eta_timestamp",
    )
    joined = (
        m.join(p, "user_id", "left")
        .join(st, "user_id", "left")
        .join(d, "user_id", "left")
        .join(s, "user_id", "left")
    )
    return joined.select(*STG_JOINS_COLUMNS)
