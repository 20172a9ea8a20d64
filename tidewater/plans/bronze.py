"""Bronze layer: typed subject tables over the raw vessel table.

"Latest" means the record with the greatest load time, ties to the greatest
record id.  Each subject table keeps that record per vessel (per IMO number
for ships); null keys form one group.  Messages, status, destinations and
the wide table are projections of the same newest record per vessel
(``*_of_latest``), so a refresh that stores that record once derives all
four without another shuffle; column pruning still narrows the scan when a
single table is built on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import dimension_length, dimension_width, row_id
from tidewater.operators import latest_per_key
from tidewater.schemas import LINEAGE_FIELDS, PAYLOAD_COLUMNS



def latest_order() -> list:
    """Sort order that puts the newest row first."""
    return [F.col("extracted_at").desc(), F.col("raw_id").desc()]


def latest_records(raw: DataFrame, key: str = "UserID") -> DataFrame:
    """The newest raw record per ``key`` (null keys one group)."""
    return latest_per_key(raw, [key], latest_order())


def bronze_messages(raw: DataFrame) -> DataFrame:
    """Message-level lineage of each vessel's latest record."""
    return messages_of_latest(latest_records(raw))


def messages_of_latest(latest: DataFrame) -> DataFrame:
    """``bronze_messages`` from the newest record per vessel."""
    return latest.select(
        F.col("UserID").alias("user_id"),
        F.col("MessageID").alias("message_id"),
        "generation_id",
        "extracted_at",
        F.col("Timestamp").alias("timestamp_raw"),
        F.col("AisVersion").alias("ais_version"),
        "source_file_url",
        "raw_id",
        row_id("UserID", "extracted_at").alias("unique_row_id"),
    )


def bronze_positions(raw: DataFrame) -> DataFrame:
    """Position, speed and course of each vessel's latest record.

    Among records sharing the latest load time the greatest AIS second wins,
    a missing second ranking above every value.  Values are copied as they
    are, nulls and out-of-range values included.
    """
    cols = raw.select(
        "UserID", "Latitude", "Longitude", "Sog", "Cog", "TrueHeading",
        "Timestamp", "extracted_at", "ImoNumber", "raw_id",
    )
    latest = latest_per_key(
        cols,
        ["UserID"],
        [
            F.col("extracted_at").desc(),
            F.col("Timestamp").desc_nulls_first(),
            F.col("raw_id").desc(),
        ],
    )
    return latest.select(
        F.col("UserID").alias("user_id"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
        F.col("Sog").alias("speed_over_ground"),
        F.col("Cog").alias("course_over_ground"),
        F.col("TrueHeading").alias("true_heading"),
        F.col("Timestamp").alias("time_stamp"),
        "extracted_at",
        F.col("ImoNumber").alias("imo_number"),
    )


def bronze_ships(raw: DataFrame, ship_key: str = "ImoNumber", by: Sequence[str] = ()) -> DataFrame:
    """Ship identity and size, one row per ``ship_key`` value.

    The default groups by IMO number, so vessels sharing an IMO number (many
    report 0) collapse into one row; ``ship_key='UserID'`` groups by vessel.
    Records without a vessel id are dropped first.  ``by`` names further columns
    whose values each give their own ships.
    """
    cols = raw.where(F.col("UserID").isNotNull()).select(
        *by, "UserID", "ImoNumber", "Name", "CallSign", "Type", "Dimension",
        "extracted_at", "raw_id",
    )
    latest = latest_per_key(cols, [ship_key, *by], latest_order())
    return latest.select(
        *by,
        F.col("UserID").alias("user_id"),
        F.col("ImoNumber").alias("imo_number"),
        F.col("Name").alias("name"),
        F.col("CallSign").alias("call_sign"),
        F.col("Type").alias("type"),
        dimension_length("Dimension").alias("dimension_length"),
        dimension_width("Dimension").alias("dimension_width"),
        "extracted_at",
    )


STATUS_FLAGS = [
    ("Raim", "raim"),
    ("Valid", "valid"),
    ("PositionAccuracy", "position_accuracy"),
    ("ClassBDsc", "class_bdsc"),
    ("ClassBBand", "class_bband"),
    ("ClassBUnit", "class_bunit"),
    ("ClassBMsg22", "class_bmsg22"),
    ("ClassBDisplay", "class_bdisplay"),
]


def bronze_status(raw: DataFrame) -> DataFrame:
    """Navigation status, rate of turn and AIS flags of the latest record."""
    return status_of_latest(latest_records(raw))


def status_of_latest(latest: DataFrame) -> DataFrame:
    """``bronze_status`` from the newest record per vessel."""
    return latest.select(
        F.col("UserID").alias("user_id"),
        F.col("CommunicationState").alias("communication_state"),
        F.col("NavigationalStatus").alias("navigational_status"),
        F.col("RateOfTurn").alias("rate_of_turn"),
        *[F.col(src).alias(dst) for src, dst in STATUS_FLAGS],
        "extracted_at",
        row_id("UserID", "extracted_at").alias("unique_row_id"),
    )


def bronze_destinations(raw: DataFrame) -> DataFrame:
    """Declared destination and ETA of the latest record, even when absent.

    ``estimated_time_arrival`` reads ``Eta.estimatedTime`` as a UTC
    ``yyyy-MM-dd HH:mm:ss`` time; anything else is null.
    """
    return destinations_of_latest(latest_records(raw))


def destinations_of_latest(latest: DataFrame) -> DataFrame:
    """``bronze_destinations`` from the newest record per vessel."""
    text = F.col("Eta.estimatedTime")
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss z")
    )
    exact = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return latest.select(
        F.col("UserID").alias("user_id"),
        F.col("Destination").alias("destination"),
        F.col("Eta").alias("eta"),
        F.when(exact, parsed).alias("estimated_time_arrival"),
        "extracted_at",
        row_id("UserID", "extracted_at").alias("unique_row_id"),
    )


def bronze_wide(raw: DataFrame) -> DataFrame:
    """Every payload field of the latest record per vessel in one table.

    ``Dimension`` is replaced by hull length and width; a row id is added.
    """
    return wide_of_latest(latest_records(raw))


def wide_of_latest(latest: DataFrame) -> DataFrame:
    """``bronze_wide`` from the newest record per vessel."""
    keep = [name for name, _ in LINEAGE_FIELDS] + [
        c for c in PAYLOAD_COLUMNS if c != "Dimension"
    ]
    return latest.select(
        *keep,
        dimension_length("Dimension").alias("dimension_length"),
        dimension_width("Dimension").alias("dimension_width"),
        row_id("UserID", "extracted_at").alias("unique_row_id"),
    )
