"""The vessel record straight from the raw table: each vessel's newest message with
its position, status, destination and ship.

A vessel's message, position, status and destination all come from the records that
share its newest load time, so one shuffle by vessel finds them together.  Only ships,
which are keyed by IMO number, need a second pass.

``by`` names further columns of the raw table (a load, a day).  Every group of records
with equal values then gives its own result, as if it were the whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import mid_of, row_id
from tidewater.plans import bronze, staging
from tidewater.plans.staging import DEFAULT_AS_OF, STG_JOINS_COLUMNS


def newest_messages(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, by: Sequence[str] = ()) -> DataFrame:
    """The newest message per vessel with position, status and destination.

    The message is the newest record (ties to the greatest record id).  The position is
    that of the greatest AIS second among the records of the newest load time, a missing
    second first.  A destination needs a text and an ETA hour in 0..24.  Records without
    a vessel id give one message with nothing joined to it.
    """
    vessel = Window.partitionBy("UserID", *by)
    newest = raw.withColumn("__rank", F.rank().over(vessel.orderBy(F.col("extracted_at").desc()))).where("__rank = 1")
    position = F.struct("Latitude", "Longitude", "Sog", "Cog")
    by_second = vessel.orderBy(F.col("Timestamp").desc_nulls_first(), F.col("raw_id").desc())
    one = newest.withColumns({
        "__position": F.first(position).over(by_second),
        "__number": F.row_number().over(vessel.orderBy(F.col("raw_id").desc())),
    }).where("__number = 1")
    known = F.col("UserID").isNotNull()
    declared = known & F.col("Destination").isNotNull() & F.col("Eta.Hour").between(0, 24)
    record = one.select(
        *by,
        row_id("UserID", "extracted_at").alias("unique_row_id"),
        F.col("UserID").alias("user_id"),
        mid_of("UserID").alias("mid"),
        "extracted_at",
        *[F.when(known, F.col("__position")[source].cast("double")).alias(name) for source, name in (
            ("Latitude", "latitude"), ("Longitude", "longitude"),
            ("Sog", "speed_over_ground"), ("Cog", "course_over_ground"),
        )],
        F.when(known, F.col("NavigationalStatus").cast("int")).alias("navigational_status"),
        F.when(declared, F.col("Destination")).alias("destination"),
        F.when(declared, F.col("Eta")).alias("eta"),
    )
    return staging.with_eta(record, as_of)


def vessel_records(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The columns of ``stg_joins``, from two passes over the raw table instead of five."""
    ships = staging.stg_ships(bronze.bronze_ships(raw)).drop("extracted_at")
    return newest_messages(raw, as_of).join(ships, "user_id", "left").select(*STG_JOINS_COLUMNS)
