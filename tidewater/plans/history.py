"""Jobs over the whole raw history rather than the current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import eta_parts, eta_timestamp, mid_of, utc_date
from tidewater.operators import latest_per_key
from tidewater.plans.kpis import grid_index, null_profile
from tidewater.plans.staging import DEFAULT_AS_OF
from tidewater.schemas import PAYLOAD_COLUMNS
from tidewater.plans.silver import with_flag_country, with_vessel_type

# Relative standard error of the approximate distinct count per cell.  The
# sketch is dense: 2048 six-bit registers (about 1.5 KB) per (day, cell)
# group at this setting, four times less than at 0.02.
DEFAULT_RSD = 0.03


def daily_vessel_state(raw: DataFrame) -> DataFrame:
    """Last known position of each vessel per load day.

    Per (vessel, UTC day), among records with a latitude and a longitude, the
    newest record (ties to the greatest record id).  The window keeps one
    row per (vessel, day) on each side of the shuffle, so a vessel sending a
    large share of all records still sends few rows to its reducer.
    """
    positioned = raw.where(
        F.col("UserID").isNotNull()
        & F.col("Latitude").isNotNull()
        & F.col("Longitude").isNotNull()
    ).select(
        utc_date("extracted_at").alias("day"),
        F.col("UserID").alias("user_id"),
        "raw_id",
        "extracted_at",
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
        F.col("Sog").alias("sog"),
    )
    latest = latest_per_key(
        positioned,
        ["user_id", "day"],
        [F.col("extracted_at").desc(), F.col("raw_id").desc()],
    )
    return latest.select("day", "user_id", "raw_id", "latitude", "longitude", "sog")


def _in_world(lat: str, lon: str):
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def heat_map_by_load_day(daily: DataFrame, cell: float = 0.1) -> DataFrame:
    """Distinct vessels per day and grid cell, by each vessel's last position that day."""
    inside = daily.where(_in_world("latitude", "longitude"))
    return inside.groupBy(
        "day",
        grid_index("latitude", cell).alias("lat_cell"),
        grid_index("longitude", cell).alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("vessel_count"))


def heat_map_by_load_day_approx(
    raw: DataFrame, cell: float = 0.1, rsd: float = DEFAULT_RSD
) -> DataFrame:
    """Approximate distinct vessels seen per day and grid cell over all records.

    HyperLogLog++ sketches merge map-side, so a hot cell or a vessel sending
    a third of all records costs one small fixed-size sketch per task and
    cell instead of a shuffle of every vessel id.
    """
    inside = raw.where(F.col("UserID").isNotNull() & _in_world("Latitude", "Longitude"))
    return inside.groupBy(
        utc_date("extracted_at").alias("day"),
        grid_index("Latitude", cell).alias("lat_cell"),
        grid_index("Longitude", cell).alias("lon_cell"),
    ).agg(F.approx_count_distinct("UserID", rsd).alias("vessels_estimate"))


def raw_field_completeness(raw: DataFrame) -> DataFrame:
    """Null counts and shares for every payload field, from one scan."""
    return null_profile(raw, PAYLOAD_COLUMNS)


def ship_identity_conflicts(raw: DataFrame) -> DataFrame:
    """IMO numbers claimed by more than one vessel.

    Distinct (IMO, vessel) pairs are formed first, so a vessel repeating its
    IMO number in every record adds one pair, not one row per record.
    """
    pairs = (
        raw.where(
            F.col("UserID").isNotNull()
            & F.col("ImoNumber").isNotNull()
            & (F.col("ImoNumber") != 0)
        )
        .select(F.col("ImoNumber").alias("imo_number"), F.col("UserID").alias("user_id"))
        .distinct()
    )
    per_imo = pairs.groupBy("imo_number").agg(
        F.count(F.lit(1)).alias("vessel_count"),
        F.array_sort(F.collect_list("user_id")).alias("user_ids"),
    )
    return per_imo.where(F.col("vessel_count") >= 2)


def eta_timestamps(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Declared ETA of every record as parts and a timestamp in ``as_of``'s year."""
    with_eta = raw.where(F.col("Eta").isNotNull()).select("raw_id", "Eta")
    parts = with_eta.select("raw_id", *[c.alias(n) for n, c in eta_parts("Eta").items()])
    return parts.withColumn(
        "eta_timestamp",
        eta_timestamp(
            F.col("eta_month"), F.col("eta_day"), F.col("eta_hour"), F.col("eta_minute"), as_of
        ),
    )


def stale_vessels(
    raw: DataFrame, ship_types: DataFrame, mid_countries: DataFrame, max_age_hours: float = 6.0
) -> DataFrame:
    """Vessels gone quiet, per flag country and ship group.

    A vessel is stale when its newest record is more than ``max_age_hours``
    older than the newest load in the table (the feed's high-water mark).
    Its ship group comes from the newest record that carries a type.  One
    aggregate per vessel (combined map-side, so a vessel sending a large
    share of all records costs one partial row per task), the lookups, and a
    one-row mark.
    """
    known = raw.where(F.col("UserID").isNotNull())
    per_vessel = known.groupBy(F.col("UserID").alias("user_id")).agg(
        F.max("extracted_at").alias("last_seen"),
        F.max_by("Type", F.when(F.col("Type").isNotNull(), F.struct("extracted_at", "raw_id"))).alias("type"),
    )
    mark = raw.agg(F.max("extracted_at").alias("__mark"))
    aged = per_vessel.crossJoin(F.broadcast(mark)).withColumn(
        "stale",
        F.col("last_seen") < F.col("__mark") - F.make_dt_interval(secs=F.lit(max_age_hours * 3600.0)),
    )
    groups = ship_types.select(F.col("vessel_type").alias("__vt"), F.col("vessel_group"))
    flags = mid_countries.select(F.col("mid").alias("__mid"), F.col("country").alias("flag_country")).dropDuplicates(["__mid"])
    labelled = aged.join(groups, F.col("type") == F.col("__vt"), "left")
    labelled = labelled.withColumn("__vessel_mid", mid_of("user_id")).join(flags, F.col("__vessel_mid") == F.col("__mid"), "left")
    return labelled.groupBy("flag_country", "vessel_group").agg(
        F.count(F.lit(1)).alias("vessels"),
        F.count_if("stale").alias("stale_vessels"),
        F.round(F.count_if("stale") * F.lit(100.0) / F.count(F.lit(1)), 2).alias("stale_percentage"),
    )


def vessel_register(raw: DataFrame, ship_types: DataFrame, mid_countries: DataFrame) -> DataFrame:
    """The master data of every vessel from its whole history.

    Each field has the newest usable value, whichever record holds it, so a record with
    a position only does not hide a known name, type or size.  Newest is the greatest
    file time, then load time, then record id.  One aggregate per vessel, combined
    before the shuffle.
    """
    def text(column: str) -> Column:
        return F.nullif(F.trim(F.translate(column, "@", "")), F.lit(""))

    def metres(*parts: str) -> Column:
        total = sum(F.col(f"Dimension.{p}").cast("bigint") for p in parts)
        return F.when(total > 0, total.cast("int"))

    fields = {
        "name": text("Name"),
        "call_sign": text("CallSign"),
        "imo_number": F.nullif("ImoNumber", F.lit(0)),
        "type": F.nullif("Type", F.lit(0)),
        "length_meters": metres("A", "B"),
        "width_meters": metres("C", "D"),
    }
    usable = raw.where(F.col("UserID").isNotNull()).select(
        F.col("UserID").alias("user_id"), "source_file_modified",
        F.struct("source_file_modified", "extracted_at", "raw_id").alias("age"), *[v.alias(c) for c, v in fields.items()],
    )
    vessels = usable.groupBy("user_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("age"))).alias(c) for c in fields],
        F.min("source_file_modified").alias("first_seen"), F.max("source_file_modified").alias("last_seen"),
    )
    typed = with_vessel_type(vessels, ship_types).withColumn("mid", mid_of("user_id"))
    return with_flag_country(typed, mid_countries).select(
        "user_id", "name", "call_sign", "imo_number", "type", F.col("vessel_description").alias("ship_group"),
        "length_meters", "width_meters", "flag_country", "first_seen", "last_seen",
    )
