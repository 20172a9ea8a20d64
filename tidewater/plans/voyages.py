"""What vessels did: the distance they sailed and the ports they called at.

A vessel's positions are followed day by day, and the days are then linked by one small
row each, so a vessel that sends a large share of all records is never one task's work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import great_circle_km, haversine_km, knots_to_kmh, utc_date
from tidewater.functions.columns import EARTH_RADIUS_KM, KNOTS_TO_KMH
from tidewater.operators import latest_per_key
from tidewater.plans.gold import MAX_PLAUSIBLE_KNOTS
from tidewater.sources.frames import payload_number

# A vessel slower than this within this distance of a port is in the port.
PORT_RADIUS_KM = 10.0
PORT_SPEED_KMH = 5.0

PORT_KEY = ("country_code", "location_code", "port_name")


def _leg_km(start: Column, end: Column, max_knots: float) -> Column:
    """Length of the leg between two (lat, lon, micros) positions, null when it is implausible."""
    km = haversine_km(start["lat"], start["lon"], end["lat"], end["lon"])
    hours = (end["t"] - start["t"]) / F.lit(3.6e9)
    return F.when((hours > 0) & (km < F.lit(max_knots * KNOTS_TO_KMH) * hours), km)


def distance_sailed_by_day(messages: DataFrame, max_knots: float = MAX_PLAUSIBLE_KNOTS) -> DataFrame:
    """Kilometres sailed and number of positions per vessel and UTC day.

    ``messages`` are accepted feed messages; those with a numeric position count, in the
    order of their receive times.  A leg between two positions belongs to the day of the
    later one.  Legs that take no time or are faster than ``max_knots`` don't count.
    """
    positions = messages.select(
        "user_id", "seq", utc_date("received_at").alias("day"),
        F.struct(
            F.unix_micros("received_at").alias("t"), "seq",
            payload_number("Latitude").alias("lat"), payload_number("Longitude").alias("lon"),
        ).alias("at"),
    ).where(F.col("at.lat").isNotNull() & F.col("at.lon").isNotNull())
    order = Window.partitionBy("user_id", "day").orderBy("at.t", "seq")
    before = F.lag("at").over(order)
    # Copies of a message are neighbours here: they add no leg, as it would take no time, and no position.
    steps = positions.withColumns({"before": before, "copy": F.coalesce(before["seq"] == F.col("seq"), F.lit(False))})
    days = steps.groupBy("user_id", "day").agg(
        F.sum(_leg_km(F.col("before"), F.col("at"), max_knots)).alias("within"),
        F.count_if(~F.col("copy")).alias("positions"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    overnight = F.lag("last").over(Window.partitionBy("user_id").orderBy("day"))
    linked = days.withColumn("overnight", overnight)
    km = F.coalesce("within", F.lit(0.0)) + F.coalesce(_leg_km(F.col("overnight"), F.col("first"), max_knots), F.lit(0.0))
    return linked.select("user_id", "day", km.alias("km_sailed"), "positions")


def _band(lat: Column) -> Column:
    """Number of the 0.1 degree (11 km) band of latitude."""
    return F.floor(lat * 10)


def _sectors(band: Column, radius_km: float) -> Column:
    """Into how many sectors a band is cut, each at least ``radius_km`` wide.

    The width is measured at the far edge of the neighbouring band, towards the pole.
    """
    edge = F.least(F.lit(90.0), F.greatest(F.abs(band), F.abs(band + 1)) / 10 + 0.1)
    half = F.lit(math.sin(1.001 * radius_km / (2 * EARTH_RADIUS_KM))) / F.cos(F.radians(edge))
    return F.when(half >= 1, F.lit(1)).otherwise(F.floor(F.lit(math.pi) / F.asin(F.least(half, F.lit(1.0))))).cast("long")


def _sector(lon: Column, sectors: Column) -> Column:
    return F.pmod(F.floor((lon + 180) / 360 * sectors), sectors)


def _ports_by_cell(ports: DataFrame, radius_km: float) -> DataFrame:
    """For each grid cell, the ports that may lie within ``radius_km`` of a place in it."""
    lat, lon = F.col("latitude_destination"), F.col("longitude_destination")
    placed = ports.where(lat.between(-90, 90) & lon.between(-180, 180)).select(
        F.struct(lat.alias("lat"), lon.alias("lon"), "country_code", "location_code", "port_name").alias("port"),
        F.explode(F.sequence(_band(lat) - 1, _band(lat) + 1)).alias("band"),
    ).distinct()
    cut = placed.withColumn("sectors", _sectors(F.col("band"), radius_km))
    own = _sector(F.col("port.lon"), F.col("sectors"))
    near = F.array_distinct(F.array(*[F.pmod(own + step, F.col("sectors")) for step in (-1, 0, 1)]))
    cells = cut.select("band", F.explode(near).alias("sector"), "port")
    return cells.groupBy("band", "sector").agg(F.collect_list("port").alias("ports"))


def port_calls(raw: DataFrame, ports: DataFrame, radius_km: float = PORT_RADIUS_KM, max_kmh: float = PORT_SPEED_KMH) -> DataFrame:
    """Observed calls: unbroken runs of a vessel's slow positions at the same port.

    A position is at its nearest port if that lies within ``radius_km`` and the vessel
    makes less than ``max_kmh``.  Of records with the same time the newest load counts.
    """
    observed = raw.where(
        F.col("UserID").isNotNull() & F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
        & (F.col("Sog") < F.lit(MAX_PLAUSIBLE_KNOTS))
    ).select(
        F.col("UserID").alias("user_id"), F.col("source_file_modified").alias("t"), "extracted_at", "raw_id",
        F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"), F.col("Sog").alias("sog"),
    )
    observed = latest_per_key(observed, ["user_id", "t"], [F.col("extracted_at").desc(), F.col("raw_id").desc()])

    band = _band(F.col("lat"))
    slow = knots_to_kmh("sog") < F.lit(max_kmh)
    placed = observed.select(
        "user_id", "t", "lat", "lon", F.when(slow, band).alias("at_band"),
        F.when(slow, _sector(F.col("lon"), _sectors(band, radius_km))).alias("at_sector"),
    )
    cells = _ports_by_cell(ports, radius_km)
    near = placed.join(cells, (F.col("at_band") == F.col("band")) & (F.col("at_sector") == F.col("sector")), "left")
    by_distance = F.transform("ports", lambda p: F.struct(
        great_circle_km("lat", "lon", p["lat"], p["lon"]).alias("km"), *[p[c].alias(c) for c in PORT_KEY],
    ))
    nearest = F.array_min(F.filter(by_distance, lambda p: p["km"] <= F.lit(radius_km)))
    visits = near.select("user_id", "t", F.col("t").alias("until"), utc_date("t").alias("day"), nearest.alias("nearest"))
    port = F.when(F.col("nearest").isNotNull(), F.struct(*[F.col("nearest")[c].alias(c) for c in PORT_KEY]))
    daily = _runs(visits.withColumn("port", port).drop("nearest"), ["user_id", "day"])
    calls = _runs(daily, ["user_id"]).where(F.col("port").isNotNull())
    return calls.select("user_id", "port.*", F.col("t").alias("arrived_at"), F.col("until").alias("last_seen_at"))


def _runs(stays: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring stays (``t`` to ``until``) at the same port, or at none, per ``keys``."""
    order = Window.partitionBy(*keys).orderBy("t")
    moved = ~F.lag("port").over(order).eqNullSafe(F.col("port"))
    numbered = stays.withColumn("moved", F.when(moved, 1).otherwise(0))
    numbered = numbered.withColumn("run", F.sum("moved").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.first("port").alias("port"), F.min("t").alias("t"), F.max("until").alias("until")
    ).drop("run")
