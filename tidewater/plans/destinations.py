"""Declared destination texts mapped to register ports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import latest_per_key


def _single_spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, " +", " "))


def _declared() -> Column:
    """The declared destination without '@' fill and extra spaces, upper-cased."""
    return _single_spaced(F.upper(F.replace(F.col("Destination"), F.lit("@"), F.lit(""))))


def _codes(ports: DataFrame, key: Column, name: str) -> DataFrame:
    """The port with the lowest country and location code for each ``key``."""
    keyed = ports.select(key.alias(f"{name}_key"), "country_code", "location_code").where(F.col(f"{name}_key") != "")
    order = [F.col("country_code").asc_nulls_last(), F.col("location_code").asc_nulls_last()]
    first = latest_per_key(keyed, [f"{name}_key"], order)
    return first.select(f"{name}_key", F.concat_ws(" ", "country_code", "location_code").alias(name))


def standardize_destinations(raw: DataFrame, ports: DataFrame) -> DataFrame:
    """Every destination text with its origin and destination port and how often it occurs.

    Texts lose '@' fill and extra spaces and are upper-cased.  In a route, the part before
    the first '>' is the origin and the part after the last one the destination.  A part
    is a port's name, or else its country and location code with or without spaces.
    """
    texts = raw.select(_declared().alias("destination_text"), "UserID").where(F.col("destination_text") != "")
    counted = texts.groupBy("destination_text").agg(
        F.count_distinct("UserID").alias("vessel_count"), F.count(F.lit(1)).alias("record_count")
    )
    route = F.contains(F.col("destination_text"), F.lit(">"))
    parts = counted.withColumns({
        "origin": F.when(route, F.trim(F.substring_index("destination_text", ">", 1))),
        "destination": F.trim(F.substring_index("destination_text", ">", -1)),
    })
    for part in ("origin", "destination"):
        by_name = _codes(ports, _single_spaced(F.col("port_name")), f"{part}_named")
        by_code = _codes(ports, F.concat("country_code", "location_code"), f"{part}_coded")
        parts = parts.join(by_name, F.col(part) == F.col(f"{part}_named_key"), "left")
        code = F.replace(F.col(part), F.lit(" "), F.lit(""))
        parts = parts.join(by_code, code == F.col(f"{part}_coded_key"), "left")
    return parts.select(
        "destination_text",
        *[F.coalesce(f"{part}_named", f"{part}_coded").alias(f"{part}_port") for part in ("origin", "destination")],
        "vessel_count", "record_count",
    )


def trade_lanes(raw: DataFrame, ports: DataFrame, calls: DataFrame) -> DataFrame:
    """How many port ``calls`` led from each port to each destination port that the vessel had declared.

    A call's destination is the newest text declared up to the time the vessel was last seen there;
    it is null if there was none or it names no port.
    """
    declared = raw.where(F.col("UserID").isNotNull() & F.col("source_file_modified").isNotNull()).select(
        F.col("UserID").alias("user_id"), F.col("source_file_modified").alias("t"), "extracted_at", "raw_id",
        _declared().alias("destination_text"), F.lit(None).cast("string").alias("origin_port"), F.lit(0).alias("call"),
    ).where("destination_text <> ''")
    left = calls.select(
        "user_id", F.col("last_seen_at").alias("t"), F.concat_ws(" ", "country_code", "location_code").alias("origin_port"),
        F.lit(1).alias("call"),
    )
    # In one order of time, a call stands behind the declarations of the same moment.
    order = Window.partitionBy("user_id").orderBy("t", "call", "extracted_at", "raw_id")
    newest = F.last("destination_text", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    merged = declared.unionByName(left, allowMissingColumns=True).withColumn("destination_text", newest).where("call = 1")
    named = standardize_destinations(raw, ports).select("destination_text", "destination_port")
    return merged.join(named, "destination_text", "left").groupBy("origin_port", "destination_port").agg(
        F.count("*").alias("calls"), F.count_distinct("user_id").alias("vessels")
    )
