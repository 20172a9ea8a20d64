"""Hourly figures on the state of the feed: volume, faulty frames, repeats, delay and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.frames import INVALID_JSON, MISSING_KEY, MISSING_PAYLOAD, MISSING_TYPE, classify_frames

_SENT = r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(\.\d{1,9})? \+0000 UTC$"


def _hour(ts: str) -> Column:
    """Start of the UTC hour, as seconds since 1970."""
    seconds = F.unix_seconds(F.col(ts))
    return seconds - F.pmod(seconds, F.lit(3600))


def sent_at(value: str) -> Column:
    """When a frame was sent, from its metadata, to the microsecond; null for any other kind of text."""
    text = F.get_json_object(value, "$.MetaData.time_utc")
    fraction = F.substring(F.regexp_extract(text, _SENT, 2), 1, 7)
    stamp = F.concat(F.regexp_extract(text, _SENT, 1), fraction, F.lit("+00:00"))
    return F.when(text.rlike(_SENT), stamp.try_cast("timestamp"))


def feed_health(frames: DataFrame, share: int = 95) -> DataFrame:
    """One row per UTC hour from the first to the last frame, silent hours included.

    A repeated ``seq`` counts once, at its earliest arrival.  The delay is the smallest that
    ``share`` percent of the hour's accepted frames do not exceed.
    """
    tagged = classify_frames(frames.withColumn("sent", sent_at("value")))
    delay = F.unix_micros("received_at") - F.unix_micros("sent")
    ok = F.col("reject_reason").isNull()
    row = F.struct("received_at", "reject_reason", "user_id", F.when(ok, delay).alias("delay"))
    once = tagged.groupBy("seq").agg(F.min(row).alias("frame"), F.count("*").alias("copies")).select("frame.*", "copies")
    # Equal delays of an hour are one row with a count, before any ordering.
    faults = [INVALID_JSON, MISSING_TYPE, MISSING_PAYLOAD, MISSING_KEY]
    once = once.withColumn("at", _hour("received_at")).where("at is not null")
    counted = once.groupBy("at").agg(
        F.count("*").alias("frames"), F.sum(F.col("copies") - 1).alias("repeats"), F.count_if(ok).alias("accepted"),
        F.count_if(F.col("reject_reason").isin(faults)).alias("faulty"), F.count_distinct("user_id").alias("vessels"),
    )
    delays = once.where("delay is not null").groupBy("at", "delay").agg(F.count("*").alias("n"))
    hour = Window.partitionBy("at")
    below = F.sum("n").over(hour.orderBy("delay"))
    ranked = delays.select("at", "delay", below.alias("below"), F.sum("n").over(hour).alias("all"))
    slow = ranked.where(F.col("below") * 100 >= F.col("all") * share).groupBy("at").agg(F.min("delay").alias("delay"))
    ends = counted.agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first is not null")
    hours = ends.select(F.explode(F.sequence("first", "last", F.lit(3600).cast("long"))).alias("at"))
    sums = ["frames", "repeats", "accepted", "faulty", "vessels"]
    return hours.join(counted, "at", "left").join(slow, "at", "left").select(
        F.timestamp_seconds("at").alias("hour"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in sums],
        (F.col("delay") / 1e6).alias(f"delay_p{share}_seconds"),
    )
