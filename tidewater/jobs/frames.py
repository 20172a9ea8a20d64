"""Jobs over the raw feed frames: decoding, filtering, keying and fusion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import mid_of
from tidewater.operators import keep_where, top_k
from tidewater.plans import fusion
from tidewater.plans.feed_health import feed_health
from tidewater.plans.gold import MAX_PLAUSIBLE_KNOTS
from tidewater.plans.voyages import distance_sailed_by_day
from tidewater.session import stash
from tidewater.sources import frames as fr
from tidewater.sources.tables import read_frames, read_table


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_frames(spark, tables_dir)


def decoded_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame with its message type, payload JSON and reject reason."""
    decoded = fr.decode_frames(_frames(spark, tables_dir))
    return fr.payload_json(decoded).select(
        "seq", "received_at", "message_type", "payload", "reject_reason"
    )


def _decoded_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = fr.decode_frames(_frames(spark, tables_dir))
    return keep_where(decoded, F.col("reject_reason").isNull()).select(
        "seq", "received_at", "message_type", "payload"
    )


def kept_message_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages of the kept types (position, class B, static)."""
    return fr.payload_json(fr.filter_message_types(_decoded_ok(spark, tables_dir)))


def messages_in_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept messages inside the default (whole-world) box."""
    kept = fr.filter_message_types(_decoded_ok(spark, tables_dir))
    return fr.payload_json(fr.filter_bounding_boxes(kept))


def keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages in the box with their vessel key; keyless ones are dropped."""
    kept = fr.filter_bounding_boxes(fr.filter_message_types(_decoded_ok(spark, tables_dir)))
    return fr.with_vessel_key(kept).select("seq", "received_at", "message_type", "user_id")


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.accepted_messages(_frames(spark, tables_dir))


def accepted_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages parsed once and stored, for jobs that read them again."""
    return stash(accepted(spark, tables_dir), "accepted-messages")


def running_vessel_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged vessel state after every accepted message."""
    return fusion.fuse_running(accepted_stored(spark, tables_dir))


def final_vessel_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final merged state of every vessel."""
    return fusion.fuse_latest(accepted_stored(spark, tables_dir))


def fastest_flags(
    spark: SparkSession, tables_dir: str, k: int = 10, max_knots: float = MAX_PLAUSIBLE_KNOTS
) -> DataFrame:
    """Flag states whose current fleets are fastest, straight from the feed.

    Takes each vessel's final fused speed, maps its MMSI to a flag, drops
    implausible or missing speeds and ranks flags by mean speed.  Only the
    speed field is fused, in one aggregate per vessel.
    """
    states = fusion.latest_field_values(accepted(spark, tables_dir), {"sog": ("Sog", "double")})
    flags = read_table(spark, tables_dir, "mid_countries").select(
        F.col("mid").alias("__mid"), F.col("country").alias("flag_country")
    ).dropDuplicates(["__mid"])
    with_flag = states.withColumn("__vessel_mid", mid_of("user_id")).join(flags, F.col("__vessel_mid") == F.col("__mid"))
    per_flag = (
        with_flag.where((F.col("sog") < F.lit(max_knots)) & F.col("flag_country").isNotNull())
        .groupBy("flag_country")
        .agg(
            F.avg("sog").alias("avg_speed_knots"),
            F.count_distinct("user_id").alias("vessel_count"),
        )
    )
    return top_k(per_flag, [F.col("avg_speed_knots").desc(), F.col("flag_country").asc()], k)


def vessel_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive accepted messages per vessel, to spot silent vessels."""
    return fusion.reporting_gaps(accepted(spark, tables_dir))


def sailed_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres sailed per vessel and day, from all positions of the feed."""
    return distance_sailed_by_day(accepted(spark, tables_dir))


def hourly_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, faults, repeats and delay of the feed by hour."""
    return feed_health(_frames(spark, tables_dir))
