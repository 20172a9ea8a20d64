"""The gold table as it stood at the end of every load day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import utc_date
from tidewater.plans import bronze, gold as gold_plan, silver as silver_plan, staging
from tidewater.plans.records import newest_messages
from tidewater.plans.staging import DEFAULT_AS_OF, STG_JOINS_COLUMNS
from tidewater.sources.tables import Lookups


def _every_day(df: DataFrame, key: str, last_day: DataFrame) -> DataFrame:
    """Repeat each row of a (``key``, day) table on the days until the key's next row."""
    following = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    until = F.coalesce(F.date_sub("__next", 1), F.col("__last_day"))
    spans = df.withColumn("__next", following).crossJoin(F.broadcast(last_day))
    return spans.withColumn("day", F.explode(F.sequence("day", until))).drop("__next", "__last_day")


def gold_history_by_day(raw: DataFrame, lookups: Lookups, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``day`` and the gold columns, for every day from the first load to the last.

    The history is first reduced to one message per vessel and day and one ship per IMO
    number and day.  Each of these holds until the next one of its key, so every day
    needs no scan of its own.
    """
    dated = raw.withColumn("day", utc_date("extracted_at"))
    last_day = dated.agg(F.max("day").alias("__last_day"))
    known = dated.where(F.col("UserID").isNotNull())
    messages = _every_day(newest_messages(known, as_of, by=["day"]), "user_id", last_day)
    ships = _every_day(bronze.bronze_ships(known, by=["day"]), "imo_number", last_day)
    named = staging.stg_ships(ships, by=["day"]).drop("extracted_at")
    joined = messages.join(named, ["day", "user_id"], "left").select("day", *STG_JOINS_COLUMNS)
    enriched = silver_plan.silver_enriched(joined, lookups.ship_types, lookups.mid_countries)
    ports = silver_plan.build_ports(lookups.port_codes)
    silver = silver_plan.silver(enriched, ports, lookups.country_codes, lookups.nav_statuses, by=["day"])
    return gold_plan.gold(silver, by=["day"])
