"""Silver layer: enrichment with ship type, flag, destination port and status.

Spark decides by their size in bytes whether lookups are broadcast.  Port matching first
reduces the register to one candidate per name and one per code pair, so
the joins never fan out and no per-record collapse over candidates is
needed: the lowest (name match, code match) pair is the pair of the lowest
name match and the lowest code match.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import (
    clean_destination,
    destination_token,
    mid_of,
    port_axis,
)
from tidewater.operators import latest_per_key
from tidewater.plans.staging import DEFAULT_AS_OF, with_eta

PORT_COLUMNS = [
    "port_name", "location_code", "country_code", "coordinates",
    "latitude_raw", "longitude_raw", "latitude_destination", "longitude_destination",
]


def build_ports(port_codes: DataFrame) -> DataFrame:
    """Port register with normalised names and codes and decimal coordinates."""
    coords = F.col("coordinates")
    trimmed = F.trim(coords)
    return port_codes.select(
        F.upper(F.trim(F.col("name"))).alias("port_name"),
        F.upper(F.trim(F.col("location"))).alias("location_code"),
        F.upper(F.trim(F.col("country_code"))).alias("country_code"),
        coords.alias("coordinates"),
        F.split_part(trimmed, F.lit(" "), F.lit(1)).alias("latitude_raw"),
        F.split_part(trimmed, F.lit(" "), F.lit(2)).alias("longitude_raw"),
        port_axis(coords, 1).alias("latitude_destination"),
        port_axis(coords, 2).alias("longitude_destination"),
    )


def with_vessel_type(df: DataFrame, ship_types: DataFrame) -> DataFrame:
    """``vessel_description`` is the ship group of the AIS type code."""
    lookup = ship_types.select(
        F.col("vessel_type").alias("__vt"), F.col("vessel_group").alias("vessel_description")
    )
    return df.join(lookup, F.col("type") == F.col("__vt"), "left").drop("__vt")


def with_flag_country(df: DataFrame, mid_countries: DataFrame) -> DataFrame:
    """``flag_country`` is the country of the maritime identification digits."""
    lookup = mid_countries.select(
        F.col("mid").alias("__mid"), F.col("country").alias("flag_country")
    ).dropDuplicates(["__mid"])
    return df.join(lookup, F.col("mid") == F.col("__mid"), "left").drop("__mid")


def normalize_destinations(df: DataFrame) -> DataFrame:
    """Upper-cased, trimmed destination and its first two space-separated tokens."""
    clean = clean_destination("destination")
    return df.withColumns(
        {
            "destination_clean": clean,
            "dest_country_guess": destination_token(clean, 1),
            "dest_loc_guess": destination_token(clean, 2),
        }
    )


def silver_enriched(
    stg_joins: DataFrame, ship_types: DataFrame, mid_countries: DataFrame
) -> DataFrame:
    """Vessel records with ship group, flag country and destination tokens."""
    return normalize_destinations(
        with_flag_country(with_vessel_type(stg_joins, ship_types), mid_countries)
    )


def match_port_by_name(df: DataFrame, ports: DataFrame) -> DataFrame:
    """Every register port whose name equals the cleaned destination.

    Ports sharing a name multiply rows; a record without a match keeps one
    row with null port columns; empty destinations match nothing.
    """
    p = ports.select(
        F.col("port_name").alias("p1_port_name"),
        F.col("country_code").alias("p1_country_code"),
        F.col("location_code").alias("p1_location_code"),
        F.col("latitude_destination").alias("p1_latitude"),
        F.col("longitude_destination").alias("p1_longitude"),
    )
    cond = (F.col("destination_clean") == F.col("p1_port_name")) & (
        F.col("destination_clean") != F.lit("")
    )
    return df.join(p, cond, "left")


def _first_port(ports: DataFrame, key: list[str], prefix: str) -> DataFrame:
    """One register row per ``key``: the lowest country and location code."""
    best = latest_per_key(
        ports,
        key,
        [
            F.col("country_code").asc_nulls_last(),
            F.col("location_code").asc_nulls_last(),
            F.col("port_name").asc_nulls_last(),
            F.col("latitude_destination").asc_nulls_last(),
            F.col("longitude_destination").asc_nulls_last(),
        ],
    )
    return best.select(
        *[F.col(c).alias(f"{prefix}_{c}") for c in (
            "port_name", "country_code", "location_code",
            "latitude_destination", "longitude_destination",
        )]
    )


RESOLVED_COLUMNS = [
    "destination_country", "country_name", "matched_port",
    "latitude_destination", "longitude_destination",
]


def resolve_destination(
    df: DataFrame, ports: DataFrame, country_codes: DataFrame, include_fallback: bool = False
) -> DataFrame:
    """Resolve one destination port per record: name match, then code match.

    Country code, port name, latitude and longitude each prefer the name
    match and fall back to the (country token, location token) match column
    by column.  ``country_name`` comes from the name match only, unless
    ``include_fallback`` also lets a code match name its country.
    """
    by_name = _first_port(ports, ["port_name"], "p1")
    by_code = _first_port(ports, ["country_code", "location_code"], "p2")
    named = df.join(
        by_name,
        (F.col("destination_clean") == F.col("p1_port_name"))
        & (F.col("destination_clean") != F.lit("")),
        "left",
    )
    coded = named.join(
        by_code,
        (F.col("dest_country_guess") == F.col("p2_country_code"))
        & (F.col("dest_loc_guess") == F.col("p2_location_code")),
        "left",
    )
    with_country = with_destination_country(coded, country_codes, include_fallback)
    resolved = with_country.withColumns(
        {
            "destination_country": F.coalesce("p1_country_code", "p2_country_code"),
            "matched_port": F.coalesce("p1_port_name", "p2_port_name"),
            "latitude_destination": F.coalesce(
                "p1_latitude_destination", "p2_latitude_destination"
            ),
            "longitude_destination": F.coalesce(
                "p1_longitude_destination", "p2_longitude_destination"
            ),
        }
    )
    helper = [c for c in resolved.columns if c.startswith(("p1_", "p2_"))]
    return resolved.drop(*helper)


def with_destination_country(
    df: DataFrame, country_codes: DataFrame, include_fallback: bool = False
) -> DataFrame:
    """``country_name`` of the name-matched port's country code, as stored.

    A port found only by its code gets no country name unless
    ``include_fallback`` lets the code match name its country too.
    """
    countries = country_codes.select(F.col("country_code").alias("__cc"), F.col("country_name"))
    code = F.col("p1_country_code")
    if include_fallback:
        code = F.coalesce(F.col("p1_country_code"), F.col("p2_country_code"))
    return df.join(countries, code == F.col("__cc"), "left").drop("__cc")


def collapse_matches(df: DataFrame, row_id: str = "unique_row_id", by: Sequence[str] = ()) -> DataFrame:
    """One row per row id: the lowest IMO number, then the lowest name.

    Rows sharing a row id belong to one vessel, so partitioning by (vessel,
    row id) groups them exactly and reuses the partitioning by vessel that
    the joins upstream already produced.
    """
    return latest_per_key(
        df,
        [*by, "user_id", row_id],
        [F.col("imo_number").asc_nulls_last(), F.col("name").asc_nulls_last()],
    )


def with_navigation_status(df: DataFrame, nav_statuses: DataFrame) -> DataFrame:
    """``navigation_status`` is the description of the status code."""
    lookup = nav_statuses.select(
        F.col("navigation_status").alias("__ns"), F.col("description").alias("navigation_status")
    )
    return df.join(lookup, F.col("navigational_status") == F.col("__ns"), "left").drop("__ns")


SILVER_COLUMNS = [
    "unique_row_id", "user_id", "name", "latitude", "longitude",
    "speed_over_ground", "course_over_ground", "navigation_status",
    "dimension_length", "dimension_width", "eta_timestamp", "type",
    "imo_number", "vessel_description", "flag_country", "destination_country",
    "country_name", "matched_port", "latitude_destination",
    "longitude_destination", "extracted_at",
]


def silver(
    enriched: DataFrame,
    ports: DataFrame,
    country_codes: DataFrame,
    nav_statuses: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """The fully enriched record, one per row id.

    Records sharing a row id (a vessel holding several ship rows) collapse
    to the lowest IMO number, then the lowest name.  The collapse partitions
    by (vessel, row id): the row id determines the vessel, and the joins
    upstream already partition by vessel, so no extra shuffle is needed.
    ``by`` names further columns to keep, whose values each hold their own records.
    """
    resolved = resolve_destination(enriched, ports, country_codes)
    return with_navigation_status(collapse_matches(resolved, by=by), nav_statuses).select(*by, *SILVER_COLUMNS)


SILVER_COMPLETE_COLUMNS = [
    "unique_row_id", "user_id", "name", "destination", "eta_timestamp",
    "vessel_description", "flag_country", "navigation_status",
    "destination_country", "country_name", "matched_port",
    "latitude_destination", "longitude_destination",
]


def silver_complete(
    wide: DataFrame,
    ship_types: DataFrame,
    mid_countries: DataFrame,
    ports: DataFrame,
    country_codes: DataFrame,
    nav_statuses: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Archived silver over the wide bronze table, every candidate port kept.

    Only named vessels with a destination and an ETA hour in 0..24 are kept.
    Each (record, name candidate, code candidate) gives one row; the fan-out
    is bounded by how often the register repeats a name or a code pair.
    """
    kept = wide.where(
        F.col("Name").isNotNull()
        & F.col("Eta").isNotNull()
        & F.col("Destination").isNotNull()
        & F.col("Eta.Hour").between(0, 24)
    ).select(
        "unique_row_id",
        F.col("UserID").alias("user_id"),
        F.col("Name").alias("name"),
        F.col("Destination").alias("destination"),
        F.col("Eta").alias("eta"),
        F.col("Type").alias("type"),
        mid_of("UserID").alias("mid"),
        F.col("NavigationalStatus").alias("navigational_status"),
    )
    df = normalize_destinations(with_eta(kept, as_of))
    df = with_flag_country(with_vessel_type(df, ship_types), mid_countries)
    df = with_navigation_status(df, nav_statuses)
    p1 = ports.select(*[F.col(c).alias(f"p1_{c}") for c in (
        "port_name", "country_code", "location_code",
        "latitude_destination", "longitude_destination",
    )])
    p2 = ports.select(*[F.col(c).alias(f"p2_{c}") for c in (
        "port_name", "country_code", "location_code",
        "latitude_destination", "longitude_destination",
    )])
    df = df.join(p1, F.col("destination_clean") == F.col("p1_port_name"), "left")
    df = df.join(
        p2,
        (F.col("dest_country_guess") == F.col("p2_country_code"))
        & (F.col("dest_loc_guess") == F.col("p2_location_code")),
        "left",
    )
    countries = country_codes.select(F.col("country_code").alias("__cc"), "country_name")
    df = df.join(countries, F.col("p1_country_code") == F.col("__cc"), "left")
    return df.select(
        *SILVER_COMPLETE_COLUMNS[:8],
        F.coalesce("p1_country_code", "p2_country_code").alias("destination_country"),
        "country_name",
        F.coalesce("p1_port_name", "p2_port_name").alias("matched_port"),
        F.coalesce("p1_latitude_destination", "p2_latitude_destination").alias(
            "latitude_destination"
        ),
        F.coalesce("p1_longitude_destination", "p2_longitude_destination").alias(
            "longitude_destination"
        ),
    )


def unmatched_destinations(enriched: DataFrame, ports: DataFrame) -> DataFrame:
    """Cleaned destination texts that match no register port by name or by code.

    Counts distinct vessels and records per text, for curating the register
    or the destination cleaning.  Empty and missing destinations are left
    out.  Uses the same reduced register as ``resolve_destination``, so the
    joins never fan out.
    """
    by_name = _first_port(ports, ["port_name"], "p1")
    by_code = _first_port(ports, ["country_code", "location_code"], "p2")
    named = enriched.where(
        F.col("destination_clean").isNotNull() & (F.col("destination_clean") != F.lit(""))
    ).select("user_id", "unique_row_id", "destination_clean", "dest_country_guess", "dest_loc_guess")
    named = named.join(by_name.select("p1_port_name"), F.col("destination_clean") == F.col("p1_port_name"), "left")
    coded = named.join(
        by_code.select("p2_country_code", "p2_location_code"),
        (F.col("dest_country_guess") == F.col("p2_country_code"))
        & (F.col("dest_loc_guess") == F.col("p2_location_code")),
        "left",
    )
    missing = coded.where(F.col("p1_port_name").isNull() & F.col("p2_country_code").isNull())
    return missing.groupBy("destination_clean").agg(
        F.count_distinct("user_id").alias("vessels"),
        F.count_distinct("unique_row_id").alias("records"),
    )
