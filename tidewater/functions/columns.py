"""Scalar derivations used by the layers.

Every function returns a ``Column`` built from Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

KNOTS_TO_KMH = 1.852
EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock time of a timestamp, whatever the session zone is."""
    return F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz")
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))


def row_id(user_id: str | Column, extracted_at: str | Column) -> Column:
    """Row id: vessel id, '_', load time in UTC with a trimmed fraction, '+00'.

    ``concat`` (not ``concat_ws``) keeps the result null when either part is
    null.  The fraction drops trailing zeros and disappears when it is zero,
    the way a database prints a timestamp with time zone.
    """
    wall = utc_wall_clock(extracted_at)
    seconds = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    fraction = F.regexp_replace(F.date_format(wall, ".SSSSSS"), r"\.?0+$", "")
    return F.concat(
        _col(user_id).cast("string"), F.lit("_"), seconds, fraction, F.lit("+00")
    )


def mid_of(user_id: str | Column) -> Column:
    """Maritime identification digits: first three characters of the MMSI."""
    return F.substring(_col(user_id).cast("string"), 1, 3).cast("int")


def dimension_length(dimension: str | Column) -> Column:
    """Hull length A + B; a missing part (or object) counts as 0."""
    d = _col(dimension)
    return (F.coalesce(d["A"], F.lit(0)) + F.coalesce(d["B"], F.lit(0))).cast("int")


def dimension_width(dimension: str | Column) -> Column:
    """Hull width C + D; a missing part (or object) counts as 0."""
    d = _col(dimension)
    return (F.coalesce(d["C"], F.lit(0)) + F.coalesce(d["D"], F.lit(0))).cast("int")


def eta_parts(eta: str | Column) -> dict[str, Column]:
    """ETA month, day, hour and minute with the AIS 'not available' values nulled.

    Month 0, day 0, hour 25 and minute 60 mean "not available".
    """
    e = _col(eta)
    return {
        "eta_month": F.nullif(e["Month"], F.lit(0)),
        "eta_day": F.nullif(e["Day"], F.lit(0)),
        "eta_hour": F.nullif(e["Hour"], F.lit(25)),
        "eta_minute": F.nullif(e["Minute"], F.lit(60)),
    }


def eta_timestamp(
    month: Column, day: Column, hour: Column, minute: Column, as_of: dt.date
) -> Column:
    """ETA as a zone-free timestamp in the year of ``as_of``.

    Null for a missing part, an impossible date (30 February, 29 February in
    a common year, month 13), an hour above 24 or a minute above 59.  Hour 24
    with minute 0 is the next day's midnight; hour 24 otherwise is null.
    """
    year = F.lit(as_of.year)
    zero = F.lit(0)
    same_day = F.try_make_timestamp_ntz(year, month, day, hour, minute, zero)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    next_midnight = F.timestamp_add("DAY", F.lit(1), midnight)
    valid_minute = minute.between(0, 59)
    return (
        F.when(hour.isNull() | minute.isNull() | month.isNull() | day.isNull(), None)
        .when(~valid_minute, None)
        .when((hour == 24) & (minute == 0), next_midnight)
        .when(hour.between(0, 23), same_day)
        .otherwise(None)
    )


def clean_destination(destination: str | Column) -> Column:
    """Destination trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(destination)))


def destination_token(clean: str | Column, index: int) -> Column:
    """The ``index``-th (1-based) piece when splitting at every single space."""
    return F.split_part(_col(clean), F.lit(" "), F.lit(index))


def port_axis(coordinates: str | Column, index: int) -> Column:
    """Decimal degrees of one axis of a ``DDMM[NS] DDDMM[EW]`` register value.

    ``index`` 1 is latitude (four digits and N or S), 2 is longitude (five
    digits and E or W).  Each axis is judged on its own piece of the
    untrimmed text and is null when that piece does not match exactly.
    """
    piece = F.split_part(_col(coordinates), F.lit(" "), F.lit(index))
    if index == 1:
        pattern, deg_len, neg = r"^[0-9]{4}[NS]\z", 2, "S"
    else:
        pattern, deg_len, neg = r"^[0-9]{5}[EW]\z", 3, "W"
    degrees = F.substring(piece, 1, deg_len).cast("double")
    minutes = F.substring(piece, deg_len + 1, 2).cast("double")
    value = degrees + minutes / F.lit(60.0)
    hemisphere = F.substring(piece, deg_len + 3, 1)
    signed = F.when(hemisphere == neg, -value).otherwise(value)
    return F.when(piece.rlike(pattern), signed)


def knots_to_kmh(knots: str | Column) -> Column:
    return _col(knots) * F.lit(KNOTS_TO_KMH)


def great_circle_km(
    lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column
) -> Column:
    """Great-circle distance in km by the spherical law of cosines.

    The cosine is clamped to [-1, 1] so identical points give 0, not NaN.
    The null test comes first because ``least``/``greatest`` skip nulls.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    x = F.cos(p1) * F.cos(p2) * F.cos(dl) + F.sin(p1) * F.sin(p2)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x))
    return F.when(x.isNotNull(), F.lit(EARTH_RADIUS_KM) * F.acos(clamped))


def haversine_km(
    lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column
) -> Column:
    """Great-circle distance in km, exact also for points a few metres apart (0 for equal ones)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    across = F.sin((F.radians(_col(lon2)) - F.radians(_col(lon1))) / 2)
    along = F.sin((p2 - p1) / 2)
    h = along * along + F.cos(p1) * F.cos(p2) * across * across
    root = F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(root)


def add_hours(ts: Column, hours: Column) -> Column:
    """``ts`` plus a fractional number of hours, rounded to the microsecond."""
    micros = F.round(hours * F.lit(3_600_000_000.0)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, ts)
