"""Edge cases of the derivations and operators, on small rows built here."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import eta_timestamp, great_circle_km, port_axis, row_id
from tidewater.operators import after_high_water_mark, upsert_by_key
from tidewater.plans import bronze
from tidewater.plans.kpis import grid_index, kpi_data_quality_nulls, kpi_unusual_traffic_area
from tidewater.plans.staging import stg_joins
from tidewater.schemas import RAW_SCHEMA
from tidewater.sources import register


def _raw(spark, rows):
    """Raw records from partial dicts; unspecified fields are null (made-up records)."""
    base = {f.name: None for f in RAW_SCHEMA.fields}
    full = []
    for i, r in enumerate(rows):
        rec = dict(base, raw_id=f"r{i:03d}", generation_id=0, source_file_url="f", MessageID=1)
        rec["source_file_modified"] = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
        rec.update(r)
        full.append(tuple(rec[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)


T0 = dt.datetime(2024, 1, 1, 0, 0, 0, 120000, tzinfo=dt.timezone.utc)


def test_row_id_format(spark):
    df = spark.createDataFrame(
        [(1, T0), (2, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)), (None, T0)],
        "u long, t timestamp",
    )
    got = [r[0] for r in df.select(row_id("u", "t")).collect()]
    assert got == ["1_2024-01-01 00:00:00.12+00", "2_2024-01-01 00:00:00+00", None]


@pytest.mark.parametrize(
    "parts, year, want",
    [
        ((2, 29, 10, 0), 2024, dt.datetime(2024, 2, 29, 10, 0)),
        ((2, 29, 10, 0), 2025, None),
        ((2, 30, 10, 0), 2024, None),
        ((11, 31, 10, 0), 2024, None),
        ((13, 1, 10, 0), 2024, None),
        ((1, 1, 10, 60), 2024, None),
        ((1, 31, 24, 0), 2024, dt.datetime(2024, 2, 1, 0, 0)),
        ((1, 31, 24, 30), 2024, None),
        ((12, 31, 24, 0), 2024, dt.datetime(2025, 1, 1, 0, 0)),
    ],
)
def test_eta_timestamp(spark, parts, year, want):
    m, d, h, mi = parts
    df = spark.createDataFrame([(m, d, h, mi)], "m int, d int, h int, mi int")
    got = df.select(
        eta_timestamp(F.col("m"), F.col("d"), F.col("h"), F.col("mi"), dt.date(year, 6, 1))
    ).first()[0]
    assert got == want


def test_port_coordinates(spark):
    df = spark.createDataFrame(
        [("5130N 00415E",), ("3345S 07030W",), ("513N 00415E",), (" 5130N 00415E",), (None,)],
        "c string",
    )
    got = [(r[0], r[1]) for r in df.select(port_axis("c", 1), port_axis("c", 2)).collect()]
    assert got == [(51.5, 4.25), (-33.75, -70.5), (None, 4.25), (None, None), (None, None)]


def test_distance(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (51.9, 4.1, 51.9, 4.1), (None, 0.0, 0.0, 1.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(great_circle_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 111.195) < 1e-3
    assert got[1] is not None and got[1] < 0.001
    assert got[2] is None


def test_grid_halves_go_to_even(spark):
    xs = [0.25, 0.35, -0.25, 2.5, 91.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    # Python's round() is round-half-even on the same double quotient.
    assert [r[0] for r in df.select(grid_index("x", 0.1)).collect()] == [round(x / 0.1) for x in xs]
    assert round(0.25 / 0.1) == 2


def test_positions_prefer_null_second(spark):
    raw = _raw(spark, [
        {"UserID": 1, "extracted_at": T0, "Timestamp": 10, "Latitude": 1.0},
        {"UserID": 1, "extracted_at": T0, "Timestamp": 50, "Latitude": 2.0},
        {"UserID": 1, "extracted_at": T0, "Timestamp": None, "Latitude": 3.0},
    ])
    assert bronze.bronze_positions(raw).first()["latitude"] == 3.0


def test_ships_collapse_by_imo(spark):
    raw = _raw(spark, [
        {"UserID": 1, "extracted_at": T0, "ImoNumber": 0, "Name": "A"},
        {"UserID": 2, "extracted_at": T0, "ImoNumber": 0, "Name": "B"},
    ])
    assert bronze.bronze_ships(raw).count() == 1
    assert bronze.bronze_ships(raw, ship_key="UserID").count() == 2


def test_dimensions_count_missing_parts_as_zero(spark):
    raw = _raw(spark, [
        {"UserID": 1, "extracted_at": T0, "ImoNumber": 1, "Dimension": (100, None, None, None)},
        {"UserID": 2, "extracted_at": T0, "ImoNumber": 2, "Dimension": None},
    ])
    got = {r.user_id: (r.dimension_length, r.dimension_width) for r in bronze.bronze_ships(raw).collect()}
    assert got == {1: (100, 0), 2: (0, 0)}


def test_upsert_keeps_repeated_incoming_and_null_keys(spark):
    existing = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "null")], "k long, v string")
    incoming = spark.createDataFrame([(1, "new1"), (1, "new2")], "k long, v string")
    got = sorted((r.k or 0, r.v) for r in upsert_by_key(existing, incoming, "k").collect())
    assert got == [(0, "null"), (1, "new1"), (1, "new2"), (2, "keep")]


def test_high_water_mark(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    existing = spark.createDataFrame([(t,)], "ts timestamp")
    incoming = spark.createDataFrame(
        [(t - dt.timedelta(1),), (t,), (t + dt.timedelta(1),)], "ts timestamp"
    )
    kept = [r.ts for r in after_high_water_mark(incoming, existing, "ts").collect()]
    assert kept == [(t + dt.timedelta(1)).replace(tzinfo=None)]
    empty = spark.createDataFrame([], "ts timestamp")
    assert after_high_water_mark(incoming, empty, "ts").count() == 3


def test_quality_nulls_on_empty_gold(spark):
    empty = spark.createDataFrame(
        [], T.StructType([T.StructField(c, T.DoubleType()) for c in (
            "speed_over_ground_knots", "dimension_length_meters", "dimension_width_meters",
            "eta_date", "destination_country", "latitude", "longitude")])
    )
    rows = kpi_data_quality_nulls(empty).collect()
    assert len(rows) == 7
    assert all(r.null_count == 0 and r.total_rows == 0 and r.null_percentage is None for r in rows)


@pytest.mark.parametrize("vessels, present", [(10, False), (11, True)])
def test_unusual_traffic_needs_more_than_ten(spark, vessels, present):
    rows = [(i, 51.94, 4.11, 1.0, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)) for i in range(vessels)]
    gold = spark.createDataFrame(
        rows, "user_id long, latitude double, longitude double, speed_over_ground_kmh double, extracted_at timestamp"
    )
    assert (kpi_unusual_traffic_area(gold).count() == 1) is present


def test_destination_resolution_rules(spark):
    from tidewater.plans.silver import build_ports, normalize_destinations, resolve_destination

    # Made-up register: one port known by name, the same name in two countries.
    ports = build_ports(spark.createDataFrame(
        [("NL", "RTM", "Rotterdam", "5155N 00430E"), ("AU", "ZZZ", "Twin", None), ("US", "AAA", "Twin", None)],
        "country_code string, location string, name string, coordinates string",
    ))
    countries = spark.createDataFrame([("NL", "Netherlands"), ("AU", "Australia")], "country_code string, country_name string")
    records = normalize_destinations(spark.createDataFrame(
        [("a", " rotterdam "), ("b", "NL RTM"), ("c", "NLRTM"), ("d", "twin")],
        "unique_row_id string, destination string",
    ))
    got = {r.unique_row_id: r for r in resolve_destination(records, ports, countries).collect()}
    assert got["a"].matched_port == "ROTTERDAM" and got["a"].country_name == "Netherlands"
    assert got["b"].matched_port == "ROTTERDAM" and got["b"].country_name is None
    assert got["c"].matched_port is None
    assert got["d"].destination_country == "AU"
    fallback = {r.unique_row_id: r for r in resolve_destination(records, ports, countries, include_fallback=True).collect()}
    assert fallback["b"].country_name == "Netherlands"
    assert abs(got["a"].latitude_destination - (51 + 55 / 60)) < 1e-12


def test_archived_gold_can_keep_history(spark):
    from tidewater.plans.gold import gold_with_eta

    t1 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    cols = ("unique_row_id string, user_id long, name string, latitude double, longitude double, "
            "speed_over_ground double, course_over_ground double, navigation_status string, "
            "dimension_length int, dimension_width int, eta_timestamp timestamp_ntz, type int, "
            "imo_number long, vessel_description string, flag_country string, destination_country string, "
            "country_name string, matched_port string, latitude_destination double, "
            "longitude_destination double, extracted_at timestamp")
    eta = dt.datetime(2024, 4, 1)
    rows = [(f"1_{t}", 1, "A", 0.0, 0.0, 70.0, 0.0, None, 1, 1, eta, 1, 1, "Cargo", None, None, None, None, None, None, t)
            for t in (t1, t2)]
    silver = spark.createDataFrame(rows, cols)
    assert gold_with_eta(silver).count() == 1
    assert gold_with_eta(silver, key="unique_row_id").count() == 2


SILVER_DDL = (
    "unique_row_id string, user_id long, name string, latitude double, longitude double, "
    "speed_over_ground double, course_over_ground double, navigation_status string, "
    "dimension_length int, dimension_width int, eta_timestamp timestamp_ntz, type int, "
    "imo_number long, vessel_description string, flag_country string, destination_country string, "
    "country_name string, matched_port string, latitude_destination double, "
    "longitude_destination double, extracted_at timestamp"
)


def test_gold_drops_implausible_latest_speed(spark):
    from tidewater.plans.gold import gold

    old = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    new = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)

    def row(vessel, speed, when):
        return (f"{vessel}_{when}", vessel, None, 0.0, 0.0, speed, 0.0, None, 0, 0, None, None,
                None, None, None, None, None, None, None, None, when)

    # Made-up vessels: the newest speed decides, an older valid row never stands in.
    silver = spark.createDataFrame(
        [row(1, 57.9, new), row(2, 58.0, new), row(2, 10.0, old), row(3, None, new), row(3, 10.0, old)],
        SILVER_DDL,
    )
    assert sorted(r.user_id for r in gold(silver).collect()) == [1]


def test_performance_example(spark):
    from tidewater.plans.kpis import kpi_performance

    gold_rows = spark.createDataFrame(
        [("r1", None, None, dt.date(2024, 6, 18), 463.0, 10.0, 18.52)],
        "unique_row_id string, destination_country string, vessel_description string, eta_date date, "
        "distance_to_destination_kilometers double, speed_over_ground_knots double, speed_over_ground_kmh double",
    )
    r = kpi_performance(gold_rows, dt.date(2024, 6, 15)).first()
    assert abs(r.estimated_hours_to_destination - 25.0) < 1e-9
    assert r.estimated_arrival_timestamp == dt.datetime(2024, 6, 16, 1, 0)
    assert r.eta_vs_estimated_days_diff == 2


def test_vessel_record_is_joined_from_its_parts(spark):
    """Made-up parts of two vessels, one without any, and of messages without a vessel."""
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    joined = stg_joins(
        table([("a", 1, 244, t), ("b", 2, 211, t), (None, None, None, t)], "unique_row_id string, user_id bigint, mid int, extracted_at timestamp"),
        table([(1, 51.0, 4.0, 9.5, 80.0), (None, 1.0, 1.0, 1.0, 1.0)], "user_id bigint, latitude double, longitude double, speed_over_ground double, course_over_ground double"),
        table([(1, "ANNA", 90, 12, 70, 111), (1, "ANNA", 90, 12, 70, 222)], "user_id bigint, name string, dimension_length int, dimension_width int, type int, imo_number bigint"),
        table([(1, 5), (None, 3)], "user_id bigint, navigational_status int"),
        table([(1, "NL RTM", None, 3, 2, 10, 30, t)], "user_id bigint, destination string, eta string, eta_month int, eta_day int, eta_hour int, eta_minute int, eta_timestamp timestamp"),
    )
    columns = ["unique_row_id", "mid", "latitude", "name", "imo_number", "navigational_status", "destination"]
    assert sorted((tuple(r[c] for c in columns) for r in joined.collect()), key=str) == [
        ("a", 244, 51.0, "ANNA", 111, 5, "NL RTM"),
        ("a", 244, 51.0, "ANNA", 222, 5, "NL RTM"),
        ("b", 211, None, None, None, None, None),
        (None, None, None, None, None, None, None),
    ]


def test_register_keeps_padding_and_empty_names(spark):
    """Register lines made up for the test."""
    lines = spark.createDataFrame(
        [(1, "country,location,name,coordinates"), (2, "NL,ZZZ,  Zell South ,"), (3, "NL,YYY,,5155N 00430E")],
        "line_no bigint, line string",
    )
    rows, _ = register.parse_register(lines)
    assert [(r.location, r.name, r.coordinates) for r in rows.orderBy("line_no").collect()] == [
        ("ZZZ", "  Zell South ", None), ("YYY", "", "5155N 00430E")
    ]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    register.write_register_csv(register.repair_overflow_fields(lines), path)
    assert "NL,ZZZ,  Zell South ," in [r.value for r in spark.read.text(path).collect()]
