"""Sailed distances, port calls, destinations and traffic against plain Python over the same rows."""

import calendar
import datetime as dt
import json
import math
import os
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.brute_force import classify
from tidewater.jobs import frames, history, warehouse
from tidewater.plans.voyages import port_calls
from tidewater.sources.tables import read_table

DAY = 86_400_000_000


def _number(v):
    return v if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _accepted(spark, tables):
    """(seq, micros, vessel, payload) of every accepted message, each seq once."""
    rows = read_table(spark, tables, "ais_frames").select("seq", F.unix_micros("received_at").alias("t"), "value").collect()
    for r in {r.seq: r for r in rows}.values():
        reason, _, payload, key = classify(r.value)
        if reason is None:
            yield r.seq, r.t, key, payload


def _km(a, b):
    p, q, dl = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(dl / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_sailed_distances(spark, tables):
    tracks = defaultdict(list)
    for seq, t, key, payload in _accepted(spark, tables):
        at = _number(payload.get("Latitude")), _number(payload.get("Longitude"))
        if None not in at:
            tracks[key].append((t, seq, at))
    want = defaultdict(lambda: [0.0, 0])
    for key, track in tracks.items():
        track.sort()
        for i, (t, _, at) in enumerate(track):
            day = want[key, t // DAY]
            day[1] += 1
            if i and t > track[i - 1][0]:
                km = _km(track[i - 1][2], at)
                if km / ((t - track[i - 1][0]) / 3.6e9) < 58 * 1.852:
                    day[0] += km
    got = {(r.user_id, (r.day - dt.date(1970, 1, 1)).days): (r.km_sailed, r.positions)
           for r in frames.sailed_distances(spark, tables).collect()}
    assert got.keys() == want.keys()
    for key, (km, positions) in want.items():
        assert got[key][1] == positions and got[key][0] == pytest.approx(km, abs=1e-6)


def _calls(records, ports):
    """Calls of (vessel, micros, load order, lat, lon, sog) records, by trying every port."""
    tracks = defaultdict(dict)
    for user, t, load, lat, lon, sog in records:
        if None not in (user, lat, lon, sog) and abs(lat) <= 90 and abs(lon) <= 180 and sog < 58:
            here = load, lat, lon, sog
            tracks[user][t] = max(tracks[user].get(t, here), here)
    out = set()
    for user, track in tracks.items():
        run = None
        for t, (_, lat, lon, sog) in sorted(track.items()):
            near = [(_km((lat, lon), p[:2]), p[2:]) for p in ports] if sog * 1.852 < 5 else []
            port = min((n for n in near if n[0] <= 10), default=(None, None))[1]
            if run and run[0] == port:
                run[2] = t
            else:
                if run and run[0]:
                    out.add((user, *run[0], run[1], run[2]))
                run = [port, t, t]
        if run and run[0]:
            out.add((user, *run[0], run[1], run[2]))
    return out


def _found(df):
    at = [F.unix_micros(c) for c in ("arrived_at", "last_seen_at")]
    return {tuple(r) for r in df.select("user_id", "country_code", "location_code", "port_name", *at).collect()}


def test_port_calls(spark, tables):
    raw = read_table(spark, tables, "raw_vessel_records").select(
        "UserID", F.unix_micros("source_file_modified"), F.struct("extracted_at", "raw_id"), "Latitude", "Longitude", "Sog"
    ).collect()
    ports = [tuple(r) for r in warehouse.ports(spark, tables).where(
        "latitude_destination BETWEEN -90 AND 90 AND longitude_destination BETWEEN -180 AND 180"
    ).select("latitude_destination", "longitude_destination", "country_code", "location_code", "port_name").distinct().collect()]
    want = _calls([tuple(r) for r in raw], ports)
    assert want and _found(history.observed_port_calls(spark, tables)) == want


def test_port_calls_over_midnight_near_the_date_line_and_the_poles(spark):
    ports = [(10.0, 179.99, "AA", "ONE", "LINE"), (89.97, 0.0, "AA", "TWO", "POLE"), (60.05, 5.0, "AA", "SIX", "NORTH")]
    start = 19_000 * DAY - 3_600_000_000
    places = [(10.0, -179.98), (10.02, 179.95), (89.96, 170.0), (60.0, 5.1), (60.0, 5.0), (0.0, 0.0), (60.0, 5.0)]
    records = [(1, start + i * 1_800_000_000, (i, f"r{i}"), lat, lon, 0.1) for i, (lat, lon) in enumerate(places)]
    raw = spark.createDataFrame(records, "UserID long, t long, l struct<n:int, raw_id:string>, Latitude double, Longitude double, Sog double")
    raw = raw.select("*", F.timestamp_micros("t").alias("source_file_modified"), F.timestamp_seconds("l.n").alias("extracted_at"), "l.raw_id")
    named = spark.createDataFrame(
        ports, "latitude_destination double, longitude_destination double, country_code string, location_code string, port_name string"
    )
    want = _calls(records, ports)
    assert len(want) == 4 and _found(port_calls(raw, named)) == want


def test_standardized_destinations(spark, tables):
    ports = [tuple(r) for r in warehouse.ports(spark, tables).select("country_code", "location_code", "port_name").collect()]

    def spaced(text):
        return " ".join(w for w in text.split(" ") if w)

    def port(part):
        part = part.strip(" ")
        named = [p[:2] for p in ports if part and spaced(p[2]) == part]
        coded = [p[:2] for p in ports if part and p[0] + p[1] == part.replace(" ", "")]
        return " ".join(min(named or coded)) if named or coded else None

    rows = defaultdict(list)
    for r in read_table(spark, tables, "raw_vessel_records").select("Destination", "UserID").collect():
        text = spaced((r.Destination or "").replace("@", "").upper())
        if text:
            rows[text].append(r.UserID)
    want = {
        (text, port(text.split(">")[0]) if ">" in text else None, port(text.split(">")[-1]), len(set(ids) - {None}), len(ids))
        for text, ids in rows.items()
    }
    assert {tuple(r) for r in warehouse.standardized_destinations(spark, tables).collect()} == want


def test_trade_lanes(spark, tables):
    raw = read_table(spark, tables, "raw_vessel_records")
    named = {r[0]: r[2] for r in warehouse.standardized_destinations(spark, tables).collect()}
    declared = {}
    for user, *order, text in raw.select("UserID", "source_file_modified", "extracted_at", "raw_id", "Destination").collect():
        text = " ".join(part for part in (text or "").replace("@", "").upper().split(" ") if part)
        if text:
            declared.setdefault(user, []).append((*order, text))
    lanes = {}
    for call in history.observed_port_calls(spark, tables).collect():
        texts = [d for d in declared.get(call.user_id, []) if d[0] <= call.last_seen_at]
        bound = named[max(texts)[-1]] if texts else None
        lanes.setdefault((f"{call.country_code} {call.location_code}", bound), []).append(call.user_id)
    found = history.observed_trade_lanes(spark, tables).collect()
    assert lanes and {(r[0], r[1]): (r[2], r[3]) for r in found} == {k: (len(v), len(set(v))) for k, v in lanes.items()}
    assert len(found) == len(lanes)


def test_feed_health(spark, tables):
    hours = {}
    rows = read_table(spark, tables, "ais_frames").select("seq", F.unix_micros("received_at").alias("t"), "value").collect()
    copies = Counter(r.seq for r in rows)
    for r in {r.seq: r for r in sorted(rows, key=lambda r: -r.t)}.values():
        reason, _, _, key = classify(r.value)
        hour = hours.setdefault(r.t // 3_600_000_000, [0, 0, 0, 0, set(), []])
        hour[0] += 1
        hour[1] += copies[r.seq] - 1
        hour[2] += reason is None
        hour[3] += reason in ("invalid_json", "missing_type", "missing_payload", "missing_key")
        if reason is None:
            hour[4].add(key)
            sent = (json.loads(r.value).get("MetaData") or {}).get("time_utc")
            if isinstance(sent, str) and (parts := re.fullmatch(r"(\S+ [\d:]{8})(?:\.(\d{1,9}))? \+0000 UTC", sent)):
                seconds = calendar.timegm(time.strptime(parts[1], "%Y-%m-%d %H:%M:%S"))
                hour[5].append(r.t - seconds * 1_000_000 - int((parts[2] or "").ljust(6, "0")[:6]))
    want = {}
    for h in range(min(hours), max(hours) + 1):
        *sums, vessels, delays = hours.get(h, [0, 0, 0, 0, set(), []])
        slow = sorted(delays)[-(-95 * len(delays) // 100) - 1] / 1e6 if delays else None
        want[h] = (*sums, len(vessels), slow)
    found = frames.hourly_feed_health(spark, tables).withColumn("hour", F.unix_seconds("hour") / 3600).collect()
    assert len(found) == len(want) and {int(r[0]): tuple(r)[1:] for r in found} == want
