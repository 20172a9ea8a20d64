"""The warehouse brought up to date load by load, and gold of earlier days."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import pipelines
from tidewater.jobs.frames import final_vessel_states
from tidewater.plans.catch_up import catch_up
from tidewater.plans.chain import Chain
from tidewater.plans.gold_history import gold_history_by_day
from tidewater.session import run_folder
from tidewater.sources.tables import Lookups, read_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _states(rows):
    """Name, IMO number, latitude and load time per vessel after one refresh per half-hour load."""
    loads = defaultdict(list)
    for r in rows:
        if r.UserID is not None:
            loads[r.t // 1_800_000_000].append(r)
    state, names = {}, {}
    for load in sorted(loads):
        ships = {}
        for r in sorted(loads[load], key=lambda r: (r.t, r.raw_id)):
            ships[r.ImoNumber] = r
            state[r.UserID] = r.t
        fresh = defaultdict(list)
        for imo, r in ships.items():
            if r.Name is not None:
                fresh[r.UserID].append((imo is None, imo or 0, imo, r.Name.strip(" ")))
        names.update(fresh)
    return {u: (t, *min(names.get(u, [(0, 0, None, None)]))[2:]) for u, t in state.items()}


def test_catch_up_equals_a_refresh_after_each_load(spark, tables):
    raw, lookups = read_table(spark, tables, "raw_vessel_records"), Lookups(spark, tables)
    got = pipelines.warehouse_catch_up(spark, tables)
    want = _states(raw.select("UserID", "ImoNumber", "Name", "raw_id", F.unix_micros("extracted_at").alias("t")).collect())
    rows = got.select("user_id", F.unix_micros("extracted_at"), "imo_number", "name").collect()
    assert rows and all(want[r[0]] == tuple(r)[1:] for r in rows)
    # Vessels are missing only for the speed of their newest record, as in the full refresh.
    assert {r[0] for r in rows} == {r[0] for r in Chain(raw, lookups).gold.select("user_id").collect()}

    root = run_folder(spark, "catch-up-test")
    once = catch_up(raw, lookups, root)
    assert _same(once, got)
    assert _same(catch_up(raw, lookups, root), once)  # nothing new
    assert catch_up(raw.limit(0), lookups, run_folder(spark, "catch-up-empty")).count() == 0


def test_gold_history_holds_gold_of_each_day(spark, tables):
    raw, lookups = read_table(spark, tables, "raw_vessel_records"), Lookups(spark, tables)
    history = pipelines.gold_history(spark, tables)
    first, last = raw.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    days = (last.date() - first.date()).days
    for day in (first.date(), first.date() + dt.timedelta(days // 2), last.date()):
        end = F.lit(str(day + dt.timedelta(1))).cast("timestamp")
        want = Chain(raw.where(F.col("extracted_at") < end), lookups).gold
        assert _same(history.where(F.col("day") == F.lit(day)).drop("day"), want)
    assert gold_history_by_day(raw.limit(0), lookups).isEmpty()


def test_feed_to_gold_takes_the_last_state_of_each_vessel(spark, tables):
    got = {r.user_id: r for r in pipelines.feed_to_gold(spark, tables).collect()}
    states = {r.user_id: r for r in final_vessel_states(spark, tables).collect()}
    assert set(got) == {u for u, s in states.items() if s.sog is not None and s.sog < 58}
    for user, row in got.items():
        assert (row.latitude, row.speed_over_ground_knots) == (states[user].latitude, states[user].sog)
        if row.name is not None:
            assert (row.name, row.imo_number) == (states[user].name.strip(" "), states[user].imo_number)
    assert sum(r.name is not None for r in got.values()) > 0
