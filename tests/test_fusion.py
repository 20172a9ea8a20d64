"""Vessel fusion against the plain-Python statement of its rules."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.brute_force import classify, fuse
from tidewater.jobs import frames
from tidewater.sources.frames import accepted_messages, classify_frames, decode_frames
from tidewater.sources.tables import read_table


def _frames(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "ais_frames.parquet"), columns=["seq", "value"])
    return list(zip(t.column("seq").to_pylist(), t.column("value").to_pylist()))


def _close(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, data_root, odd_dir):
    return os.path.join(data_root, "sf0.001") if request.param == "small" else odd_dir


def test_reject_reasons_match(spark, tables):
    got = {r.seq: r.reject_reason for r in frames.decoded_frames(spark, tables).collect()}
    for seq, value in _frames(tables):
        reason = classify(value)[0]
        if reason in ("invalid_json", "missing_type", "missing_payload"):
            assert got[seq] == reason, (seq, value)
        else:
            assert got[seq] is None, (seq, value)


def test_running_states_match(spark, tables):
    want = fuse(_frames(tables))
    rows = frames.running_vessel_states(spark, tables).collect()
    assert len(rows) == len(want)
    for r in rows:
        key, mt, state = want[r.seq]
        assert r.user_id == key and r.message_type == mt
        assert _close(json.loads(r.state), state), r.seq
        assert r.sog == (state.get("Sog") if not isinstance(state.get("Sog"), bool) else None) or (
            r.sog is not None and abs(r.sog - state["Sog"]) < 1e-9
        )
        assert r.name == state.get("Name")


def test_latest_is_last_running_state(spark, tables):
    want = fuse(_frames(tables))
    last = {}
    counts = {}
    for seq in sorted(want):
        key, _, state = want[seq]
        last[key] = (seq, state)
        counts[key] = counts.get(key, 0) + 1
    rows = frames.final_vessel_states(spark, tables).collect()
    assert {r.user_id for r in rows} == set(last)
    for r in rows:
        seq, state = last[r.user_id]
        assert r.last_seq == seq and r.messages == counts[r.user_id]
        assert _close(json.loads(r.state), state)


def test_text_behind_a_frame_makes_it_invalid(spark):
    # Frames made up for the test.
    frame = '{"MessageType": "A", "Message": {"A": {"Sog": 1}}}'
    values = [frame, f" {frame} ", f"{frame} trailing", frame * 2, f"{frame},{frame}", f"{frame}],[1", f"[{frame}]", None]
    rows = decode_frames(spark.createDataFrame(list(enumerate(values)), "seq bigint, value string"))
    assert [r.reject_reason for r in rows.orderBy("seq").collect()] == [None, None] + ["invalid_json"] * 6


def test_classifying_frames_stays_compilable(spark, data_root, capsys):
    """The JVM runs methods of more than 8000 bytes of code uncompiled, many times slower."""
    classify_frames(read_table(spark, os.path.join(data_root, "sf0.001"), "ais_frames")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
