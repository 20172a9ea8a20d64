"""Loads of snapshot files: each file once, lineage, and merging."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tidewater.jobs import pipelines
from tidewater.operators.merged import NewestRows
from tidewater.operators.upsert import HashedTable
from tidewater.plans.loads import RawTable
from tidewater.sources.register import audit_field_counts, read_lines

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _land(root, name, *lines):
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, name), "w") as f:
        f.write("\n".join(lines))


def test_each_file_is_loaded_once_with_its_lineage(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table = os.path.join(root, "landing"), RawTable(spark, os.path.join(root, "raw"), merge_every=2)
    # Records made up for the test.
    _land(landing, "a.json", '{"UserID": 1, "Sog": 1.5}', '{"UserID": 1, "Sog": 2.5}', '{"UserID": 2, "Name": "A"}')
    assert table.load(landing, T0) == 1
    assert table.load(landing, T0) == 0
    assert {r.UserID: r.Sog for r in table.current().collect()} == {1: 2.5, 2: None}
    _land(landing, "b.json", '{"UserID": 2, "Name": "B"}', '{"Name": "no id"}')
    assert RawTable(spark, os.path.join(root, "raw"), merge_every=2).load(landing, T0 + dt.timedelta(hours=1), generation_id=3) == 1
    rows = {r.UserID: r for r in table.current().collect()}
    assert (rows[2].Name, rows[2].generation_id, rows[None].Name, rows[1].Sog) == ("B", 3, "no id", 2.5)
    assert rows[2].source_file_url.endswith("b.json") and rows[1].source_file_url.endswith("a.json")
    assert rows[2].source_file_modified is not None and len({r.raw_id for r in rows.values()}) == 3
    assert table.rows.merged_through() == 1
    assert table.loaded_files().groupBy("load_id").count().count() == 2


def test_merging_keeps_rows_and_bounds_what_is_read(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = NewestRows(spark, root, "k bigint, at bigint", ["k"], lambda: [F.col("at").desc()], merge_every=3)
    for n in range(8):
        before = table.current()
        table.add(spark.createDataFrame([(n % 2, n), (10 + n, n), (10 + n, -n - 1)], "k bigint, at bigint"), n)
        assert before.count() == (0 if n == 0 else min(n, 2) + n)  # readers from before a merge go on
    want = {0: 6, 1: 7} | {10 + n: n for n in range(8)}
    assert {r.k: r["at"] for r in table.current().collect()} == want
    assert table.merged_through() == 5
    table.add(spark.createDataFrame([(0, 6)], "k bigint, at bigint"), 6)  # repeated after a failure
    assert table.current().where("k = 0").first()["at"] == 6


def test_an_upsert_rewrites_only_partitions_whose_keys_arrive(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    first = spark.createDataFrame([(k, f"old{i}") for k in [*range(50), None] for i in range(2)], "k bigint, v string")
    table = HashedTable(spark, root, "k", first.schema, partitions=16)
    table.create(first)
    before = {f: set(os.listdir(os.path.join(root, f))) for f in os.listdir(root) if f.startswith("key_hash")}
    assert table.upsert(spark.createDataFrame([], first.schema)) == 0
    assert table.upsert(spark.createDataFrame([(3, "new"), (3, "twin"), (99, "added")], first.schema)) <= 2
    same = [f for f in before if set(os.listdir(os.path.join(root, f))) == before[f]]
    assert len(same) >= len(before) - 2
    want = [(r.k, r.v) for r in first.collect() if r.k != 3] + [(3, "new"), (3, "twin"), (99, "added")]
    assert sorted(map(repr, want)) == sorted(repr((r.k, r.v)) for r in table.rows().collect())


def test_lines_keep_their_numbers_when_a_file_is_split(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ["" if i % 7 == 0 else f"{i},{'x' * (i % 40)}" + ",y" * (i % 3) for i in range(1, 2001)]
    _land(root, "register.csv", *lines)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, root)
        assert {r.line_no: r.line for r in got.collect()} == dict(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert audit_field_counts(got, expected=2).count() == sum(x.count(",") != 1 for x in lines)


def test_many_small_files_are_looked_up_in_few_tasks(spark, monkeypatch):
    root, seen = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    landing, setting = os.path.join(root, "landing"), "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    _land(landing, "a.json", '{"UserID": 1, "Sog": 1.5}')  # a record made up for the test
    before, wait = spark.conf.get(setting), pipelines._await
    monkeypatch.setattr(pipelines, "_await", lambda queries: (wait(queries), seen.append(int(spark.conf.get(setting)))))
    table = pipelines.load_snapshot_files(spark, landing, os.path.join(root, "raw"), os.path.join(root, "cp"))
    assert [(r.UserID, r.Sog) for r in table.collect()] == [(1, 1.5)]
    assert seen == [2 * spark.sparkContext.defaultParallelism] and spark.conf.get(setting) == before
