"""End-to-end jobs: ingest, sinks, streams, refreshes and the port register.

Jobs that write take their output location from the cluster's checkpoint
folder (``spark.checkpoint.dir``): every run gets a fresh folder there and
returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import refresh
from tidewater.plans.catch_up import catch_up
from tidewater.plans.chain import Chain
from tidewater.plans.fusion import fuse_latest, fuse_running, with_typed_state
from tidewater.plans.gold_history import gold_history_by_day
from tidewater.plans.ingest import IngestPaths, ingest_frames
from tidewater.plans.gold import gold
from tidewater.plans.silver import build_ports
from tidewater.schemas import RAW_SCHEMA
from tidewater.session import run_folder, stash
from tidewater.sinks import files
from tidewater.sinks.publish import table_name
from tidewater.sources import register
from tidewater.sources.frames import accepted_messages, classify_frames
from tidewater.sources.tables import Lookups, read_frames, read_table
from tidewater.sources.warehouse import read_warehouse, rebuild_structs, write_warehouse
from tidewater.streaming.fusion import FusionStore
from tidewater.streaming.ingest import start_fusion, start_ingest
from tidewater.streaming.snapshots import current_records, start_snapshot_load
from tidewater.streaming.traffic import hourly_traffic, start_traffic

# Load time splitting the raw table into a first and a second incremental run.
DEFAULT_SPLIT = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_frames(spark, tables_dir)


def ingest_landed_frames(spark: SparkSession, tables_dir: str, batch_id: int = 0) -> DataFrame:
    """Batch ingest of the frames table into snapshots, event log and rejects."""
    paths = IngestPaths(run_folder(spark, "ingest"))
    return ingest_frames(_frames(spark, tables_dir), paths, batch_id)


def snapshot_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fused states written as snapshot files, then read back."""
    accepted = stash(accepted_messages(_frames(spark, tables_dir)), "accepted-messages")
    states = stash(fuse_running(accepted), "vessel-states")
    path = os.path.join(run_folder(spark, "snapshots"), "snapshots")
    files.write_snapshot_batches(states, path, batch_id=0)
    return files.read_snapshots(spark, path).select("seq", "user_id", "state")


def event_log_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fused states appended to the event log twice as the same batch, read back."""
    accepted = stash(accepted_messages(_frames(spark, tables_dir)), "accepted-messages")
    states = stash(fuse_running(accepted, keep=["received_at"]), "vessel-states")
    path = os.path.join(run_folder(spark, "events"), "events")
    files.write_event_log(states, path, batch_id=0)
    files.write_event_log(states, path, batch_id=0)
    return files.read_event_log(spark, path).select("date", "seq", "user_id", "state")


def _frame_source(tables_dir: str) -> tuple[str, str | None]:
    """Folder and file filter streaming the frames table of ``tables_dir``.

    A table stored as one file streams from its folder with a name filter;
    a table stored as a folder of files streams from that folder.
    """
    path = os.path.join(tables_dir, "ais_frames.parquet")
    if os.path.isfile(path):
        return tables_dir, "ais_frames.parquet"
    return path, None


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def stream_vessel_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running fusion over the frames read as a stream, run twice on one checkpoint.

    The second run restarts from the checkpoint and finds nothing new, so
    the output holds each accepted message exactly once.
    """
    root = run_folder(spark, "fuse-stream")
    landing, glob = _frame_source(tables_dir)
    out, cp = os.path.join(root, "states"), os.path.join(root, "checkpoint")
    for _ in range(2):
        _await([start_fusion(spark, landing, out, cp, file_glob=glob)])
    return with_typed_state(FusionStore(spark, out).states())


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of the frames with both sinks, run twice on one checkpoint."""
    root = run_folder(spark, "ingest-stream")
    paths = IngestPaths(os.path.join(root, "out"))
    landing, glob = _frame_source(tables_dir)
    for _ in range(2):
        _await(start_ingest(
            spark, landing, paths, os.path.join(root, "checkpoint"), file_glob=glob,
        ))
    snaps = files.read_snapshots(spark, paths.snapshots, paths.corrections)
    return with_typed_state(snaps)


def register_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register.audit_field_counts(read_table(spark, tables_dir, "port_code_lines"))


def register_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired register lines; the repaired CSV is written to the run folder."""
    repaired = register.repair_overflow_fields(read_table(spark, tables_dir, "port_code_lines"))
    register.write_register_csv(repaired, os.path.join(run_folder(spark, "register"), "port_codes_csv"))
    return repaired


def register_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports table built from the raw register text, with audit and rejects written."""
    lines = read_table(spark, tables_dir, "port_code_lines")
    root = run_folder(spark, "register")
    register.audit_field_counts(lines).write.mode("overwrite").parquet(os.path.join(root, "audit"))
    rows, rejected = register.parse_register(lines)
    register.write_register_csv(rows, os.path.join(root, "port_codes_csv"))
    rejected.write.mode("overwrite").parquet(os.path.join(root, "rejected"))
    return build_ports(rows).select(
        "port_name", "location_code", "country_code", "coordinates",
        "latitude_destination", "longitude_destination",
    )


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh; returns the gold table as written."""
    root = run_folder(spark, "refresh")
    result = refresh.full_refresh(
        read_table(spark, tables_dir, "raw_vessel_records"), Lookups(spark, tables_dir), root
    )
    return result.tables["gold"]


def publish_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the twelve current marts from a stored gold; one row per mart."""
    root = run_folder(spark, "publish")
    stored = refresh.store(Chain.from_tables(spark, tables_dir).gold, root, "gold")
    names = refresh.publish_marts(stored, refresh.DEFAULT_AS_OF, "table", root)
    rows = [(n, "table", spark.table(table_name(spark, n)).count()) for n in names]
    return spark.createDataFrame(rows, "mart_name string, kind string, row_count bigint")


def incremental_silver(spark: SparkSession, tables_dir: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Silver after two incremental runs split at ``split``."""
    raw = read_table(spark, tables_dir, "raw_vessel_records")
    earlier = raw.where(F.col("extracted_at") < F.lit(split))
    silver = refresh.incremental_silver(earlier, raw, Lookups(spark, tables_dir), run_folder(spark, "incremental"))
    return silver.select("unique_row_id", "user_id", "name", "destination_country", "matched_port", "extracted_at")


def warehouse_catch_up(spark: SparkSession, tables_dir: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Gold after two catch-up runs on one warehouse: the loads before ``split``, then the rest."""
    raw, lookups = read_table(spark, tables_dir, "raw_vessel_records"), Lookups(spark, tables_dir)
    root = run_folder(spark, "catch-up")
    catch_up(raw.where(F.col("extracted_at") < F.lit(split)), lookups, root)
    return catch_up(raw, lookups, root)


def gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold at the end of every load day, written as a table partitioned by day."""
    days = gold_history_by_day(read_table(spark, tables_dir, "raw_vessel_records"), Lookups(spark, tables_dir))
    path = os.path.join(run_folder(spark, "gold-history"), "gold_history")
    by_day = days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
    by_day.parquet(path)
    return spark.read.schema(days.schema).parquet(path).select(*days.columns)


def live_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic per flag from the frames read as a stream, run twice on one checkpoint."""
    root = run_folder(spark, "traffic")
    landing, glob = _frame_source(tables_dir)
    out, cp = os.path.join(root, "traffic"), os.path.join(root, "checkpoint")
    for _ in range(2):
        _await([start_traffic(spark, landing, out, cp, file_glob=glob)])
    return hourly_traffic(spark, out, Lookups(spark, tables_dir).mid_countries)


# Load time given to the vessel states that one run takes from the feed to gold.
FEED_LOADED_AT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def feed_to_gold(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime = FEED_LOADED_AT) -> DataFrame:
    """Feed frames to gold in one run: each vessel's final state is landed, loaded and enriched.

    Frames that can't be used are written to the rejects with their reason.
    """
    paths = IngestPaths(run_folder(spark, "feed-to-gold"))
    classified = stash(classify_frames(_frames(spark, tables_dir)), "classified-frames")
    rejects = classified.where("reject_reason is not null")
    files.write_rejects(
        rejects.select("seq", "received_at", "message_type", "reject_reason").dropDuplicates(["seq"]), paths.rejects, 0
    )
    states = fuse_latest(classified.where("reject_reason is null"))
    landed = files.write_snapshot_batches(states.withColumnRenamed("last_seq", "seq"), paths.snapshots, batch_id=0)
    records = files.read_raw_records(spark, paths.snapshots, loaded_at) if landed else spark.createDataFrame([], RAW_SCHEMA)
    raw = refresh.store(records, paths.root, "raw_vessel_records")
    chain = Chain(raw, Lookups(spark, tables_dir))
    silver = refresh.store(chain.silver, paths.root, "silver")
    return refresh.store(gold(silver), paths.root, "gold")


def marts_to_database(spark: SparkSession, tables_dir: str, url: str, properties: dict | None = None) -> DataFrame:
    """Replace the twelve current marts in a database; one row per mart with its stored row count."""
    gold_table = stash(Chain.from_tables(spark, tables_dir).gold, "gold")
    counts = []
    for name, mart in refresh.current_marts(gold_table).items():
        write_warehouse(mart, url, name, properties)
        stored = read_warehouse(spark, url, f"(SELECT COUNT(*) AS n FROM {name}) c", properties=properties)
        counts.append((name, int(stored.first()[0])))
    return spark.createDataFrame(counts, "mart_name string, row_count bigint")


def warehouse_export(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    raw_table: str = "raw_vessel_records",
    gold_table: str = "gold",
    properties: dict | None = None,
) -> DataFrame:
    """Read the raw table from a warehouse, build gold, replace gold there.

    The raw table is read in parallel ranges of ``UserID``; lookups come
    from ``tables_dir``.  Returns gold as read back from the warehouse.
    """
    flat = read_warehouse(spark, url, raw_table, partition_column="UserID", properties=properties)
    raw = rebuild_structs(flat)
    built = Chain(raw, Lookups(spark, tables_dir)).gold
    write_warehouse(built, url, gold_table, properties)
    back = read_warehouse(spark, url, gold_table, partition_column="user_id", properties=properties)
    return back.select(*built.columns)


def load_snapshot_files(
    spark: SparkSession, landing: str, target: str, checkpoint: str, generation_id: int = 0
) -> DataFrame:
    """Load snapshot files not read before into the raw table; returns the table."""
    # Spark looks up the files of a micro-batch in a task each, up to 10,000, which costs far more than the lookups.
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        _await([start_snapshot_load(spark, landing, target, checkpoint, generation_id)])
    finally:
        spark.conf.set(LISTING_TASKS, before)
    return current_records(spark, target)
