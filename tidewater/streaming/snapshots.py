"""File-stream load of snapshot JSON files into the raw vessel table.

Only files not read before are picked up (the checkpoint's file log records
them).  Each micro-batch is stamped with lineage (load time, generation,
record id, file path and file time) and its newest record per vessel is
added to the table, which merges its additions now and then: writes stay
proportional to the batch, and reads to the fleet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.merged import NewestRows
from tidewater.schemas import PAYLOAD_COLUMNS, PAYLOAD_SCHEMA

LINEAGE = (
    "source_file_url string, source_file_modified timestamp, line_order bigint, extracted_at timestamp, "
    "generation_id bigint, raw_id string, batch_id bigint"
)


def _load_order() -> list[Column]:
    return [
        F.col("batch_id").desc(),
        F.col("source_file_modified").desc(),
        F.col("source_file_url").desc(),
        F.col("line_order").desc(),
        F.col("raw_id").desc(),
    ]


def stamp_lineage(batch: DataFrame, generation_id: int) -> DataFrame:
    """Add load time, generation, a record id and the record's order within its file.

    A file is read by one task in line order, so an increasing id numbers
    the lines of each file in order; a later line of a file is a later
    state of its vessel.
    """
    line = F.monotonically_increasing_id()
    with_line = batch.withColumn("line_order", line)
    record = F.to_json(F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS]))
    return with_line.withColumns(
        {
            "extracted_at": F.current_timestamp(),
            "generation_id": F.lit(generation_id).cast("long"),
            "raw_id": F.sha2(
                F.concat_ws("|", F.col("source_file_url"), F.col("line_order").cast("string"), record), 256
            ),
        }
    )


def _table(spark: SparkSession, target: str) -> NewestRows:
    payload = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in PAYLOAD_SCHEMA.fields)
    return NewestRows(spark, target, f"{payload}, {LINEAGE}", ["UserID"], _load_order)


def start_snapshot_load(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    generation_id: int = 0,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load newly landed snapshot files into the raw table in folder ``target``."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.json(landing).select(
        *PAYLOAD_COLUMNS,
        F.col("_metadata.file_path").alias("source_file_url"),
        F.col("_metadata.file_modification_time").alias("source_file_modified"),
    )

    table = _table(spark, target)

    def load(batch: DataFrame, batch_id: int) -> None:
        table.add(stamp_lineage(batch, generation_id).withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    return (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", os.path.join(checkpoint, "snapshot_load"))
        .trigger(availableNow=True)
        .start()
    )


def current_records(spark: SparkSession, target: str) -> DataFrame:
    """The raw table: the newest loaded record per vessel."""
    return _table(spark, target).current()
