"""Batch load of snapshot files into the raw vessel table, each file once.

A ledger lists the files that were loaded.  A load compares the landing folder's listing
with it before any file is read, reads only the new ones, stamps their records with their
lineage and adds them to the table.  The ledger entry is written last: a load that
failed before is repeated whole under the same number and replaces what it left behind.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merged import NewestRows
from tidewater.schemas import PAYLOAD_COLUMNS, RAW_SCHEMA

LEDGER_SCHEMA = "path string, modified timestamp, load_id bigint"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _newest_first() -> list[Column]:
    return [F.col("extracted_at").desc(), F.col("raw_id").desc()]


class RawTable:
    """The raw vessel table below one folder: the newest record per vessel over all loads, and the ledger."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 16):
        self.spark, self.ledger = spark, os.path.join(root, "ledger")
        self.rows = NewestRows(spark, os.path.join(root, "records"), _ddl(RAW_SCHEMA), ["UserID"], _newest_first, merge_every)
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(self.ledger)

    def loaded_files(self) -> DataFrame:
        """The files loaded so far, with the load that read each."""
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger)

    def load(self, landing: str, loaded_at: dt.datetime, generation_id: int = 0, file_format: str = "json") -> int:
        """Load the files of ``landing`` that the ledger does not hold; returns their number.

        Records may carry lineage from where they come from, which stays; what they lack
        is stamped: load time, generation, file, file time, and an id that keeps the
        order of a file's lines.
        """
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
        listed = listed.select("path", F.col("modificationTime").alias("modified"))
        # The file source keeps the paths it reads on the driver anyway.
        fresh = listed.join(self.loaded_files().select("path"), "path", "left_anti").collect()
        if not fresh:
            return 0
        last = self.loaded_files().agg(F.max("load_id")).first()[0]
        load_id = 0 if last is None else last + 1
        found = self.spark.read.schema(RAW_SCHEMA).format(file_format).load([r.path for r in fresh])
        line = F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0")
        stamped = {
            "raw_id": F.concat_ws("-", F.lpad(F.lit(str(load_id)), 10, "0"), line),
            "extracted_at": F.lit(loaded_at),
            "generation_id": F.lit(generation_id).cast("bigint"),
            "source_file_url": F.col("_metadata.file_path"),
            "source_file_modified": F.col("_metadata.file_modification_time"),
        }
        records = found.select(*[F.coalesce(F.col(c), v).alias(c) for c, v in stamped.items()], *PAYLOAD_COLUMNS)
        self.rows.add(records.select(*RAW_SCHEMA.names), load_id)
        entries = self.spark.createDataFrame([(r.path, r.modified, load_id) for r in fresh], LEDGER_SCHEMA)
        entries.write.mode("append").parquet(self.ledger)
        return len(fresh)

    def current(self) -> DataFrame:
        """The newest record per vessel; records without a vessel id are one group."""
        return self.rows.current()
