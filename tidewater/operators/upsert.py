"""Incremental-load operators: keyed upsert and high-water mark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidewater.session import stash

EPOCH_FLOOR = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Drop target rows whose key arrives again, then insert every incoming row.

    Duplicate keys within ``incoming`` all survive and a null key never
    matches, so target rows with a null key stay.  The anti join shuffles
    only the distinct incoming keys against the target.
    """
    incoming_keys = incoming.select(key).where(F.col(key).isNotNull()).distinct()
    kept = existing.join(incoming_keys, key, "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=False)


def high_water_mark(existing: DataFrame, column: str) -> DataFrame:
    """One-row frame with the target's greatest ``column`` (1900-01-01 if empty)."""
    floor = F.lit(EPOCH_FLOOR).cast(existing.schema[column].dataType)
    return existing.agg(F.coalesce(F.max(column), floor).alias("__mark"))


def after_high_water_mark(incoming: DataFrame, existing: DataFrame, column: str) -> DataFrame:
    """Keep incoming rows strictly newer than the target's latest ``column``.

    The mark is a single-row aggregate, so the cross join against it is a
    broadcast of one row; rows equal to or older than the mark are dropped.
    """
    mark = high_water_mark(existing, column)
    return (
        incoming.crossJoin(F.broadcast(mark))
        .where(F.col(column) > F.col("__mark"))
        .drop("__mark")
    )


class HashedTable:
    """A stored table partitioned by a hash of its key, so that an upsert rewrites few partitions.

    ``partitions`` is fixed for the life of the table.  An upsert reads and replaces only the
    partitions whose keys arrive.  Repeating one after a failure gives the same rows, save
    for incoming null keys, which match nothing and are added again.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType, partitions: int = 64):
        self.spark, self.path, self.key, self.schema, self.partitions = spark, path, key, schema, partitions

    def _write(self, rows: DataFrame) -> None:
        # One task for each partition, so that its rows lie in one file.
        dealt = rows.withColumn("key_hash", self._hash()).repartition("key_hash")
        writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("key_hash").parquet(self.path)

    def _hash(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.partitions)).cast("int")

    def create(self, rows: DataFrame) -> None:
        """Write the first rows of the table."""
        self._write(rows.select(*self.schema.names))

    def rows(self) -> DataFrame:
        """All rows of the table."""
        return self._stored().drop("key_hash")

    def _stored(self) -> DataFrame:
        layout = StructType([*self.schema.fields, StructField("key_hash", IntegerType())])
        return self.spark.read.schema(layout).parquet(self.path)

    def upsert(self, incoming: DataFrame) -> int:
        """Replace the rows whose key arrives again and add the rest; returns the number of partitions rewritten."""
        arriving = [row[0] for row in incoming.select(self._hash().alias("h")).distinct().collect()]
        if arriving:
            touched = self._stored().where(F.col("key_hash").isin(arriving)).drop("key_hash")
            # Stored before it replaces the partitions that it is read from.
            self._write(stash(upsert_by_key(touched, incoming.select(*touched.columns), self.key), "upserted"))
        return len(arriving)
