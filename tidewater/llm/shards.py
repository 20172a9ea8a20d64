"""Even shards by histogram sort.

Rows are put in the order of their text's hash, with equal texts side by side, and
that order is cut into shards of near equal size.  The cuts are found without
sorting: every round proposes candidate boundaries, all partitions count the exact
bytes below each candidate, and the next round probes between the two candidates
that enclose a target, until every cut is within the tolerance or can't be
improved.  Then the rows are exchanged once.

A group of equal texts stays in one shard unless that would miss the tolerance;
then it is cut by the hash of the rows' keys.

Defined results: a null text has no bytes and is kept apart from no other empty text;
rows equal in key and text can't be told apart and stay together; an empty table
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import map_arrow
from tidewater.session import stash

LEAST, MOST = -(1 << 63), (1 << 63) - 1


@dataclass
class Bracket:
    """The least and greatest value that occur around a target, with the exact bytes before and through them."""

    low: int = LEAST
    high: int = MOST
    before: int = 0
    through: int = 0
    rows: int = 0

    def error(self, target: int) -> int:
        """Bytes by which a cut at the nearer end misses the target."""
        return min(target - self.before, self.through - target)

    def cut(self, target: int) -> int:
        """The first value behind the better cut."""
        return self.low if target - self.before <= self.through - target else self.high + 1


def histogram(rows: DataFrame, column: str, size: str, probes: list[int]) -> list[tuple[int, int, int, int]]:
    """(bytes, rows, least, greatest value) between each two neighbours of the sorted ``probes``, empty ones left out."""
    points = np.array(probes, np.int64)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        order = np.argsort(values, kind="stable")
        values, place = values[order], np.searchsorted(points, values[order], side="right")
        found, first, n = np.unique(place, return_index=True, return_counts=True)
        columns = [found, np.add.reduceat(sizes[order], first), n, values[first], values[first + n - 1]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "bytes", "n", "low", "high"])

    counted = map_arrow(rows.select(column, size), count, "place bigint, bytes bigint, n bigint, low bigint, high bigint")
    counted = counted.groupBy("place").agg(F.sum("bytes"), F.sum("n"), F.min("low"), F.max("high"))
    return [tuple(row[1:]) for row in sorted(counted.collect())]


def brackets(
    rows: DataFrame, column: str, size: str, targets: list[int], tolerance: int, probes: int = 64
) -> list[Bracket]:
    """For each target, the values of ``column`` around the place where that many bytes have passed.

    The search for a target ends when a cut comes within ``tolerance`` bytes of
    it, or when its bracket has shrunk to a single value.
    """
    found = [Bracket() for _ in targets]
    wanting = list(zip(found, targets))
    while wanting:
        points = {x.low + (x.high - x.low) * i // probes for x, _ in wanting for i in range(probes + 1)}
        passed = 0
        for total, n, low, high in histogram(rows, column, size, sorted(points)):
            for x, target in wanting:
                if passed <= target < passed + total:
                    x.low, x.high, x.before, x.through, x.rows = low, high, passed, passed + total, n
            passed += total
        wanting = [(x, t) for x, t in wanting if x.rows and x.low < x.high and x.error(t) > tolerance]
    return found


def find_cuts(rows: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The first (place, tie) of every shard but the first."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = int(tolerance * total / shards)
    targets = [total * k // shards for k in range(1, shards)]
    cuts = []
    for target, found in zip(targets, brackets(rows, "place", "size", targets, allowed)):
        if found.rows <= 1 or found.error(target) <= allowed:
            cuts.append((found.cut(target), LEAST))
            continue
        # One text's copies span the target: cut between them.
        within = target - found.before
        inner = brackets(rows.where(F.col("place") == found.low), "tie", "size", [within], allowed)[0]
        cuts.append((found.low, inner.cut(within)))
    return cuts


def shard_rows(
    documents: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text", tolerance: float = 0.001,
    slots: int = 100_000,
) -> DataFrame:
    """(key, size, text_crc32, shard, slot) of every row; slots count from 0 in each shard.

    ``size`` is the text's bytes plus 1.  Slots are given out by tasks of about
    ``slots`` rows, so no task holds a shard.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key).alias("key"),
        (F.octet_length(value) + 1).cast("bigint").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        F.xxhash64(value).alias("place"),
        F.xxhash64(F.lit(1), F.col(key)).alias("tie"),
    )
    rows = stash(rows, "shard-keys")
    shard = F.lit(0)
    for place, tie in find_cuts(rows, shards, tolerance):
        after = (F.col("place") > place) | ((F.col("place") == place) & (F.col("tie") >= tie))
        shard = shard + after.cast("int")
    parts = -(-rows.count() // (shards * slots)) or 1
    rows = rows.withColumn("shard", shard).withColumn("part", F.pmod("tie", F.lit(parts)))
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("place", "tie")
    return rows.withColumn("rank", F.row_number().over(within)).join(offsets, ["shard", "part"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("rank") - 1 + F.col("offset")).alias("slot")
    )
