"""A stored table of the newest row per key that grows by small additions."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.latest import latest_per_key


class NewestRows:
    """The newest row per key over all additions, one numbered folder each.

    After every ``merge_every`` additions the newest rows are written as a new base, and
    reading takes the newest base and the additions behind it.  So the cost of reading
    does not grow with the number of additions.  A base becomes visible only when it is
    complete, and older files stay as they are, so readers go on meanwhile.  Repeating an
    addition under its number replaces it.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: list[str], order: Callable[[], list[Column]], merge_every: int = 16
    ):
        self.spark, self.schema, self.keys, self.order, self.merge_every = spark, schema, keys, order, merge_every
        self.additions, self.bases, self.merges = (os.path.join(root, p) for p in ("additions", "bases", "merges"))
        # Empty first folders make all three tables readable.
        nothing = spark.createDataFrame([], schema)
        nothing.write.mode("ignore").parquet(os.path.join(self.additions, "number=-1"))
        nothing.write.mode("ignore").parquet(os.path.join(self.bases, "through=-1"))
        spark.createDataFrame([(-1,)], "through bigint").write.mode("ignore").parquet(self.merges)

    def merged_through(self) -> int:
        """The last addition that the newest complete base holds."""
        return self.spark.read.parquet(self.merges).agg(F.max("through")).first()[0]

    def add(self, rows: DataFrame, number: int) -> None:
        """Store the newest rows of one addition; numbers rise by one."""
        newest = latest_per_key(rows, self.keys, self.order())
        newest.write.mode("overwrite").parquet(os.path.join(self.additions, f"number={number}"))
        if number - self.merged_through() >= self.merge_every:
            self.current().write.mode("overwrite").parquet(os.path.join(self.bases, f"through={number}"))
            self.spark.createDataFrame([(number,)], "through bigint").write.mode("append").parquet(self.merges)

    def current(self) -> DataFrame:
        """The newest row of every key."""
        through = self.merged_through()
        base = self.spark.read.schema(self.schema).parquet(os.path.join(self.bases, f"through={through}"))
        later = self.spark.read.schema(f"{self.schema}, number bigint").parquet(self.additions)
        later = later.where(F.col("number") > through).drop("number")
        return latest_per_key(base.unionByName(later), self.keys, self.order())
