"""Newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key under ``order_by``; null keys form one group.

    ``order_by`` must be a total order (end it with a unique column) so the
    choice is deterministic.  Spark plans ``row_number() == 1`` as a
    ``WindowGroupLimit`` on both sides of the shuffle: every map task keeps
    only its best row per key before the exchange, so a key holding a third
    of all rows sends at most one row per map task to its reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__latest_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
