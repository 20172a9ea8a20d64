"""Data-quality checks.  A check returns the offending rows; empty is a pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str], report: Sequence[str]) -> DataFrame:
    """One row per (row, column) where the column is null, from one scan.

    Output: ``column_name`` plus the ``report`` columns of the row.
    """
    hits = F.array(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    )
    exploded = df.select(*report, F.explode(F.array_compact(hits)).alias("column_name"))
    return exploded.select("column_name", *report)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their counts."""
    counted = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return counted.where(F.col("occurrences") > 1)


def check_between(
    df: DataFrame, bounds: dict[str, tuple[str, float, float]], key: str
) -> DataFrame:
    """Rows whose non-null value lies outside an inclusive range, one per column.

    ``bounds`` maps a source column to (reported name, low, high).  Nulls
    pass.  Output: ``key``, ``column_name``, ``value``.
    """
    hits = F.array(
        *[
            F.when(
                F.col(src).isNotNull() & ~F.col(src).between(low, high),
                F.struct(F.lit(name).alias("column_name"), F.col(src).cast("double").alias("value")),
            )
            for src, (name, low, high) in bounds.items()
        ]
    )
    exploded = df.select(F.col(key), F.explode(F.array_compact(hits)).alias("__hit"))
    return exploded.select(key, "__hit.column_name", "__hit.value")


def check_eta_clock(df: DataFrame, hour: Column, minute: Column) -> DataFrame:
    """Rows whose ETA hour is outside 0..23 or minute outside 0..59 (nulls pass)."""
    bad = (hour.isNotNull() & ~hour.between(0, 23)) | (
        minute.isNotNull() & ~minute.between(0, 59)
    )
    return df.where(bad)


# A full date and time at the start of the text, ASCII digits only.
DATE_TIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def check_pattern(df: DataFrame, column: Column, pattern: str = DATE_TIME_PREFIX) -> DataFrame:
    """Rows whose non-null text does not match ``pattern`` (an empty text fails)."""
    return df.where(column.isNotNull() & ~column.rlike(pattern))


@dataclass(frozen=True)
class TableChecks:
    """The not-null and unique assertions of one table."""

    table_name: str
    frame: DataFrame
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


def check_counts(checks: TableChecks) -> DataFrame:
    """Failure counts of one table's checks, one row per check.

    Not-null failures are null rows; unique failures are distinct non-null
    values occurring more than once.  A table with one unique column is
    checked in a single aggregation pass: grouping by that column also sums
    the null counts; each further unique column adds one grouped pass.
    """
    df = checks.frame
    null_cols = list(dict.fromkeys(checks.not_null))
    uniques = list(dict.fromkeys(checks.unique))
    nulls_expr = [F.count_if(F.col(c).isNull()).alias(f"__null{i}") for i, c in enumerate(null_cols)]
    if uniques:
        first = uniques[0]
        groups = df.groupBy(F.col(first).alias("__k")).agg(
            F.count(F.lit(1)).alias("__n"), *nulls_expr
        )
        summary = groups.agg(
            F.count_if(F.col("__k").isNotNull() & (F.col("__n") > 1)).alias("__dup0"),
            *[F.coalesce(F.sum(f"__null{i}"), F.lit(0)).alias(f"__null{i}") for i in range(len(null_cols))],
        )
        for j, col in enumerate(uniques[1:], start=1):
            extra = (
                df.where(F.col(col).isNotNull())
                .groupBy(col)
                .agg(F.count(F.lit(1)).alias("__n"))
                .agg(F.count_if(F.col("__n") > 1).alias(f"__dup{j}"))
            )
            summary = summary.crossJoin(extra)
    else:
        summary = df.agg(*nulls_expr) if nulls_expr else None
    if summary is None:
        raise ValueError(f"no checks declared for {checks.table_name}")
    entries = [(c, "not_null", f"__null{i}") for i, c in enumerate(null_cols)]
    entries += [(c, "unique", f"__dup{j}") for j, c in enumerate(uniques)]
    stacked = ", ".join(f"'{c}', '{kind}', cast({col} as bigint)" for c, kind, col in entries)
    long = summary.select(
        F.expr(f"stack({len(entries)}, {stacked}) as (column_name, check_name, failures)")
    )
    return long.select(
        F.lit(checks.table_name).alias("table_name"), "column_name", "check_name", "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def quality_report(tables: Sequence[TableChecks]) -> DataFrame:
    """Every table's checks in one report: one row per (table, column, check)."""
    parts = [check_counts(t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
