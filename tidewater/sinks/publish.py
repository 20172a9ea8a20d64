"""Publishing results as views or tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_name(spark: SparkSession, name: str) -> str:
    """The full name of a stored table, which no temporary view can hide."""
    return f"spark_catalog.{spark.catalog.currentDatabase()}.{name}"


def publish(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Expose ``df`` as a temporary view (default) or replace it as a table.

    A table is written as Parquet (to ``path`` when given, as an external
    table) and replaced whole on every run; the returned frame reads what
    was published.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        writer = df.write.mode("overwrite").format("parquet")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table_name(spark, name))
        return spark.table(table_name(spark, name))
    else:
        raise ValueError(f"unknown publication kind {kind!r}")
    return spark.table(name)
