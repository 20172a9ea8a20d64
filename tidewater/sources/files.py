"""Landed JSON and CSV files read as relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              view: str | None = None) -> DataFrame:
    """All JSON Lines files under ``path`` as one relation.

    Without ``schema`` the schema is inferred from the data: whole numbers
    become bigint, other numbers double, objects structs.  ``view`` also
    registers the relation under that name.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def load_lookup(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A headered, double-quoted UTF-8 CSV lookup read with a declared schema.

    Values are kept exactly as written: the text ``NA`` stays text and
    trailing spaces stay; only an empty field is null.
    """
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
