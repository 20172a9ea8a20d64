"""The port register as raw CSV text: audit, repair and typed load.

Register lines are ``country_code,location,name,coordinates``.  Some names
hold commas: quoted on some lines, unquoted on others.  These jobs work on a
table of (line_no, line) so the whole register is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import stash

REGISTER_FIELDS = 4
REGISTER_COLUMNS = ["country_code", "location", "name", "coordinates"]
REGISTER_SCHEMA = ", ".join(f"{c} string" for c in REGISTER_COLUMNS)


def _pieces(line: Column) -> Column:
    """Split at every comma, quotes ignored; trailing empty pieces kept."""
    return F.split(line, ",", -1)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files with their numbers in each file: (file, line_no, line), from 1 on.

    A large file is read in splits.  Each split's lines are counted, and the counts of the
    splits before it give the number of its first line.
    """
    lines = stash(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    ), "numbered-lines")
    splits = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    number = F.col("id") - F.col("first") + F.col("before") + 1
    return lines.join(splits, ["file", "start"]).select("file", number.alias("line_no"), "line")


def audit_field_counts(lines: DataFrame, expected: int = REGISTER_FIELDS) -> DataFrame:
    """Lines whose plain comma split does not give ``expected`` fields.

    The header is audited too; an empty line has one field.
    """
    counted = lines.select("line_no", F.size(_pieces(F.col("line"))).alias("field_count"), "line")
    return counted.where(F.col("field_count") != expected)


def _overflow_name(pieces: Column) -> Column:
    """Pieces 3 to second-last rejoined with ',' and trimmed of spaces."""
    return F.trim(F.array_join(F.slice(pieces, 3, F.size(pieces) - 3), ","))


def repair_overflow_fields(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Rejoin unquoted names that contain commas.

    A data line with more than four pieces keeps the first two and the last
    and rejoins the rest as the trimmed name (``repaired`` is true); other
    lines pass their pieces through in order, missing ones null.
    """
    body = lines.where(F.col("line_no") > header_lines)
    pieces = _pieces(F.col("line"))
    n = F.size(pieces)
    over = n > REGISTER_FIELDS
    return body.select(
        "line_no",
        F.try_element_at(pieces, F.lit(1)).alias("country_code"),
        F.try_element_at(pieces, F.lit(2)).alias("location"),
        F.when(over, _overflow_name(pieces)).otherwise(F.try_element_at(pieces, F.lit(3))).alias("name"),
        F.when(over, F.element_at(pieces, -1)).otherwise(F.try_element_at(pieces, F.lit(4))).alias(
            "coordinates"
        ),
        over.alias("repaired"),
    )


def write_register_csv(repaired: DataFrame, path: str) -> None:
    """Write the repaired register as CSV with a header and minimal quoting."""
    (
        repaired.select(*REGISTER_COLUMNS)
        .write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _unquote(field: Column) -> Column:
    """A CSV field with its enclosing double quotes removed and '""' unescaped."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def parse_register(lines: DataFrame, header_lines: int = 1) -> tuple[DataFrame, DataFrame]:
    """Typed register rows and rejected lines from the raw CSV text.

    Blank lines are skipped.  Lines of exactly four fields are parsed as CSV
    with double-quote quoting; lines with more fields (commas ignoring
    quotes) get their name rebuilt first; anything else is rejected with its
    line number.  Empty coordinates are null.
    """
    body = lines.where((F.col("line_no") > header_lines) & (F.trim(F.col("line")) != ""))
    pieces = _pieces(F.col("line"))
    n = F.size(pieces)
    parsed = F.from_csv(F.col("line"), REGISTER_SCHEMA, {"quote": '"', "escape": '"'})
    classified = body.select(
        "line_no",
        "line",
        F.when(n == REGISTER_FIELDS, F.lit("plain"))
        .when(n > REGISTER_FIELDS, F.lit("repaired"))
        .alias("__kind"),
        pieces.alias("__pieces"),
        parsed.alias("__parsed"),
    )
    p = F.col("__pieces")
    repaired = F.col("__kind") == "repaired"
    rows = classified.where(F.col("__kind").isNotNull()).select(
        "line_no",
        F.when(repaired, _unquote(F.element_at(p, 1))).otherwise(F.coalesce("__parsed.country_code", F.lit(""))).alias("country_code"),
        F.when(repaired, _unquote(F.element_at(p, 2))).otherwise(F.coalesce("__parsed.location", F.lit(""))).alias("location"),
        F.when(repaired, _unquote(_overflow_name(p))).otherwise(F.coalesce("__parsed.name", F.lit(""))).alias("name"),
        F.nullif(
            F.when(repaired, _unquote(F.element_at(p, -1))).otherwise(F.col("__parsed.coordinates")),
            F.lit(""),
        ).alias("coordinates"),
    )
    rejected = classified.where(F.col("__kind").isNull()).select("line_no", "line")
    return rows, rejected
