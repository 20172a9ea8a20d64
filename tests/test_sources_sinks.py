"""Register repair, CSV lookups and the snapshot and event-log sinks."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from tidewater.sources import register
from tidewater.sources.files import load_lookup
from tidewater.sources.tables import spread


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")


def test_register_repair_and_parse(spark):
    # Made-up register lines: an unquoted and a quoted comma, a blank and a short line.
    lines = _lines(spark, [
        "country_code,location,name,coordinates",
        "XX,ABC,Foo, Bar,0100N 00200E",
        'NL,RTM,"Pelican Point, Old Town",5130N 00415E',
        "NA,WDH,Walvis,",
        "",
        "tr,DXJ",
    ])
    audit = {r.line_no: r.field_count for r in register.audit_field_counts(lines).collect()}
    assert audit == {2: 5, 3: 5, 5: 1, 6: 2}
    repaired = {r.line_no: r for r in register.repair_overflow_fields(lines).collect()}
    assert repaired[2].name == "Foo, Bar" and repaired[2].repaired
    assert repaired[6].name is None and not repaired[6].repaired
    rows, rejected = register.parse_register(lines)
    got = {r.line_no: (r.country_code, r.location, r.name, r.coordinates) for r in rows.collect()}
    assert got == {
        2: ("XX", "ABC", "Foo, Bar", "0100N 00200E"),
        3: ("NL", "RTM", "Pelican Point, Old Town", "5130N 00415E"),
        4: ("NA", "WDH", "Walvis", None),
    }
    assert [r.line_no for r in rejected.collect()] == [6]


def test_lookup_csv_keeps_text(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "codes.csv")
    # Made-up lookup text with a quoted comma and trailing spaces.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('country_code,country_name\nNA,Namibia\nUS,"United States, The"\nXY,Trailing  \n')
    got = {r.country_code: r.country_name for r in load_lookup(spark, path, "country_code string, country_name string").collect()}
    assert got == {"NA": "Namibia", "US": "United States, The", "XY": "Trailing  "}


def test_a_table_of_one_row_group_is_spread_over_tasks(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(10_000).coalesce(1).write.mode("overwrite").parquet(root)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert spread(spark.read.parquet(root), 4, "id").select(F.spark_partition_id()).distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
