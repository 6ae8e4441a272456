"""Delivered files kept as bytes, and landing that keeps line breaks and unknown columns.  The lines are made up."""

from __future__ import annotations

import datetime as dt
import gzip
from pathlib import Path
from lakemart.sources.feed import land_to_bronze

DAY = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
FIRST = (
    "RecordId,Country,Commodity,UOM,YearNum,FoodValue,Notes,TariffCode\r\n"
    '1,C\u00f4te,Tea,Million $,2020,1.5,"two\r\nlines, ""quoted""",0012345678\r\n'
    "2,Peru,Subtotal ,Million $,2020,9,,\r\n"
)
SECOND = "FoodValue,RecordId,Country,Commodity,UOM,YearNum\n2,3,Per\u00fa,Coffee,Million $,2021\n"


def _files(spark):
    rows = [
        ("a.csv", DAY, "windows-1252", bytearray(FIRST.encode("cp1252"))),
        ("b.csv", DAY, "UTF-8", bytearray(SECOND.encode("latin-1"))),  # declared wrongly
        ("empty.csv", DAY, "UTF-8", bytearray()),
    ]
    return spark.createDataFrame(rows, "SourceFile string, DeliveredAt timestamp, Encoding string, Content binary")


def test_bronze_keeps_line_breaks_and_other_columns(spark, scratch):
    texts = ["one\ntwo", "one\r\ntwo", 'a "b", c', "plain", 'ends with "', "back\\slash\\", '\\"', '"']
    feed = spark.createDataFrame([(k, t, f"0{k}") for k, t in enumerate(texts)], "RecordId long, Notes string, Port string")
    landing = land_to_bronze(spark, feed, f"{scratch}/bronze")
    assert landing.lines_read == len(texts)
    assert [(r.Notes, r.Port) for r in landing.bronze.orderBy("RecordId").collect()] == [
        (t, f"0{k}") for k, t in enumerate(texts)
    ]


def test_bronze_is_stored_compressed(spark, scratch):
    feed = spark.range(5000).selectExpr("id AS RecordId", "'Fresh berries, n.e.s.' AS Commodity", "'PERU' AS Country")
    bronze = land_to_bronze(spark, feed, f"{scratch}/bronze").bronze
    parts = list(Path(scratch, "bronze").glob("part-*"))
    text = sum(len(gzip.decompress(p.read_bytes())) for p in parts)
    assert 4 * sum(p.stat().st_size for p in parts) < text
    assert bronze.count() == 5000
