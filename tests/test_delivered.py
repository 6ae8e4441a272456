"""Reading delivered files with their own charset and header order; files are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from lakemart.sources.delivered import read_delivered_files
from lakemart.sources.feed import FILES_SCHEMA, land_to_bronze, read_feed_csv
from lakemart.sources.files import read_csv


def _write(root, name, charset, text):
    folder = os.path.join(root, f"SourceFile={name}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.csv"), "wb") as fh:
        fh.write(text.encode(charset))


def test_each_file_is_read_with_its_charset_and_header(spark, scratch):
    root = os.path.join(scratch, "files")
    _write(root, "a.csv", "utf-8", "RecordId,Country,FoodValue,Commodity\n1,CÔTE,1.5,Crème brûlée\n2,ÅLAND,2,Smörgås\n")
    _write(root, "b.csv", "latin-1", "Commodity,RecordId,Country,Origin\nPurée,3,ÉIRE,x\n")
    _write(root, "c.csv", "cp1252", "FoodValue,RecordId,Commodity,Country\n4,4,“Quoted” – dash €,ŽELA\n")
    when = dt.datetime(2020, 1, 1)
    files = spark.createDataFrame(
        [
            ("a.csv", when, "UTF-8", "RecordId,Country,FoodValue,Commodity", None),
            ("b.csv", when, "ISO-8859-1", "Commodity,RecordId,Country,Origin", None),
            ("c.csv", when, "windows-1252", "FoodValue,RecordId,Commodity,Country", None),
        ],
        FILES_SCHEMA,
    )
    got = {r.RecordId: r for r in read_delivered_files(spark, root, files).collect()}
    assert (got[1].Country, got[1].Commodity, got[1].FoodValue) == ("CÔTE", "Crème brûlée", "1.5")
    assert (got[2].Country, got[2].Commodity) == ("ÅLAND", "Smörgås")
    assert (got[3].Country, got[3].Commodity, got[3].FoodValue) == ("ÉIRE", "Purée", None)
    assert (got[4].Country, got[4].Commodity, got[4].FoodValue) == ("ŽELA", "“Quoted” – dash €", "4")
    assert {r.SourceFile for r in got.values()} == {"a.csv", "b.csv", "c.csv"}
    assert all(r.DeliveredAt == when for r in got.values())


def test_doubled_quotes_commas_and_line_breaks_survive(spark, scratch):
    line = '1,"Cheese ""blue"", soft",FRANCE,"first\nsecond"\n2,back\\slash,"PERU",\n'
    header = "RecordId,Commodity,Country,Notes"
    want = [(1, 'Cheese "blue", soft', "FRANCE", "first\nsecond"), (2, "back\\slash", "PERU", None)]
    root = os.path.join(scratch, "files")
    _write(root, "a.csv", "utf-8", f"{header}\n{line}")
    files = spark.createDataFrame([("a.csv", dt.datetime(2020, 1, 1), "UTF-8", header, None)], FILES_SCHEMA)
    folder = os.path.join(root, "SourceFile=a.csv")
    for lines in (
        read_delivered_files(spark, root, files),
        read_feed_csv(spark, folder),
        read_csv(spark, folder),
        land_to_bronze(spark, folder, os.path.join(scratch, "bronze")).bronze,
    ):
        got = lines.select("RecordId", "Commodity", "Country", "Notes").orderBy("RecordId").collect()
        assert [tuple(r) for r in got] == want
