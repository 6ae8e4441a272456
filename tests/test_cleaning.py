"""Landing and cleaning rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakemart.functions.documents import to_documents
from lakemart.functions.numeric import round_measure, to_decimal
from lakemart.functions.parse import parse_value, parse_year
from lakemart.functions.text import land_text, normalize_key
from lakemart.operators.clean import annotate, clean, land
from lakemart.operators.marts import (
    average_by_category,
    summary_stats,
    total_by_country,
    total_by_year_category,
    total_by_year_country_category,
)
from lakemart.operators.ranking import top_k, top_k_report
from lakemart.plans import jobs
from lakemart.sources.feed import read_bronze
from lakemart.spec import PipelineSpec

# A made-up delivered CSV: the first six lines survive cleaning, each other line
# fails exactly one rule.  The fifth survives only because landing trims its unit.
EDGE_CSV = """Commodity,Country,Category,UOM,YearNum,FoodValue
" Beef ","  canada ",Meats,Million $,2020,10.5
Beef,CANADA,Meats,Million $,2020,10.5
Limes,Mexico,Fruits,Million $,2021.0,30.25
Limes,Mexico,,Million $,2021,-0.25
Beer,"Korea, South",Beverages,"Million $ ",2020,7
Tea,Other World Areas,Beverages,Million $,2020,99
Beef,world,Meats,Million $,2020,500
Beef," Rest of World ",Meats,Million $,2020,50
Beef,World (Quantity),Meats,Million $,2020,5
Beef,Canada,Meats,"1,000 mt",2020,3
Beef,Canada,Meats,million $,2020,3
Beef,Canada,Meats,,2020,3
Beef,,Meats,Million $,2020,3
Beef,Canada,Meats,Million $,n/a,3
Beef,Canada,Meats,Million $,2020,NaN
Beef,Canada,Meats,Million $,2020,"1,234.5"
Beef,Canada,Meats,Million $,2020,
"""


@pytest.fixture()
def edge_spec(spark, scratch):
    raw_dir = os.path.join(scratch, "raw")
    os.makedirs(raw_dir)
    with open(os.path.join(raw_dir, "feed.csv"), "w", encoding="utf-8") as fh:
        fh.write(EDGE_CSV)
    spec = PipelineSpec.under(os.path.join(scratch, "lake"))
    landing = jobs.ingest_bronze(spark, spec, raw_dir)
    assert landing.lines_read == 17
    jobs.build_silver(spark, spec)
    return spec


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_edge_csv_silver_keeps_six_rows(spark, edge_spec):
    silver = spark.read.parquet(edge_spec.silver)
    assert silver.count() == 6
    assert sorted(r.Country for r in silver.collect()) == [
        "CANADA", "CANADA", "KOREA, SOUTH", "MEXICO", "MEXICO", "OTHER WORLD AREAS"
    ]


def test_edge_csv_marts(spark, edge_spec):
    silver = spark.read.parquet(edge_spec.silver)
    assert rows(total_by_country(silver)) == [
        ("OTHER WORLD AREAS", 99.0), ("MEXICO", 30.0), ("CANADA", 21.0), ("KOREA, SOUTH", 7.0)
    ]
    assert rows(total_by_year_category(silver)) == [
        (2020, "Beverages", 106.0), (2020, "Meats", 21.0), (2021, "Fruits", 30.25), (2021, None, -0.25)
    ]
    assert rows(average_by_category(silver)) == [
        ("Beverages", 53.0), ("Fruits", 30.25), ("Meats", 10.5), (None, -0.25)
    ]
    assert rows(total_by_year_country_category(silver)) == [
        (2020, "CANADA", "Meats", 21.0),
        (2020, "KOREA, SOUTH", "Beverages", 7.0),
        (2020, "OTHER WORLD AREAS", "Beverages", 99.0),
        (2021, "MEXICO", None, -0.25),
        (2021, "MEXICO", "Fruits", 30.25),
    ]
    mart = total_by_country(silver)
    assert rows(summary_stats(mart)) == [(4, 157.0, 39.25, 99.0, 7.0)]
    report = top_k_report(mart, "Country", "TotalValue_MillionUSD", 5, "%WORLD%", label_alias="Pais_Origen")
    assert [(r[0], float(r[1])) for r in rows(report)] == [("MEXICO", 30.0), ("CANADA", 21.0), ("KOREA, SOUTH", 7.0)]
    assert rows(top_k(mart, "TotalValue_MillionUSD", 5, ["Country"]))[0] == ("OTHER WORLD AREAS", 99.0)


def test_edge_csv_rejections_add_up(spark, edge_spec):
    bronze = read_bronze(spark, edge_spec.bronze)
    annotated = annotate(bronze)
    reasons = sorted(r.Reason or "kept" for r in annotated.collect())
    assert reasons.count("kept") == 6
    assert reasons.count("rollup_country") == 3
    assert reasons.count("wrong_unit") == 3
    assert reasons.count("bad_value") == 3
    assert reasons.count("bad_year") == 1
    assert reasons.count("no_country") == 1


@pytest.mark.parametrize(
    "text,year,value",
    [
        (" 2020 ", 2020, 2020.0),
        ("2020.0", 2020, 2020.0),
        ("2020.7", 2020, 2020.7),
        ("-3.9", -3, -3.9),
        (".5", None, 0.5),
        ("1e3", None, 1000.0),
        ("99999999999", None, 99999999999.0),
        ("NaN", None, float("nan")),
        ("Infinity", None, float("inf")),
        ("1,234.5", None, None),
        ("n/a", None, None),
        ("", None, None),
        ("FY2019", None, None),
    ],
)
def test_lenient_parsing(spark, text, year, value):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_year("t").alias("y"), parse_value("t").alias("v")
    ).first()
    assert row.y == year
    if value is None:
        assert row.v is None
    elif value != value:
        assert row.v != row.v
    else:
        assert row.v == value


def test_text_rules(spark):
    # space, tab, 'straße', no-break space, space
    text = " \tstra\u00dfe\u00a0 "
    row = spark.createDataFrame([(text,)], "t string").select(
        normalize_key("t").alias("k"), land_text("t").alias("l")
    ).first()
    assert row.k == "\tSTRASSE\u00a0"
    assert row.l == "stra\u00dfe\u00a0"
    blank = spark.createDataFrame([(" \t ",), (None,)], "t string").select(land_text("t").alias("l")).collect()
    assert [r.l for r in blank] == [None, None]


def test_rounding_and_decimal(spark):
    row = spark.createDataFrame([(1.005, 0.125, 0.285, 1e13)], "a double, b double, c double, d double").select(
        round_measure("a"), round_measure("b"), round_measure("c"), to_decimal("a"), to_decimal("d")
    ).first()
    assert list(row)[:3] == [1.01, 0.13, 0.29]
    assert float(row[3]) == 1.01 and row[4] is None


def test_documents_leave_out_nulls(spark):
    doc = to_documents(spark.createDataFrame([("A", None)], "a string, b string")).first().Doc
    assert doc == '{"a":"A"}'


def test_summary_of_empty_mart(spark):
    empty = spark.createDataFrame([], "Country string, TotalValue_MillionUSD double")
    assert rows(summary_stats(empty)) == [(0, None, None, None, None)]


def test_cleaning_twice_changes_nothing(spark, small_dir):
    from lakemart.plans.tables import silver

    once = silver(spark, small_dir)
    twice = clean(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_silver_keeps_infinity_and_drops_nan(spark):
    raw = spark.createDataFrame(
        [("A", "X", "Million $", "2020", "Infinity"), ("B", "X", "Million $", "2020", "NaN")],
        "Commodity string, Country string, UOM string, YearNum string, FoodValue string",
    ).withColumn("Category", F.lit(None).cast("string"))
    kept = clean(land(raw)).collect()
    assert len(kept) == 1 and kept[0].FoodValue == float("inf")
    assert rows(total_by_country(clean(land(raw)))) == [("X", float("inf"))]


WHEN = dt.datetime(2021, 3, 4, 5, 6, 7, 891011)


def test_bronze_round_trip_keeps_text(spark, scratch):
    # made-up lines with commas, quotes, backslashes, padding and a long remark
    long_remark = "remark " * 2000
    rows = [
        (1, 'Beef, "prime"', "\tKOREA, SOUTH\u00a0", "Meats ", "Million $ ", " 2019.0", "1,234.5", long_remark),
        (2, "C:\\path\\", "CÔTE D\u2019IVOIRE", None, "", "   ", "007", 'say "hi"'),
        (3, '"quoted"', "X\ufffdY", "Fruits", "Million $", "2020", "1.23E+03", "a\\\"b"),
    ]
    schema = "RecordId bigint, Commodity string, Country string, Category string, UOM string, YearNum string, FoodValue string, Notes string"
    raw = spark.createDataFrame(rows, schema).select(
        "*", F.lit("f.csv").alias("SourceFile"), F.lit(WHEN).alias("DeliveredAt")
    )
    spec = PipelineSpec.under(os.path.join(scratch, "lake"))
    landing = jobs.ingest_bronze(spark, spec, raw)
    assert landing.lines_read == 3
    got = {r.RecordId: r for r in landing.bronze.collect()}
    assert got[1].Commodity == 'Beef, "prime"' and got[1].Country == "KOREA, SOUTH\u00a0"
    assert got[1].Category == "Meats" and got[1].UOM == "Million $" and got[1].YearNum == "2019.0"
    assert got[1].FoodValue == "1,234.5" and got[1].Notes == long_remark.strip()
    assert got[2].Commodity == "C:\\path\\" and got[2].Country == "CÔTE D\u2019IVOIRE"
    assert got[2].UOM is None and got[2].YearNum is None and got[2].FoodValue == "007"
    assert got[2].Notes == 'say "hi"'
    assert got[3].Commodity == '"quoted"' and got[3].Country == "X\ufffdY" and got[3].Notes == "a\\\"b"
    assert all(r.DeliveredAt == WHEN for r in got.values())
