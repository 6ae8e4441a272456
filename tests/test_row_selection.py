"""Row selection without pushed-down filters; one scan for all levels of a report."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakemart.operators import marts
from lakemart.operators.clean import keep_where
from lakemart.plans.reports import year_country_rollup
from lakemart.plans.tables import silver


def test_keep_where_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "d")], "x int, y string")
    got = keep_where(df, F.col("x") > 1)
    assert got.columns == ["x", "y"]
    assert sorted(got.collect(), key=repr) == sorted([(2, None), (3, "c")], key=repr)
    # a null condition drops the row, as a filter would
    assert keep_where(df, F.col("y") == "a").count() == 1


def test_keep_where_computes_derived_columns_once(spark):
    df = spark.createDataFrame([(" 2019 ",)], "t string").select(F.regexp_extract("t", r"(\d+)", 1).alias("y"))
    plan = keep_where(df, F.col("y") != "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract") == 1
    plain = df.where(F.col("y") != "")._jdf.queryExecution().executedPlan().toString()
    assert plain.count("regexp_extract") == 2


def test_rollup_reads_the_feed_once(spark, small_dir):
    plan = year_country_rollup(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1
    assert "RoundRobin" not in plan


def test_rollup_of_nothing_has_its_overall_row(spark, small_dir):
    rows = marts.year_country_rollup(silver(spark, small_dir).limit(0)).collect()
    assert [tuple(r) for r in rows] == [(None, None, 0, None)]
