"""Samples drawn by a row's place, an empty feed's profile, and markers that were never finished."""

from __future__ import annotations

from lakemart.operators.quality import column_profile
from lakemart.plans import reports, sketches
from lakemart.sources import fs


def test_sample_does_not_depend_on_the_split(spark, medium_dir):
    found = []
    for size in ("128m", "100k"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, sketches.sample_silver_lines(spark, medium_dir).collect())))
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and found[0]


def test_preview_shuffles_nothing(spark, small_dir):
    assert "Exchange" not in reports.silver_preview(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_profile_of_an_empty_feed_lists_its_columns(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert sorted(tuple(r) for r in column_profile(empty, ["a", "b"]).collect()) == [("a", 0, 0, 0, None), ("b", 0, 0, 0, None)]
