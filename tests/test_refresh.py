"""Refreshes that repeat: unchanged layers are left alone, and new files join the landed feed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakemart.operators.marts import aggregate
from lakemart.plans import jobs, layers
from lakemart.plans.tables import raw_feed, silver, table
from lakemart.sources.files import read_parquet
from lakemart.sources.unchanged import fingerprint
from lakemart.spec import PipelineSpec


def test_fingerprints_ignore_order_but_not_content(spark):
    schema = "a string, b string, n double"
    rows = [("x", None, 1.0), (None, "x", 1.0), ("y", "z", 2.5), ("y", "z", 2.5)]

    def of(some, names=schema):
        return fingerprint(spark.createDataFrame(some, names).repartition(3))

    first = of(rows)
    assert of(rows[::-1]) == first and of(rows[:3]) != first
    assert of([("x", None, 1.0)] * 2 + rows[2:]) != first  # a value in another column
    assert of([*rows[:3], ("y", "z", 2.25)]) != first
    assert of(rows, "a string, c string, n double") != first


def test_only_changed_layers_are_written(spark, small_dir, scratch):
    spec = PipelineSpec.under(scratch)
    feed = raw_feed(spark, small_dir).persist()

    def files():
        return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for f, _, names in os.walk(scratch) for n in names}

    assert all(jobs.refresh_changed_layers(spark, spec, feed).values())
    before = files()
    assert not any(jobs.refresh_changed_layers(spark, spec, feed.orderBy("SourceFile", F.desc("RecordId"))).values())
    assert {n: t for n, t in files().items() if "/fingerprints/" not in n} == {n: t for n, t in before.items() if "/fingerprints/" not in n}
    noted = feed.withColumn("Notes", F.when(F.col("RecordId") == F.lit(feed.agg(F.min("RecordId")).first()[0]), "new note").otherwise(F.col("Notes")))
    written = {layer for layer, new in jobs.refresh_changed_layers(spark, spec, noted).items() if new}
    assert written <= {"bronze", "silver"} and "bronze" in written
    # other rules change silver though bronze stays as it is
    other = PipelineSpec.under(scratch, exclusions={"Country": (read_parquet(spark, spec.silver).first().Country,)})
    again = jobs.refresh_changed_layers(spark, other, noted)
    assert not again["bronze"] and again["silver"] and again["documents"]


def test_new_files_join_the_feed(spark, odd_dir):
    feed = silver(spark, odd_dir).where(F.col("Commodity").isNull() | ~F.col("Commodity").isin(*layers.SUBTOTALS))
    both = feed.select("Country", "FoodValue").unionByName(layers.raw_files_to_silver(spark, odd_dir).select("Country", "FoodValue"))
    want = {tuple(r) for r in aggregate(both, ["Country"], "FoodValue", "sum", "Total").collect()}
    documents = layers.refresh_with_new_files(spark, odd_dir)
    rows = documents.collect()
    assert {(r.Country, r.TotalValue_MillionUSD) for r in rows} == want and len(rows) == len(want)
    assert {(r.Country, r.TotalValue_MillionUSD) for r in spark.table("usda_food.imports_by_country").collect()} == want
    ids = {r["_id"] for r in rows}
    assert len(ids) == len(rows) and not ids & {r["_id"] for r in table(spark, odd_dir, "published_docs").collect()}
