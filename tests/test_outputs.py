"""Queries whose result is open or not tabular in SQL, checked by round trip or containment."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakemart.plans import layers, reports
from lakemart.plans.tables import country_mart, silver, table


def test_preview_is_a_piece_of_silver(spark, small_dir):
    shown = reports.silver_preview(spark, small_dir)
    assert shown.count() == 5
    assert shown.exceptAll(silver(spark, small_dir)).count() == 0


def test_documents_parse_back_to_the_mart(spark, odd_dir):
    docs = reports.country_documents_json(spark, odd_dir)
    parsed = docs.select(F.from_json("Doc", "Country string, TotalValue_MillionUSD double").alias("d")).select("d.*")
    mart = country_mart(spark, odd_dir)
    assert parsed.exceptAll(mart).count() == 0 and mart.exceptAll(parsed).count() == 0


def test_export_replaces_every_published_document(spark, small_dir):
    exported = layers.export_documents(spark, small_dir)
    mart = country_mart(spark, small_dir)
    fields = exported.select("Country", "TotalValue_MillionUSD")
    assert fields.exceptAll(mart).count() == 0 and mart.exceptAll(fields).count() == 0
    ids = [r._id for r in exported.select("_id").collect()]
    old_ids = {r._id for r in table(spark, small_dir, "published_docs").select("_id").collect()}
    assert len(ids) == len(set(ids)) and not set(ids) & old_ids
    assert all(len(i) == 24 for i in ids)
