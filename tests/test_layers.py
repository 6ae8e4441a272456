"""Sinks, invariants and plan shape of the refresh jobs."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from lakemart.operators.marts import aggregate, total_by_country
from lakemart.plans import jobs, layers
from lakemart.plans.tables import raw_feed, silver
from lakemart.spec import PipelineSpec


def _data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "*")) if not os.path.basename(p).startswith(("_", "."))]


def test_country_csv_is_one_ordered_file(spark, small_dir, scratch):
    spec = PipelineSpec.under(os.path.join(scratch, "lake"))
    jobs.build_silver(spark, spec, source=raw_feed(spark, small_dir))
    jobs.build_gold(spark, spec)
    jobs.export_country_csv(spark, spec)
    (part,) = _data_files(spec.country_export)
    parsed = spark.read.option("header", True).schema(jobs.COUNTRY_MART_SCHEMA).csv(part).collect()
    keys = [(-r.TotalValue_MillionUSD, r.Country) for r in parsed]
    assert keys == sorted(keys)
    with open(part, encoding="utf-8") as fh:
        assert fh.readline().strip() == "Country,TotalValue_MillionUSD"


def test_partitioned_table_prunes_years(spark, small_dir):
    table_rows = layers.partitioned_silver_table(spark, small_dir)
    one_year = table_rows.where(F.col("YearNum") == 2010)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(YearNum" in plan
    expected = silver(spark, small_dir).where(F.col("YearNum") == 2010)
    assert one_year.exceptAll(expected).count() == 0 and expected.exceptAll(one_year).count() == 0


def test_marts_have_one_grand_total(spark, small_dir):
    s = silver(spark, small_dir)
    marts = [
        aggregate(s, keys, "FoodValue", "sum", "v")
        for keys in (["Country"], ["YearNum", "Category"], ["YearNum", "Country", "Category"])
    ]
    totals = [m.agg(F.sum("v")).first()[0] for m in marts]
    groups = sum(m.count() for m in marts)
    # each rounded group total is within half a cent of its exact sum
    assert max(totals) - min(totals) <= 0.005 * groups


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    s = silver(spark, small_dir)
    one = sorted(tuple(r) for r in total_by_country(s.repartition(1)).collect())
    many = sorted(tuple(r) for r in total_by_country(s.repartition(13, "RecordId")).collect())
    assert one == many


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_scan_is_pruned_and_filtered(spark, small_dir):
    mart = aggregate(silver(spark, small_dir), ["Country"], "FoodValue", "sum", "v")
    plan = _plan(mart)
    assert "StringContains(UOM,Million $)" in plan
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "Notes" not in read_schema and "Commodity" not in read_schema
    assert "EvalPython" not in plan


def test_top_five_does_not_sort_everything(spark, small_dir):
    from lakemart.plans import reports

    assert "TakeOrderedAndProject" in _plan(reports.top_five_countries(spark, small_dir))
