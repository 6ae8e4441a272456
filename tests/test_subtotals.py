"""Labels that repeat the sum of others are found and can be excluded; the lines are made up."""

from __future__ import annotations

import random

from lakemart.operators.subtotals import find_subtotals
from lakemart.plans import jobs
from lakemart.spec import PipelineSpec

SCHEMA = "Country string, YearNum int, Category string, Commodity string, FoodValue double"


def _lines():
    rng, rows, plain = random.Random(4), [], []
    for country in ("PERU", "CHAD", "FIJI", "OMAN"):
        for year in range(2000, 2005):
            total = 0.0
            for category, goods in (("Fruit", ["Apples", "Pears", "Figs", "Plums"]), (None, ["Rice", "Oats", "Rye"])):
                amounts = [round(rng.uniform(1, 50), 3) for _ in goods]
                plain += [(country, year, category, g, a) for g, a in zip(goods, amounts)]
                rows += [(country, year, category, "Group total", round(sum(amounts), 3)), (country, year, category, "Sum", round(sum(amounts), 3))]
                total += sum(amounts)
            rows.append((country, year, "Fruit", "Everything", round(total, 3)))
            rows.append((country, year, "Other", "Lone good", 5.0))  # alone in its group, so no sum of others
            plain.append(rows.pop())
    return plain, rows


def test_only_labels_that_add_up_others_are_found(spark):
    plain, subtotals = _lines()
    # the lone goods are part of the grand totals as well
    subtotals = [(c, y, g, n, round(v + 5, 3) if n == "Everything" else v) for c, y, g, n, v in subtotals]
    scoped = [r for r in subtotals if r[3] != "Everything"]
    found = find_subtotals(spark.createDataFrame(plain + scoped, SCHEMA))
    assert {(r.Commodity, r.Scope, r.Matches) for r in found.collect()} == {("Group total", "Category", 40), ("Sum", "Category", 40)}
    grand = [(c, y, "Totals", n, v) for c, y, _, n, v in subtotals if n == "Everything"]
    found = find_subtotals(spark.createDataFrame(plain + scoped + grand, SCHEMA))
    assert {(r.Commodity, r.Scope) for r in found.collect()} == {("Group total", "Category"), ("Sum", "Category"), ("Everything", "all")}
    assert find_subtotals(spark.createDataFrame(plain, SCHEMA)).count() == 0
    assert find_subtotals(spark.createDataFrame([], SCHEMA)).count() == 0


def test_found_labels_feed_the_exclusions(spark, scratch):
    plain, subtotals = _lines()
    scoped = [r for r in subtotals if r[3] != "Everything"]

    def gold(rows, folder, **settings):
        lines = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'Million $' AS UOM").withColumn("RecordId", spark.range(1).toDF("i").scalar())
        spec = PipelineSpec.under(f"{scratch}/{folder}", **settings)
        jobs.build_silver(spark, spec, source=lines)
        return {tuple(r) for r in jobs.build_gold(spark, spec).collect()}

    found = find_subtotals(spark.createDataFrame(plain + scoped, SCHEMA))
    labels = tuple(r.Commodity for r in found.collect())
    assert gold(plain + scoped, "all") != gold(plain, "plain")
    assert gold(plain + scoped, "without", exclusions={"Commodity": labels}) == gold(plain, "plain")
