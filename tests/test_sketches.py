"""Approximate statistics against brute force on rows built here, and sampling bounds."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from lakemart.operators import sketches
from lakemart.plans.tables import silver


def test_exact_median_against_pandas_on_built_rows(spark):
    rnd = random.Random(3)
    rows = [("odd", float(v)) for v in [5, 1, 3]]
    rows += [("even", float(v)) for v in [4, 1, 3, 2]]
    rows += [(None, 7.0), (None, 9.0)]
    rows += [("ties", 2.0)] * 10 + [("ties", 1.0)] * 3
    rows += [("inf", float("inf")), ("inf", 1.0), ("inf", 3.0)]
    rows += [("big", rnd.uniform(-100, 100)) for _ in range(30_001)]
    df = spark.createDataFrame(rows, "Category string, FoodValue double")
    got = {r.Category: (r.Median, r.Lines) for r in sketches.exact_median(df, "Category", "FoodValue").collect()}
    pdf = pd.DataFrame(rows, columns=["Category", "FoodValue"])
    pdf = pdf[~pdf.FoodValue.isin([float("inf"), float("-inf")])]
    for key, grp in pdf.groupby(pdf.Category.fillna("<null>")):
        name = None if key == "<null>" else key
        assert got[name][1] == len(grp)
        assert got[name][0] == pytest.approx(grp.FoodValue.median(), abs=1e-12)


def test_approx_quantile_ranks(spark, small_dir):
    s = silver(spark, small_dir)
    got = {r.Category: r for r in sketches.approx_quantiles(s, "Category", "FoodValue").collect()}
    values = {}
    for r in s.select("Category", "FoodValue").collect():
        if math.isfinite(r.FoodValue):
            values.setdefault(r.Category, []).append(r.FoodValue)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].Lines == n
        for q, est in ((0.5, got[cat].P50), (0.9, got[cat].P90), (0.99, got[cat].P99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, small_dir):
    s = silver(spark, small_dir)
    approx = {r.Country: r.ApproxCommodities for r in sketches.approx_distinct(s, "Country", "Commodity").collect()}
    exact = {}
    for r in s.select("Country", "Commodity").distinct().collect():
        exact.setdefault(r.Country, 0)
        if r.Commodity is not None:
            exact[r.Country] += 1
    for country, n in exact.items():
        assert math.floor(n * 0.95) <= approx[country] <= math.ceil(n * 1.05)
        assert (approx[country] == 0) == (n == 0)


def test_frequent_items_with_a_hot_item(spark):
    # one item holds a third of the rows; others sit around the thresholds
    rows = ["hot"] * 40_000
    rows += ["above"] * 1_300 + ["edge"] * 1_150 + ["below"] * 1_000
    rows += [f"rare-{i}" for i in range(76_550)]
    rows += [None] * 10
    n = len(rows)
    df = spark.createDataFrame([(r,) for r in rows], "Commodity string").repartition(7)
    got = {r.Commodity: r.ApproxLines for r in sketches.frequent_items(df, "Commodity", 0.01, 0.001).collect()}
    counts = pd.Series(rows).value_counts()
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * n


def test_sample_is_a_bounded_sub_multiset(spark, small_dir):
    s = silver(spark, small_dir)
    n = s.count()
    sample = sketches.bernoulli_sample(s, 0.01, seed=5)
    k = sample.count()
    f = 0.01
    assert abs(k - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    assert sample.exceptAll(s).count() == 0
    again = sketches.bernoulli_sample(s, 0.01, seed=5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))


def test_frequent_commodities_on_the_feed(spark, small_dir):
    from pyspark.sql import functions as F

    from lakemart.plans import sketches as plans_sketches

    s = silver(spark, small_dir)
    n = s.count()
    counts = {r.Commodity: r["count"] for r in s.where(F.col("Commodity").isNotNull()).groupBy("Commodity").count().collect()}
    got = {r.Commodity: r.ApproxLines for r in plans_sketches.frequent_commodities(spark, small_dir).collect()}
    assert all(c in got for c, k in counts.items() if k >= 0.01 * n)
    assert all(counts[c] >= 0.009 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)
