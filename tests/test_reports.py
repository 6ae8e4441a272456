"""Report semantics on small rows built here: gaps, ties, nulls, empty input."""

from __future__ import annotations

from lakemart.functions.numeric import exact_sum
from lakemart.operators import breakdowns, marts

SILVER = "YearNum int, Country string, Category string, FoodValue double, Commodity string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_growth_uses_the_calendar_year_before(spark):
    s = spark.createDataFrame(
        [(2000, "A", "x", 10.0, "c"), (2002, "A", "x", 5.0, "c"), (2003, "A", "x", 7.5, "c"),
         (2000, "Z", "x", 0.0, "c"), (2001, "Z", "x", 3.0, "c")],
        SILVER,
    )
    got = {(r.Country, r.YearNum): r for r in marts.country_year_growth(s).collect()}
    assert got[("A", 2002)].PrevYearValue_MillionUSD is None and got[("A", 2002)].GrowthPct is None
    assert got[("A", 2003)].GrowthPct == 50.0
    assert got[("Z", 2001)].PrevYearValue_MillionUSD == 0.0 and got[("Z", 2001)].GrowthPct is None


def test_leaders_break_ties_by_name_with_null_first(spark):
    s = spark.createDataFrame(
        [(2000, "A", None, 5.0, "c"), (2000, "B", "Fruits", 5.0, "c"), (2000, "C", "Meats", 1.0, "c")], SILVER
    )
    (top,) = breakdowns.top_category_per_year(s).collect()
    assert (top.Category, top.YearlyValue_MillionUSD, top.YearTotal_MillionUSD) == (None, 5.0, 11.0)
    ranked = _rows(breakdowns.top_countries_per_year(s, 2))
    assert ranked == [(2000, 1, "A", 5.0), (2000, 2, "B", 5.0)]
    per_country = {r.Country: r.Category for r in breakdowns.top_category_per_country(s).collect()}
    assert per_country == {"B": "Fruits", "C": "Meats"}


def test_share_and_rollup_on_empty_and_zero_input(spark):
    empty = spark.createDataFrame([], SILVER)
    assert _rows(marts.year_country_rollup(empty)) == [(None, None, 0, None)]
    zero = spark.createDataFrame([(2000, "A", "x", 1.0, "c"), (2000, "B", "x", -1.0, "c")], SILVER)
    assert {r.Country: r.SharePct for r in marts.country_share_of_total(zero).collect()} == {"A": None, "B": None}


def test_exact_sums_round_ties_up(spark):
    # three-decimal amounts whose double sum falls just below the tie
    s = spark.createDataFrame([(2000, "A", "x", v, "c") for v in (0.1, 0.2, 2.675)], SILVER).repartition(1)
    (row,) = marts.aggregate(s, ["Country"], "FoodValue", "sum", "v").collect()
    assert 0.1 + 0.2 + 2.675 < 2.975 and row.v == 2.98


def test_large_and_tiny_amounts_add_up_exactly_in_any_order(spark):
    amounts = [1e15, 0.005, -1e15, 0.01, 3e10, 1e-12] + [0.1] * 200
    lines = spark.createDataFrame([(float(a),) for a in amounts], "FoodValue double")
    totals = {lines.repartition(n).agg(exact_sum("FoodValue")).first()[0] for n in (1, 3, 13)}
    assert totals == {30000000020.015}
    assert lines.where("FoodValue < 1e-9 and FoodValue > 0").agg(exact_sum("FoodValue")).first()[0] == 1e-12
