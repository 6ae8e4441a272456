"""Gold marts and the summaries computed over them.

Every mart is one ``groupBy().agg()``: Spark aggregates partially on the map
side before the shuffle, so a country holding a large share of the rows costs
one partial row per task, not a hot reducer.  Rounding happens once, after the
sum, and no mart is derived from another mart's rounded values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.functions.numeric import exact_avg, exact_sum, merge_parts, parts_avg, parts_difference, parts_sum, round_measure, sum_parts
from lakemart.functions.text import utc_year
from lakemart.operators.clean import WRONG_UNIT, clean, keep_where
from lakemart.operators.ranking import sort_by_keys, sort_by_measure, sort_within_period
from lakemart.sources.workspace import checkpoint_root

_HOW = {
    "sum": exact_sum,
    "avg": exact_avg,
    "mean": exact_avg,
    "max": F.max,
    "min": F.min,
}


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    how: str,
    alias: str,
    scale: int | None = 2,
) -> DataFrame:
    """Group by ``keys`` and aggregate ``measure`` with ``how``, rounded once to ``scale``."""
    value: Column = _HOW[how](F.col(measure))
    if scale is not None:
        value = round_measure(value, scale)
    return df.groupBy(*keys).agg(value.alias(alias))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias("Rows"))


def total_by_country(silver: DataFrame) -> DataFrame:
    """Sum of FoodValue per Country, rounded, largest first."""
    mart = aggregate(silver, ["Country"], "FoodValue", "sum", "TotalValue_MillionUSD")
    return sort_by_measure(mart, "TotalValue_MillionUSD", ["Country"])


def total_by_year_category(silver: DataFrame) -> DataFrame:
    """Sum per (YearNum, Category), rounded; year ascending, largest value first within a year."""
    mart = aggregate(silver, ["YearNum", "Category"], "FoodValue", "sum", "YearlyValue_MillionUSD")
    return sort_within_period(mart, "YearNum", "YearlyValue_MillionUSD", ["Category"])


def average_by_category(silver: DataFrame) -> DataFrame:
    """Plain mean of FoodValue per Category, rounded, largest first."""
    mart = aggregate(silver, ["Category"], "FoodValue", "avg", "Promedio_Millones_USD")
    return sort_by_measure(mart, "Promedio_Millones_USD", ["Category"])


def gold_partials(silver: DataFrame) -> DataFrame:
    """Unrounded sum and count of FoodValue per (YearNum, Country, Category).

    Every gold mart is a roll-up of these partials, so one silver scan feeds all
    of them; the result has at most years x countries x categories rows.
    """
    return silver.groupBy("YearNum", "Country", "Category").agg(*sum_parts("FoodValue", "_v"))


def marts_from_partials(partials: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The country, year-category and category-average marts from ``gold_partials``."""
    country = partials.groupBy("Country").agg(*merge_parts("_v")).select(
        "Country", round_measure(parts_sum("_v")).alias("TotalValue_MillionUSD")
    )
    year_category = partials.groupBy("YearNum", "Category").agg(*merge_parts("_v")).select(
        "YearNum", "Category", round_measure(parts_sum("_v")).alias("YearlyValue_MillionUSD")
    )
    average = partials.groupBy("Category").agg(*merge_parts("_v")).select(
        "Category", round_measure(parts_avg("_v")).alias("Promedio_Millones_USD")
    )
    return (
        sort_by_measure(country, "TotalValue_MillionUSD", ["Country"]),
        sort_within_period(year_category, "YearNum", "YearlyValue_MillionUSD", ["Category"]),
        sort_by_measure(average, "Promedio_Millones_USD", ["Category"]),
    )


def total_by_year_country_category(silver: DataFrame) -> DataFrame:
    """Sum per (YearNum, Country, Category), rounded, sorted by the three keys."""
    keys = ["YearNum", "Country", "Category"]
    mart = aggregate(silver, keys, "FoodValue", "sum", "YearlyValue_MillionUSD")
    return sort_by_keys(mart, keys)


def total_by_country_for_unit(landed: DataFrame, unit: str = "1,000 mt") -> DataFrame:
    """Country totals of the rows in another unit, cleaned exactly as silver is."""
    kept = clean(landed, unit=unit)
    return aggregate(kept, ["Country"], "FoodValue", "sum", "Total")


def totals_by_country_and_unit(annotated: DataFrame) -> DataFrame:
    """Lines and rounded totals per (country, unit) of rows that pass every silver rule but the unit one.

    One pass gives the figures ``total_by_country_for_unit`` gives for one unit,
    for every unit at once.
    """
    usable = keep_where(
        annotated,
        (F.col("Reason").isNull() | (F.col("Reason") == F.lit(WRONG_UNIT))) & F.col("UOM").isNotNull(),
    )
    return usable.groupBy(F.col("CountryKey").alias("Country"), "UOM").agg(
        F.count(F.lit(1)).alias("Lines"), round_measure(exact_sum("Value")).alias("Total")
    )


def summary_stats(df: DataFrame, measure: str = "TotalValue_MillionUSD", keys: Sequence[str] = ()) -> DataFrame:
    """Count, sum, mean, max and min of a mart's (already rounded) measure, not rounded again.

    With no keys the result is exactly one row, which on empty input is 0 and four nulls.
    """
    m = F.col(measure)
    aggs = [
        F.count(F.lit(1)).alias("total_countries"),
        F.sum(m).alias("total_imports_million_usd"),
        F.avg(m).alias("avg_imports_million_usd"),
        F.max(m).alias("max_imports_million_usd"),
        F.min(m).alias("min_imports_million_usd"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def yearly_summary_stats(silver: DataFrame) -> DataFrame:
    """Per year, the summary row over that year's rounded country totals."""
    per_country = aggregate(silver, ["YearNum", "Country"], "FoodValue", "sum", "TotalValue_MillionUSD")
    return summary_stats(per_country, "TotalValue_MillionUSD", ["YearNum"])


def country_share_of_total(silver: DataFrame) -> DataFrame:
    """Each country's rounded total and its share (percent, 4 decimals) of the grand sum.

    The per-country sums are stored once; the grand sum is an aggregate over them
    that every row then reads, so no task holds all countries.
    """
    checkpoint_root(silver.sparkSession)
    sums = silver.groupBy("Country").agg(*sum_parts("FoodValue", "_v")).checkpoint()
    grand_sum = sums.agg(*merge_parts("_v")).select(parts_sum("_v")).scalar()
    with_grand = sums.withColumn("_grand", grand_sum)
    country_sum = parts_sum("_v")
    grand = F.col("_grand")
    return with_grand.select(
        "Country",
        round_measure(country_sum).alias("TotalValue_MillionUSD"),
        F.when(grand != 0, round_measure(F.lit(100.0) * country_sum / grand, 4)).alias("SharePct"),
    )


def year_country_rollup(silver: DataFrame) -> DataFrame:
    """Value and line count per (year, country), per year, and overall, in one result.

    Silver is reduced to (year, country) sums once; each of them then counts at
    all three levels.  An empty row at the overall level keeps that level when
    silver is empty.
    """
    sums = silver.groupBy("YearNum", "Country").agg(F.count(F.lit(1)).alias("Lines"), *sum_parts("FoodValue", "_v"))
    levels = sums.withColumn("_level", F.explode(F.array(*map(F.lit, range(3)))))
    nothing = [F.lit(0 if f.name == "Lines" else None).cast(f.dataType).alias(f.name) for f in sums.schema]
    overall = silver.sparkSession.range(1).select(*nothing, F.lit(2).alias("_level"))
    rolled = levels.unionByName(overall).groupBy(
        "_level",
        F.when(F.col("_level") < 2, F.col("YearNum")).alias("YearNum"),
        F.when(F.col("_level") < 1, F.col("Country")).alias("Country"),
    )
    return rolled.agg(F.sum("Lines").alias("Lines"), *merge_parts("_v")).select(
        "YearNum", "Country", "Lines", round_measure(F.when(F.col("_v_n") > 0, parts_sum("_v"))).alias("Value")
    )


def supplier_concentration(silver: DataFrame) -> DataFrame:
    """How far each (year, category) depends on few origins: the largest share and the sum of squared shares.

    Suppliers are the countries with a finite sum above zero; shares are percentages
    of what the suppliers of the group add up to.  The window runs over one row
    per country, never over feed lines.
    """
    group = ["YearNum", "Category"]
    sums = silver.groupBy(*group, "Country").agg(exact_sum("FoodValue").alias("_sum"))
    suppliers = keep_where(
        sums, ~F.col("Country").contains("WORLD") & (F.col("_sum") > 0) & (F.col("_sum") < float("inf"))
    )
    share = F.lit(100.0) * (F.col("_sum") / F.sum("_sum").over(Window.partitionBy(*group)))
    return suppliers.select(*group, share.alias("_share")).groupBy(*group).agg(
        F.count(F.lit(1)).alias("Suppliers"),
        F.max("_share").alias("TopSharePct"),
        F.sum(F.col("_share") * F.col("_share")).alias("Concentration"),
    )


def unit_prices(lines: DataFrame, money: str, tonnage: str) -> DataFrame:
    """Price per metric ton of each (year, country, commodity) with lines in both units.

    ``lines`` are cleaned lines in either unit.  Both sums come from one
    aggregation, so several lines on both sides never multiply each other.
    """
    sides = [
        part
        for unit, prefix in ((money, "_m"), (tonnage, "_t"))
        for part in sum_parts(F.when(F.col("UOM") == unit, F.col("FoodValue")), prefix)
    ]
    both = lines.where(F.col("Commodity").isNotNull()).groupBy("YearNum", "Country", "Commodity").agg(*sides)
    value, volume = parts_sum("_m"), parts_sum("_t")
    priced = (volume > 0) & (volume < float("inf")) & (F.abs(value) < float("inf"))
    return both.where((F.col("_m_n") > 0) & (F.col("_t_n") > 0)).select(
        "YearNum",
        "Country",
        "Commodity",
        round_measure(value).alias("Value_MillionUSD"),
        round_measure(volume).alias("Volume_1000mt"),
        F.when(priced, F.lit(1000.0) * value / volume).alias("PriceUSDPerTon"),
    )


def price_volume_change(lines: DataFrame, money: str, tonnage: str) -> DataFrame:
    """Each (year, category)'s change in value, split into a change of prices and one of volumes.

    Products with value and volume above zero in both years are compared.  Each
    ratio is the geometric mean of weighting by this year's and by last year's
    figures (Fisher's index), so prices and volumes multiply to the whole change.
    """
    product = ["Category", "Commodity"]
    sides = [
        exact_sum(F.when(F.col("UOM") == unit, F.col("FoodValue"))).alias(name)
        for unit, name in ((money, "v"), (tonnage, "q"))
    ]
    sums = lines.where(F.col("Commodity").isNotNull()).groupBy("YearNum", *product).agg(*sides)
    usable = sums.where(" and ".join(f"{c} > 0 and {c} < double('infinity')" for c in "vq"))
    before = Window.partitionBy(*product).orderBy("YearNum")
    years = usable.select(
        "*", *[F.lag(c).over(before).alias(name) for c, name in (("YearNum", "y0"), ("v", "v0"), ("q", "q0"))]
    )
    compared = years.where("y0 = YearNum - 1").groupBy("YearNum", "Category").agg(
        F.count(F.lit(1)).alias("Products"),
        F.sum("v").alias("now"),
        F.sum("v0").alias("then"),
        F.sum(F.expr("v / q * q0")).alias("then_at_new_prices"),
        F.sum(F.expr("v0 / q0 * q")).alias("now_at_old_prices"),
    )
    return compared.selectExpr(
        "YearNum",
        "Category",
        "Products",
        "now / then AS ValueRatio",
        "sqrt((then_at_new_prices / then) * (now / now_at_old_prices)) AS PriceRatio",
        "sqrt((now_at_old_prices / then) * (now / then_at_new_prices)) AS VolumeRatio",
    )


def world_reconciliation(lines: DataFrame, world: str = "WORLD") -> DataFrame:
    """The delivered world total of each (year, commodity) against the sum of the other lines.

    ``lines`` are cleaned lines that still hold the world rows.
    """
    is_world = F.col("Country") == world
    sides = lines.groupBy("YearNum", "Commodity").agg(
        *sum_parts(F.when(is_world, F.col("FoodValue")), "_w"), *sum_parts(F.when(~is_world, F.col("FoodValue")), "_p")
    )
    return sides.where(F.col("_w_n") > 0).select(
        "YearNum",
        "Commodity",
        round_measure(parts_sum("_w")).alias("WorldValue"),
        round_measure(parts_sum("_p")).alias("PartsValue"),
        F.col("_p_n").alias("Parts"),
        round_measure(parts_difference("_w", "_p")).alias("Difference"),
    )


def commodity_totals(silver: DataFrame) -> DataFrame:
    """Line count and rounded value per exact Commodity text (null is its own group)."""
    return silver.groupBy("Commodity").agg(
        F.count(F.lit(1)).alias("Lines"),
        round_measure(exact_sum("FoodValue")).alias("TotalValue_MillionUSD"),
    )


def country_commodity_counts(silver: DataFrame) -> DataFrame:
    """Exact number of distinct non-null commodities and the line count per country.

    Two plain aggregations, (country, commodity) then country, each partially
    aggregated before its shuffle; no row is duplicated for a distinct count.
    """
    per_pair = silver.groupBy("Country", "Commodity").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("Country").agg(
        F.count("Commodity").alias("DistinctCommodities"),
        F.sum("_n").cast("bigint").alias("Lines"),
    )


def country_active_years(silver: DataFrame) -> DataFrame:
    """First and last year and number of distinct years of each country's rows."""
    per_year = silver.groupBy("Country", "YearNum").agg(F.count(F.lit(1)).alias("_n"))
    return per_year.groupBy("Country").agg(
        F.min("YearNum").alias("FirstYear"),
        F.max("YearNum").alias("LastYear"),
        F.count("YearNum").cast("int").alias("YearsActive"),
    )


def _country_year_sums(silver: DataFrame) -> DataFrame:
    return silver.groupBy("Country", "YearNum").agg(*sum_parts("FoodValue", "_v")).withColumn(
        "_sum", parts_sum("_v")
    )


def country_cumulative_total(silver: DataFrame) -> DataFrame:
    """Yearly value and running total over the years, per country.

    The window runs over the (country, year) sums, at most one row per country
    and year, so a country with many lines is still a short window partition.
    """
    sums = _country_year_sums(silver)
    running = Window.partitionBy("Country").orderBy("YearNum").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = sums.select("Country", "YearNum", "_sum", *merge_parts("_v", running, out="_c"))
    return cumulative.select(
        "Country",
        "YearNum",
        round_measure("_sum").alias("YearlyValue_MillionUSD"),
        round_measure(parts_sum("_c")).alias("CumulativeValue_MillionUSD"),
    )


def country_year_growth(silver: DataFrame) -> DataFrame:
    """Each country's yearly value, the value of the calendar year before, and the growth in percent.

    The previous year is matched by key (YearNum - 1), not by position: ``lag``
    over the country's aggregated years is used only when it is that year, so a
    gap gives null.  The window sorts one row per country and year.
    """
    sums = _country_year_sums(silver)
    w = Window.partitionBy("Country").orderBy("YearNum")
    prev = F.when(F.lag("YearNum").over(w) == F.col("YearNum") - 1, F.lag("_sum").over(w))
    with_prev = sums.select("Country", "YearNum", "_sum", prev.alias("_prev"))
    return with_prev.select(
        "Country",
        "YearNum",
        round_measure("_sum").alias("YearlyValue_MillionUSD"),
        round_measure("_prev").alias("PrevYearValue_MillionUSD"),
        F.when(
            F.col("_prev").isNotNull() & (F.col("_prev") != 0),
            round_measure(F.lit(100.0) * (F.col("_sum") - F.col("_prev")) / F.col("_prev")),
        ).alias("GrowthPct"),
    )


def delivery_lag_profile(silver: DataFrame) -> DataFrame:
    """Lines and value per reporting year by delivery lag (UTC delivery year minus YearNum)."""
    return (
        silver.withColumn("LagYears", (utc_year("DeliveredAt") - F.col("YearNum")).cast("int"))
        .groupBy("YearNum", "LagYears")
        .agg(F.count(F.lit(1)).alias("Lines"), round_measure(exact_sum("FoodValue")).alias("Value"))
    )
