"""Leaders per period or per country: the largest country or category by value.

Each report first sums silver to one row per (group, candidate), then ranks
within the group with a window.  The window therefore sorts at most
candidates-per-group rows, however many lines a hot country has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.functions.numeric import merge_parts, parts_sum, round_measure, sum_parts
from lakemart.operators.ranking import top_per_group


def top_countries_per_year(silver: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the k countries with the largest value, ranked 1..k (ties by Country)."""
    sums = silver.groupBy("YearNum", "Country").agg(*sum_parts("FoodValue", "_v")).withColumn("_sum", parts_sum("_v"))
    ranked = top_per_group(sums, ["YearNum"], "_sum", k, ["Country"], rank_alias="Rank")
    return ranked.select(
        "YearNum", F.col("Rank").cast("int"), "Country", round_measure("_sum").alias("YearlyValue_MillionUSD")
    )


def top_category_per_year(silver: DataFrame) -> DataFrame:
    """Per year, the category with the largest value (null Category is a group) and the year's total."""
    sums = silver.groupBy("YearNum", "Category").agg(*sum_parts("FoodValue", "_v")).withColumn("_sum", parts_sum("_v"))
    with_total = sums.select("*", *merge_parts("_v", Window.partitionBy("YearNum"), out="_t")).withColumn(
        "_year_total", parts_sum("_t")
    )
    top = top_per_group(with_total, ["YearNum"], "_sum", 1, ["Category"])
    return top.select(
        "YearNum",
        "Category",
        round_measure("_sum").alias("YearlyValue_MillionUSD"),
        round_measure("_year_total").alias("YearTotal_MillionUSD"),
    )


def top_category_per_country(silver: DataFrame) -> DataFrame:
    """Per country, its largest non-null category over all years, and the country's total."""
    sums = silver.groupBy("Country", "Category").agg(*sum_parts("FoodValue", "_v")).withColumn("_sum", parts_sum("_v"))
    with_total = sums.select("*", *merge_parts("_v", Window.partitionBy("Country"), out="_t")).withColumn(
        "_country_total", parts_sum("_t")
    )
    top = top_per_group(with_total.where(F.col("Category").isNotNull()), ["Country"], "_sum", 1, ["Category"])
    return top.select(
        "Country",
        "Category",
        round_measure("_sum").alias("CategoryValue_MillionUSD"),
        round_measure("_country_total").alias("CountryValue_MillionUSD"),
    )
