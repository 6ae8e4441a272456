"""Reports over silver and the country mart, run over a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame:
one scan of the feed, landing and cleaning fused into it, then the report's
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.functions.documents import to_documents
from lakemart.operators import breakdowns, marts, origins
from lakemart.operators.clean import clean_raw
from lakemart.operators.ranking import preview, top_k, top_k_report
from lakemart.plans.tables import COUNTRY_MART_CTE, annotated_feed, country_mart, feed_ctes, raw_feed, silver, sql_round, sql_sum, table
from lakemart.sources.files import read_parquet, write_parquet
from lakemart.sources.workspace import new_run_folder
from lakemart.spec import TONNAGE_UNIT


def top_countries_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting year, the five origins with the largest value, ranked."""
    return breakdowns.top_countries_per_year(silver(spark, tables_dir), 5)


def top_category_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting year, the leading product category and the year's total."""
    return breakdowns.top_category_per_year(silver(spark, tables_dir))


def top_category_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin, its leading product category and the origin's total."""
    return breakdowns.top_category_per_country(silver(spark, tables_dir))


def country_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of each origin's value."""
    return marts.country_year_growth(silver(spark, tables_dir))


def country_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin's share of all imported value."""
    return marts.country_share_of_total(silver(spark, tables_dir))


def year_country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value by year and origin with per-year subtotals and a grand total."""
    return marts.year_country_rollup(silver(spark, tables_dir))


def commodity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and line count per commodity."""
    return marts.commodity_totals(silver(spark, tables_dir))


def country_commodity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct commodities per origin."""
    return marts.country_commodity_counts(silver(spark, tables_dir))


def yearly_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting year, count, total, mean, largest and smallest of the rounded origin totals."""
    return marts.yearly_summary_stats(silver(spark, tables_dir))


def region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value per trade region, matching silver labels to the list of origin countries."""
    return origins.region_totals(silver(spark, tables_dir), table(spark, tables_dir, "origin_countries"))


def unknown_origin_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver labels missing from the list of origin countries."""
    return origins.unknown_origin_labels(silver(spark, tables_dir), table(spark, tables_dir, "origin_countries"))


def country_cumulative_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each origin's value over the years."""
    return marts.country_cumulative_total(silver(spark, tables_dir))


def country_active_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year and number of years each origin supplied money rows."""
    return marts.country_active_years(silver(spark, tables_dir))


def delivery_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines and value per reporting year by delivery lag in years."""
    return marts.delivery_lag_profile(silver(spark, tables_dir))


def total_by_country_for_unit(spark: SparkSession, tables_dir: str, unit: str = TONNAGE_UNIT) -> DataFrame:
    """Origin totals of rows in another unit, cleaned as silver is."""
    return marts.aggregate(clean_raw(raw_feed(spark, tables_dir), unit), ["Country"], "FoodValue", "sum", "Total")


def country_unit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and totals per origin and unit, cleaned as silver is except for the unit."""
    return marts.totals_by_country_and_unit(annotated_feed(spark, tables_dir))


def supplier_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each product category depends on few origins, year by year."""
    return marts.supplier_concentration(silver(spark, tables_dir))


def repaired_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country totals after mending damaged labels; the labels and their countries are stored beside them."""
    listed = table(spark, tables_dir, "origin_countries")
    path = f"{new_run_folder(spark, 'repaired-labels')}/labels"
    write_parquet(origins.repaired_labels(silver(spark, tables_dir), listed), path)
    return origins.repaired_country_totals(read_parquet(spark, path))


def silver_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A handful of silver rows for a person checking the run."""
    return preview(clean_raw(raw_feed(spark, tables_dir)), n)


def country_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row over the country mart."""
    return marts.summary_stats(country_mart(spark, tables_dir), "TotalValue_MillionUSD")


def top_five_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest country-mart rows, unfiltered."""
    return top_k(country_mart(spark, tables_dir), "TotalValue_MillionUSD", 5, ["Country"])


def top_five_origin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest origins without WORLD labels, as decimal(15,2)."""
    return top_k_report(country_mart(spark, tables_dir), "Country", "TotalValue_MillionUSD", 5, "%WORLD%")


def country_documents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country-mart row as one JSON document text."""
    return to_documents(country_mart(spark, tables_dir))


# ------------------------------------------------------------------ the same results in DuckDB SQL, for tests

_SILVER = f"WITH {feed_ctes()}"
_MART = f"WITH {feed_ctes()}, {COUNTRY_MART_CTE}"

TOP_COUNTRIES_PER_YEAR_SQL = f"""{_SILVER},
sums AS (SELECT YearNum, Country, {sql_sum('FoodValue')} AS s FROM silver GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY YearNum ORDER BY s DESC, Country) AS r FROM sums)
SELECT YearNum, CAST(r AS INTEGER) AS Rank, Country, {sql_round('s')} AS YearlyValue_MillionUSD
FROM ranked WHERE r <= 5"""

TOP_CATEGORY_PER_YEAR_SQL = f"""{_SILVER},
sums AS (SELECT YearNum, Category, {sql_sum('FoodValue')} AS s FROM silver GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY YearNum ORDER BY s DESC, Category NULLS FIRST) AS r,
         sum(s) OVER (PARTITION BY YearNum) AS t
  FROM sums)
SELECT YearNum, Category, {sql_round('s')} AS YearlyValue_MillionUSD, {sql_round('t')} AS YearTotal_MillionUSD
FROM ranked WHERE r = 1"""

TOP_CATEGORY_PER_COUNTRY_SQL = f"""{_SILVER},
sums AS (SELECT Country, Category, {sql_sum('FoodValue')} AS s FROM silver GROUP BY 1, 2),
totals AS (SELECT Country, sum(s) AS t FROM sums GROUP BY 1),
ranked AS (
  SELECT sums.*, row_number() OVER (PARTITION BY Country ORDER BY s DESC, Category) AS r
  FROM sums WHERE Category IS NOT NULL)
SELECT r.Country, r.Category, {sql_round('r.s')} AS CategoryValue_MillionUSD,
       {sql_round('t.t')} AS CountryValue_MillionUSD
FROM ranked r JOIN totals t ON r.Country = t.Country WHERE r.r = 1"""

COUNTRY_YEAR_GROWTH_SQL = f"""{_SILVER},
sums AS (SELECT Country, YearNum, {sql_sum('FoodValue')} AS s FROM silver GROUP BY 1, 2)
SELECT a.Country, a.YearNum, {sql_round('a.s')} AS YearlyValue_MillionUSD,
       {sql_round('b.s')} AS PrevYearValue_MillionUSD,
       CASE WHEN b.s IS NOT NULL AND b.s <> 0 THEN {sql_round('100.0 * (a.s - b.s) / b.s')} END AS GrowthPct
FROM sums a LEFT JOIN sums b ON a.Country = b.Country AND b.YearNum = a.YearNum - 1"""

COUNTRY_SHARE_OF_TOTAL_SQL = f"""{_SILVER},
sums AS (SELECT Country, {sql_sum('FoodValue')} AS s FROM silver GROUP BY 1),
grand AS (SELECT sum(s) AS g FROM sums)
SELECT Country, {sql_round('s')} AS TotalValue_MillionUSD,
       CASE WHEN g <> 0 THEN {sql_round('100.0 * s / g', 4)} END AS SharePct
FROM sums, grand"""

YEAR_COUNTRY_ROLLUP_SQL = f"""{_SILVER}
SELECT YearNum, Country, count(*) AS Lines, {sql_round(sql_sum('FoodValue'))} AS Value
FROM silver GROUP BY ROLLUP (YearNum, Country)"""

COMMODITY_TOTALS_SQL = f"""{_SILVER}
SELECT Commodity, count(*) AS Lines, {sql_round(sql_sum('FoodValue'))} AS TotalValue_MillionUSD
FROM silver GROUP BY Commodity"""

COUNTRY_COMMODITY_COUNTS_SQL = f"""{_SILVER}
SELECT Country, count(DISTINCT Commodity) AS DistinctCommodities, count(*) AS Lines
FROM silver GROUP BY Country"""

YEARLY_SUMMARY_STATS_SQL = f"""{_SILVER},
per_country AS (SELECT YearNum, Country, {sql_round(sql_sum('FoodValue'))} AS v FROM silver GROUP BY 1, 2)
SELECT YearNum, count(*) AS total_countries, sum(v) AS total_imports_million_usd,
       avg(v) AS avg_imports_million_usd, max(v) AS max_imports_million_usd, min(v) AS min_imports_million_usd
FROM per_country GROUP BY YearNum"""

REGION_TOTALS_SQL = f"""{_SILVER}
SELECT o.Region, count(DISTINCT s.Country) AS Countries, count(*) AS Lines,
       {sql_round(sql_sum('s.FoodValue'))} AS TotalValue_MillionUSD
FROM silver s LEFT JOIN origin_countries o ON s.Country = o.Country
GROUP BY o.Region"""

UNKNOWN_ORIGIN_LABELS_SQL = f"""{_SILVER}
SELECT Country, count(*) AS Lines, {sql_round(sql_sum('FoodValue'))} AS Value
FROM silver WHERE Country NOT IN (SELECT Country FROM origin_countries)
GROUP BY Country"""

COUNTRY_CUMULATIVE_TOTAL_SQL = f"""{_SILVER},
sums AS (SELECT Country, YearNum, {sql_sum('FoodValue')} AS s FROM silver GROUP BY 1, 2)
SELECT Country, YearNum, {sql_round('s')} AS YearlyValue_MillionUSD,
       {sql_round('sum(s) OVER (PARTITION BY Country ORDER BY YearNum ROWS UNBOUNDED PRECEDING)')}
         AS CumulativeValue_MillionUSD
FROM sums"""

COUNTRY_ACTIVE_YEARS_SQL = f"""{_SILVER}
SELECT Country, min(YearNum) AS FirstYear, max(YearNum) AS LastYear,
       CAST(count(DISTINCT YearNum) AS INTEGER) AS YearsActive
FROM silver GROUP BY Country"""

DELIVERY_LAG_PROFILE_SQL = f"""{_SILVER}
SELECT YearNum, CAST(year(timezone('UTC', DeliveredAt)) - YearNum AS INTEGER) AS LagYears,
       count(*) AS Lines, {sql_round(sql_sum('FoodValue'))} AS Value
FROM silver GROUP BY 1, 2"""

TOTAL_BY_COUNTRY_FOR_UNIT_SQL = f"""WITH {feed_ctes(unit='1,000 mt')}
SELECT Country, {sql_round(sql_sum('FoodValue'))} AS Total FROM silver GROUP BY Country"""

COUNTRY_UNIT_TOTALS_SQL = f"""{_SILVER}
SELECT CountryKey AS Country, UOM, count(*) AS Lines, {sql_round(sql_sum('Value'))} AS Total
FROM annotated WHERE (Reason IS NULL OR Reason = 'wrong_unit') AND UOM IS NOT NULL
GROUP BY CountryKey, UOM"""

COUNTRY_SUMMARY_STATS_SQL = f"""{_MART}
SELECT count(*) AS total_countries, sum(TotalValue_MillionUSD) AS total_imports_million_usd,
       avg(TotalValue_MillionUSD) AS avg_imports_million_usd, max(TotalValue_MillionUSD) AS max_imports_million_usd,
       min(TotalValue_MillionUSD) AS min_imports_million_usd
FROM country_mart"""

TOP_FIVE_COUNTRIES_SQL = f"""{_MART}
SELECT * FROM country_mart ORDER BY TotalValue_MillionUSD DESC, Country LIMIT 5"""

TOP_FIVE_ORIGIN_REPORT_SQL = f"""{_MART}
SELECT Country, TRY_CAST(TotalValue_MillionUSD AS DECIMAL(15,2)) AS Millones_USD
FROM country_mart WHERE Country NOT LIKE '%WORLD%'
ORDER BY TotalValue_MillionUSD DESC, Country LIMIT 5"""

SUPPLIER_CONCENTRATION_SQL = f"""{_SILVER},
sums AS (SELECT YearNum, Category, Country, {sql_sum('FoodValue')} AS s FROM silver GROUP BY 1, 2, 3),
shares AS (
  SELECT YearNum, Category, 100 * CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY YearNum, Category) AS DOUBLE) AS p
  FROM sums WHERE s > 0 AND Country NOT LIKE '%WORLD%')
SELECT YearNum, Category, count(*) AS Suppliers, max(p) AS TopSharePct, sum(p * p) AS Concentration
FROM shares GROUP BY 1, 2"""
