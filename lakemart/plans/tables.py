"""Loading the feed's tables from a folder that holds one ``<name>.parquet`` per table.

The silver and mart frames here are lazy: landing, cleaning and aggregation
are one Catalyst plan over the feed scan, equal row for row to what the stored
layers hold, so a report over silver needs no intermediate files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.functions.parse import VALUE_PATTERN, YEAR_PATTERN
from lakemart.operators.clean import annotate, clean_raw, land
from lakemart.operators.marts import aggregate
from lakemart.sources.feed import feed_frame
from lakemart.spec import MONEY_UNIT, ROLLUP_LABELS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The import feed as delivered: the standard columns in their order, then any others."""
    return feed_frame(table(spark, tables_dir, "import_feed"))


def landed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed after landing: the bronze rows."""
    return land(raw_feed(spark, tables_dir))


def annotated_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with parsed fields and the first silver rule each fails."""
    return annotate(landed_feed(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver rows of the feed."""
    return clean_raw(raw_feed(spark, tables_dir))


def country_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country mart (one rounded total per silver Country), unordered."""
    return aggregate(silver(spark, tables_dir), ["Country"], "FoodValue", "sum", "TotalValue_MillionUSD")


# ------------------------------------------------------------------ the same rows in DuckDB SQL, for tests
#
# The same rows stated in DuckDB SQL, for tests that compare each query with an
# independent engine.  DuckDB upper-cases 'ß' to 'ẞ' where Spark gives 'SS', and
# rounds a double on its binary value where Spark rounds its shortest decimal
# text, so both are spelled out here.

_LANDING_CHARS_SQL = " || ".join(f"chr({code})" for code in range(1, 33))
_TEXT_COLUMNS = ("Commodity", "Country", "Category", "UOM", "YearNum", "FoodValue", "Notes", "SourceFile")
_ROLLUPS_SQL = ", ".join(f"'{label}'" for label in ROLLUP_LABELS)


def sql_round(expr: str, scale: int = 2) -> str:
    """DuckDB text rounding a double half away from zero on its shortest decimal spelling."""
    return (
        f"COALESCE(CAST(round(TRY_CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DOUBLE), "
        f"round(({expr}), {scale}))"
    )


def sql_sum(expr: str) -> str:
    """DuckDB text summing a double column exactly, as decimal."""
    return f"sum(TRY_CAST(({expr}) AS DECIMAL(38,10)))"


def sql_avg(expr: str) -> str:
    """DuckDB text averaging a double column from its exact sum."""
    return f"(sum(TRY_CAST(({expr}) AS DECIMAL(38,10))) / count({expr}))"


def feed_ctes(source: str = "import_feed", unit: str = MONEY_UNIT) -> str:
    """CTEs ``landed``, ``annotated`` and ``silver`` over a feed-shaped relation."""
    landed_cols = ", ".join(f"NULLIF(trim({c}, {_LANDING_CHARS_SQL}), '') AS {c}" for c in _TEXT_COLUMNS)
    return f"""
landed AS (
  SELECT RecordId, {landed_cols}, DeliveredAt FROM {source}
),
parsed AS (
  SELECT *,
    TRY_CAST(regexp_extract(YearNum, '{YEAR_PATTERN}', 1) AS INTEGER) AS Year,
    CASE WHEN regexp_matches(FoodValue, '{VALUE_PATTERN}') THEN TRY_CAST(trim(FoodValue) AS DOUBLE) END AS Value,
    trim(upper(replace(Country, 'ß', 'SS')), ' ') AS CountryKey,
    trim(Commodity, ' ') AS CommodityKey
  FROM landed
),
annotated AS (
  SELECT *,
    CASE WHEN Value IS NULL OR isnan(Value) THEN 'bad_value'
         WHEN Year IS NULL THEN 'bad_year'
         WHEN CountryKey IS NULL THEN 'no_country'
         WHEN CountryKey IN ({_ROLLUPS_SQL}) THEN 'rollup_country'
         WHEN UOM IS NULL OR UOM <> '{unit}' THEN 'wrong_unit'
    END AS Reason
  FROM parsed
),
silver AS (
  SELECT RecordId, CommodityKey AS Commodity, CountryKey AS Country, Category, UOM, Year AS YearNum,
         Value AS FoodValue, Notes, SourceFile, DeliveredAt
  FROM annotated WHERE Reason IS NULL
)"""


COUNTRY_MART_CTE = f"""country_mart AS (
  SELECT Country, {sql_round(sql_sum('FoodValue'))} AS TotalValue_MillionUSD FROM silver GROUP BY Country
)"""

LANDED_FEED_SQL = f"WITH {feed_ctes()} SELECT * FROM landed"
SILVER_ROWS_SQL = f"WITH {feed_ctes()} SELECT * FROM silver"
COUNTRY_TOTALS_SQL = f"WITH {feed_ctes()}, {COUNTRY_MART_CTE} SELECT * FROM country_mart"
