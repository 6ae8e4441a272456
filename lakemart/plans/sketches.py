"""Distribution statistics and sampling over silver, run over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators import sketches
from lakemart.operators.clean import clean_raw
from lakemart.plans.tables import feed_ctes, silver, table
from lakemart.sources.feed import feed_frame


def approx_distinct_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commodities per origin, with exact line counts."""
    return sketches.approx_distinct(silver(spark, tables_dir), "Country", "Commodity")


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of silver values per category."""
    return sketches.approx_quantiles(silver(spark, tables_dir), "Category", "FoodValue")


def exact_value_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of silver values per category."""
    return sketches.exact_median(silver(spark, tables_dir), "Category", "FoodValue")


def frequent_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodities making up at least one percent of silver lines, found in one pass."""
    return sketches.frequent_items(silver(spark, tables_dir), "Commodity", 0.01, 0.001)


def sample_silver_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of silver lines; the same lines on any number of cores."""
    lines = sketches.stored_row_sample(table(spark, tables_dir, "import_feed"), 0.01)
    return clean_raw(feed_frame(lines))


# ------------------------------------------------------------------ the same results in DuckDB SQL, for tests

EXACT_MEDIAN_SQL = f"""WITH {feed_ctes()}
SELECT Category, median(FoodValue) AS Median, count(*) AS Lines
FROM silver WHERE NOT isinf(FoodValue) GROUP BY Category"""
