"""Feed-quality reports run over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators import quality
from lakemart.plans.tables import annotated_feed, feed_ctes, raw_feed, silver, table
from lakemart.sources.files import read_parquet, write_parquet
from lakemart.sources.workspace import new_run_folder

PROFILED_COLUMNS = ("Commodity", "Country", "Category", "UOM", "YearNum", "FoodValue", "Notes", "SourceFile")


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver and, beside it, every feed line it drops with its first failed rule; return the quarantine."""
    folder = new_run_folder(spark, "quarantine")
    write_parquet(silver(spark, tables_dir), f"{folder}/silver/food_imports")
    write_parquet(quality.rejected_rows(annotated_feed(spark, tables_dir)), f"{folder}/silver/food_imports_quarantine")
    return read_parquet(spark, f"{folder}/silver/food_imports_quarantine")


def rejection_counts_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines kept by silver and lines dropped by each rule."""
    return quality.rejection_counts(annotated_feed(spark, tables_dir))


def rejections_by_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each delivered file lost to each silver rule."""
    return quality.rejections_by_file(annotated_feed(spark, tables_dir))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, kept, rejected, distinct records."""
    return quality.file_quality(annotated_feed(spark, tables_dir), table(spark, tables_dir, "feed_files"))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines sent more than once within one file, with their number of copies."""
    return quality.duplicate_lines(raw_feed(spark, tables_dir))


def category_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories spelled in more than one way."""
    return quality.category_variants(raw_feed(spark, tables_dir))


def country_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings folding into each silver country label."""
    return quality.country_label_variants(annotated_feed(spark, tables_dir))


def feed_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empties, distinct values and longest value per text column of the feed."""
    return quality.column_profile(raw_feed(spark, tables_dir), PROFILED_COLUMNS)


def validate_feed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every delivered file's header and write the failing files to a quarantine list."""
    checked = quality.validate_headers(table(spark, tables_dir, "feed_files"))
    folder = new_run_folder(spark, "header-check")
    write_parquet(checked, f"{folder}/header_check")
    stored = read_parquet(spark, f"{folder}/header_check")
    write_parquet(stored.where(~stored["HeaderOk"]), f"{folder}/quarantined_files")
    return stored


# ------------------------------------------------------------------ the same results in DuckDB SQL, for tests

QUARANTINED_ROWS_SQL = f"""WITH {feed_ctes()}
SELECT RecordId, SourceFile, Country, UOM, YearNum, FoodValue, Reason FROM annotated WHERE Reason IS NOT NULL"""

REJECTION_COUNTS_SQL = f"""WITH {feed_ctes()}
SELECT COALESCE(Reason, 'kept') AS Outcome, count(*) AS Lines FROM annotated GROUP BY 1"""

REJECTIONS_BY_FILE_SQL = f"""WITH {feed_ctes()}
SELECT SourceFile, Reason, count(*) AS Lines FROM annotated WHERE Reason IS NOT NULL GROUP BY 1, 2"""

FILE_QUALITY_SQL = f"""WITH {feed_ctes()},
per_file AS (
  SELECT SourceFile, count(*) AS n, count(*) FILTER (WHERE Reason IS NULL) AS k, count(DISTINCT RecordId) AS d
  FROM annotated GROUP BY SourceFile)
SELECT f.SourceFile, f.DeliveredAt, COALESCE(p.n, 0) AS Lines, COALESCE(p.k, 0) AS KeptLines,
       COALESCE(p.n, 0) - COALESCE(p.k, 0) AS RejectedLines, COALESCE(p.d, 0) AS DistinctRecords
FROM feed_files f LEFT JOIN per_file p ON f.SourceFile = p.SourceFile"""

DUPLICATE_LINES_SQL = """
SELECT RecordId, SourceFile, count(*) AS Copies FROM import_feed
GROUP BY RecordId, Commodity, Country, Category, UOM, YearNum, FoodValue, Notes, SourceFile, DeliveredAt
HAVING count(*) > 1"""

_FOLD_CHARS = " || ".join(f"chr({code})" for code in range(1, 33))

CATEGORY_VARIANTS_SQL = f"""
SELECT lower(trim(Category, {_FOLD_CHARS})) AS CategoryKey, list_sort(list(DISTINCT Category)) AS Spellings,
       count(*) AS Lines
FROM import_feed WHERE Category IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT Category) > 1"""

COUNTRY_LABEL_VARIANTS_SQL = f"""WITH {feed_ctes()}
SELECT CountryKey AS Country, list_sort(list(DISTINCT Country)) AS Spellings, count(*) AS Lines
FROM annotated WHERE Reason IS NULL GROUP BY CountryKey"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS ColumnName, count(*) - count({c}) AS NullCount,
       count(*) FILTER (WHERE {c} = '') AS EmptyCount, count(DISTINCT {c}) AS DistinctCount,
       CAST(max(length({c})) AS INTEGER) AS MaxLength
FROM import_feed"""
    for c in PROFILED_COLUMNS
)

_REQUIRED_SQL = "[" + ", ".join(f"'{c}'" for c in quality.REQUIRED_HEADER_COLUMNS) + "]"

HEADER_CHECK_SQL = f"""
WITH names AS (
  SELECT SourceFile, list_transform(string_split(HeaderLine, ','), lambda n: trim(n, ' ')) AS cols FROM feed_files)
SELECT SourceFile,
       len(list_filter({_REQUIRED_SQL}, lambda r: NOT list_contains(cols, r))) = 0 AS HeaderOk,
       list_filter({_REQUIRED_SQL}, lambda r: NOT list_contains(cols, r)) AS MissingColumns,
       list_filter(cols, lambda n: NOT list_contains({_REQUIRED_SQL}, n)) AS ExtraColumns
FROM names"""
