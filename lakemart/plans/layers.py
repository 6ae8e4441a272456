"""The refresh jobs run over a folder of tables, each into a fresh run folder.

Every function takes ``(spark, tables_dir)``, lays a ``PipelineSpec`` out under
a new folder of the shared checkpoint location, runs the jobs the result
depends on, and returns what the last job wrote, read back.  Downstream of
silver the landing rules run inline with cleaning (same rows as the bronze
round trip, one scan fewer); ``ingest_bronze``, ``build_silver`` and
``refresh_all`` go through the bronze files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.text import utc_date
from lakemart.operators.clean import annotate, land
from lakemart.plans import jobs
from lakemart.plans.tables import COUNTRY_MART_CTE, COUNTRY_TOTALS_SQL, LANDED_FEED_SQL, feed_ctes, raw_feed, sql_avg, sql_round, sql_sum, table
from lakemart.plans.tables import SILVER_ROWS_SQL as _SILVER_ROWS_SQL
from lakemart.sources.catalog import drop_table, ensure_database, read_table, register_table, sync_table
from lakemart.sources.documents import DocumentCollection
from lakemart.sources.files import read_parquet, write_parquet
from lakemart.sources.raw_files import read_raw_files
from lakemart.sources.workspace import new_run_folder
from lakemart.spec import PipelineSpec

SILVER_SCHEMA = (
    "RecordId BIGINT, Commodity STRING, Country STRING, Category STRING, UOM STRING, "
    "YearNum INT, FoodValue DOUBLE, Notes STRING, SourceFile STRING, DeliveredAt TIMESTAMP"
)


# Commodities of delivered files that add up other rows.
SUBTOTALS = ("Subtotal", "Total foods")


def run_spec(spark: SparkSession, name: str, **overrides) -> PipelineSpec:
    return PipelineSpec.under(new_run_folder(spark, name), **overrides)


def _silver_from_feed(spark: SparkSession, tables_dir: str, spec: PipelineSpec) -> DataFrame:
    return jobs.build_silver(spark, spec, source=raw_feed(spark, tables_dir))


def _gold(spark: SparkSession, tables_dir: str, spec: PipelineSpec) -> DataFrame:
    _silver_from_feed(spark, tables_dir, spec)
    return jobs.build_gold(spark, spec)


def _seed_documents(spark: SparkSession, tables_dir: str, spec: PipelineSpec) -> None:
    """Start the run's collection from the published documents, ids included."""
    DocumentCollection(spark, spec.documents).load(table(spark, tables_dir, "published_docs"))


def ingest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the import feed as a bronze CSV copy and return it read back."""
    spec = run_spec(spark, "bronze")
    return jobs.ingest_bronze(spark, spec, raw_feed(spark, tables_dir)).bronze


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed to bronze, then type and clean bronze into silver Parquet."""
    spec = run_spec(spark, "silver")
    jobs.ingest_bronze(spark, spec, raw_feed(spark, tables_dir))
    return jobs.build_silver(spark, spec)


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three gold marts and return the country mart."""
    return _gold(spark, tables_dir, run_spec(spark, "gold"))


def total_by_year_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored year-category mart, in its stored order."""
    spec = run_spec(spark, "gold")
    _gold(spark, tables_dir, spec)
    return read_parquet(spark, spec.gold_by_year_category).orderBy(
        F.col("YearNum").asc_nulls_first(),
        F.col("YearlyValue_MillionUSD").desc_nulls_last(),
        F.col("Category").asc_nulls_first(),
    )


def average_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored category-average mart, largest mean first."""
    spec = run_spec(spark, "gold")
    _gold(spark, tables_dir, spec)
    return read_parquet(spark, spec.gold_category_average).orderBy(
        F.col("Promedio_Millones_USD").desc_nulls_last(), F.col("Category").asc_nulls_first()
    )


def export_country_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored country mart as one CSV file and return it parsed back."""
    spec = run_spec(spark, "country-csv")
    _gold(spark, tables_dir, spec)
    return jobs.export_country_csv(spark, spec)


def export_yearly_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export silver by year, country and category as one sorted CSV file, parsed back."""
    spec = run_spec(spark, "yearly-csv")
    _silver_from_feed(spark, tables_dir, spec)
    return jobs.export_yearly_csv(spark, spec)


def export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the published documents with one new document per country-mart row."""
    spec = run_spec(spark, "documents")
    _seed_documents(spark, tables_dir, spec)
    _gold(spark, tables_dir, spec)
    return jobs.export_documents(spark, spec).select("_id", "Country", "TotalValue_MillionUSD")


def export_country_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the document collection with one nested profile per origin and return it read back."""
    spec = run_spec(spark, "profiles")
    _silver_from_feed(spark, tables_dir, spec)
    return jobs.export_country_profiles(spark, spec).drop("_id")


def raw_files_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take delivered files into silver with every column they carry, leaving out subtotals."""
    spec = run_spec(spark, "raw-files", exclusions={"Commodity": SUBTOTALS})
    lines = read_raw_files(table(spark, tables_dir, "raw_files"), expected=("Notes", "TariffCode", "PortDistrict"))
    silver = jobs.build_silver(spark, spec, source=lines)
    arrival = ["SourceFile", "DeliveredAt"]
    return silver.select(*[c for c in silver.columns if c not in arrival], *arrival)


def publish_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the country mart as a catalog table and report its top five origins."""
    spec = run_spec(spark, "publish")
    _gold(spark, tables_dir, spec)
    return jobs.publish_and_report(spark, spec).report


def before_last_day(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines delivered before the last delivery day (UTC), and those of that day."""
    day = utc_date("DeliveredAt")
    last = lines.agg(F.max(day)).first()[0]
    return lines.where(day < F.lit(last)), lines.where(day == F.lit(last))


def publish_without_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the country mart twice, and return what a reader from before and one from after the switch get."""
    spec = run_spec(spark, "publish-twice")
    feed = raw_feed(spark, tables_dir)
    readers = []
    for lines, reader in ((before_last_day(feed)[0], "before"), (feed, "after")):
        jobs.build_silver(spark, spec, source=lines)
        jobs.build_gold(spark, spec)
        readers.append(jobs.publish_country_table(spark, spec).select(F.lit(reader).alias("Reader"), "*"))
    return readers[0].unionByName(readers[1])


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh, landing to publication, and return the published report."""
    spec = run_spec(spark, "refresh")
    _seed_documents(spark, tables_dir, spec)
    return jobs.refresh(spark, spec, raw_feed(spark, tables_dir)).report


def refresh_with_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh everything from the feed and newly delivered files together; returns the replaced documents."""
    spec = run_spec(spark, "refresh-new-files", exclusions={"Commodity": SUBTOTALS})
    store = DocumentCollection(spark, f"{spec.documents}_store")
    store.load(table(spark, tables_dir, "published_docs"))
    arrived = read_raw_files(table(spark, tables_dir, "raw_files"))
    jobs.refresh(spark, spec, raw_feed(spark, tables_dir).unionByName(arrived, allowMissingColumns=True), target=store)
    return store.read().select("_id", "Country", "TotalValue_MillionUSD")


def refresh_if_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh four times as lines arrive, and tell which layers each run had to write.

    The runs see the lines before the last delivery day, the same lines in another
    order, then also those of the last day that silver drops, then all lines.
    """
    spec = run_spec(spark, "refresh-changed")
    feed = raw_feed(spark, tables_dir)
    earlier, last_day = before_last_day(feed)
    dropped = annotate(land(last_day)).where(F.col("Reason").isNotNull()).select(*feed.columns)
    runs = (earlier, earlier.orderBy(F.xxhash64("RecordId", "SourceFile")), earlier.unionByName(dropped), feed)
    rows = [
        (run, layer, written)
        for run, lines in enumerate(runs, 1)
        for layer, written in jobs.refresh_changed_layers(spark, spec, lines).items()
    ]
    return spark.createDataFrame(rows, "Run INT, Layer STRING, Rewritten BOOLEAN")


def unpublish_country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, then drop the table entry; return what the mart files still hold."""
    spec = run_spec(spark, "unpublish")
    _gold(spark, tables_dir, spec)
    jobs.publish_country_table(spark, spec)
    drop_table(spark, spec.qualified_table)
    return read_parquet(spark, spec.gold_by_country)


def publish_partitioned_silver(spark: SparkSession, silver: DataFrame, path: str, name: str,
                               database_location: str | None = None) -> DataFrame:
    """Write silver partitioned by year, declare it as a table, register its partitions."""
    write_parquet(silver, path, partition_by=["YearNum"])
    database = name.split(".")[0] if "." in name else None
    if database:
        ensure_database(spark, database, database_location)
    register_table(spark, name, path, SILVER_SCHEMA, replace=True, partition_by=["YearNum"])
    sync_table(spark, name)
    return read_table(spark, name)


def partitioned_silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver published as a table partitioned by reporting year, read back through the table."""
    spec = run_spec(spark, "silver-by-year")
    silver = _silver_from_feed(spark, tables_dir, spec)
    table_rows = publish_partitioned_silver(
        spark, silver, f"{spec.silver}_by_year", f"{spec.database}.silver_by_year", spec.database_location
    )
    return table_rows.select(*silver.columns)


# ------------------------------------------------------------------ the same results in DuckDB SQL, for tests

BRONZE_ROWS_SQL = LANDED_FEED_SQL
SILVER_ROWS_SQL = _SILVER_ROWS_SQL
COUNTRY_MART_SQL = COUNTRY_TOTALS_SQL

_LAST_DAY_SQL = "(SELECT max(CAST(DeliveredAt AT TIME ZONE 'UTC' AS DATE)) FROM import_feed)"
BEFORE_LAST_DAY_SQL = f"(SELECT * FROM import_feed WHERE CAST(DeliveredAt AT TIME ZONE 'UTC' AS DATE) < {_LAST_DAY_SQL})"

MARTS_OF_BOTH_READERS_SQL = f"""
WITH earlier AS (WITH {feed_ctes(BEFORE_LAST_DAY_SQL)}, {COUNTRY_MART_CTE} SELECT * FROM country_mart)
SELECT 'before' AS Reader, * FROM earlier UNION ALL SELECT 'after', * FROM ({COUNTRY_MART_SQL})"""

YEAR_CATEGORY_MART_SQL = f"""WITH {feed_ctes()}
SELECT YearNum, Category, {sql_round(sql_sum('FoodValue'))} AS YearlyValue_MillionUSD
FROM silver GROUP BY YearNum, Category"""

CATEGORY_AVERAGE_MART_SQL = f"""WITH {feed_ctes()}
SELECT Category, {sql_round(sql_avg('FoodValue'))} AS Promedio_Millones_USD
FROM silver GROUP BY Category"""

YEARLY_EXPORT_SQL = f"""WITH {feed_ctes()}
SELECT YearNum, Country, Category, {sql_round(sql_sum('FoodValue'))} AS YearlyValue_MillionUSD
FROM silver GROUP BY YearNum, Country, Category"""

PUBLISHED_REPORT_SQL = f"""WITH {feed_ctes()}, {COUNTRY_MART_CTE}
SELECT Country AS Pais_Origen, TRY_CAST(TotalValue_MillionUSD AS DECIMAL(15,2)) AS Millones_USD
FROM country_mart WHERE Country NOT LIKE '%WORLD%'
ORDER BY TotalValue_MillionUSD DESC, Country LIMIT 5"""
