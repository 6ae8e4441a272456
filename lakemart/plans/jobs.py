"""The refresh jobs: land, clean, aggregate, export, publish.

Each job reads the layer before it from the paths of a ``PipelineSpec``, writes
its own layer by replacing it, and returns what it wrote, read back.  Failures
raise; ``refresh`` runs every job in order and stops at the first error.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.documents import to_documents
from lakemart.operators.clean import annotate, clean, land
from lakemart.operators.documents import country_profiles
from lakemart.operators.marts import (
    gold_partials,
    marts_from_partials,
    summary_stats,
    total_by_year_country_category,
)
from lakemart.operators.ranking import top_k, top_k_report
from lakemart.sources.catalog import ensure_database, publish_table
from lakemart.sources.document_store import DocumentTarget
from lakemart.sources.documents import DocumentCollection
from lakemart.sources.feed import Landing, feed_frame, land_to_bronze, read_bronze
from lakemart.sources.files import read_parquet, read_written_csv, write_parquet, write_single_csv
from lakemart.sources.unchanged import Unchanged
from lakemart.spec import PipelineSpec

log = logging.getLogger("lakemart")

COUNTRY_MART_SCHEMA = "Country STRING, TotalValue_MillionUSD DOUBLE"
YEARLY_EXPORT_SCHEMA = "YearNum INT, Country STRING, Category STRING, YearlyValue_MillionUSD DOUBLE"


def ingest_bronze(
    spark: SparkSession, spec: PipelineSpec, source: DataFrame | str, encoding: str = "utf-8"
) -> Landing:
    """Land the raw feed (folder of CSV files in ``encoding``, or a loaded frame) as bronze CSV; reports the lines read."""
    landing = land_to_bronze(spark, source, spec.bronze, encoding)
    log.info("bronze: %d lines read into %s", landing.lines_read, spec.bronze)
    return landing


def build_silver(
    spark: SparkSession,
    spec: PipelineSpec,
    with_quarantine: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Type and clean bronze into silver Parquet, replacing it; optionally keep rejected rows too.

    With ``source`` (a loaded raw feed) the landing rules run in the same
    projection instead of through the bronze files, which gives the same rows
    without a CSV round trip.
    """
    if source is not None:
        landed = land(feed_frame(source))
    else:
        landed = read_bronze(spark, spec.bronze)
    silver = clean(landed, spec.money_unit, spec.rollup_labels, spec.exclusions)
    write_parquet(silver, spec.silver)
    if with_quarantine:
        write_quarantine(spark, spec, landed)
    return read_parquet(spark, spec.silver)


def write_quarantine(spark: SparkSession, spec: PipelineSpec, bronze: DataFrame) -> DataFrame:
    """Store every bronze row that silver drops, with the first rule it failed."""
    from lakemart.operators.quality import rejected_rows

    rejected = rejected_rows(annotate(bronze, spec.money_unit, spec.rollup_labels, spec.exclusions))
    write_parquet(rejected, spec.quarantine)
    return read_parquet(spark, spec.quarantine)


def _mart_paths(spec: PipelineSpec) -> tuple[str, str, str]:
    return spec.gold_by_country, spec.gold_by_year_category, spec.gold_category_average


def build_gold(spark: SparkSession, spec: PipelineSpec) -> DataFrame:
    """Store the country, year-category and category-average marts; return the country mart.

    Silver is scanned once: its (year, country, category) partial sums and
    counts are kept for the three marts, which then aggregate that small
    result instead of re-reading silver.
    """
    silver = read_parquet(spark, spec.silver)
    partials = gold_partials(silver).persist()
    try:
        for mart, path in zip(marts_from_partials(partials), _mart_paths(spec)):
            write_parquet(mart, path)
    finally:
        partials.unpersist()
    return read_country_mart(spark, spec)


def read_country_mart(spark: SparkSession, spec: PipelineSpec) -> DataFrame:
    mart = read_parquet(spark, spec.gold_by_country)
    return mart.orderBy(F.col("TotalValue_MillionUSD").desc_nulls_last(), F.col("Country").asc_nulls_first())


def export_country_csv(spark: SparkSession, spec: PipelineSpec) -> DataFrame:
    """Export the stored country mart as one CSV file, largest value first."""
    mart = read_parquet(spark, spec.gold_by_country)
    write_single_csv(
        mart.select("Country", "TotalValue_MillionUSD"),
        spec.country_export,
        order_by=[F.col("TotalValue_MillionUSD").desc_nulls_last(), F.col("Country").asc_nulls_first()],
    )
    return read_written_csv(spark, spec.country_export, COUNTRY_MART_SCHEMA)


def export_yearly_csv(spark: SparkSession, spec: PipelineSpec) -> DataFrame:
    """Aggregate silver by year, country and category and export it as one sorted CSV file."""
    silver = read_parquet(spark, spec.silver)
    keys = ["YearNum", "Country", "Category"]
    mart = total_by_year_country_category(silver)
    write_single_csv(mart, spec.yearly_export, order_by=[F.col(k).asc_nulls_first() for k in keys])
    return read_written_csv(spark, spec.yearly_export, YEARLY_EXPORT_SCHEMA)


def export_documents(spark: SparkSession, spec: PipelineSpec, target: DocumentTarget | None = None) -> DataFrame:
    """Replace the documents of ``target`` with one document per row of the stored country mart.

    Without a target they go to the file-backed collection of the spec.
    """
    mart = read_parquet(spark, spec.gold_by_country)
    target = target or DocumentCollection(spark, spec.documents)
    target.replace(mart, spec.document_key)
    return target.read()


def export_country_profiles(spark: SparkSession, spec: PipelineSpec, target: DocumentTarget | None = None) -> DataFrame:
    """Replace the documents of ``target`` with one profile per country of the stored silver."""
    target = target or DocumentCollection(spark, spec.documents)
    target.replace(country_profiles(read_parquet(spark, spec.silver)), spec.document_key)
    return target.read()


def country_documents_json(spark: SparkSession, spec: PipelineSpec) -> DataFrame:
    """The stored country mart as JSON document texts."""
    return to_documents(read_parquet(spark, spec.gold_by_country))


@dataclass
class Publication:
    """What publishing reports: the filtered top five, the unfiltered top five, the summary row."""

    report: DataFrame
    top_five: DataFrame
    summary: DataFrame


def publish_country_table(spark: SparkSession, spec: PipelineSpec) -> DataFrame:
    """Publish the stored country mart as a table; who reads the table meanwhile still gets the earlier mart."""
    ensure_database(spark, spec.database, spec.database_location)
    mart = read_parquet(spark, spec.gold_by_country)
    return publish_table(
        spark, mart, spec.qualified_table, spec.published, COUNTRY_MART_SCHEMA, spec.table_properties
    )


def publish_and_report(spark: SparkSession, spec: PipelineSpec) -> Publication:
    """Publish the country mart and answer the three reports through the table."""
    table = publish_country_table(spark, spec)
    report = top_k_report(
        table, "Country", "TotalValue_MillionUSD", spec.top_k, spec.report_exclude, label_alias="Pais_Origen"
    )
    top_five = top_k(table, "TotalValue_MillionUSD", spec.top_k, ["Country"])
    summary = summary_stats(table, "TotalValue_MillionUSD")
    for row in top_five.collect():
        log.info("top origins: %s %s", row["Country"], row["TotalValue_MillionUSD"])
    log.info("summary: %s", summary.first().asDict())
    return Publication(report, top_five, summary)


def refresh(
    spark: SparkSession,
    spec: PipelineSpec,
    source: DataFrame | str,
    encoding: str = "utf-8",
    target: DocumentTarget | None = None,
) -> Publication:
    """Run every job in order, landing to publication; the first failure raises and stops the run.

    ``encoding`` is the character set of the files in a ``source`` folder;
    documents go to ``target`` if given, else to the collection of the spec.
    """
    ingest_bronze(spark, spec, source, encoding)
    build_silver(spark, spec)
    build_gold(spark, spec)
    export_country_csv(spark, spec)
    export_yearly_csv(spark, spec)
    export_documents(spark, spec, target)
    return publish_and_report(spark, spec)


def refresh_changed_layers(
    spark: SparkSession, spec: PipelineSpec, source: DataFrame, target: DocumentTarget | None = None
) -> dict[str, bool]:
    """Refresh all layers up to the documents, but write only those whose rows change; tells which were written.

    A layer is not even computed while what it is made from stays the same.
    """
    layers = Unchanged(spark, spec.fingerprints)
    rules = repr((spec.money_unit, spec.rollup_labels, sorted(spec.exclusions.items())))
    bronze = layers.keep("bronze", lambda: land(feed_frame(source)), lambda: ingest_bronze(spark, spec, source))

    def cleaned() -> DataFrame:
        return clean(read_bronze(spark, spec.bronze), spec.money_unit, spec.rollup_labels, spec.exclusions)

    silver = layers.keep("silver", cleaned, lambda: build_silver(spark, spec), made_from=bronze + rules)
    partials = gold_partials(read_parquet(spark, spec.silver)).persist()
    try:
        names = ("country_mart", "year_category_mart", "category_average_mart")
        country, _, _ = [
            layers.keep(name, lambda m=mart: m, lambda m=mart, p=path: write_parquet(m, p), made_from=silver)
            for name, mart, path in zip(names, marts_from_partials(partials), _mart_paths(spec))
        ]
    finally:
        partials.unpersist()

    def stored_mart() -> DataFrame:
        return read_parquet(spark, spec.gold_by_country)

    layers.keep("country_csv", stored_mart, lambda: export_country_csv(spark, spec), made_from=country)
    layers.keep(
        "yearly_csv",
        lambda: total_by_year_country_category(read_parquet(spark, spec.silver)),
        lambda: export_yearly_csv(spark, spec),
        made_from=silver,
    )
    layers.keep("documents", stored_mart, lambda: export_documents(spark, spec, target), made_from=country)
    return layers.rewritten
