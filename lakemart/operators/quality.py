"""Feed quality: rejected rows, outcome counts, per-file checks, duplicates, spelling variants, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.clean import KEPT, keep_where

# Columns every delivered file must name in its header, in reporting order.
REQUIRED_HEADER_COLUMNS = ("RecordId", "Commodity", "Country", "Category", "UOM", "YearNum", "FoodValue")


def rejected_rows(annotated: DataFrame) -> DataFrame:
    """Every row silver drops, with its landed text and the first rule it failed."""
    return keep_where(annotated, F.col("Reason").isNotNull()).select(
        "RecordId", "SourceFile", "Country", "UOM", "YearNum", "FoodValue", "Reason"
    )


def rejections_by_file(annotated: DataFrame) -> DataFrame:
    """Lines each delivered file lost to each silver rule, for tracing bad deliveries."""
    rejected = keep_where(annotated, F.col("Reason").isNotNull())
    return rejected.groupBy("SourceFile", "Reason").agg(F.count(F.lit(1)).alias("Lines"))


def rejection_counts(annotated: DataFrame) -> DataFrame:
    """Lines per outcome: 'kept' or the first failed rule."""
    return annotated.groupBy(F.coalesce(F.col("Reason"), F.lit(KEPT)).alias("Outcome")).agg(
        F.count(F.lit(1)).alias("Lines")
    )


def file_quality(annotated: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: lines, kept lines, rejected lines and distinct records.

    Lines are reduced to one row per (file, record), then per file, before the
    join; files without lines keep zeros through the outer side of the join.
    """
    per_record = annotated.groupBy("SourceFile", "RecordId").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(F.col("Reason").isNull(), F.lit(1))).alias("_kept"),
    )
    per_file = per_record.groupBy(F.col("SourceFile").alias("_file")).agg(
        F.sum("_lines").alias("_lines"),
        F.sum("_kept").alias("_kept"),
        F.count("RecordId").alias("_records"),
    )
    joined = files.select("SourceFile", "DeliveredAt").join(
        per_file, F.col("SourceFile") == F.col("_file"), "left"
    )
    lines = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    kept = F.coalesce(F.col("_kept"), F.lit(0)).cast("bigint")
    return joined.select(
        "SourceFile",
        "DeliveredAt",
        lines.alias("Lines"),
        kept.alias("KeptLines"),
        (lines - kept).alias("RejectedLines"),
        F.coalesce(F.col("_records"), F.lit(0)).cast("bigint").alias("DistinctRecords"),
    )


def duplicate_lines(feed: DataFrame, key: Sequence[str] = ("RecordId", "SourceFile")) -> DataFrame:
    """Groups of lines equal in every column (nulls equal) that arrived more than once.

    Within one file a record names one line, repeated identically, so grouping
    by (RecordId, SourceFile) groups exactly the equal lines while shuffling
    two columns instead of whole lines.
    """
    return (
        feed.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("Copies"))
        .where(F.col("Copies") > 1)
        .select("RecordId", "SourceFile", "Copies")
    )


def category_variants(feed: DataFrame) -> DataFrame:
    """Category keys (trimmed, lower-cased) spelled in more than one raw way."""
    from lakemart.functions.text import fold_label

    return (
        feed.where(F.col("Category").isNotNull())
        .groupBy(fold_label("Category").alias("CategoryKey"))
        .agg(F.sort_array(F.collect_set("Category")).alias("Spellings"), F.count(F.lit(1)).alias("Lines"))
        .where(F.size("Spellings") > 1)
    )


def country_label_variants(annotated: DataFrame) -> DataFrame:
    """Per silver Country, the distinct landed spellings that produced it and its line count."""
    return (
        keep_where(annotated, F.col("Reason").isNull())
        .groupBy(F.col("CountryKey").alias("Country"))
        .agg(F.sort_array(F.collect_set("Country")).alias("Spellings"), F.count(F.lit(1)).alias("Lines"))
    )


def column_profile(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls, empty strings, distinct values and longest value of each text column.

    The columns are unpivoted to (column, value) and reduced to distinct pairs
    with their counts, so each value crosses the shuffle once per task, and the
    per-column figures are sums over those pairs.
    """
    long = feed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("ColumnName"), F.col(c).cast("string").alias("Value")) for c in columns])
        ).alias("_p")
    ).select("_p.ColumnName", "_p.Value")
    pairs = long.groupBy("ColumnName", "Value").agg(F.count(F.lit(1)).alias("_n"))
    found = pairs.groupBy("ColumnName").agg(
        F.sum(F.when(F.col("Value").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("NullCount"),
        F.sum(F.when(F.col("Value") == "", F.col("_n")).otherwise(0)).cast("bigint").alias("EmptyCount"),
        F.count("Value").cast("bigint").alias("DistinctCount"),
        F.max(F.length("Value")).cast("int").alias("MaxLength"),
    )
    # an empty feed has its columns too
    listed = feed.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("ColumnName"))
    return listed.join(found, "ColumnName", "left").na.fill(0, ["NullCount", "EmptyCount", "DistinctCount"])


def validate_headers(files: DataFrame, required: Sequence[str] = REQUIRED_HEADER_COLUMNS) -> DataFrame:
    """Per delivered file: whether its header names every required column, what is missing, what is extra."""
    names = F.transform(F.split(F.col("HeaderLine"), ","), lambda n: F.trim(n))
    req = F.array(*[F.lit(c) for c in required])
    missing = F.filter(req, lambda r: ~F.array_contains(names, r))
    extra = F.filter(names, lambda n: ~F.array_contains(req, n))
    return files.select(
        "SourceFile",
        (F.size(missing) == 0).alias("HeaderOk"),
        missing.alias("MissingColumns"),
        extra.alias("ExtraColumns"),
    )
