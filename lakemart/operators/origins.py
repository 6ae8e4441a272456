"""Reports that match silver labels against the list of known origin countries.

Silver is first reduced to one row per label, so the join with the list is
between two small frames and never shuffles silver itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.numeric import merge_parts, parts_sum, round_measure, sum_parts


def _per_label(silver: DataFrame) -> DataFrame:
    return silver.groupBy("Country").agg(F.count(F.lit(1)).alias("_lines"), *sum_parts("FoodValue", "_v"))


def region_totals(silver: DataFrame, origins: DataFrame) -> DataFrame:
    """Countries, lines and value per trade region; unmatched labels form the null region."""
    ref = origins.select(F.col("Country").alias("_ref"), "Region")
    labels = _per_label(silver)
    matched = labels.join(ref, labels["Country"] == ref["_ref"], "left")
    per_region = matched.groupBy("Region").agg(
        F.count(F.lit(1)).alias("Countries"), F.sum("_lines").alias("Lines"), *merge_parts("_v")
    )
    return per_region.select(
        "Region", "Countries", "Lines", round_measure(parts_sum("_v")).alias("TotalValue_MillionUSD")
    )


def unknown_origin_labels(silver: DataFrame, origins: DataFrame) -> DataFrame:
    """Silver labels equal to no listed origin country, with their lines and rounded value."""
    ref = origins.select(F.col("Country").alias("_ref"))
    labels = _per_label(silver)
    unknown = labels.join(ref, labels["Country"] == ref["_ref"], "left_anti")
    return unknown.select("Country", F.col("_lines").alias("Lines"), round_measure(parts_sum("_v")).alias("Value"))


# What a character lost on the way (U+FFFD) may have been: any non-ASCII character of windows-1252, upper-cased.
_LOST = {bytes([b]).decode("cp1252", "ignore").upper() for b in range(0x80, 0x100)} - {""}
_LOST_PATTERN = "(?:[" + "".join(sorted(c for c in _LOST if len(c) == 1)) + "]|SS)"
_OUTER = r"[\s\p{Z}\x{FFFD}]*"


def _pattern(text: Column) -> Column:
    """A regular expression for what a label may have read before characters were lost."""
    quoted = F.regexp_replace(text, r"([^\p{L}\p{N}\x{FFFD}])", r"\\$1")
    return F.regexp_replace(quoted, "\ufffd", _LOST_PATTERN)


def _repaired_pattern(label: Column) -> Column:
    """The same for a whole label, whose outer white space goes once the lost characters are back.

    A lost character at either end may have been a no-break space, so from each
    end any number of the characters there may be missing.
    """
    before = F.regexp_extract(label, f"^{_OUTER}", 0)
    rest = F.substring(label, F.length(before) + 1, F.length(label))
    after = F.regexp_extract(rest, f"{_OUTER}$", 0)
    middle = F.substring(rest, F.lit(1), F.length(rest) - F.length(after))

    def characters(text: Column) -> Column:
        return F.filter(F.split(text, ""), lambda c: c != "")

    start = F.aggregate(characters(before), F.lit(""), lambda p, c: F.concat(F.lit("(?:"), p, _pattern(c), F.lit(")?")))
    end = F.aggregate(
        F.reverse(characters(after)), F.lit(""), lambda p, c: F.concat(F.lit("(?:"), _pattern(c), p, F.lit(")?"))
    )
    return F.concat(F.lit("^"), start, _pattern(middle), end, F.lit("$"))


def repaired_labels(silver: DataFrame, origins: DataFrame) -> DataFrame:
    """Every silver label with the country it counts under, that country's code and the label's sums.

    A label counts under the one listed country it can have read before
    characters were lost and padding was added; with none or several it stays.
    Labels and countries meet on what such damage leaves alone: their ASCII
    characters but for white space and S (a lost sharp s reads SS).
    """
    left_alone = r"[^\x21-\x7E]|S"
    labels = _per_label(silver).withColumnRenamed("Country", "Label")
    listed = origins.select(
        F.col("Country").alias("_ref"), F.col("IsoCode"), F.regexp_replace("Country", left_alone, "").alias("_key")
    )
    damaged = labels.select("Label", F.regexp_replace("Label", left_alone, "").alias("_key"))
    named = (
        damaged.join(listed, "_key")
        .where(F.rlike("_ref", _repaired_pattern(F.upper("Label"))))
        .groupBy("Label")
        .agg(F.count(F.lit(1)).alias("_countries"), F.first("_ref").alias("_ref"), F.first("IsoCode").alias("IsoCode"))
        .where(F.col("_countries") == 1)
        .drop("_countries")
    )
    return labels.join(named, "Label", "left").withColumn("Country", F.coalesce("_ref", "Label")).drop("_ref")


def repaired_country_totals(labels: DataFrame) -> DataFrame:
    """Value and number of labels per country, from ``repaired_labels``."""
    return labels.groupBy("Country").agg(
        F.max("IsoCode").alias("IsoCode"), F.count(F.lit(1)).alias("Labels"), *merge_parts("_v")
    ).select("Country", "IsoCode", "Labels", round_measure(parts_sum("_v")).alias("TotalValue_MillionUSD"))
