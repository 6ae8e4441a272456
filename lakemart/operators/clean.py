"""Landing and cleaning rules of the feed (bronze and silver).

Landing is what a CSV round trip does to the delivered text: surrounding
characters at or below U+0020 go, blank text becomes null.  Cleaning types the
year and the amount, normalises the country, and keeps money rows of real
countries.  ``annotate`` computes the first failed rule of every row once, so
silver and the quarantine come from the same expressions and always add up.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from lakemart.functions.parse import parse_value, parse_year
from lakemart.functions.text import land_text, normalize_key as normalize_expr, trim_text as trim_expr
from lakemart.spec import MONEY_UNIT, ROLLUP_LABELS

FEED_COLUMNS = [
    "RecordId",
    "Commodity",
    "Country",
    "Category",
    "UOM",
    "YearNum",
    "FoodValue",
    "Notes",
    "SourceFile",
    "DeliveredAt",
]

# Reasons a row fails silver cleaning, in the order the rules apply.
BAD_VALUE = "bad_value"
BAD_YEAR = "bad_year"
NO_COUNTRY = "no_country"
ROLLUP_COUNTRY = "rollup_country"
WRONG_UNIT = "wrong_unit"
EXCLUDED_LABEL = "excluded_label"  # only with exclusions beyond the roll-up countries
KEPT = "kept"
REASONS = (BAD_VALUE, BAD_YEAR, NO_COUNTRY, ROLLUP_COUNTRY, WRONG_UNIT)


def _type_of(df: DataFrame, column: str):
    return df.schema[column].dataType


# ---------------------------------------------------------------- landing


def land(df: DataFrame) -> DataFrame:
    """Apply the landing rules to every text column; other columns pass unchanged."""
    return df.select(
        *[
            land_text(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# ---------------------------------------------------------------- row selection


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds, computing each column of ``df`` once.

    A ``where`` over derived columns is pushed below their projection with the
    derivations copied into the predicate, so parsing would run twice per row
    and, below an exchange, in the scan task.  Exploding a marker array of zero
    or one element selects the same rows with no filter for the optimizer to
    move: the columns are computed once, where they are defined, and columns
    nobody reads are still pruned from the scan.
    """
    cols = df.columns
    marker = F.explode(F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", marker.alias("_keep")).select(*cols)


# ---------------------------------------------------------------- single rules


def cast_int(df: DataFrame, column: str) -> DataFrame:
    """Convert a year column in place; fractions truncate, malformed text gives null."""
    return df.withColumn(column, parse_year(column, _type_of(df, column)))


def cast_double(df: DataFrame, column: str) -> DataFrame:
    """Convert an amount column in place; malformed text gives null."""
    return df.withColumn(column, parse_value(column, _type_of(df, column)))


def normalize_key(df: DataFrame, column: str) -> DataFrame:
    """Upper-case and trim a label column in place."""
    return df.withColumn(column, normalize_expr(column))


def trim_text(df: DataFrame, column: str) -> DataFrame:
    """Trim U+0020 from a text column in place, keeping case."""
    return df.withColumn(column, trim_expr(column))


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(_type_of(df, column), (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop a row when any of the columns is null, or NaN for floating columns."""
    cond = None
    for column in columns:
        m = _missing(df, column)
        cond = m if cond is None else (cond | m)
    return df if cond is None else df.where(~cond)


def exclude_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose column equals one of the values exactly (nulls are kept)."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(values)))


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals the value exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def exclude_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose column matches a SQL LIKE pattern, case-sensitively."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.like(pattern))


def project(df: DataFrame, columns: Iterable[str] | Mapping[str, str] | None = None) -> DataFrame:
    """Select columns, renaming them when given as a mapping {source: alias}."""
    if columns is None:
        return df
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


# ---------------------------------------------------------------- silver


def typed(df: DataFrame) -> DataFrame:
    """Parse year and amount, normalise Country and trim Commodity (when present), in the silver order."""
    out = cast_int(df, "YearNum")
    out = cast_double(out, "FoodValue")
    out = normalize_key(out, "Country")
    return trim_text(out, "Commodity") if "Commodity" in df.columns else out


def _excluded(exclusions: Mapping[str, Iterable[str]], names: Mapping[str, str] | None = None) -> Column:
    """Whether a row holds one of the labels given per column (exact text; null matches none)."""
    found = F.lit(False)
    for column, labels in exclusions.items():
        cleaned = F.col((names or {}).get(column, column))
        found = found | F.coalesce(cleaned.isin(list(labels)), F.lit(False))
    return found


def clean(
    df: DataFrame,
    unit: str | Sequence[str] = MONEY_UNIT,
    rollup_labels: Iterable[str] = ROLLUP_LABELS,
    exclusions: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Silver rows from landed (bronze) rows: typed, complete, real countries, one unit (or one of several).

    ``exclusions`` names, for any column, further labels whose rows are left out;
    they are compared with the cleaned value.

    The rules are the silver rules (drop missing value, year or country, then
    roll-up labels, then other units); as one conjunction their order does not
    change the result.  Each field is parsed once (see ``keep_where``).
    """
    out = typed(df)
    value = F.col("FoodValue")
    kept = (
        F.col("UOM").isin([unit] if isinstance(unit, str) else list(unit))
        & F.col("Country").isNotNull()
        & ~F.col("Country").isin(list(rollup_labels))
        & F.col("YearNum").isNotNull()
        & value.isNotNull()
    )
    if isinstance(_type_of(out, "FoodValue"), (DoubleType, FloatType)):
        kept = kept & ~F.isnan(value)
    if exclusions:
        kept = kept & ~_excluded(exclusions)
    return keep_where(out, kept)


def clean_raw(
    raw: DataFrame,
    unit: str = MONEY_UNIT,
    rollup_labels: Iterable[str] = ROLLUP_LABELS,
) -> DataFrame:
    """Silver rows straight from raw feed rows, landing included, in one projection.

    A landed UOM equals ``unit`` only if the raw text contains it, so that weaker
    test runs first: the Parquet reader gets it as a pushed filter and the
    parsing below only sees candidate rows.
    """
    pre = raw.where(F.col("UOM").contains(unit)) if unit else raw
    return clean(land(pre), unit, rollup_labels)


def annotate(
    landed: DataFrame,
    unit: str = MONEY_UNIT,
    rollup_labels: Iterable[str] = ROLLUP_LABELS,
    exclusions: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Landed rows plus their parsed fields and the first silver rule they fail.

    Adds ``Year`` (int), ``Value`` (double), ``CountryKey`` (normalised Country),
    ``CommodityKey`` (trimmed Commodity) and ``Reason`` (null when the row is kept).
    """
    year = parse_year("YearNum", _type_of(landed, "YearNum"))
    value = parse_value("FoodValue", _type_of(landed, "FoodValue"))
    country = normalize_expr("Country")
    out = landed.select(
        "*",
        year.alias("Year"),
        value.alias("Value"),
        country.alias("CountryKey"),
        trim_expr("Commodity").alias("CommodityKey"),
    )
    reason = (
        F.when(F.col("Value").isNull() | F.isnan("Value"), F.lit(BAD_VALUE))
        .when(F.col("Year").isNull(), F.lit(BAD_YEAR))
        .when(F.col("CountryKey").isNull(), F.lit(NO_COUNTRY))
        .when(F.col("CountryKey").isin(list(rollup_labels)), F.lit(ROLLUP_COUNTRY))
        .when(F.col("UOM").isNull() | (F.col("UOM") != F.lit(unit)), F.lit(WRONG_UNIT))
    )
    if exclusions:
        parsed = {"Country": "CountryKey", "Commodity": "CommodityKey", "YearNum": "Year", "FoodValue": "Value"}
        reason = reason.when(_excluded(exclusions, parsed), F.lit(EXCLUDED_LABEL))
    return out.withColumn("Reason", reason)
