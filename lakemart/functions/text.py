"""Text expressions used when landing and cleaning the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character at or below U+0020 (controls, tab, space).  Landing strips these
# from both ends of a text value, as a CSV writer that ignores surrounding
# whitespace does; no-break spaces (U+00A0) and U+FFFD are kept.
LANDING_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

MICROS_PER_DAY = 86_400_000_000


def land_text(column: Column | str) -> Column:
    """Strip characters at or below U+0020 from both ends; blank text becomes null."""
    trimmed = F.btrim(F.col(column) if isinstance(column, str) else column, F.lit(LANDING_TRIM_CHARS))
    return F.nullif(trimmed, F.lit(""))


ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def upper_text(column: Column | str) -> Column:
    """Upper-case text ('ß' gives 'SS').

    Full Unicode case mapping is costly per row, and labels are mostly ASCII,
    where it is a plain a-z to A-Z mapping; text with one byte per character
    takes that path, everything else goes through ``upper``.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.length(c) == F.octet_length(c), F.translate(c, ASCII_LOWER, ASCII_UPPER)).otherwise(F.upper(c))


def normalize_key(column: Column | str) -> Column:
    """Upper-case, then strip U+0020 only, so spellings of one label group together."""
    return F.trim(upper_text(column))


def trim_text(column: Column | str) -> Column:
    """Strip U+0020 from both ends and keep the case."""
    return F.trim(F.col(column) if isinstance(column, str) else column)


def fold_label(column: Column | str) -> Column:
    """Strip surrounding whitespace and lower-case: 'Fruits ', 'fruits' -> 'fruits'."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.btrim(c, F.lit(LANDING_TRIM_CHARS)))


def utc_date(column: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(column) if isinstance(column, str) else column
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(column: Column | str) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_date(column))


def utc_month(column: Column | str) -> Column:
    """First day of a timestamp's calendar month in UTC."""
    return F.trunc(utc_date(column), "month")
