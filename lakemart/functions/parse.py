"""Lenient parsing of the feed's year and amount text.

The session may run with ANSI casts, which throw on bad input, so every cast
here is a ``try_cast`` guarded by a pattern that states what is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Year text: optional spaces, optional sign, digits, optionally '.' and more
# digits.  Group 1 keeps the integer part, which truncates toward zero.
YEAR_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Amount text: decimal or exponent notation, NaN, or a signed Infinity.
# Thousands separators and any other text are rejected.
VALUE_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$"


def parse_year(column: Column | str, source_type: DataType | None = None) -> Column:
    """Year as int: '2019', ' 2019 ', '2019.0' and '2019.7' give 2019; '.5', '1e3', 'FY2019' give null."""
    c = F.col(column) if isinstance(column, str) else column
    if source_type is None or isinstance(source_type, StringType):
        return F.regexp_extract(c, YEAR_PATTERN, 1).try_cast("int")
    return c.try_cast("int")


def parse_value(column: Column | str, source_type: DataType | None = None) -> Column:
    """Amount as double from decimal, exponent, NaN or Infinity text; other text gives null."""
    c = F.col(column) if isinstance(column, str) else column
    if source_type is None or isinstance(source_type, StringType):
        return F.when(c.rlike(VALUE_PATTERN), F.trim(c).try_cast("double"))
    return c.try_cast("double")
