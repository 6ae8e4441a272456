"""Column expressions: text landing and normalisation, lenient parsing, rounding, JSON."""

from lakemart.functions.numeric import round_measure, to_decimal
from lakemart.functions.parse import parse_value, parse_year
from lakemart.functions.text import fold_label, land_text, normalize_key, trim_text, utc_date, utc_year

__all__ = [
    "fold_label",
    "land_text",
    "normalize_key",
    "parse_value",
    "parse_year",
    "round_measure",
    "to_decimal",
    "trim_text",
    "utc_date",
    "utc_year",
]
