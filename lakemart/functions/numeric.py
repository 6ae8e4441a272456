"""Rounding and fixed-point conversion of measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def round_measure(column: Column | str, scale: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal spelling (1.005 -> 1.01).

    Spark's ``round`` on a double goes through its shortest decimal text, which is
    the rounding the marts promise; ``bround`` would round half to even.
    """
    return F.round(F.col(column) if isinstance(column, str) else column, scale)


def to_decimal(column: Column | str, precision: int = 15, scale: int = 2) -> Column:
    """Fixed-point value for reports, rounded half up; null when it does not fit."""
    c = F.col(column) if isinstance(column, str) else column
    return c.try_cast(DecimalType(precision, scale))


# Sums that get rounded are computed exactly: each double becomes a decimal
# (through its shortest text, so 7.114 is exactly 7.114) and decimals add
# without error.  A double sum depends on the order of addition, which varies
# with partitioning, and a total that lands on a rounding tie (x.xx5, common
# for amounts with three decimals) would round either way.  Amounts below 1e10
# keep 18 decimals; larger ones add up in a second decimal with 6.  Either can
# take 1e10 rows a group.  Only infinities, and amounts of 1e21 and beyond that
# no decimal holds, switch a group back to the double sum.
SMALL_TYPE, SMALL_LIMIT = DecimalType(28, 18), 1e10
LARGE_TYPE, LARGE_LIMIT = DecimalType(28, 6), 1e21
_PARTS = ("d", "c", "f", "x", "n")


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _aggregates(column: Column | str) -> dict[str, Column]:
    c = _col(column)
    size = F.abs(c)
    return {
        "d": F.sum(F.when(size < SMALL_LIMIT, c.try_cast(SMALL_TYPE))),
        "c": F.sum(F.when((size >= SMALL_LIMIT) & (size < LARGE_LIMIT), c.try_cast(LARGE_TYPE))),
        "f": F.sum(c),
        "x": F.count(F.when(size >= LARGE_LIMIT, F.lit(1))),
        "n": F.count(c),
    }


def _total(parts: dict[str, Column], count: Column | None = None) -> Column:
    """The sum as a double, divided in decimal by ``count`` if given."""
    large = parts["c"] + F.coalesce(parts["d"], F.lit(0))
    small, large, inexact = ((t if count is None else t / count).cast("double") for t in (parts["d"], large, parts["f"]))
    return F.when(parts["x"] > 0, inexact).when(parts["c"].isNull(), small).otherwise(large)


def exact_sum(column: Column | str) -> Column:
    """Aggregate: the sum of a double column, exact for finite values, as a double."""
    return _total(_aggregates(column))


def exact_avg(column: Column | str) -> Column:
    """Aggregate: the mean of a double column, divided in decimal from its exact sum."""
    parts = _aggregates(column)
    return _total(parts, parts["n"])


def sum_parts(column: Column | str, prefix: str) -> list[Column]:
    """Aggregates to store per group when sums are rolled up further: decimal sums, double sum, counts."""
    return [part.alias(f"{prefix}_{name}") for name, part in _aggregates(column).items()]


def merge_parts(prefix: str, window=None, out: str | None = None) -> list[Column]:
    """Aggregates (or window aggregates) adding up ``sum_parts`` columns, named with ``out`` (default ``prefix``)."""
    out = out or prefix
    merged = []
    for part in _PARTS:
        total = F.sum(F.col(f"{prefix}_{part}"))
        merged.append((total.over(window) if window is not None else total).alias(f"{out}_{part}"))
    return merged


def _stored(prefix: str) -> dict[str, Column]:
    return {part: F.col(f"{prefix}_{part}") for part in _PARTS}


def parts_sum(prefix: str) -> Column:
    """The sum (as a double) described by ``sum_parts`` columns."""
    return _total(_stored(prefix))


def parts_avg(prefix: str) -> Column:
    """The mean described by ``sum_parts`` columns."""
    return _total(_stored(prefix), F.col(f"{prefix}_n"))


def parts_difference(left: str, right: str) -> Column:
    """The sum under ``left`` less the one under ``right``, subtracted before any rounding; a missing one is 0."""
    a, b = _stored(left), _stored(right)
    zero = F.lit(0)
    parts = {p: F.coalesce(a[p], zero) - F.coalesce(b[p], zero) for p in ("d", "f")}
    large = F.when(a["c"].isNotNull() | b["c"].isNotNull(), F.coalesce(a["c"], zero) - F.coalesce(b["c"], zero))
    return _total({**parts, "c": large, "x": a["x"] + b["x"]})


# Sums that rows can be taken out of again.  Infinite amounts are counted, not
# added, as no subtraction would bring a sum back from infinity.
_SIGNED = ("d", "c", "h", "k", "p", "m", "n")


def signed_parts(column: Column | str, removed: Column | str, prefix: str) -> list[Column]:
    """Aggregates like ``sum_parts``, with the amounts of ``removed`` rows taken out instead of added."""
    c, size = _col(column), F.abs(_col(column))
    infinite = size == float("inf")
    amounts = {
        "d": F.when(size < SMALL_LIMIT, c.try_cast(SMALL_TYPE)),
        "c": F.when((size >= SMALL_LIMIT) & (size < LARGE_LIMIT), c.try_cast(LARGE_TYPE)),
        "h": F.when((size >= LARGE_LIMIT) & ~infinite, c),
        "k": F.when((size >= LARGE_LIMIT) & ~infinite, 1),
        "p": F.when(infinite & (c > 0), 1),
        "m": F.when(infinite & (c < 0), 1),
        "n": F.when(c.isNotNull(), 1),
    }
    return [F.sum(F.when(_col(removed), -a).otherwise(a)).alias(f"{prefix}_{name}") for name, a in amounts.items()]


def merge_signed(prefix: str, window=None) -> list[Column]:
    """Aggregates (or window aggregates) adding up ``signed_parts`` columns."""
    totals = {f"{prefix}_{part}": F.sum(f"{prefix}_{part}") for part in _SIGNED}
    return [(total if window is None else total.over(window)).alias(name) for name, total in totals.items()]


def signed_total(prefix: str, mean: bool = False) -> Column:
    """The sum (or mean) of the rows that ``signed_parts`` columns still hold; null if there are none."""
    part = {name: F.coalesce(F.col(f"{prefix}_{name}"), F.lit(0)) for name in _SIGNED}
    count = part["n"]
    small, large = part["d"], part["c"] + part["d"]
    huge = large.cast("double") + part["h"]
    small, large, huge = ((t / count if mean else t).cast("double") for t in (small, large, huge))
    return (
        F.when(count <= 0, None)
        .when((part["p"] > 0) & (part["m"] > 0), float("nan"))
        .when(part["p"] > 0, float("inf"))
        .when(part["m"] > 0, float("-inf"))
        .when(part["k"] > 0, huge)
        .when(part["c"] == 0, small)
        .otherwise(large)
    )
