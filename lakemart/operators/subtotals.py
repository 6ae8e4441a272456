"""Labels that are no products of their own: their value repeats the sum of other labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.sources.workspace import checkpoint_root

SUM_TYPE = "decimal(38,6)"


def find_subtotals(
    silver: DataFrame,
    label: str = "Commodity",
    across: tuple[str, str] = ("Country", "YearNum"),
    scopes: Sequence[Sequence[str]] = (("Category",), ()),
    unit: float = 0.001,
    least_cells: int = 10,
    least_share: float = 0.8,
    least_spread: int = 3,
) -> DataFrame:
    """Labels whose value equals the sum of all others, wherever there are at least two others to add up.

    Values are compared within each cell of ``across``, first against the labels
    of the same ``scopes[0]``, then, without the subtotals found so far, against
    those of wider scopes.  Each amount may be rounded to ``unit``.  A label is
    reported if it matches in ``least_cells`` cells, in ``least_share`` of those
    where it could, and for ``least_spread`` different values of both ``across``
    columns.  Labels that repeat each other's value in a cell count as one.

    Lines are added up per label first, so the windows hold one row per label
    and cell.  Columns: the label, Scope, Cells, Matches.
    """
    checkpoint_root(silver.sparkSession)
    keys = list(dict.fromkeys([*across, *(c for scope in scopes for c in scope), label]))
    amounts = silver.groupBy(*keys).agg(F.sum(F.col("FoodValue").try_cast("decimal(28,6)")).alias("_v")).checkpoint()
    found: list[DataFrame] = []
    for scope in scopes:
        for earlier in found:
            amounts = amounts.join(earlier.select(label), label, "left_anti")
        cell = [*across, *scope]
        values = amounts.groupBy(*cell, label).agg(F.sum("_v").cast(SUM_TYPE).alias("_v")).where("_v > 0")
        everyone, alike = Window.partitionBy(*cell), Window.partitionBy(*cell, "_v")
        placed = values.select(
            label,
            *across,
            "_v",
            F.sum("_v").over(everyone).alias("_sum"),
            F.count(F.lit(1)).over(everyone).alias("_labels"),
            F.count(F.lit(1)).over(alike).alias("_alike"),
        ).withColumn("_others", F.col("_labels") - F.col("_alike"))
        gap = F.abs(F.col("_sum") - F.col("_v") * (F.col("_alike") + 1))
        matches = gap <= F.lit(unit / 2) * (F.col("_others") + 1)
        spread = [F.size(F.collect_set(F.when(matches, F.col(c)))) >= least_spread for c in across]
        totals = placed.where((F.col("_others") >= 2) & F.col(label).isNotNull()).groupBy(label).agg(
            F.lit(", ".join(scope) or "all").alias("Scope"),
            F.count(F.lit(1)).alias("Cells"),
            F.count(F.when(matches, 1)).alias("Matches"),
            reduce(lambda a, b: a & b, spread).alias("_spread"),
        )
        enough = F.col("_spread") & (F.col("Matches") >= least_cells) & (F.col("Matches") >= least_share * F.col("Cells"))
        found.append(totals.where(enough).drop("_spread").checkpoint())
    return reduce(DataFrame.unionByName, found)
