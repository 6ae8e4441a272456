"""Sorts, top-k and top-per-group.

Ties are broken by the remaining key columns so every order is total and the
output does not depend on partitioning.  ``top_k`` keeps sort and limit adjacent
so Spark plans a ``TakeOrderedAndProject`` (a per-task top-k merged once)
instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.functions.numeric import to_decimal
from lakemart.operators.clean import keep_where


def sort_by_measure(df: DataFrame, measure: str, tie_keys: Sequence[str] = ()) -> DataFrame:
    """Largest measure first (nulls last), ties by the tie keys ascending (nulls first)."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in tie_keys])


def sort_within_period(df: DataFrame, period: str, measure: str, tie_keys: Sequence[str] = ()) -> DataFrame:
    """Period ascending, then measure descending, then tie keys; adds no rank column."""
    return df.orderBy(
        F.col(period).asc_nulls_first(),
        F.col(measure).desc_nulls_last(),
        *[F.col(k).asc_nulls_first() for k in tie_keys],
    )


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All keys ascending, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def top_k(df: DataFrame, measure: str, k: int = 5, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest measure, all columns."""
    return sort_by_measure(df, measure, tie_keys).limit(k)


def top_k_report(
    df: DataFrame,
    label: str,
    measure: str,
    k: int = 5,
    exclude: str | None = "%WORLD%",
    label_alias: str | None = None,
    value_alias: str = "Millones_USD",
) -> DataFrame:
    """Drop labels matching ``exclude``, take the top k by the double, then show it as decimal(15,2).

    The exclusion is applied to the rows given (a mart, one row per label).  As
    a plain filter on a grouping key Catalyst would move it below the
    aggregation and re-derive the label for every feed line; ``keep_where``
    keeps it on the aggregated rows.
    """
    if exclude:
        label_col = F.col(label)
        kept = keep_where(df, label_col.isNull() | ~label_col.like(exclude))
    else:
        kept = df
    top = top_k(kept, measure, k, [label])
    return top.select(
        F.col(label).alias(label_alias or label),
        to_decimal(measure).alias(value_alias),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows; arbitrary rows unless an order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    k: int,
    tie_keys: Sequence[str] = (),
    rank_alias: str | None = None,
) -> DataFrame:
    """The k rows with the largest measure within each group, ranked 1..k without gaps.

    Meant for aggregated input (one row per group and candidate), where each
    window partition is small.
    """
    order = [F.col(measure).desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in tie_keys]]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ranked = df.withColumn(rank_alias or "_rank", rank).where(F.col(rank_alias or "_rank") <= k)
    return ranked if rank_alias else ranked.drop("_rank")
