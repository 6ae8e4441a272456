"""Approximate and exact distribution statistics that stay distributed on skewed groups.

Sketches (HyperLogLog++, the quantile summary of ``percentile_approx``) merge
partial states, so a hot group costs one small state per task.  The exact
median avoids collecting a group's values: a quantile sketch brackets the
middle ranks, and only the rows inside that bracket are ranked exactly.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from lakemart.sources.workspace import checkpoint_root


def approx_distinct(df: DataFrame, group: str, column: str, registers_log2: int = 14) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per group (HyperLogLog sketch), plus exact line count.

    2^14 registers take a few KB per group and task and give a standard error
    of about 0.8%; small groups are counted exactly.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, registers_log2))
    return df.groupBy(group).agg(
        F.coalesce(estimate, F.lit(0)).cast("bigint").alias("ApproxCommodities"),
        F.count(F.lit(1)).alias("Lines"),
    )


def _finite(value: str):
    v = F.col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles=(0.5, 0.9, 0.99),
    names=("P50", "P90", "P99"),
    accuracy: int = 1_000,
) -> DataFrame:
    """Approximate quantiles of the finite values per group (rank error at most n/accuracy).

    The default keeps the rank error ten times inside one percent of the group.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.where(_finite(value)).groupBy(group).agg(q.alias("_q"), F.count(F.lit(1)).alias("Lines"))
    return out.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "Lines")


def exact_median(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median of the finite values per group (mean of the two middle values for even counts).

    Two passes, never collecting a group's values:

    1. Per group: n, and values ``lo`` and ``hi`` at ranks 2n/accuracy below and
       above the middle from a quantile sketch whose rank error is at most
       n/accuracy, so the middle ranks certainly lie in [lo, hi].
    2. One aggregation gives, per group, the count of values below ``lo`` and
       each distinct value in [lo, hi] with its multiplicity (about 4n/accuracy
       values per group at most).  A running count over those distinct values
       finds the values at the middle ranks.
    """
    vals = df.where(_finite(value)).select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    eps = 2.0 / accuracy
    bounds = vals.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
    ).select(F.col("_g").alias("_bg"), "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    marked = vals.join(bounds, vals["_g"].eqNullSafe(bounds["_bg"])).select(
        "_g",
        "_n",
        F.when(F.col("_v") < F.col("_lo"), -1).when(F.col("_v") > F.col("_hi"), 1).otherwise(0).alias("_side"),
        F.when((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")), F.col("_v")).alias("_x"),
    )
    counts = marked.groupBy("_g", "_n", "_side", "_x").agg(F.count(F.lit(1)).alias("_c"))
    per_group = Window.partitionBy("_g")
    below = F.sum(F.when(F.col("_side") == -1, F.col("_c")).otherwise(0)).over(per_group)
    running = F.sum(F.when(F.col("_side") == 0, F.col("_c")).otherwise(0)).over(
        per_group.orderBy(F.col("_side"), F.col("_x")).rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = counts.select("_g", "_n", "_side", "_x", (below + running).alias("_upto"))
    inside = ranked.where(F.col("_side") == 0)
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.ceil((F.col("_n") + 1) / 2)
    return inside.groupBy("_g").agg(
        F.min(F.when(F.col("_upto") >= k1, F.col("_x"))).alias("_m1"),
        F.min(F.when(F.col("_upto") >= k2, F.col("_x"))).alias("_m2"),
        F.first("_n").alias("Lines"),
    ).select(F.col("_g").alias(group), ((F.col("_m1") + F.col("_m2")) / 2).alias("Median"), "Lines")


def _misra_gries(capacity: int, column: str):
    """Per-partition Misra-Gries summary: exact counts reduced to at most ``capacity`` counters.

    Subtracting the (capacity+1)-th largest count keeps at most ``capacity``
    items and under-counts each by at most partition_rows/(capacity+1).  Counts
    are merged batch by batch with vectorised pandas operations.  The
    partition's row count is emitted on a separate row so the total needs no
    second pass.
    """

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[column]
            rows += len(values)
            counts = counts.add(values.value_counts(), fill_value=0)
            if len(counts) > 4 * (capacity + 1):
                counts = _reduce(counts, capacity)
        counts = _reduce(counts, capacity).astype("int64")
        yield pd.DataFrame(
            {
                "item": list(counts.index) + [None],
                "n": list(counts.values) + [rows],
                "is_total": [False] * len(counts) + [True],
            }
        )

    return summarise


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


SUMMARY_SCHEMA = StructType(
    [StructField("item", StringType()), StructField("n", LongType()), StructField("is_total", BooleanType())]
)


def frequent_items(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items making up at least ``support`` of the rows, with counts under-estimated by at most error*n.

    One pass: every task summarises its partition in at most 1/error counters
    (Misra-Gries), the summaries are summed per item, and items whose summed
    estimate reaches (support - error)*n are reported.  Every item at or above
    ``support`` is reported; none below ``support - error``.
    """
    capacity = int(math.ceil(1.0 / error))
    checkpoint_root(df.sparkSession)
    # ship the summary function by value, so executors need not have this package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(capacity, column), SUMMARY_SCHEMA
    ).checkpoint()
    total = summaries.where("is_total").agg(F.sum("n")).first()[0] or 0
    estimates = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("n").alias("ApproxLines"))
    return estimates.where(F.col("ApproxLines") >= F.lit((support - error) * total)).select(
        F.col("item").alias(column), F.col("ApproxLines").cast("bigint")
    )


def stored_row_sample(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row of stored files independently with probability ``fraction``.

    A row is drawn by a hash of its place (file name and row number), so the
    same files and seed give the same sample however the scan is split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000)))


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``; same input and partitions give the same sample."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
