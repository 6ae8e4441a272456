"""Keeping chosen rows of a documents table whose ids or texts may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_hash() -> Column:
    """Tells texts under one doc_id apart; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def keep_rows(docs: DataFrame, winners: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by (doc_id, text_hash) in ``winners``, one row for each.

    Rows equal in both are copies of one document; one of them stays.  A null
    doc_id names the rows without one.
    """
    chosen = winners.select(F.struct(winners["doc_id"], winners["text_hash"]).alias("key"))
    keyed = docs.select(F.struct(docs["doc_id"], text_hash().alias("text_hash")).alias("key"), F.struct("*").alias("doc"))
    return keyed.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
