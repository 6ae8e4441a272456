"""Exact deduplication that keeps frequent texts out of the shuffle.

A Misra-Gries pass finds the digests that may make up a given share of all
rows.  Their counts and winners are then computed exactly and broadcast (there
are at most 1/share of them), so each task settles its rows of the frequent
groups on the spot.  Only the other digests, whose groups are small, are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.cluster import stored
from lakemart.llm.documents import keep_rows, text_hash

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _best() -> Column:
    """Orders equal texts: most code points first, then the smallest doc_id (null last), then the earliest row."""
    return F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))


def exact_duplicates(docs: DataFrame, share: float = 0.001) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when they are the same without white space (space and
    U+0009 to U+000D); null counts as empty.  Of equal texts the longest stays,
    then the one with the smallest doc_id; of repeated rows, one.  Columns:
    doc_id, keep_id, group_size, kept, text_sha256, text_hash.  Other columns of
    ``docs`` are not read.  An empty frame gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
        F.length(text).alias("n_chars"),
        text_hash().alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "text-digests")
    frequent = rows.stat.freqItems(["text_sha256"], share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    winners = (
        rows.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min(_best()).alias("best"), F.count(F.lit(1)).alias("group_size"))
    )
    winners = F.broadcast(stored(winners, "frequent-texts"))
    group = Window.partitionBy("text_sha256")
    rest = rows.join(winners, "text_sha256", "left_anti").select(
        "*", F.min(_best()).over(group).alias("best"), F.count(F.lit(1)).over(group).alias("group_size")
    )
    return rows.join(winners, "text_sha256").unionByName(rest).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))
