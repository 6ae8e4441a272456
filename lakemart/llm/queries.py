"""The corpus jobs over a folder that holds one ``<table>.parquet`` per table.

Each function takes (spark, tables_dir) and applies one operator of this
package with production settings to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import (
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    pieces,
    quality,
    token_store,
    vector_dedup,
    vector_search,
)
from lakemart.llm.cluster import stored
from lakemart.llm.token_counts import TokenTotals
from lakemart.plans.tables import table
from lakemart.sources.workspace import new_run_folder

END_ID = 2
SEQUENCE_TOKENS = 4096
LEAST_QUALITY = 0.3


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents as token ids, then report place, size and checksum of each from the stored files."""
    folder = new_run_folder(spark, "token-store")
    token_store.write_token_store(table(spark, tables_dir, "documents"), folder, tokenizer_file(), END_ID)
    return token_store.read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece with its place and checksum."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_file(), END_ID, SEQUENCE_TOKENS)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        F.col("length").cast("bigint").alias("length"),
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    found = near_dedup.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, reach=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents")).drop("text_hash")


def held_out() -> Column:
    """Documents whose labels no model may learn from: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality.QualityModel:
    """Fit the quality model to ``docs`` with the labels that are not held out."""
    return quality.fit_quality_model(docs, table(spark, tables_dir, "labels").where(~held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it reaches the least quality worth keeping."""
    docs = table(spark, tables_dir, "documents")
    score = quality.quality_score(quality_model(spark, tables_dir, docs), F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector, among all others."""
    vectors = table(spark, tables_dir, "embeddings").withColumn("is_query", F.col("vec_id") % 100 == 0)
    return vector_search.top_k(vectors, k=10)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding: cosine of 0.95 or more."""
    return vector_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), least_cosine=0.95)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = table(spark, tables_dir, "documents")
    found = personal_data.personal_data(spark, F.col("text"), personal_data.default_tagger())
    by_rule = F.filter("found", lambda s: s["by_rule"])

    def count(kind: str) -> Column:
        return F.size(F.filter("by_rule", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return (
        docs.select("doc_id", found.alias("found"))
        .withColumn("by_rule", by_rule)
        .select(
            "doc_id",
            *[count(kind) for kind in personal_data.KINDS],
            F.sha2(_listed(F.col("by_rule")), 256).alias("base_sha256"),
            _listed(F.col("found")).alias("spans"),
        )
    )


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 20 or more words that an earlier document has, line by line."""
    return line_dedup.drop_shared_passages(table(spark, tables_dir, "documents"), least_words=20)


def segmented_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every document, with a check that the best one spells the text."""
    docs = table(spark, tables_dir, "documents").withColumn("text", F.coalesce("text", F.lit("")))
    model = tokenizer_file("piece_bpe_32k.model")
    segmented = pieces.segment_texts(docs, model, count=3)
    checked = segmented.select("*", F.col("ids").alias("best_ids"))
    return pieces.decode_texts(checked, model).select(
        "doc_id",
        F.col("best_ids").alias("ids"),
        "score",
        "alternatives",
        F.length("text").alias("decoded_chars"),
        F.xxhash64("text").alias("decoded_hash"),
    )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, characters and tokens by source and language, after all documents arrived as one batch."""
    arrived = F.struct("source", "lang", "text")
    docs = table(spark, tables_dir, "documents").select(arrived.alias("after"))
    changes = docs.select(F.when(F.lit(False), F.col("after")).alias("before"), "after")
    totals = TokenTotals(spark, new_run_folder(spark, "token-totals"))
    totals.apply("documents", changes, {"word_bpe_49k": tokenizer_file()})
    return totals.read()
