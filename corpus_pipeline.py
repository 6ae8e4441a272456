"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and is written to Parquet
before the next one starts, so a stopped run loses one stage at most and no
stage replays an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.cluster import stored
from lakemart.llm.exact_dedup import drop_exact_duplicates
from lakemart.llm.near_dedup import drop_near_duplicates
from lakemart.llm.packing import packed_documents
from lakemart.llm.personal_data import default_tagger, masked
from lakemart.llm.quality import quality_score
from lakemart.llm.queries import END_ID, LEAST_QUALITY, SEQUENCE_TOKENS, quality_model, tokenizer_file
from lakemart.plans.tables import table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, fitted to the labels table, rejects."""
    return docs.where(quality_score(quality_model(spark, sf_dir, docs), F.col("text")) >= LEAST_QUALITY)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those that are equal but for white space."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked: 3-word shingles, at most 2 bits."""
    return drop_near_duplicates(docs, shingle_words=3, reach=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    clean = docs.withColumn("text", masked(spark, F.col("text"), default_tagger()))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.coalesce(length, F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into training sequences."""
    return packed_documents(docs, tokenizer_file(), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
