"""JSON documents from rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_of(columns: list[str]) -> Column:
    """One JSON object per row keyed by column name; null fields are left out, NaN is written as "NaN"."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def to_documents(df: DataFrame, alias: str = "Doc") -> DataFrame:
    """Turn each row into one JSON document text."""
    return df.select(document_of(df.columns).alias(alias))
