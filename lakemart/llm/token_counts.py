"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change carries a document as it was and as it is: an insert has no before, a
delete no after, a revision both.  Its counts enter the totals with a minus for
the before and a plus for the after, so no stored count is looked up and no
total is computed anew.  Each batch of changes leaves its summed differences,
and becomes part of the totals by one marker that carries its name, so a batch
that is sent again changes nothing.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.cluster import ship_package
from lakemart.llm.tokens import slices, word_encoder
from lakemart.sources import fs

GROUP = ("source", "lang", "tokenizer")
SUMS = ("documents", "characters", "tokens")
DELTAS_DDL = "source string, lang string, tokenizer string, documents bigint, characters bigint, tokens bigint"


def _count(tokenizers: dict[str, str]):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                for version, file in tokenizers.items():
                    tokens = np.diff(word_encoder(file).encode(part.column("text"))[1], prepend=0)
                    kept = [part.column(c) for c in ("source", "lang", "sign", "characters")]
                    yield pa.RecordBatch.from_arrays(
                        [*kept, pa.array([version] * len(tokens), pa.string()), pa.array(tokens)],
                        names=["source", "lang", "sign", "characters", "tokenizer", "tokens"],
                    )

    return run


def count_changes(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """Sum up changes (before, after: structs with source, lang and text, or null) per group.

    ``tokenizers`` maps a version's name to its file.  Null sources and
    languages are groups of their own; a null text counts as an empty document.
    """
    ship_package(changes.sparkSession)
    sides = F.explode(
        F.array(
            F.struct(F.lit(-1).alias("sign"), F.col("before").alias("doc")),
            F.struct(F.lit(1).alias("sign"), F.col("after").alias("doc")),
        )
    )
    rows = changes.select(sides.alias("side")).where("side.doc is not null")
    rows = rows.select(
        "side.sign", "side.doc.source", "side.doc.lang", "side.doc.text",
        F.coalesce(F.length("side.doc.text"), F.lit(0)).alias("characters"),
    )
    counted = rows.mapInArrow(
        _count(tokenizers), "source string, lang string, sign int, characters int, tokenizer string, tokens bigint"
    )
    sign = F.col("sign").cast("bigint")
    return counted.groupBy(*GROUP).agg(
        F.sum(sign).alias("documents"),
        F.sum(sign * F.col("characters")).alias("characters"),
        F.sum(sign * F.col("tokens")).alias("tokens"),
    )


class TokenTotals:
    """The totals in one folder: ``deltas`` of all batches, and a marker in ``batches`` for each that counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def apply(self, batch: str, changes: DataFrame, tokenizers: dict[str, str]) -> bool:
        """Add a batch of changes under its name; False, and no effect, if that batch was added before.

        A run that stops early leaves no marker, and the batch can be sent
        again.  Of two runs at once, one sets the marker.
        """
        marker = f"{self.folder}/batches/{batch}"
        if fs.read_text(self.spark, marker):
            return False
        attempt = uuid.uuid4().hex
        count_changes(changes, tokenizers).write.parquet(f"{self.folder}/deltas/attempt={attempt}")
        return fs.write_text(self.spark, marker, attempt)

    def read(self) -> DataFrame:
        """Current totals per source, language and tokenizer version; groups without documents are left out."""
        markers = f"{self.folder}/batches"
        if not fs.list_names(self.spark, markers):
            return self.spark.createDataFrame([], DELTAS_DDL)
        counted = self.spark.read.text(markers, wholetext=True).select(F.col("value").alias("attempt")).distinct()
        deltas = self.spark.read.schema(f"{DELTAS_DDL}, attempt string").parquet(f"{self.folder}/deltas")
        sums = [F.sum(c).alias(c) for c in SUMS]
        return deltas.join(counted, "attempt", "left_semi").groupBy(*GROUP).agg(*sums).where("documents != 0")
