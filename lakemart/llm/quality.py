"""Scoring documents for quality from the look of their text.

A document is summed up in a few statistics: what kinds of characters it has,
how long and how varied its words are, how often it repeats itself.  Random
Fourier features turn them into an approximation of a Gaussian kernel; ridge
regression on these is fitted from normal equations that are summed up task by
task, and isotonic regression on other labelled documents turns its scores into
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.cluster import ship_package, stored

_BYTE_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\r\n", b".,;:'\"()-", b"!?", b"#$%&*@^~_=+", b"|<>[]{}/\\`")
_KIND_OF_BYTE = np.zeros((256, len(_BYTE_KINDS) + 1))
for _k, _kind in enumerate(_BYTE_KINDS):
    _KIND_OF_BYTE[list(_kind), _k] = 1
_KIND_OF_BYTE[128:, -1] = 1

STATISTICS = len(_BYTE_KINDS) + 1 + 8
SCORE_STEPS = 1000  # bins of a ridge score between 0 and 1 in the calibration


def text_statistics(text: str | None) -> np.ndarray:
    """What a score knows of a text.  A null counts as empty."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = sum((np.bincount(raw[k : k + (1 << 20)], minlength=256) for k in range(0, len(raw), 1 << 20)), np.zeros(256))
    shares = counts / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    distinct, n = set(words), max(1, len(words))
    present = shares[shares > 0]
    return np.concatenate(
        [
            np.sqrt(shares @ _KIND_OF_BYTE),
            [
                np.log1p(len(words)),
                np.log1p(len(text) / n),
                len(distinct) / n,
                np.log1p(max(map(len, distinct), default=0)),
                len(set(lines)) / len(lines),
                np.log1p(len(text) / len(lines)),
                sum(map(str.isalpha, distinct)) / max(1, len(distinct)),
                -(present * np.log(present)).sum(),
            ],
        ]
    )


@dataclass
class QualityModel:
    """Centre and scale of the statistics, the kernel's random waves, ridge weights, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = (statistics - self.centre) / self.scale
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(waves), 1))], axis=1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw_scores, self.probabilities)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never-falling sequence closest to ``values`` (weighted least squares, by pooling neighbours)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools[-1]
            pools[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _statistics(batches):
    for batch in batches:
        found = np.array([text_statistics(t.as_py()) for t in batch.column("text")]).reshape(-1)
        size = len(found) // max(1, batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(np.arange(0, len(found) + 1, max(1, size), dtype=np.int32), found)],
            names=["doc_id", "statistics"],
        )


def _matrix(batch) -> np.ndarray:
    column = batch.column("statistics")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _normal_equations(model: QualityModel):
    """Sums of this task's rows: features by features, and features by label in the last column."""

    def run(batches):
        total = None
        for batch in batches:
            x = model.features(_matrix(batch))
            y = batch.column("quality").to_numpy(zero_copy_only=False).astype(float)
            part = x.T @ np.column_stack([x, y])
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(s.as_py()) for s in table.column("sums"))
    return pa.table({"sums": pa.array([total.tobytes()], pa.binary())})


def _raw_scores(model: QualityModel):
    def run(batches):
        for batch in batches:
            raw = np.clip(model.features(_matrix(batch)) @ model.weights, -0.5, 1.5)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.round(raw * SCORE_STEPS).astype(np.int32)), batch.column("quality")], names=["bin", "quality"]
            )

    return run


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, waves: int = 256, ridge: float = 1e-3, seed: int = 3
) -> QualityModel:
    """Learn from all documents that ``labels`` (doc_id, quality 0 or 1) covers.

    A fifth of the labelled documents, chosen by their id, serves the
    calibration only.  Null labels, null ids and labels without a document are
    left out; repeated rows count as often as they occur.  If nothing can be
    learned (no labels, or one value only), every score is the mean label, or
    0.5 without labels.  Only ``text`` is looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("quality"))
    found = docs.select("doc_id", "text").mapInArrow(_statistics, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<double>")
    rows = found.join(known, F.col("doc_id") == F.col("_id")).select(
        "statistics", "quality", (F.abs(F.xxhash64("doc_id")) % 5 == 0).alias("calibrates")
    )
    rows = stored(rows, "labelled-statistics")
    sums = [F.struct(F.avg(F.col("statistics")[k]), F.stddev_pop(F.col("statistics")[k])) for k in range(STATISTICS)]
    count, mean, *spread = rows.agg(F.count(F.lit(1)), F.avg("quality"), *sums).first()
    if not count or mean in (0, 1):
        flat = np.full(2, 0.5 if mean is None else float(mean))
        zero = np.zeros(STATISTICS)
        return QualityModel(zero, zero + 1, np.zeros((STATISTICS, 1)), np.zeros(1), np.zeros(2), np.array([0.0, 1.0]), flat)
    centre, scale = (np.array([s[k] for s in spread]) for k in (0, 1))
    rng = np.random.default_rng(seed)
    width = np.sqrt(STATISTICS)  # about the distance of two documents with independent statistics
    model = QualityModel(
        centre,
        np.where(scale > 1e-9, scale, 1.0),
        rng.normal(size=(STATISTICS, waves)) / width,
        rng.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1),
        np.zeros(1),
        np.zeros(1),
    )
    parts = rows.where("not calibrates").mapInArrow(_normal_equations(model), "sums binary")
    parts = parts.withColumn("part", F.spark_partition_id() % 8).groupBy("part").applyInArrow(_add_up, "sums binary")
    total = sum((np.frombuffer(r[0]) for r in parts.collect()), np.zeros((waves + 1) * (waves + 2))).reshape(waves + 1, -1)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(waves + 1), total[:, -1])
    bins = rows.where("calibrates").mapInArrow(_raw_scores(model), "bin int, quality int")
    bins = sorted(tuple(r) for r in bins.groupBy("bin").agg(F.avg("quality"), F.count(F.lit(1))).collect())
    if bins:
        at, share, weight = np.array(bins, float).T
        model.raw_scores, model.probabilities = at / SCORE_STEPS, isotonic(share, weight)
    else:  # too few labels to calibrate with
        model.raw_scores = model.probabilities = np.array([0.0, 1.0])
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """The score of a text column between 0 and 1; higher means that good quality is likelier."""

    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts])))

    return F.pandas_udf(score, "double")(text)
