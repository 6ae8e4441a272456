"""Exact top-k search by inner product over a vector-approximation file.

Each component is kept twice: in full, and as the number of the small cell it
lies in.  The cells alone give an upper bound of a vector's score against a
query, by one cheap matrix product for many queries.  Full vectors are then
read in the order of their bounds, until no bound left can reach the k-th best
score, so the result is exact.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.cluster import ship_package, stored

QUERIES_AT_ONCE = 1 << 14
_CELL_BITS = 6
_ROWS = 1 << 12
_MATRIX = 1 << 22  # bounds held at once

FILE_DDL = (
    "dimensions int, rows binary, vec_ids binary, is_query binary, base binary, shift binary, cells binary, full binary"
)


def _whole(batch: pa.RecordBatch, scale: float) -> tuple[np.ndarray, pa.RecordBatch]:
    """Components as floor(scale * x), and the rows they belong to; unusable vectors are left out."""
    vectors = batch.column("embedding")
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null component becomes NaN
    owner = np.repeat(np.arange(len(sizes)), sizes)
    good = sizes > 0
    good[owner[~np.isfinite(values)]] = False
    good &= pc.is_valid(batch.column("vec_id")).to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    full = np.zeros((len(sizes), width), np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = good[owner]
    full[owner[kept], place[kept]] = np.floor(values[kept] * scale).astype(np.int64)
    return full[good], batch.filter(pa.array(good))


def _approximate(scale: float):
    def run(batches):
        for large in batches:
            for at in range(0, large.num_rows, _ROWS):
                full, batch = _whole(large.slice(at, _ROWS), scale)
                if not len(full):
                    continue
                base = full.min(axis=0)
                spread = full.max(axis=0) - base
                shift = np.maximum(0, np.ceil(np.log2(spread + 1)).astype(np.int64) - _CELL_BITS)
                cells = (full - base) >> shift
                columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "vec_id", "is_query")]
                parts = [*columns, base, shift, cells.astype(np.uint8), full]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([full.shape[1]], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                    names=["dimensions", "rows", "vec_ids", "is_query", "base", "shift", "cells", "full"],
                )

    return run


def approximation_file(vectors: DataFrame, scale: float = 1024.0) -> DataFrame:
    """Write all usable vectors (vec_id, embedding, is_query) with their cells, some thousands to a row."""
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.coalesce(F.col("is_query"), F.lit(False)).alias("is_query"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    return stored(rows.mapInArrow(_approximate(scale), FILE_DDL), "vector-file")


def _read(row: dict) -> dict:
    n = row["dimensions"]
    kinds = {"rows": np.int64, "vec_ids": np.int64, "is_query": bool, "base": np.int64, "shift": np.int64, "cells": np.uint8, "full": np.int64}
    out = {k: np.frombuffer(row[k], kind) for k, kind in kinds.items() if k in row}
    for k in ("cells", "full"):
        if k in out:
            out[k] = out[k].reshape(-1, n)
    return out


def _queries(batches):
    for batch in batches:
        for row in map(_read, batch.to_pylist()):
            chosen = np.flatnonzero(row["is_query"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["rows"][chosen]),
                    pa.array(row["vec_ids"][chosen]),
                    pa.array([row["full"][k].tobytes() for k in chosen], pa.binary()),
                ],
                names=["row", "vec_id", "full"],
            )


def _fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """Components beyond a vector's end count as zero."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _search(query_rows: np.ndarray, queries: np.ndarray, k: int):
    def best_of(row: dict, found: list):
        """Merge the best of one stretch of the file into ``found``, a (score, vec_id, row) list per query."""
        width = row["full"].shape[1]
        asked = _fit(queries, width)
        # within a cell a component exceeds its lower edge by up to 2^shift - 1
        slack = np.maximum(asked, 0) @ ((1 << row["shift"]) - 1) + asked @ row["base"]
        steps = (asked << row["shift"]).astype(np.float64)
        cells = row["cells"].astype(np.float64).T
        for at in range(0, len(asked), max(1, _MATRIX // len(row["rows"]))):
            bounds = steps[at : at + max(1, _MATRIX // len(row["rows"]))] @ cells
            for q, bound in enumerate(bounds, at):
                bound = bound + slack[q]
                best, seen, step = found[q], 0, 4 * k
                left = np.flatnonzero(bound >= best[-1][0]) if len(best) == k else np.arange(len(bound))
                left = left[np.argsort(-bound[left], kind="stable")]
                while seen < len(left) and (len(best) < k or bound[left[seen]] >= best[-1][0]):
                    read = left[seen : seen + step]
                    read = read[row["rows"][read] != query_rows[q]]
                    scores = row["full"][read] @ asked[q]
                    best += zip(scores.tolist(), row["vec_ids"][read].tolist(), row["rows"][read].tolist())
                    best.sort(key=lambda b: (-b[0], b[1], b[2]))
                    del best[k:]
                    seen, step = seen + step, 2 * step

    def run(batches):
        found: list[list[tuple[int, int, int]]] = [[] for _ in query_rows]
        for batch in batches:
            for row in map(_read, batch.to_pylist()):
                best_of(row, found)
        flat = [(int(query_rows[q]), *b) for q, best in enumerate(found) for b in best]
        columns = zip(*flat) if flat else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), pa.int64()) for c in columns], names=["query_row", "score", "vec_id", "row"]
        )

    return run


def top_k(vectors: DataFrame, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """The ``k`` best other rows for every row marked ``is_query``: query_id, rank, vec_id, score.

    Components count as floor(scale * x), and a score is their inner product,
    which must fit a signed 64-bit integer.  Ties go to the smaller vec_id.  A
    query never finds its own row, but finds rows that repeat it.  Vectors that
    are null or empty, or hold null or non-finite components, take no part; of
    two lengths, the shorter vector counts as ending in zeros.  Queries go to
    the executors in sets of bounded size, each of which scans the file once.
    """
    spark = vectors.sparkSession
    file = approximation_file(vectors, scale)
    asked = stored(
        file.select("dimensions", "rows", "vec_ids", "is_query", "full").mapInArrow(_queries, "row bigint, vec_id bigint, full binary"),
        "queries",
    )
    waiting, found = asked.select("row", "full").toLocalIterator(), None
    while found is None or some:
        some = list(islice(waiting, QUERIES_AT_ONCE))
        if not some and found is not None:
            break
        full = [np.frombuffer(r["full"], np.int64) for r in some]
        width = max(map(len, full), default=0)
        matrix = np.array([np.pad(f, (0, width - len(f))) for f in full], np.int64).reshape(len(full), width)
        part = file.mapInArrow(
            _search(np.array([r["row"] for r in some], np.int64), matrix, k),
            "query_row bigint, score bigint, vec_id bigint, row bigint",
        )
        part = stored(part, "nearest")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = asked.select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"))
    return ranked.join(ids, "query_row").select("query_id", "rank", "vec_id", "score")
