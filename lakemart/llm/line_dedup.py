"""Removing passages of lines that an earlier document already has.

Overlapping documents are found through the hashes of short runs of lines: each
run leads from every document that has it to the earliest one, so a run shared
by n documents gives n - 1 pairs however common it is.  Each pair is aligned by
patience diff on line hashes, and the aligned blocks leave the later document.

An alignment rises in both texts, so it cannot hold every copy of a repeated
passage, nor passages in swapped order.  Where a shared run is left, the texts
are aligned again from that run on, until no passage is shared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.cluster import ship_package, stored
from lakemart.llm.documents import text_hash

LINES_DDL = "doc_id bigint, text_hash bigint, lines array<bigint>, words array<int>, runs array<bigint>"
GONE_DDL = "later struct<doc_id:bigint,text_hash:bigint>, gone array<int>"


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word count of each line; lines that differ in white space only are equal."""
    words = [line.split() for line in text.split("\n")]
    hashes = [xxhash.xxh64_intdigest(" ".join(w)) for w in words]
    return np.array(hashes, np.uint64).view(np.int64), np.fromiter(map(len, words), np.int64, len(words))


def run_borders(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First lines and ends of the shortest runs with ``least_words`` words that start, or end, at each line.

    Of blank lines in a row, only the first starts a run and only the last ends one.
    """
    least_words = max(1, least_words)
    upto = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    filled = np.concatenate([[True], np.asarray(words) > 0, [True]])
    starts = np.flatnonzero(filled[1:-1] | filled[:-2])
    ends = np.flatnonzero(filled[1:-1] | filled[2:]) + 1
    starts = starts[upto[starts] + least_words <= upto[-1]]
    ends = ends[upto[ends] >= least_words]
    first = np.concatenate([starts, np.searchsorted(upto, upto[ends] - least_words, "right") - 1])
    end = np.concatenate([np.searchsorted(upto, upto[starts] + least_words), ends])
    return np.divmod(np.unique(first * len(upto) + end), len(upto))


def run_hashes(lines: np.ndarray, words: np.ndarray, least_words: int) -> np.ndarray:
    """The hash of each run of ``run_borders``."""
    digests = [xxhash.xxh64_intdigest(lines[a:b].tobytes()) for a, b in zip(*run_borders(words, least_words))]
    return np.array(digests, np.uint64).view(np.int64)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given by their first part, whose second part rises too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        tops[at:] = [b] if at == len(tops) else [b, *tops[at + 1 :]]
        ends[at:] = [k] if at == len(ends) else [k, *ends[at + 1 :]]
        before.append(ends[at - 1] if at else -1)
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions of equal lines in a patience diff of two texts, rising in both.

    Lines found once in either stretch are matched first, in the longest order
    they share; what lies between them is aligned the same way, after the equal
    lines at its ends.
    """
    matches, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {line: k for k, line in enumerate(b[b0:b1], b0) if in_b[line] == 1}
        chain = _longest_rising([(k, places[a[k]]) for k in range(a0, a1) if in_a[a[k]] == 1 and a[k] in places])
        if chain:
            matches += chain
            borders = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            open_parts += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(borders, borders[1:]) if p + 1 < r and q + 1 < s]
    return sorted(matches)


def _place(run: np.ndarray, lines: np.ndarray) -> int | None:
    """Where a run of lines stands in a text."""
    wanted, text = run.tobytes(), lines.tobytes()
    at = text.find(wanted)
    while at % 8 and at > 0:  # bytes of two lines that only look like the run
        at = text.find(wanted, at + 1)
    return at // 8 if at >= 0 else None


def shared_lines(
    later: list[int], words: list[int], earlier: list[int], shared_runs: list[int], least_words: int
) -> list[int]:
    """Lines of the later text in aligned blocks of at least ``least_words`` words.

    The whole texts are aligned first.  A shared run that this leaves standing is
    a repeated or moved passage; the texts are aligned again from there.
    ``shared_runs`` are the places in ``run_borders`` of the runs that the earlier text has.
    """
    upto = np.concatenate([[0], np.cumsum(words)])
    gone = np.zeros(len(words), bool)
    own, other = np.array(later, np.int64), np.array(earlier, np.int64)

    def remove_blocks(matches: list[tuple[int, int]], start: int):
        pairs = np.array(matches, np.int64).reshape(-1, 2)
        breaks = np.flatnonzero((np.diff(pairs, axis=0) != 1).any(axis=1)) + 1
        for block in np.split(pairs[:, 0] + start, breaks):
            if len(block) and upto[block[-1] + 1] - upto[block[0]] >= least_words:
                gone[block] = True

    remove_blocks(patience_matches(later, earlier), 0)
    first, end = (borders[shared_runs].tolist() for borders in run_borders(np.array(words), least_words))
    for a, b in zip(first, end):
        if not gone[a:b].all() and (at := _place(own[a:b], other)) is not None:
            remove_blocks(patience_matches(later[a:b], earlier[at : at + b - a]), a)
    return np.flatnonzero(gone).tolist()


def _hashed(least_words: int):
    def run(batches):
        for batch in batches:
            rows = [line_hashes(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                    pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                    pa.array([run_hashes(*r, least_words) for r in rows], pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_hash", "lines", "words", "runs"],
            )

    return run


def _aligned(least_words: int):
    def run(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("lines", "words", "earlier_lines", "shared_runs")]
            gone = [shared_lines(*row, least_words) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("later"), pa.array(gone, pa.list_(pa.int32()))], names=["later", "gone"]
            )

    return run


def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    def cut(text, lines):
        if text is None or lines is None or not len(lines):
            return text
        lines = set(lines)
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in lines)

    return pd.Series([cut(t, g) for t, g in zip(texts, gone)], dtype=object)


def drop_shared_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Every document without the passages that a document with a smaller doc_id has.

    A passage is a run of whole lines with at least ``least_words`` words
    together, as it stands in both texts; it goes wherever and however often it
    occurs.  Rows equal in doc_id and text count as one document and are
    treated alike; a null doc_id comes first.  Null texts stay null, and a text
    may become empty.  Columns: doc_id, text, removed_lines (positions from 0,
    rising).
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", text_hash().alias("text_hash"))
    key = F.struct("doc_id", "text_hash")
    hashed = stored(texts.mapInArrow(_hashed(least_words), LINES_DDL), "line-hashes")
    runs = hashed.select(key.alias("later"), F.posexplode("runs").alias("place", "run"))
    first = runs.groupBy("run").agg(F.min("later").alias("earlier"), F.max("later").alias("last")).where("earlier != last")
    pairs = runs.join(first, "run").where("later != earlier")
    pairs = pairs.groupBy("later", "earlier").agg(F.collect_set("place").alias("shared_runs"))
    lines = hashed.select(key.alias("key"), "lines", "words").dropDuplicates(["key"])
    earlier = lines.select(F.col("key").alias("earlier"), F.col("lines").alias("earlier_lines"))
    later = lines.withColumnRenamed("key", "later")
    gone = pairs.join(earlier, "earlier").join(later, "later").select("later", "lines", "words", "earlier_lines", "shared_runs")
    gone = gone.mapInArrow(_aligned(least_words), GONE_DDL)
    gone = gone.groupBy("later").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("gone")))).alias("gone"))
    found = texts.select("doc_id", "text", key.alias("later")).join(gone, "later", "left")
    none = F.array().cast("array<int>")
    return found.select(
        "doc_id",
        F.pandas_udf(_without, "string")("text", "gone").alias("text"),
        F.coalesce("gone", none).alias("removed_lines"),
    )
