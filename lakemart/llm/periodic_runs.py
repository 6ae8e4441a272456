"""Periodic runs of words: phrases that a document repeats back to back.

Every run has a stretch of one period that comes before all its rotations, in
the order of the words' numbers or in the opposite order.  This stretch is the
longest such one at its place, which gives two candidates a word.  Suffix trees of
the words and of their reversal tell how far each candidate's period goes on to
both sides, in constant time.

Words around which no run can lie are set aside first: within a run, every two
neighbouring words occur together almost as often as the run has periods.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.cluster import ship_package
from lakemart.llm.suffix_tree import SuffixTree

_WORDS_AT_ONCE = 1 << 18
_MIX = 0x9E3779B97F4A7C1  # an odd number

RUNS_DDL = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each suffix, where the next one that comes before it starts; the end if none does."""
    values = ranks.tolist()
    found, open_ = [0] * len(values), []
    for at, rank in enumerate(values):
        while open_ and values[open_[-1]] > rank:
            found[open_.pop()] = at
        open_.append(at)
    for at in open_:
        found[at] = len(values)
    return np.array(found, np.int64)


def find_runs(words: Sequence[int], least_words: int, least_periods: int) -> np.ndarray:
    """All runs (start, length, period) in a sequence of positive numbers, by start, then period.

    A run is a stretch with smallest period ``period`` that no neighbour
    continues.  It has ``least_words`` words and ``least_periods`` (2 or more)
    periods at least.
    """
    size = len(words)
    if size < 2:
        return np.zeros((0, 3), np.int64)
    ended = [*words, max(words) + 1]  # no suffix starts another, so the opposite order is the reverse one
    tree, mirror = SuffixTree(ended), SuffixTree(words[::-1])
    found = []
    for ranks in (tree.ranks[: size + 1], -tree.ranks[: size + 1]):
        end = _next_smaller(ranks)[:size]
        start = np.flatnonzero(end <= size)
        period = end[start] - start
        after, before = np.zeros_like(start), np.zeros_like(start)
        some = start + period < size
        after[some] = tree.common(start[some], (start + period)[some])
        some = start > 0
        before[some] = mirror.common(size - start[some], size - (start + period)[some])
        length = before + period + after
        good = length >= np.maximum(least_words, least_periods * period)
        found.append(np.stack([start - before, length, period], axis=1)[good])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _stretches(words: np.ndarray, owners: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) outside which no run can lie.

    A run of k periods holds each two neighbouring words k - 1 times, so a rarer
    pair parts the words; what is left is looked at again until nothing parts.
    """
    at = np.flatnonzero(owners[:-1] == owners[1:])
    # two pairs that mix to one number only keep more words
    _, pairs = np.unique(words[at] * _MIX + words[at + 1], return_inverse=True)
    while len(at):
        stretch = np.cumsum(np.diff(at, prepend=at[0] - 2) > 1)
        _, which, counts = np.unique(stretch * (pairs.max() + 1) + pairs, return_inverse=True, return_counts=True)
        common = (counts[which] >= least_periods - 1) & (np.bincount(stretch)[stretch] >= least_words - 1)
        if common.all():
            break
        at, pairs = at[common], pairs[common]
    if len(at):
        edges = np.flatnonzero(np.diff(at) > 1)
        yield from zip(at[np.r_[0, edges + 1]].tolist(), (at[np.r_[edges, len(at) - 1]] + 2).tolist())


def runs_of_texts(texts: list[list[bytes]], least_words: int, least_periods: int) -> list[np.ndarray]:
    """The runs of several word lists."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    every = [w for text in texts for w in text]
    hashes = np.fromiter(map(hash, every), np.int64, len(every))
    numbers: dict[bytes, int] = {}
    joined, places = [], []
    for start, end in _stretches(hashes, np.repeat(np.arange(len(texts)), sizes), least_words, least_periods):
        places.append((len(joined), start))
        joined += [numbers.setdefault(w, len(numbers) + 1) for w in every[start:end]]
        joined.append(numbers.setdefault((start,), len(numbers) + 1))  # occurs once, so no run crosses it
    runs = find_runs(joined, least_words, least_periods)
    if not len(runs):
        return [runs] * len(texts)
    places = np.array(places)
    stretch = np.searchsorted(places[:, 0], runs[:, 0], "right") - 1
    runs[:, 0] += places[stretch, 1] - places[stretch, 0]
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= begins[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _search(least_words: int, least_periods: int):
    def found(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = runs_of_texts(texts, least_words, least_periods)
        flat = np.concatenate(runs)
        offsets = np.cumsum([0, *map(len, runs)])
        parts = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(_RUNS.value_type))
        collapsed = [str(_collapsed(*pair), "utf-8") for pair in zip(texts, runs)]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts, type=_RUNS)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists, pa.array(collapsed, pa.string())], names=["doc_id", "runs", "text"])

    def run(batches):
        for batch in batches:
            ids, texts, count = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append((text.as_py() or "").encode().split())
                count += len(texts[-1])
                if count >= _WORDS_AT_ONCE:
                    yield found(ids, texts)
                    ids, texts, count = [], [], 0
            if ids:
                yield found(ids, texts)

    return run


def collapse_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """Per document its periodic runs, and the text with one period of each run: doc_id, runs, text.

    Words end at ASCII white space and are numbered from 0.  A run is a stretch
    of words with smallest period ``period`` that no neighbouring word continues,
    of at least ``least_words`` words and ``least_periods`` (2 or more) periods;
    runs come by start, then period, and may overlap.  In ``text``, words that any
    run holds after its first period are gone, and one space parts the others.
    Null and empty texts have no runs and an empty text; repeated rows each get
    their own result.  Other columns are not read.
    """
    if least_periods < 2:
        raise ValueError("a run has two periods at least")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    return texts.mapInArrow(_search(least_words, least_periods), RUNS_DDL)
