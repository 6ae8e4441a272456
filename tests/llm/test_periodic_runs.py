"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakemart.llm.periodic_runs import collapse_runs, find_runs, runs_of_texts
from lakemart.llm.suffix_tree import SuffixTree


def all_runs(words, least_words, least_periods):
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= 2 * period:
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(least_words, least_periods * p))


def sequences(rng):
    yield []
    yield [1]
    yield [1] * 40
    yield [1, 2] * 20 + [1]
    for _ in range(300):
        words = [rng.randrange(1, rng.choice([3, 4, 9])) for _ in range(rng.randrange(30))]
        if rng.random() < 0.6:
            at, period = rng.randrange(len(words) + 1), [rng.randrange(1, 5) for _ in range(rng.randrange(1, 6))]
            words[at:at] = (period * 7)[: rng.randrange(1, 7 * len(period))]
        yield words


@pytest.mark.parametrize("least_words,least_periods", [(2, 2), (6, 4), (1, 3)])
def test_all_runs_are_found(least_words, least_periods):
    texts = list(sequences(random.Random(least_words)))
    for words in texts:
        assert [tuple(r) for r in find_runs(words, least_words, least_periods).tolist()] == all_runs(words, least_words, least_periods)
    together = runs_of_texts([[b"%d" % w for w in words] for words in texts], least_words, least_periods)
    for words, runs in zip(texts, together):
        assert [tuple(r) for r in runs.tolist()] == all_runs(words, least_words, least_periods)


def test_common_beginnings():
    text = [random.Random(2).randrange(1, 3) for _ in range(60)]
    tree = SuffixTree(text)
    order = sorted(range(61), key=lambda i: text[i:])
    assert [order[r] for r in tree.ranks] != [] and sorted(range(61), key=tree.ranks.__getitem__) == order
    a, b = np.nonzero(~np.eye(61, dtype=bool))
    for i, j, shared in zip(a.tolist(), b.tolist(), tree.common(a, b).tolist()):
        assert text[i : i + shared] == text[j : j + shared]
        assert text[i + shared : i + shared + 1] != text[j + shared : j + shared + 1] or max(i, j) + shared == 60


def test_documents(spark):
    long_run = " ".join(["again and"] * 50_000)
    rows = [
        (1, "x " + "la  " * 9 + "\n end", "r"), (2, None, "r"), (3, "", None), (3, "é b é b é b é b é c", None),
        (3, "é b é b é b é b é c", None), (None, " \t ", "r"), (4, long_run, "r"), (5, "w" * 200_000, "r"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (1, [(1, 9, 1)], "x la end"), (2, [], ""), (3, [], ""), (3, [(0, 9, 2)], "é b c"), (3, [(0, 9, 2)], "é b c"),
            (None, [], ""), (4, [(0, 100_000, 2)], "again and"), (5, [], "w" * 200_000),
        ],
        key=str,
    )
    assert collapse_runs(docs.limit(0)).count() == 0
