"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakemart.llm import vector_dedup
from lakemart.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<double>, links string, list int"


def unit(vector):
    if not vector or any(x is None or not math.isfinite(x) for x in vector) or not any(vector):
        return None
    scaled = np.array(vector) / max(map(abs, vector))
    return scaled / np.linalg.norm(scaled)


def expected(rows, least):
    """Links and the smallest reachable id of every row, by comparing all pairs."""
    units = [unit(v) for _, v in rows]
    width = max([len(u) for u in units if u is not None], default=1)
    matrix = np.array([np.zeros(width) if u is None else np.pad(u, (0, width - len(u))) for u in units])
    linked = matrix @ matrix.T >= least
    np.fill_diagonal(linked, False)
    out = []
    for start in range(len(rows)):
        seen, waiting = {start}, [start]
        while waiting:
            for other in np.flatnonzero(linked[waiting.pop()]):
                if other not in seen:
                    seen.add(int(other))
                    waiting.append(int(other))
        first = min((rows[k][0] for k in seen if rows[k][0] is not None), default=None)
        out.append((rows[start][0], int(linked[start].sum()), first, rows[start][0] is not None and rows[start][0] == first))
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [False, True])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, small):
    if small:  # many lists, blocks and slices
        for name, value in (("LIST_VECTORS", 40), ("_BLOCK", 16), ("_SLICE", 32)):
            monkeypatch.setattr(vector_dedup, name, value)
    rng = np.random.default_rng(5)
    far = rng.normal(size=(500, 24))
    group = rng.normal(size=24) + rng.normal(size=(300, 24)) * 0.12  # one group of a third of all
    few = np.repeat(rng.normal(size=(20, 24)), 5, axis=0) + rng.normal(size=(100, 24)) * 0.1
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([far, group, few]))]
    rows += [(2000, rows[3][1]), (2000, rows[3][1]), (None, rows[3][1]), (2001, [x * 1e200 for x in rows[4][1]])]
    rows += [(2002, None), (2003, []), (2004, [0.0] * 24), (2005, [None, 1.0]), (2006, [math.nan] * 24), (2007, [math.inf, 1.0])]
    rows += [(2008, [1.0, 1.0]), (2009, [2.0, 2.0, 0.0])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, near_duplicate_vectors(vectors, least_cosine=0.95).collect()), key=str)
    want = expected(rows, 0.95)
    assert sum(g[1] for g in got) >= 0.999 * sum(w[1] for w in want)
    assert sum(g != w for g, w in zip(got, want)) <= 2  # a pair far across a border may be missed


def test_tables_without_usable_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(7, None, "x", 1), (7, [0.0], "x", 1)], SCHEMA)
    assert [tuple(r) for r in near_duplicate_vectors(one).collect()] == [(7, 0, 7, True)] * 2
