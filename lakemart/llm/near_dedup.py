"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A tree splits the fingerprints by their Hamming distance from vantage points:
those within a radius go inside, the others outside.  The top of the tree is
fitted to a bounded sample and deals all fingerprints out to shards.  By the
triangle inequality, a fingerprint has partners across a border only if its
distance lies near the radius, so only those also visit the other side.  Each
shard goes on splitting in the same way and compares what is left directly,
which finds every pair within the distance.

Shards report a spanning forest, not pairs: a group of n near copies costs
n - 1 links.  The links of all shards are then joined to components.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.cluster import ship_package, stored
from lakemart.llm.documents import keep_rows, text_hash

HASH_SEED = 42
SAMPLE_FINGERPRINTS = 1 << 17  # for the tree's top only; every fingerprint is dealt out by it
SHARD_FINGERPRINTS = 1 << 13
_DIRECT = 1 << 10  # fingerprints compared directly
_COLUMNS = 1 << 12


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text's word shingles; zero for a text without words.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, ends = [0, *ends], ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches):
        for batch in batches:
            found = [simhash(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(np.array(found, np.uint64).view(np.int64)),
                ],
                names=["doc_id", "text_hash", "fingerprint"],
            )

    return run


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that halves the points; none if no radius parts them."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)][:8]:  # the widest spread leaves the fewest near the border
        distances = _distance(points, vantage)
        if best is None or distances.std() > best[0]:
            best = (distances.std(), vantage, distances)
    _, vantage, distances = best
    radius = int(np.median(distances))
    if radius >= distances.max():
        radius = int(distances.max()) - 1
    return (vantage, radius) if radius >= distances.min() else None


def fit_tree(sample: np.ndarray, shards: int) -> list:
    """The top of the tree as nested [vantage, radius, inside, outside]; an int is a shard."""
    numbers = iter(range(shards * 2))

    def grow(points: np.ndarray, wanted: int):
        cut = _split(points) if wanted > 1 and len(points) > 1 else None
        if cut is None:
            return next(numbers)
        inside = _distance(points, cut[0]) <= cut[1]
        return [*cut, grow(points[inside], wanted // 2), grow(points[~inside], wanted - wanted // 2)]

    return grow(sample, shards)


def _both_sides(home, visitors, vantage, radius, reach):
    """Home points and visitors of the inside, then of the outside.

    A pair that the border parts is met inside: its outer point visits there.
    """
    at, came = _distance(home, vantage), _distance(visitors, vantage)
    inside = at <= radius
    border = home[~inside & (at <= radius + reach)]
    yield home[inside], np.concatenate([border, visitors[came <= radius + reach]])
    yield home[~inside], visitors[came.astype(np.int64) > radius - reach]


def deal_out(tree, home: np.ndarray, visitors: np.ndarray, reach: int):
    """Yield (shard, home points, visitors) for every shard that the points touch."""
    if not len(home) and not len(visitors):
        return
    if isinstance(tree, int):
        yield tree, home, visitors
        return
    for child, (own, guests) in zip(tree[2:], _both_sides(home, visitors, tree[0], tree[1], reach)):
        yield from deal_out(child, own, guests, reach)


def close_pairs(home: np.ndarray, visitors: np.ndarray, reach: int):
    """Yield arrays (a, b) of all pairs within ``reach`` that have at least one home point."""
    if not len(home):
        return
    cut = _split(home) if len(home) > _DIRECT else None
    if cut:
        sides = list(_both_sides(home, visitors, *cut, reach))
        # where the points lie too densely for the border to part them, splitting only adds work
        if sum(len(own) * (len(own) + len(guests)) for own, guests in sides) < 0.9 * len(home) * (len(home) + len(visitors)):
            for own, guests in sides:
                yield from close_pairs(own, guests, reach)
            return
    others = np.concatenate([home, visitors])
    for i in range(0, len(home), _DIRECT):
        rows = home[i : i + _DIRECT]
        for j in range(i, len(others), _COLUMNS):
            columns = others[j : j + _COLUMNS]
            a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ columns[None, :]) <= reach)
            yield rows[a], columns[b]


def spanning_links(home: np.ndarray, visitors: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (point, smallest point of its group) that connect what the close pairs connect."""
    points = np.unique(np.concatenate([home, visitors]))
    root = np.arange(len(points))
    for a, b in close_pairs(home, visitors, reach):
        a, b = np.searchsorted(points, a), np.searchsorted(points, b)
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(points))
    return points[linked], points[root[linked]]


def _deal(tree, reach: int):
    def run(batches):
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for shard, home, visitors in deal_out(tree, points, points[:0], reach):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(home) + len(visitors), shard, np.int32)),
                        pa.array(np.concatenate([home, visitors]).view(np.int64)),
                        pa.array(np.arange(len(home) + len(visitors)) < len(home)),
                    ],
                    names=["shard", "fingerprint", "home"],
                )

    return run


def _link(reach: int):
    def run(shard: pa.Table) -> pa.Table:
        points = shard.column("fingerprint").to_numpy().view(np.uint64)
        home = shard.column("home").to_numpy()
        a, b = spanning_links(points[home], points[~home], reach)
        return pa.table({"node": a.view(np.int64), "root": b.view(np.int64)})

    return run


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node of its component as ``root``; roots have no row.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour on to its larger ones, then to its smaller ones.  Both are
    aggregations and joins on nodes, so no component is gathered in one place,
    and each round is written, so a lost executor never replays the others.
    """
    star = F.xxhash64("node", "root").cast("decimal(20,0)")
    edges = stored(
        links.where("node != root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(star)).first()
        if now == state or now[0] == 0:
            return edges
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.where("root > node").join(least, "node")
        upper = larger.select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        least = upper.groupBy("node").agg(F.min("root").alias("least"))
        smaller = upper.join(least, "node")
        lower = smaller.select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root")
        edges = stored(lower.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, reach: int = 2) -> DataFrame:
    """One row per document with its fingerprint and the group it belongs to.

    Documents whose fingerprints differ in at most ``reach`` bits are linked,
    and groups hold all that links connect.  ``component_id`` is the group's
    smallest doc_id (null if it has none); groups may share it where ids are
    missing or repeat, so ``root``, a fingerprint of the group, tells them apart.
    Null and empty texts have fingerprint zero.  Columns: doc_id, fingerprint
    (signed 64-bit), component_id, text_hash, root; other columns of ``docs``
    are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", text_hash().alias("text_hash"))
    signed = stored(
        texts.mapInArrow(_fingerprints(shingle_words), "doc_id bigint, text_hash bigint, fingerprint bigint"), "simhash"
    )
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    total = distinct.count()
    # hashing draws about the wanted number, so half the bound leaves room; a sixteenth still gives a shard 512
    wanted = min(SAMPLE_FINGERPRINTS // 2, total // 16)
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, total))) < wanted)
    sample = np.array([r[0] for r in sample.select("fingerprint").collect()], np.int64).view(np.uint64)
    tree = fit_tree(np.sort(sample), max(1, min(-(-total // SHARD_FINGERPRINTS), SAMPLE_FINGERPRINTS // 16)))
    dealt = distinct.select("fingerprint").mapInArrow(_deal(tree, reach), "shard int, fingerprint bigint, home boolean")
    links = components(dealt.groupBy("shard").applyInArrow(_link(reach), "node bigint, root bigint"))
    grouped = distinct.join(links, distinct["fingerprint"] == links["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "root").select("fingerprint", "component_id", "root")
    return signed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash", "root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, reach: int = 2) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest doc_id."""
    found = near_duplicates(docs, shingle_words, reach)
    first = found.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))).alias("first")
    )
    return keep_rows(docs, first.select("first.doc_id", "first.text_hash"))
