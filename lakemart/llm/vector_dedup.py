"""Near duplicates among embeddings, found with product quantisation.

A coarse quantiser deals all vectors out to inverted lists.  What a vector
differs by from the centre of its list is kept as one short code for each
subspace.  A vector is compared with a list by looking its distances to the
codes up in a table, and only pairs that these distances leave possible get
their exact cosine.  The error of every code is stored, so the look-up never
loses a pair.

A pair whose vectors lie in two lists is met in the one with the lower number:
the other vector visits all lists whose border it lies close to.

Unit vectors within half the linking distance of a centre are all linked to
each other.  They are counted, not compared, so a group of copies costs work in
proportion to its size.  Lists are cut into blocks and their visitors into
slices, which bounds what one task holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.cluster import ship_package, stored
from lakemart.llm.near_dedup import components

SAMPLE_VECTORS = 1 << 15  # the quantisers are fitted to so many; every vector is indexed
LIST_VECTORS = 1 << 10
MOST_LISTS = 1 << 12
_SUBSPACES = 8
_CODES = 256
_DENSE_SAMPLE = 1 << 12
_DENSE_SHARE = 128  # a group with one in so many vectors gets a centre of its own
_BLOCK, _SLICE = 1 << 12, 1 << 14
_ROWS = 1 << 10
_SLACK = 1e-9

PLACED_DDL = (
    "row bigint, vec_id bigint, list int, core boolean, visits array<int>, codes binary, error double, vector binary"
)


def unit_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length one, padded with zeros to ``width``, and which rows are usable."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null component becomes NaN
    owner = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), width))
    out[owner, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    largest = np.abs(out).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    out[~good] = 0
    out[good] /= largest[good, None]  # squares of very large or small components would leave the range of doubles
    out[good] /= np.linalg.norm(out[good], axis=1)[:, None]
    return out, good


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    found = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.maximum(found, 0)


def _cluster(points: np.ndarray, count: int, rounds: int = 8, fixed: int = 0, start: np.ndarray | None = None):
    """Centres by k-means; the first ``fixed`` of ``start`` stay where they are."""
    pick = np.random.default_rng(0).permutation(len(points))[:count]
    centres = points[pick] if start is None else np.concatenate([start, points[pick]])
    for _ in range(rounds):
        nearest = np.concatenate([_squares(points[i : i + 4096], centres).argmin(axis=1) for i in range(0, len(points), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        moved = sizes > 0
        moved[:fixed] = False
        centres[moved] = sums[moved] / sizes[moved, None]
    return centres


def _dense_centres(sample: np.ndarray, radius: float) -> np.ndarray:
    """Centres of groups that hold a large share of all vectors."""
    part = sample[:_DENSE_SAMPLE]
    close = _squares(part, part) <= radius**2
    centres, least = [], max(8, len(part) // _DENSE_SHARE)
    while len(part) and (sizes := close.sum(axis=1)).max() >= least:
        members = close[sizes.argmax()].copy()
        centres.append(part[members].mean(axis=0))
        close[members] = False
        close[:, members] = False
    return np.array(centres).reshape(-1, sample.shape[1])


@dataclass
class Quantiser:
    """Centres of the lists, and for each subspace the codes of what vectors differ by from their centre."""

    centres: np.ndarray
    codebooks: np.ndarray  # subspace, code, component
    radius: float  # unit vectors at most this far apart are linked
    margin: float  # how far behind a border a vector still visits the other list

    def _parts(self, differences: np.ndarray) -> np.ndarray:
        """Differences cut into subspaces: subspace, row, component."""
        count, _, width = self.codebooks.shape
        padded = np.pad(differences, ((0, 0), (0, count * width - differences.shape[1])))
        return padded.reshape(len(differences), count, width).transpose(1, 0, 2)

    def place(self, vectors: np.ndarray):
        """Per vector: its list, whether it lies in the list's core, the lists it visits, its codes and their error."""
        squares = _squares(vectors, self.centres)
        home = squares.argmin(axis=1)
        least = squares[np.arange(len(vectors)), home]
        gaps = np.sqrt(_squares(self.centres, self.centres))[home]
        near = squares - least[:, None] <= 2 * self.margin * gaps
        near &= np.arange(len(self.centres)) < home[:, None]
        parts = self._parts(vectors - self.centres[home])
        codes = np.stack([_squares(p, book).argmin(axis=1) for p, book in zip(parts, self.codebooks)], axis=1)
        coded = np.stack([book[c] for book, c in zip(self.codebooks, codes.T)])
        error = np.sqrt(((parts - coded) ** 2).sum(axis=(0, 2)))
        core = np.sqrt(((vectors - self.centres[home]) ** 2).sum(axis=1)) <= self.radius / 2 - _SLACK
        return home, core, [np.flatnonzero(n) for n in near], codes.astype(np.uint8), error

    def possible(self, centre: int, codes: np.ndarray, error: np.ndarray, visitors: np.ndarray) -> np.ndarray:
        """Which (visitor, vector of the list) pairs may be within the radius, by table look-ups."""
        total = np.zeros((len(visitors), len(codes)), np.float32)
        for part, book, code in zip(self._parts(visitors - self.centres[centre]), self.codebooks, codes.T):
            total += _squares(part, book).astype(np.float32)[:, code]
        return np.sqrt(total) <= (self.radius + error + 1e-3).astype(np.float32)


def fit_quantiser(sample: np.ndarray, lists: int, least_cosine: float) -> Quantiser:
    """Fit lists and codes to a sample of unit vectors.

    Along the line between two centres, linked vectors differ by about
    ``radius / sqrt(dimensions)``; the margin is two and a half times that.
    """
    radius = float(np.sqrt(2 - 2 * least_cosine))
    width = max(1, sample.shape[1])
    if not len(sample):
        sample = np.zeros((1, width))
    dense = _dense_centres(sample, radius)
    rest = sample[(_squares(sample, dense) > radius**2).all(axis=1)] if len(dense) else sample
    centres = _cluster(rest if len(rest) else sample, lists, fixed=len(dense), start=dense)
    home = np.concatenate([_squares(sample[i : i + 4096], centres).argmin(axis=1) for i in range(0, len(sample), 4096)])
    empty = np.zeros((_SUBSPACES, 1, -(-width // _SUBSPACES)))
    model = Quantiser(centres, empty, radius, radius * min(1.0, 2.5 / np.sqrt(width)))
    books = [_cluster(part, _CODES) for part in model._parts(sample - centres[home])]
    model.codebooks = np.stack(books)
    return model


def _place(model, width: int):
    def run(batches):
        for large in batches:
            for at in range(0, large.num_rows, _ROWS):
                batch = large.slice(at, _ROWS)
                vectors, good = unit_vectors(batch.column("embedding"), width)
                home, core, visits, codes, error = model.value.place(vectors)
                columns = [
                    pa.array(np.where(good, home, -1), pa.int32()),
                    pa.array(core & good),
                    pa.array([v if g else [] for v, g in zip(visits, good)], pa.list_(pa.int32())),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array(error),
                    pa.array([v.tobytes() for v in vectors], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("vec_id"), *columns],
                    names=["row", "vec_id", "list", "core", "visits", "codes", "error", "vector"],
                )

    return run


def spanning_links(a: np.ndarray, b: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Join the groups that pairs (a, b) connect; ``state`` holds each point's group, named by its smallest point."""
    while (apart := state[a] != state[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(state, np.maximum(state[a], state[b]), np.minimum(state[a], state[b]))
        while (state[state] != state).any():
            state = state[state]
    return state


def _compare(model, least_cosine: float):
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        at_home = group.column("home").to_numpy()
        rows = group.column("row").to_numpy()
        core = group.column("core").to_numpy()
        inner = group.column("inner").to_numpy()
        vectors = np.frombuffer(b"".join(group.column("vector").to_pylist())).reshape(len(rows), -1)
        homes, guests = np.flatnonzero(at_home), np.flatnonzero(~at_home)
        codes = np.frombuffer(b"".join(group.column("codes").to_pylist()), np.uint8).reshape(len(rows), -1)[homes]
        error = group.column("error").to_numpy()[homes]
        links = np.zeros(len(rows), np.int64)
        state = np.arange(len(rows))
        for at in range(0, len(guests) if len(homes) else 0, _ROWS):
            some = guests[at : at + _ROWS]
            possible = model.value.possible(key[0].as_py(), codes, error, vectors[some])
            # two vectors of one list are both at home and both guests, unless one lies in the core
            possible &= ~inner[some, None] | core[homes] | (rows[some, None] > rows[homes])
            i, j = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
            if not len(i):
                continue
            linked = vectors[some[i]] @ vectors[homes[j]].T >= least_cosine
            linked &= possible[np.ix_(i, j)]
            links[some[i]] += linked.sum(axis=1)
            links[homes[j]] += linked.sum(axis=0)
            a, b = np.nonzero(linked)
            state = spanning_links(some[i][a], homes[j][b], state)
        touched = np.flatnonzero(links)
        return pa.table({"node": rows[touched], "root": rows[state[touched]], "links": links[touched]})

    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors with a cosine of at least ``least_cosine`` (in double precision) are
    linked.  ``n_links`` counts the others a vector is linked to, and
    ``component_id`` is the smallest vec_id that links lead to, its own included;
    ``kept`` marks the vector of that id.  Vectors that are null, empty or zero,
    or hold null or non-finite components, link with nothing and are kept; of two
    lengths, the shorter vector counts as ending in zeros.  Repeated rows link
    with each other.  No pair below the limit is linked.  A pair in two lists can
    be missed if it lies unusually far across their border.  Columns other than
    vec_id and embedding are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    source = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    total, width = source.agg(F.count("embedding"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    width = max(1, width)
    chosen = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(max(1, total))) < SAMPLE_VECTORS * 9 // 10
    sample = source.where(F.col("embedding").isNotNull() & chosen).select("embedding").limit(SAMPLE_VECTORS).toArrow()
    points, good = unit_vectors(sample.column("embedding").combine_chunks(), width)
    lists = min(MOST_LISTS, max(1, total // LIST_VECTORS))
    model = spark.sparkContext.broadcast(fit_quantiser(points[good], lists, least_cosine))

    numbered = source.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding")
    placed = stored(numbered.mapInArrow(_place(model, width), PLACED_DDL), "placed-vectors")
    usable = placed.where("list >= 0")
    # vectors of a list outside its core meet all others of the list, as guests do
    guests = usable.withColumn("at", F.explode(F.concat("visits", F.when(F.col("core"), F.array().cast("array<int>")).otherwise(F.array("list")))))
    homes = usable.groupBy("list").agg(
        F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"),
        F.count(F.when(F.col("core"), 1)).alias("cores"),
        F.min(F.when(F.col("core"), F.col("row"))).alias("first_core"),
    )
    visitors = guests.groupBy("at").agg(F.ceil(F.count(F.lit(1)) / _SLICE).alias("slices"))
    sizes = stored(homes.join(visitors, homes["list"] == visitors["at"], "left").drop("at"), "list-sizes")

    spread = F.xxhash64("row")
    columns = ["row", "core", "codes", "error", "vector"]

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    met = sizes.where("slices > 0").withColumnRenamed("list", "at")
    own = usable.join(met, usable["list"] == met["at"]).select(
        "at", F.pmod(spread, "blocks").alias("block"), every("slices").alias("slice"), F.lit(True).alias("home"), F.lit(True).alias("inner"), *columns
    )
    other = guests.join(met, "at").select(
        "at", every("blocks").alias("block"), F.pmod(spread, "slices").alias("slice"),
        F.lit(False).alias("home"), (F.col("at") == F.col("list")).alias("inner"), *columns,
    )
    compared = own.unionByName(other).groupBy("at", "block", "slice").applyInArrow(
        _compare(model, least_cosine), "node bigint, root bigint, links bigint"
    )
    found = stored(compared, "vector-links")

    core_links = usable.where("core").join(sizes.select("list", "first_core"), "list").select(
        F.col("row").alias("node"), F.col("first_core").alias("root")
    )
    roots = components(found.select("node", "root").unionByName(core_links))
    counts = found.groupBy("node").agg(F.sum("links").alias("links")).withColumnRenamed("node", "row")
    grouped = (
        placed.select("row", "vec_id", "list", "core")
        .join(counts, "row", "left")
        .join(roots.select(F.col("node").alias("row"), "root"), "row", "left")
        .join(sizes.select("list", "cores"), "list", "left")
        .withColumn("root", F.coalesce("root", "row"))
    )
    grouped = stored(grouped, "vector-groups")
    smallest = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return grouped.join(smallest, "root").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.when(F.col("core"), F.col("cores") - 1).otherwise(0)).alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
