"""Encoding texts as vocabulary pieces with the best few segmentations, and decoding them.

A text is a lattice whose edges are the pieces of a SentencePiece vocabulary.
Forward Viterbi scores give, for every position, the best way to get there.
They are exact estimates for an A* search from the end backwards, which so
yields complete segmentations in the order of their scores.

No piece crosses from a word into a following space, and many pairs of
characters stand in no piece at all.  The lattice falls apart at such places
into stretches that are segmented on their own, each distinct one once.  The
best segmentations of a whole text change only the stretches that lose least.
"""

from __future__ import annotations

import functools
import heapq
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.cluster import ship_package
from lakemart.llm.tokens import slices

SPACE = "▁"
_MORE_SPACE = "￿"  # stands for a space after a space while texts are cut into stretches
_SPACE_AFTER = re.compile(r"(?:^|(?<= )) ")
_LONGEST_KEPT = 48
_FIRST_RANK = 100.0
_HEAD = struct.Struct("<dd").unpack_from

Segmentation = tuple[float, tuple[int, ...]]

SEGMENTED_DDL = (
    "doc_id bigint, ids binary, score double, "
    "alternatives array<struct<score:double,changes:array<struct<at:int,length:int,ids:array<int>>>>>"
)


class PieceLattice:
    """Keeps the best segmentation of stretches and their parts: its score, what the second best loses, its ids.

    Once more than ``capacity`` of either are kept, they are forgotten before the next texts.
    """

    def __init__(self, model_file: str, capacity: int = 100_000):
        self.kept: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():  # ranks of merges, which do not add up; by Zipf's law they tell frequencies
            scores = -np.log(_FIRST_RANK - scores)
        self.pieces = {model.id_to_piece(i): (i, score) for i, score in zip(plain, scores.tolist())}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("this vocabulary has pieces that cross from a word into a space")
        # the pieces as a tree of characters: what may follow, then score and ids if the way up to here is a piece
        self.tree: dict[str, list] = {}
        for piece, (i, score) in self.pieces.items():
            following = self.tree
            for character in piece:
                node = following.setdefault(character, [{}, None, None])
                following = node[0]
            node[1:] = score, (i,)
        self._number_tree()
        self.joined = {pair for piece in self.pieces for pair in zip(piece, piece[1:])}
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown, self.capacity = model.unk_id(), capacity
        self.unknown_score = min(score for _, score in self.pieces.values()) - 10
        spelt = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in self.pieces.items()}
        spelt |= {i: bytes([b]) for b, i in self.bytes.items()}
        parts = [spelt.get(i, b"") for i in ids]
        self.lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts, self.spelling = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(parts), np.uint8)

    def _number_tree(self) -> None:
        """The tree as arrays: steps from node to node, in the order of node and character, and each node's piece."""
        steps, ids, scores, nodes = [], [-1], [0.0], [(0, self.tree)]
        for number, following in nodes:
            for character, (after, score, own) in following.items():
                steps.append((number << 21 | ord(character), len(ids)))
                nodes.append((len(ids), after))
                ids.append(own[0] if own else -1)
                scores.append(score or 0.0)
        self.steps, self.reached = np.array(sorted(steps), np.int64).T.copy()
        self.node_ids, self.node_scores = np.array(ids), np.array(scores)

    def _edges(self, text: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """By end: (start, score, ids).  A character without a piece is spelt in bytes, or unknown."""
        edges: list[list] = [[] for _ in range(len(text) + 1)]
        for start in range(len(text)):
            following = self.tree
            for end, character in enumerate(text[start:], start + 1):
                node = following.get(character)
                if node is None:
                    break
                following, score, ids = node
                if ids:
                    edges[end].append((start, score, ids))
            if not edges[start + 1] or edges[start + 1][-1][0] != start:
                edges[start + 1].append((start, self.unknown_score, self._in_bytes(text[start])))
        return edges

    def _in_bytes(self, character: str) -> tuple[int, ...]:
        return tuple(self.bytes.get(b, self.unknown) for b in character.encode("utf-8", "replace"))

    def best(self, text: str, count: int) -> list[Segmentation]:
        """The ``count`` best segmentations of a stretch (all, if it has fewer); of ties, those found first."""
        edges, forward = self._edges(text), [0.0]
        for ways in edges[1:]:
            forward.append(max(forward[start] + score for start, score, _ in ways))
        # estimate, place, order of arrival, score behind the place, and the steps taken so far as linked pairs
        agenda: list[tuple] = [(-round(forward[-1], 6), len(text), 0, 0.0, None)]
        found: list[Segmentation] = []
        arrived = 0
        while agenda and len(found) < count:
            _, at, _, behind, steps = heapq.heappop(agenda)
            if not at:
                ids: list[int] = []
                while steps:
                    own, steps = steps
                    ids += own
                found.append((behind, tuple(ids)))
                continue
            for start, score, own in edges[at]:
                arrived += 1
                # rounded, so that of ways that are equally good the one nearest its end is followed first
                estimate = -round(forward[start] + behind + score, 6)
                heapq.heappush(agenda, (estimate, start, arrived, behind + score, (own, steps)))
        return found

    def _best_and_loss(self, text: str) -> bytes:
        """The best segmentation, and how much the second best loses against it.

        One pass keeps, for every position, the scores of the best two ways to get there.
        """
        size, tree = len(text), self.tree
        first, second = [0.0] + [-np.inf] * size, [-np.inf] * (size + 1)
        origin, taken = [0] * (size + 1), [()] * (size + 1)
        for start in range(size):
            best, next_best, following, end = first[start], second[start], tree, start
            for character in text[start:]:
                node = following.get(character)
                if node is None:
                    break
                end += 1
                following, score, own = node
                if own is None:
                    continue
                score, so_far = best + score, first[end]
                if score > so_far:
                    other = next_best + node[1]
                    second[end] = so_far if so_far > other else other
                    first[end], origin[end], taken[end] = score, start, own
                elif score > second[end]:
                    second[end] = score
            if text[start] not in tree or tree[text[start]][2] is None:
                end, score = start + 1, best + self.unknown_score
                if score > first[end]:
                    second[end] = max(first[end], next_best + self.unknown_score)
                    first[end], origin[end], taken[end] = score, start, self._in_bytes(text[start])
                elif score > second[end]:
                    second[end] = score
        ids, at = [], size
        while at:
            ids.append(taken[at])
            at = origin[at]
        flat = [i for own in reversed(ids) for i in own]
        return struct.pack(f"<dd{len(flat)}I", first[size], first[size] - second[size], *flat)

    def _all_best(self, texts: list[str]) -> dict[str, bytes]:
        """What ``_best_and_loss`` gives for each text, for many short ones at a time."""
        short = [t for t in texts if len(t) <= _LONGEST_KEPT]
        found = {t: self._best_and_loss(t) for t in texts if len(t) > _LONGEST_KEPT}
        if not short:
            return found
        characters = np.frombuffer("".join(short).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, short), np.int64, len(short))
        owner = np.repeat(np.arange(len(short)), sizes)
        begins = np.cumsum(sizes) - sizes
        place = np.arange(len(characters)) - begins[owner]
        # all pieces from all places, one character further at a time
        at, node, edges, length = np.arange(len(characters)), np.zeros(len(characters), np.int64), [], 0
        spelt = np.zeros(len(characters), bool)
        while len(at):
            step = node << 21 | characters[at + length]
            k = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[k] == step
            at, node, length = at[known], self.reached[k[known]], length + 1
            piece = self.node_ids[node] >= 0
            if length == 1:
                spelt[at[piece]] = True
            edges.append((at[piece], node[piece], np.full(piece.sum(), length)))
            more = place[at] + length < sizes[owner[at]]
            at, node = at[more], node[more]
        start, node, length = map(np.concatenate, zip(*edges))
        order = np.argsort(place[start] * 1024 + length, kind="stable")
        start, node, length = start[order], node[order], length[order]
        turns = np.flatnonzero(np.diff(place[start] * 1024 + length)) + 1
        # every text has one slot more than characters; each turn takes one place and length in all texts
        source, score = start + owner[start], self.node_scores[node]
        first, second = np.full((2, len(characters) + len(short)), -np.inf)
        first[begins + np.arange(len(short))] = 0.0
        taken, back = np.zeros((2, len(first)), np.int64)
        for a, b in zip([0, *turns.tolist()], [*turns.tolist(), len(start)]):
            if a == b:
                continue
            here, there = source[a:b], source[a:b] + length[a]
            new, other, so_far = first[here] + score[a:b], second[here] + score[a:b], first[there]
            better = new > so_far
            second[there] = np.where(better, np.maximum(so_far, other), np.maximum(second[there], new))
            won = there[better]
            first[won], taken[won], back[won] = new[better], node[a:b][better], length[a]
        whole = np.ones(len(short), bool)
        whole[owner[~spelt]] = False  # these hold characters without a piece
        found |= {short[k]: self._best_and_loss(short[k]) for k in np.flatnonzero(~whole).tolist()}
        texts_left = np.flatnonzero(whole)
        begin = begins[texts_left] + texts_left
        end = begin + sizes[texts_left]
        counts, slot, walked = np.zeros(len(texts_left), np.int64), end.copy(), []
        left = np.arange(len(texts_left))
        while len(left):
            walked.append((left, counts[left], self.node_ids[taken[slot[left]]]))
            slot[left] -= back[slot[left]]
            counts[left] += 1
            left = left[slot[left] > begin[left]]
        ends = np.cumsum(counts + 4)
        packed = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint32)
        heads = np.stack([first[end], first[end] - second[end]], axis=1).view(np.uint32)
        packed[(ends - counts - 4)[:, None] + np.arange(4)] = heads
        for texts_at, steps_back, ids in walked:
            packed[ends[texts_at] - 1 - steps_back] = ids
        data, bounds = packed.tobytes(), (4 * ends).tolist()
        return found | {short[k]: data[a:b] for k, a, b in zip(texts_left.tolist(), [0, *bounds], bounds)}

    def parts(self, text: str) -> list[str]:
        """Cut a stretch where no piece holds both neighbours."""
        cuts = [k for k, pair in enumerate(zip(text, text[1:]), 1) if pair not in self.joined]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def _stretches(self, stretches: list[str]) -> list[bytes]:
        for kept in (self.words, self.kept):
            if len(kept) > self.capacity:
                kept.clear()
        cut = {s: self.parts(SPACE + s.replace(_MORE_SPACE, SPACE)) for s in stretches if s not in self.words}
        new = list({part for parts in cut.values() for part in parts if part not in self.kept})
        self.kept |= self._all_best(new)
        for stretch, parts in cut.items():
            found = [self.kept[part] for part in parts]
            if len(found) > 1:
                scores, losses = zip(*[_HEAD(f) for f in found])
                found = [struct.pack("<dd", sum(scores), min(losses)) + b"".join([f[16:] for f in found])]
            self.words[stretch] = found[0]
        out = [self.words[s] for s in stretches]
        for kept, added in ((self.words, cut), (self.kept, new)):
            for text in added:
                if len(text) > _LONGEST_KEPT:
                    del kept[text]
        return out

    def _others(self, stretch: str, chosen: tuple[int, ...], count: int) -> list[Segmentation]:
        """The best segmentations of a stretch after the chosen one."""
        ways = self.best(SPACE + stretch.replace(_MORE_SPACE, SPACE), count)
        return [way for way in ways if way[1] != chosen][: count - 1]

    def encode(self, texts: pa.Array, count: int) -> list[tuple[np.ndarray, float, list]]:
        """Per text the ids and score of its best segmentation, and how the next best ones differ from it."""
        # a text begins as after a space, so a space at its start is one more
        marked = [_SPACE_AFTER.sub(_MORE_SPACE, t) if "  " in t or t[:1] == " " else t for t in texts.fill_null("").to_pylist()]
        words = pc.split_pattern(pa.array(marked, pa.string()), " ")
        distinct = words.flatten().dictionary_encode()
        stretches, codes = distinct.dictionary.to_numpy(zero_copy_only=False), distinct.indices.to_numpy()
        parts = self._stretches(stretches.tolist())
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4 - 4
        pool = np.frombuffer(b"".join(parts), np.uint32)
        starts = np.cumsum(lengths + 4) - lengths
        scores, losses = pool[starts[:, None] + np.arange(-4, 0)].copy().view("<f8").T
        out = []
        bounds = words.offsets.to_numpy()
        for a, b, text in zip(bounds, bounds[1:], marked):
            if not text:
                out.append((np.zeros(0, np.uint32), 0.0, []))
                continue
            own = codes[a:b]
            taken = lengths[own]
            ends = np.cumsum(taken)
            ids = pool[np.repeat(starts[own] - ends + taken, taken) + np.arange(ends[-1])]
            score = float(scores[own].sum())
            weakest = np.argsort(losses[own], kind="stable")[: count - 1] if b - a > count else np.arange(b - a)
            choices = [(0.0, ())]
            for k in sorted(weakest.tolist()):
                first, size = int(ends[k] - taken[k]), int(taken[k])
                ways = self._others(stretches[own[k]], tuple(ids[first : first + size].tolist()), count)
                change = [(scores[own[k]] - s, ((first, size, i),)) for s, i in ways]
                mixed = choices + [(x + y, c + d) for x, c in choices for y, d in change]
                choices = heapq.nsmallest(count, mixed, key=lambda way: way[0])
            out.append((ids, score, [(score - loss, changes) for loss, changes in choices[1:]]))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return ""
        spelt = self.spelling[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])]
        return spelt.tobytes().decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=1)
def piece_lattice(model_file: str) -> PieceLattice:
    """The lattice of this worker process, kept between tasks."""
    return PieceLattice(model_file)


def _segmented(model_file: str, count: int):
    names = [column.split()[0] for column in ("doc_id", "ids", "score", "alternatives")]
    change = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
    other = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def run(batches):
        lattice = piece_lattice(model_file)
        for batch in batches:
            for part in slices(batch, "text", most_bytes=4 << 20):
                rows = lattice.encode(part.column("text"), count)
                others = [
                    [
                        {"score": s, "changes": [dict(zip(("at", "length", "ids"), c)) for c in changes]}
                        for s, changes in row[2]
                    ]
                    for row in rows
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([r[0].tobytes() for r in rows], pa.binary()),
                        pa.array([r[1] for r in rows], pa.float64()),
                        pa.array(others, other),
                    ],
                    names=names,
                )

    return run


def segment_texts(docs: DataFrame, model_file: str, count: int = 3) -> DataFrame:
    """The ``count`` best segmentations of every text.

    ``ids`` (little-endian, 32 bits each) and ``score`` belong to the best one.
    ``alternatives`` holds the next best with their scores, each as the
    stretches of ``ids`` it replaces: from ``at``, ``length`` ids give way to
    others.  A null or empty text has no ids and no alternatives; of equally good
    segmentations, those the search finds first are taken, always the same ones.

    The pieces' scores are taken as log frequencies.  A vocabulary made for pair
    merging has ranks instead, which are turned into such by Zipf's law, so its
    ids can differ from those an encoder gets by merging pairs.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _segmented(model_file, count), SEGMENTED_DDL
    )


def _decoded(model_file: str):
    def run(batches):
        lattice = piece_lattice(model_file)
        for batch in batches:
            texts = [lattice.decode(np.frombuffer(i.as_py() or b"", np.uint32)) for i in batch.column("ids")]
            kept = [batch.column(c) for c in batch.schema.names if c != "ids"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(texts, pa.string())], names=[*(c for c in batch.schema.names if c != "ids"), "text"]
            )

    return run


def decode_texts(segmented: DataFrame, model_file: str) -> DataFrame:
    """Replace ``ids`` by the ``text`` they spell; other columns stay."""
    ship_package(segmented.sparkSession)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in segmented.schema if f.name != "ids"]
    return segmented.mapInArrow(_decoded(model_file), ", ".join([*kept, "text string"]))
