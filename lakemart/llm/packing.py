"""Packing documents into training sequences of a fixed token count.

Shortest-pack-first over the length histogram: lengths are placed longest
first, each into the pack that is shortest so far and still has room.  Packs of
equal filling are handled as one pattern with a count, so the plan depends on
the number of distinct lengths, not on the number of documents.  The patterns
then meet the pieces by rank: the r-th piece of a length takes the r-th slot of
that length.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.cluster import ship_package, stored
from lakemart.llm.tokens import slices, word_encoder

PIECES_DDL = "task int, length int, rank_in_task bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary"


def packing_patterns(histogram: dict[int, int], room: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Plan the packs for {length: count}: a list of (packs, [(length, copies), ...]) patterns."""
    open_packs: dict[int, list] = defaultdict(list)  # by room left: (packs, filling)
    spaces: list[int] = []  # heap of the rooms left, largest first

    def put(space: int, packs: int, filling: list[tuple[int, int]]) -> None:
        if not open_packs[space]:
            heappush(spaces, -space)
        open_packs[space].append((packs, filling))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while spaces and not open_packs[-spaces[0]]:
                heappop(spaces)
            space = -spaces[0] if spaces else 0
            if space < length:  # no pack has room: open new ones and fill them with this length
                copies = room // length
                full, rest = divmod(left, copies)
                if full:
                    put(room - copies * length, full, [(length, copies)])
                if rest:
                    put(room - rest * length, 1, [(length, rest)])
                break
            packs, filling = open_packs[space].pop()
            used = min(packs, left)
            if packs > used:
                open_packs[space].append((packs - used, filling))
            put(space - length, used, _with_one(filling, length))
            left -= used
    return [pattern for group in open_packs.values() for pattern in group]


def _with_one(filling: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    if filling[-1][0] == length:
        return [*filling[:-1], (length, filling[-1][1] + 1)]
    return [*filling, (length, 1)]


def packing_slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Slots by (length, first rank): columns length, first_rank, packs, first_sequence, offset.

    The ranks from first_rank on fill one slot of each of ``packs`` sequences,
    then the next copy of the slot in the same sequences.
    """
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for packs, filling in patterns:
        offset = 0
        for length, copies in filling:
            rows.append((length, taken[length], packs, sequence, offset))
            taken[length] += packs * copies
            offset += length * copies
        sequence += packs
    slots = np.array(rows, np.int64).reshape(-1, 5)
    return slots[np.lexsort((slots[:, 1], slots[:, 0]))]


def _cut(tokenizer_file: str, end_id: int, room: int):
    def run(batches):
        encoder, task, ranks = word_encoder(tokenizer_file), TaskContext.get().partitionId(), np.zeros(room + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.encode(part.column("text"))
                ids, tokens = np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1
                first = np.cumsum(tokens) - tokens
                cuts = -(-tokens // room)  # pieces of each document: full ones, then the rest
                doc = np.repeat(np.arange(len(tokens)), cuts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * room
                length = np.minimum(tokens[doc] - start, room)
                begin = first[doc] + start
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(doc), task, np.int32)),
                        pa.array(length.astype(np.int32)),
                        pa.array(_count_up(length, ranks)),
                        part.column("doc_id").take(pa.array(doc)),
                        pa.array(start),
                        pa.array(tokens[doc]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begin, begin + length)], pa.binary()),
                    ],
                    names=["task", "length", "rank_in_task", "doc_id", "start", "doc_tokens", "ids"],
                )

    return run


def _count_up(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many equal lengths came before each one, ``seen`` included, which is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    first = np.searchsorted(ordered, ordered)
    ranks = np.empty(len(lengths), np.int64)
    ranks[order] = np.arange(len(lengths)) - first + seen[ordered]
    np.add.at(seen, lengths, 1)
    return ranks


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, room: int) -> DataFrame:
    """Encode ``text``, close each document with ``end_id`` and cut it into pieces of at most ``room`` tokens.

    A null or empty text is one piece holding the end id.  Each piece carries
    its ids (little-endian, 32 bits each) and its rank among equally long
    pieces of the same task.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    return rows.mapInArrow(_cut(tokenizer_file, end_id, room), PIECES_DDL)


def _place(slots: np.ndarray):
    keys = slots[:, 0] << 44 | slots[:, 1]

    def run(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            slot = slots[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            copy, pack = np.divmod(rank - slot[:, 1], slot[:, 2])
            kept = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(slot[:, 3] + pack), pa.array(slot[:, 4] + copy * length)],
                names=[*kept, "sequence_id", "offset"],
            )

    return run


def pack(pieces: DataFrame, room: int) -> DataFrame:
    """Give every stored piece a ``sequence_id`` and its ``offset`` there; other columns stay.

    ``pieces`` must read the same on every pass (a written table) and holds
    task, length (1 to ``room``) and rank_in_task.  The histogram has at most
    ``room`` rows and the plan grows with the number of distinct lengths only,
    so both fit the driver at any corpus size.  Ranks within a length come from
    per-task counts, so a length shared by many pieces is not gathered anywhere.
    """
    ship_package(pieces.sparkSession)
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    ranked = pieces.join(bases, ["length", "task"]).select(
        *[pieces[c] for c in pieces.columns if c not in ("task", "rank_in_task")],
        (F.col("_base") + pieces["rank_in_task"]).alias("_rank"),
    )
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank"]
    return ranked.mapInArrow(
        _place(packing_slots(packing_patterns(histogram, room))),
        ", ".join([*schema, "sequence_id bigint", "offset bigint"]),
    )


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, room: int = 4096) -> DataFrame:
    """Documents as packed pieces with their ids: length, doc_id, start, doc_tokens, ids, sequence_id, offset."""
    return pack(stored(token_pieces(docs, tokenizer_file, end_id, room), "token-pieces"), room)
