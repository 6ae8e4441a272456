"""Repair of the turn structure of conversations, with the cheapest edits and a record of them.

A sound conversation is empty, or has pairs of a user turn and an assistant
turn, perhaps after one system turn.  Every conversation is read once, turn by
turn.  For each state it can be in, the cheapest edits so far are kept as a path
of linked nodes, so the paths share their beginnings.  Every node knows its
ancestors 1, 2, 4, ... steps back and a rolling hash of its path.  Where two
paths cost the same, a search over these finds where they part, and the letters
after that decide.

Texts are never held: each path carries the running digest of the conversation
it leads to.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.cluster import ship_package

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
SPACES = " \t\n\x0b\f\r"

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REPORT_DDL = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)

# States of a repaired conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_BEFORE = {_USER: (_EMPTY, _SYSTEM, _ASSISTANT), _ASSISTANT: (_USER,)}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
# Going on from one state (row) never costs more than going on from another (column) plus so much.
_DETOUR = ((0, 0, 3, 0), (10, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003
_NODES = 1 << 16


class EditPaths:
    """Paths of edits that share their beginnings; a path is named by its last node."""

    def __init__(self):
        self.settled: list[str] = []  # what all paths start with, no longer kept as nodes
        self.limit = _NODES
        self._clear()

    def _clear(self):
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.above: list[list[int]] = [[]]  # ancestors 1, 2, 4, ... steps back

    def add(self, path: int, letter: str) -> int:
        above, step, depths = [path], 0, self.depths
        while step < len(self.above[above[step]]):
            above.append(self.above[above[step]][step])
            step += 1
        self.letters.append(letter)
        depths.append(depths[path] + 1)
        self.hashes.append((self.hashes[path] * _BASE + ord(letter)) % _MODULUS)
        self.above.append(above)
        return len(depths) - 1

    def _cut(self, path: int, depth: int) -> int:
        """The path's beginning of ``depth`` letters."""
        while rest := self.depths[path] - depth:
            path = self.above[path][rest.bit_length() - 1]
        return path

    def _parting(self, a: int, b: int, names) -> tuple[int, int]:
        """The first nodes of two paths of one length whose ``names`` differ."""
        for step in reversed(range(len(self.above[a]))):
            if step < len(self.above[a]) and names(self.above[a][step]) != names(self.above[b][step]):
                a, b = self.above[a][step], self.above[b][step]
        return a, b

    def before(self, a: int, b: int) -> bool:
        """Whether the letters of path ``a`` come before those of ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._cut(a, depth), self._cut(b, depth)
        differ = self.hashes[x] != self.hashes[y]
        if differ:
            x, y = self._parting(x, y, self.hashes.__getitem__)
        found = (x, y) if differ else None
        while x != y:  # equal hashes may still hide a difference further up
            if self.letters[x] != self.letters[y]:
                found = x, y
            x, y = self.above[x][0], self.above[y][0]
        return self.letters[found[0]] < self.letters[found[1]] if found else self.depths[a] < self.depths[b]

    def text(self, path: int) -> str:
        return "".join(self.settled) + "".join(self._since(path, 0))

    def _since(self, path: int, top: int) -> list[str]:
        letters = []
        while path != top:
            letters.append(self.letters[path])
            path = self.above[path][0]
        return letters[::-1]

    def shrink(self, paths: list[int | None]) -> list[int | None]:
        """Forget all nodes but those of ``paths``, once there are many; returns the paths' new names."""
        if len(self.depths) < self.limit:
            return paths
        live = [p for p in paths if p is not None]
        depth = min(self.depths[p] for p in live)
        shared = self._cut(live[0], depth)
        for path in live[1:]:
            other = self._cut(path, self.depths[shared])
            if shared != other:
                shared = self.above[self._parting(shared, other, int)[0]][0]
        self.settled.append("".join(self._since(shared, 0)))
        kept = [None if p is None else self._since(p, shared) for p in paths]
        self._clear()
        children: dict[tuple[int, str], int] = {}
        renamed = []
        for letters in kept:
            node = None if letters is None else 0
            for letter in letters or ():
                if (node, letter) not in children:
                    children[node, letter] = self.add(node, letter)
                node = children[node, letter]
            renamed.append(node)
        self.limit = max(_NODES, 2 * len(self.depths))
        return renamed


class Repair:
    """The cheapest repair of one conversation, fed turn by turn."""

    def __init__(self):
        self.paths = EditPaths()
        self.costs: list[int | None] = [0, None, None, None]
        self.ends: list[int | None] = [0, None, None, None]
        self.digests = [None] * 4  # of the repaired turns so far, per state
        self._insert()

    def _choose(self, ways: list[tuple[int, int, str]]) -> tuple[int, int, str, int]:
        """The cheapest of (cost, state before, letter), the first by letters among equals, and its path."""
        least = min(ways)[0]
        best = None
        for cost, state, letter in ways:
            if cost == least:
                path = self.paths.add(self.ends[state], letter)
                if best is None or self.paths.before(path, best[3]):
                    best = cost, state, letter, path
        return best

    def _digest(self, state: int, role: str, text: str):
        before = self.digests[state]
        digest = before.copy() if before else hashlib.sha256()
        digest.update(f"{chr(10) if before else ''}{role}:{text}".encode())
        return digest

    def _insert(self):
        """Consider empty turns at this place."""
        for state in (_USER, _ASSISTANT):
            ways = [(self.costs[s] + COSTS[INSERT], s, INSERT) for s in _BEFORE[state] if self.costs[s] is not None]
            if not ways or self.costs[state] is not None and self.costs[state] < min(ways)[0]:
                continue
            cost, before, _, path = self._choose(ways)
            if cost == self.costs[state] and not self.paths.before(path, self.ends[state]):
                continue
            self.costs[state], self.ends[state] = cost, path
            self.digests[state] = self._digest(before, _ROLES[state], "")

    def _forget(self):
        """Drop states that can no longer lead to the cheapest repair."""
        known = [s for s in range(4) if self.costs[s] is not None]
        best = min(known, key=self.costs.__getitem__)
        for state in known:
            if self.costs[state] > self.costs[best] + _DETOUR[best][state]:
                self.costs[state] = self.ends[state] = self.digests[state] = None

    def turn(self, role: str, text: str, fault: str | None):
        """Take in the next turn; a blank or repeated one has to go."""
        costs, extra = self.costs, TRUNCATED_COST if fault == TRUNCATED else 0
        new_costs, new_ends, new_digests = [None] * 4, [None] * 4, [None] * 4
        for state in range(4):
            ways = [] if costs[state] is None else [(costs[state] + COSTS[DELETE], state, DELETE)]
            if fault not in (BLANK, DUPLICATE):
                if state == _SYSTEM:
                    if role[:1] == "s" and costs[_EMPTY] is not None:
                        ways.append((costs[_EMPTY] + extra, _EMPTY, KEEP))
                elif state != _EMPTY:
                    edit = KEEP if role[:1] == _ROLES[state][0] else REROLE
                    ways += [(costs[s] + extra + COSTS[edit], s, edit) for s in _BEFORE[state] if costs[s] is not None]
            if ways:
                new_costs[state], before, edit, new_ends[state] = self._choose(ways)
                if edit == DELETE:
                    new_digests[state] = self.digests[before]
                else:
                    new_digests[state] = self._digest(before, role if edit == KEEP else _ROLES[state], text)
        self.costs, self.ends, self.digests = new_costs, new_ends, new_digests
        self._insert()
        self._forget()
        self.ends = self.paths.shrink(self.ends)

    def result(self) -> tuple[int, str, str]:
        """Cost, edits, and SHA-256 of the repaired turns."""
        whole = [s for s in (_EMPTY, _ASSISTANT) if self.costs[s] is not None]
        if len(whole) == 2 and self.costs[_EMPTY] == self.costs[_ASSISTANT]:
            best = whole[self.paths.before(self.ends[_ASSISTANT], self.ends[_EMPTY])]
        else:
            best = min(whole, key=self.costs.__getitem__)
        digest = self.digests[best] or hashlib.sha256()
        return self.costs[best], self.paths.text(self.ends[best]), digest.hexdigest()


class _Report:
    """What is told about one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.repair = Repair()
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = self.turns = 0
        self.initial = self.first = self.last = None

    def take(self, turn: int | None, role: str, text: str, fault: str | None):
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        self.repair.turn(role, text, fault)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, *self.repair.result())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    numbers = pa.int64()
    kinds = [*[numbers] * 7, pa.string(), pa.string()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    names = [field.split()[0] for field in REPORT_DDL.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _reports(batches):
    current, done = None, []
    for batch in batches:
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.row())
                current = _Report(conv_id)
            current.take(*turn)
        yield _batch(done)
        done = []
    if current:
        yield _batch([current.row()])


def _first_fault(earlier: Column) -> Column:
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    return (
        F.when(ending == "", BLANK).when(earlier, DUPLICATE).when(~ending.isin(".", "!", "?"), TRUNCATED)
    )


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns as they are repaired: conv_id, turn, role, text."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(*[F.col(c).cast("bigint").alias(c) for c in ("conv_id", "turn")], *text)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and a digest of the repaired turns.

    Turns (conv_id, turn, role, text) are taken by turn, those without one first,
    then by role and text; a null role or text counts as one space, and rows
    without a conv_id form one conversation.  Other columns are not read.  The
    first fault of a turn counts: ``blank`` (white space only), ``duplicate``
    (role and text occurred before) or ``truncated`` (ends without ``.``, ``!``
    or ``?``).  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose
    roles may not follow each other.

    ``audit`` has one letter per edit, in order: K keeps a turn (cost 0), R gives
    it the role user or assistant (3), D deletes it (4), I inserts an empty turn
    (3).  Blank and repeated turns have to go; a truncated turn that stays costs 3
    more.  Of repairs that cost the same, the one with the alphabetically first
    audit is taken.  ``repaired_sha256`` is the SHA-256 of the repaired turns as
    ``role:text`` lines.

    All turns of a conversation pass through one task, as its digest needs them
    in order, but they are streamed, not gathered.
    """
    ship_package(turns.sparkSession)
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = _ordered(turns).repartition("conv_id")
    marked = rows.withColumn("copy", F.row_number().over(seen)).withColumn("fault", _first_fault(F.col("copy") > 1))
    in_order = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
    return in_order.drop("copy").mapInArrow(_reports, REPORT_DDL)


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role, text and the edit behind each turn.

    ``reports`` come from ``repair_conversations`` over the same turns.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = _ordered(turns).withColumn("source", F.row_number().over(order)).drop("turn")
    edits = reports.where("audit != ''").select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit"))
    so_far = Window.partitionBy("conv_id").orderBy("at")
    placed = edits.where("edit != ''").select(
        "conv_id",
        "edit",
        F.when(F.col("edit") != INSERT, F.count(F.when(F.col("edit") != INSERT, 1)).over(so_far)).alias("source"),
        F.count(F.when(F.col("edit") != DELETE, 1)).over(so_far).alias("place"),
        F.count(F.when(F.col("edit") != DELETE, 1)).over(Window.partitionBy("conv_id")).alias("length"),
    ).where(F.col("edit") != DELETE)
    joined = placed.alias("e").join(
        rows.alias("r"), F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.source") == F.col("r.source")), "left"
    )
    given = F.when((F.col("place") + F.col("length")) % 2 == 1, "user").otherwise("assistant")
    return joined.select(
        "e.conv_id",
        (F.col("place") - 1).alias("place"),
        F.when(F.col("edit") == KEEP, F.col("r.role")).otherwise(given).alias("role"),
        F.coalesce("r.text", F.lit("")).alias("text"),
        "edit",
    )
