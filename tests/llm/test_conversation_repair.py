"""Conversation repair against a search over all edits of short conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from lakemart.llm import conversation_repair
from lakemart.llm.conversation_repair import EditPaths, Repair, repair_conversations, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def cheapest(rows):
    """Try every edit of (role, text, fault) rows, with up to two inserted turns at each place."""
    found = []

    def go(i, out, cost, audit, inserted):
        last = out[-1][0][:1] if out else ""
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        role = {"u": "user", "a": "assistant"}[following]
        if inserted < 2:
            go(i, [*out, (role, "")], cost + 3, audit + "I", inserted + 1)
        if i == len(rows):
            if last in ("", "a"):
                found.append((cost, audit, "\n".join(f"{r}:{t}" for r, t in out)))
            return
        name, text, fault = rows[i]
        go(i + 1, out, cost + 4, audit + "D", 0)
        if fault in ("blank", "duplicate"):
            return
        extra = 3 if fault else 0
        if name[:1] == following or name[:1] == "s" and not out:
            go(i + 1, [*out, (name, text)], cost + extra, audit + "K", 0)
        go(i + 1, [*out, (role, text)], cost + extra + 3, audit + "R", 0)

    go(0, [], 0, "", 0)
    return min(found)


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        stripped = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else None
        out.append((role, text, fault or (None if stripped[-1] in ".!?" else "truncated")))
        seen.add((role, text))
    return out


def made_up(rng, length):
    """Made-up turns with every kind of fault."""
    texts = ["Hello.", "Why?", "and then", " ", "", "Fine!", "so\n"]
    return [(rng.choice(["user", "assistant", "system", "tool", " "]), rng.choice(texts) + rng.choice(["", "", "x."])) for _ in range(length)]


@pytest.mark.parametrize("nodes", [1 << 16, 4])
def test_repairs_are_the_cheapest_and_first(monkeypatch, nodes):
    monkeypatch.setattr(conversation_repair, "_NODES", nodes)
    rng = random.Random(7)
    for _ in range(300):
        rows = faults(made_up(rng, rng.randrange(6)))
        repair = Repair()
        for row in rows:
            repair.turn(*row)
        cost, audit, repaired = cheapest(rows)
        assert repair.result() == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest()), rows


def test_paths_compare_like_their_letters_even_if_hashes_collide(monkeypatch):
    rng = random.Random(1)
    for modulus in (conversation_repair._MODULUS, 3):
        monkeypatch.setattr(conversation_repair, "_MODULUS", modulus)
        paths, texts = EditPaths(), [""]
        for _ in range(400):
            start, letter = rng.randrange(max(0, len(texts) - 9), len(texts)), rng.choice("DIKR")
            paths.add(start, letter)
            texts.append(texts[start] + letter)
        for _ in range(2000):
            a, b = rng.randrange(len(texts)), rng.randrange(len(texts))
            assert paths.before(a, b) == (texts[a] < texts[b])


def test_reports_and_repaired_turns_of_a_table(spark):
    rng = random.Random(3)
    rows = [(c, rng.choice([None, *range(7)]), *turn) for c in range(60) for turn in made_up(rng, rng.randrange(1, 6))]
    rows += [(None, 1, "user", "No id."), (70, None, None, None), (71, 5, "user", "Hi."), (71, 9, "assistant", "Yes.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", audit string")
    reports = repair_conversations(turns)
    got = {r.conv_id: r for r in reports.collect()}
    assert len(got) == len({r[0] for r in rows})
    repaired = {}
    for r in sorted(repaired_turns(turns, reports).collect(), key=lambda r: (r.conv_id or -1, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, report in got.items():
        mine = sorted(((t is not None, t or 0, r or " ", x or " ") for c, t, r, x in rows if c == conv))
        marked = faults([(r, x) for *_, r, x in mine])
        cost, audit, text = cheapest(marked)
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert (report.cost, report.audit, report.repaired_sha256) == (cost, audit, digest)
        assert "\n".join(f"{r}:{t}" for r, t in repaired.get(conv, [])) == text
        numbers = {t for known, t, *_ in mine if known}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        for fault in ("blank", "duplicate", "truncated"):
            assert report[fault] == sum(f == fault for *_, f in marked)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:])]
        assert report.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
    assert repair_conversations(turns.limit(0)).count() == 0
