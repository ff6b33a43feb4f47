"""Conversation repair against a search of all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from tidewater.llm.conversation_repair import Repair, repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit string, cost string"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def fault_of(turn, earlier):
    text = turn[1].strip(" \t\n\x0b\x0c\r")
    return "blank" if not text else "duplicate" if turn in earlier else None if text[-1] in ".!?" else "truncated"


def cheapest(turns):
    """(cost, edits, lines) by trying every edit of every turn, and up to two insertions in every gap."""
    faults = [fault_of(t, turns[:i]) for i, t in enumerate(turns)]
    best = None
    for inserted in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("DKR", repeat=len(turns)):
            audit, cost, lines, initials = "", 0, [], ""
            for n, edit, turn, fault in zip(inserted, [*edits, ""], [*turns, None], [*faults, None]):
                for kind in ["I"] * n + [edit] * bool(edit):
                    audit += kind
                    cost += COSTS[kind]
                    if kind == "D":
                        continue
                    wanted = "assistant" if initials.endswith("u") else "user"
                    role = turn[0] if kind == "K" else wanted
                    initials += role[:1] or "-"
                    lines.append(f"{role}:{turn[1] if kind != 'I' else ''}")
                    cost += 5 * (kind != "I" and fault == "truncated")
                    cost += 1000 * (kind != "I" and fault in ("blank", "duplicate"))
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", initials):
                best = (cost, audit, lines)
    return best


def random_turns(rng, size):
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Why", " ", "So?  \n", "Well.", "Ah."]
    return [(rng.choice(roles[: rng.choice([2, 3, 5])]), rng.choice(texts)) for _ in range(size)]


def test_edits_are_the_cheapest(spark):
    rng = random.Random(8)
    talks = [random_turns(rng, i % 5) for i in range(1, 120) if i % 5]
    rows = [(i, t, *turn, "x", "y") for i, turns in enumerate(talks) for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in report_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(talks)
    for i, turns in enumerate(talks):
        cost, audit, lines = cheapest(turns)
        faults = [fault_of(t, turns[:k]) for k, t in enumerate(turns)]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs) and got[i].gaps == 0


def test_a_long_conversation_keeps_few_turns_in_memory():
    repair, given, most = Repair(), 0, 0
    rng = random.Random(1)
    for i in range(20_000):
        fault = rng.choice([None, None, None, "truncated", "blank"])
        given += sum(1 for _ in repair.add({"role": rng.choice(["user", "assistant"]), "text": "Hm.", "fault": fault, "turn": i}))
        most = max(most, max(edit.depth for _, edit in repair.survivors.values()) - repair.root.depth)
    assert most < 200 and given > 19_000


def test_odd_rows(spark):
    rows = [
        (1, None, None, None), (1, 3, "user", "Hello."), (1, 9, "assistant", "Hello " + "again " * 50_000 + "."),
        (2, None, "user", None), (3, 5, "user", "Cut o"), (4, 1, "system", "Be kind."), (4, 2, "user", "Hi."), (4, 2, "user", "Hi."),
    ]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = {r.conv_id: r for r in report_repairs(df).collect()}
    assert [(got[i].audit, got[i].cost, got[i].gaps) for i in (1, 2, 3)] == [("DKK", 2, 5), ("D", 2, 0), ("D", 2, 0)]
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (got[4].audit, got[4].cost, got[4].duplicate, got[4].illegal) == ("RRD", 4, 1, 1)
    assert report_repairs(df.limit(0)).count() == 0
    edits = repair_conversations(df).where("conv_id = 1 and role is not null").collect()
    assert [e.role for e in edits] == ["user", "assistant"] and len(edits[1].text) > 300_000
