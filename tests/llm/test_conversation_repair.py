"""Conversation repair against all edits of short conversations. All chat turns are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

from rosterflow.llm import conversation_repair
from rosterflow.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING, place STRING, audit INT"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def fault_of(turns, i):
    role, text = turns[i]
    if not text.strip(" \t\n"):
        return "blank"
    if turns[i] in turns[:i]:
        return "duplicate"
    return "" if text.strip(" \t\n")[-1] in ".!?" else "truncated"


def all_repairs(turns):
    """Cost, audit and turns of every repair with at most one insertion before each turn and two at the end."""
    faults = [fault_of(turns, i) for i in range(len(turns))]
    for choice in product(*[[i + e for i in ("", "I") for e in "KRD"] for _ in turns], ["", "I", "II"]):
        audit, said, cost, at, right = "".join(choice), [], 0, 0, True
        for edit in audit:
            cost += COSTS[edit]
            expected = "assistant" if said and said[-1][0][:1] == "u" else "user"
            if edit == "I":
                said.append((expected, ""))
                continue
            (role, text), fault, at = turns[at], faults[at], at + 1
            if edit == "D":
                continue
            cost += fault == "truncated"
            right &= fault not in ("blank", "duplicate")
            said.append((role if edit == "K" else expected, text))
        if right and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in said)):
            yield cost, audit, said


def test_edits_are_the_cheapest_and_first_of_all(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_ROWS", 2)
    rng = random.Random(4)
    convs = {
        c: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "so", " \n", "Why? ", f"{c}."])) for _ in range(rng.randint(1, 5))]
        for c in range(80)}
    rows = [(c, 3 * t, role, text, "x", 1) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    repaired, report = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    said = defaultdict(list)
    for row in repaired.orderBy("conv_id", "place", "part").collect():
        said[row.conv_id].append((row.role, row.text))
    for c, turns in convs.items():
        cost, audit, want = min(all_repairs(turns))
        assert (found[c].cost, found[c].audit, said[c]) == (cost, audit, want)
        faults = Counter(fault_of(turns, i) for i in range(len(turns)))
        assert (found[c].blank, found[c].duplicate, found[c].truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert found[c].gaps == 2 * (len(turns) - 1)
        if want:
            assert digests[c] == sha256("\n".join(f"{role}:{text}" for role, text in want).encode()).hexdigest()


def test_long_conversations_and_odd_rows(spark):
    turns = [(1, t, "user" if t % 2 == 0 else "assistant", f"{t}.", "x", 1) for t in range(2000)]
    odd = [(2, None, None, None, "x", 1), (None, 5, "user", "Hi.", "x", 1), (None, 6, "assistant", "Ho.", "x", 1), (None, 6, "assistant", "Ho.", "x", 1)]
    repaired, report = repair_conversations(spark.createDataFrame([*turns, *odd], SCHEMA))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "K" * 2000), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 1, 0, 1, 3, "KKD")}
    assert repaired.count() == 2002
    repaired, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
