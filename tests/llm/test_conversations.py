"""Conversation repair against a search through all edits. All turns are made up."""

from __future__ import annotations

import itertools
import random

from basketry.llm.conversations import lightest_repair, repair_conversations


def cheapest(turns):
    """Cost and audit by trying every sequence of edits with at most two insertions in a row."""
    legal = {"" if not n else lead + "ua" * n for n in range(6) for lead in ("", "s")}
    best = None
    choices = []
    for initial, fault in turns:
        late = fault == "truncated"
        own = [("D", 3, "")]
        if fault in ("", "truncated"):
            own += [("K", int(late), initial or "none"), *(("R", 2 + late, role) for role in "ua")]
        choices.append(own)
    gaps = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    for edits in itertools.product(*choices):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            steps = [("I", 2, role) for role in inserted[0]]
            for edit, more in zip(edits, inserted[1:]):
                steps += [edit, *(("I", 2, role) for role in more)]
            if "".join(s[2] for s in steps) in legal:
                found = (sum(s[1] for s in steps), "".join(s[0] for s in steps))
                best = min(best or found, found)
    return best


def test_repairs_are_the_cheapest():
    kinds = list(itertools.product(["s", "u", "a", "t", ""], ["", "truncated", "duplicate"]))
    pick = random.Random(6)
    cases = [(), *((k,) for k in kinds), *itertools.product(kinds, repeat=2)]
    cases += [tuple(pick.choices(kinds, k=3)) for _ in range(40)]
    for turns in cases:
        assert lightest_repair(turns) == cheapest(turns), turns


def test_long_conversations_are_repaired():
    turns = (("s", ""), *[("u", ""), ("a", "")] * 10_000, ("u", ""))
    cost, audit = lightest_repair(turns)
    assert cost == 2 and audit == "K" * 20_002 + "I"


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 5, "user", "Where to"), (2, 7, "user", "There."), (2, 7, "user", "There."), (2, None, "assistant", " \n"),
        (3, None, None, None), (None, 1, "assistant", "No id."), (4, 1, "tool", "42."), (4, 2, "assistant", "So 42.\t"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn int, role string, text string, audit string").repartition(4)
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair_conversations(turns).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]),
        # The blank and the repeated turn go, and the last one answers.
        2: (1, 1, 1, 1, 2, 9, "DKRD", [("user", "Where to"), ("assistant", "There.")]),
        3: (0, 1, 0, 0, 0, 3, "D", []),
        None: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "No id.")]),
        4: (0, 0, 0, 0, 1, 2, "RK", [("user", "42."), ("assistant", "So 42.\t")]),
    }
    assert repair_conversations(turns.limit(0)).count() == 0
