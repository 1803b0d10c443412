"""Repaired conversations, against all possible edits and a plain search."""

import random
import re
from functools import cache

from tidemark.llm.conversation_repair import Turn, cheapest_edits, edited_turns, repair_conversations, turn_faults

COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def brute_force(turns):
    """The least (cost, edits) over all edits of the turns, each with up to three insertions before it and at the end."""
    results = []

    def go(at, roles, cost, edits, inserted):
        if cost > 4 * len(turns) + 6:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            results.append((cost, edits))
        if inserted < 3:
            for role in "ua":
                go(at, roles + role, cost + 3, edits + "I", inserted + 1)
        if at < len(turns):
            turn = turns[at]
            go(at + 1, roles, cost + 4, edits + "D", 0)
            if turn.fault in ("", "truncated"):
                more = 3 * (turn.fault == "truncated")
                go(at + 1, roles + (turn.initial or "?"), cost + more, edits + "K", 0)
                for role in "ua":
                    go(at + 1, roles + role, cost + 3 + more, edits + "R", 0)

    go(0, "", 0, "", 0)
    return min(results)


def test_cheapest_edits_match_brute_force():
    pick = random.Random(2)
    for _ in range(150):
        turns = [Turn(pick.choice("uuuaaas x"), pick.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(pick.randint(0, 4))]
        assert cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversations_match_a_table_of_best_suffixes():
    pick = random.Random(3)
    states = {"": "su", "s": "u", "u": "a", "a": "u"}  # the roles that may follow each
    for size in (60, 600):
        turns = [Turn(pick.choice("uasu"), pick.choice(["", "", "truncated", "blank"])) for _ in range(size)]

        def best(at, state, insertions=2):
            options = [(0, "")] if at == size and state in ("", "a") else []
            due = states[state][-1]
            if insertions:
                cost, edits = table(at, due, insertions - 1)
                options.append((cost + 3, "I" + edits))
            if at < size:
                cost, edits = table(at + 1, state, 2)
                options.append((cost + 4, "D" + edits))
                if turns[at].fault in ("", "truncated"):
                    more = 3 * (turns[at].fault == "truncated")
                    cost, edits = table(at + 1, due, 2)
                    options.append((cost + 3 + more, "R" + edits))
                    if turns[at].initial in states[state]:
                        cost, edits = table(at + 1, turns[at].initial, 2)
                        options.append((cost + more, "K" + edits))
            return min(options, default=(10**9, ""))

        table = cache(best)
        for at in range(size, 0, -1):  # from the end on, so that no call goes deep
            for state in states:
                for insertions in range(3):
                    table(at, state, insertions)
        assert cheapest_edits(turns) == table(0, "", 2)


def test_a_very_long_conversation():
    turns = [Turn("u")] * 100_000
    cost, edits = cheapest_edits(turns)
    assert cost == 150_000 and edits.count("R") + edits.count("I") == 50_000


def test_faults_and_edits():
    said = [("user", "Hi."), ("user", "Hi."), ("assistant", " \n"), ("assistant", "well "), ("user", "Bye! \t")]
    assert [t.fault for t in turn_faults(said)] == ["", "duplicate", "blank", "truncated", ""]
    assert edited_turns(said, "KDDKKI") == [("user", "Hi."), ("assistant", "well "), ("user", "Bye! \t"), ("assistant", "")]


def test_repairs_of_odd_rows(spark):
    # made-up turns: nulls, equal numbers, a gap, roles that nobody knows, another column
    rows = [
        (1, 5, "assistant", "Yes."), (1, 1, "user", "Ready?"), (1, None, "system", "Be kind."),
        (2, 1, None, None), (2, 1, "", "Text."), (3, None, "user", "Ok"), (None, 1, "user", "Who?"), (None, 1, "user", "Who?"),
    ]
    conversations = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, repair string")
    found = {r["conv_id"]: r["repair"] for r in repair_conversations(conversations).collect()}
    assert found[1].asDict() | {"turns": len(found[1]["turns"])} == dict(gaps=3, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, edits="KKK", turns=3)
    assert (found[2]["blank"], found[2]["illegal"], found[2]["cost"], found[2]["edits"], found[2]["turns"]) == (1, 1, 8, "DD", [])
    assert (found[3]["gaps"], found[3]["truncated"], found[3]["cost"], found[3]["edits"]) == (0, 1, 4, "D")
    assert (found[None]["duplicate"], found[None]["edits"]) == (1, "KDI")
    assert repair_conversations(conversations.limit(0)).count() == 0
