"""Repairs of conversations against a search that keeps whole edit strings; all turns are made up for the test."""

import random
from hashlib import sha256

import pytest

from tillroll.llm import turn_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NEW = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, edit string, _row long"


def better(states, state, found):
    if state not in states or found[:2] < states[state][:2]:
        states[state] = found


def repaired(turns):
    """Cost, edits and turns of the cheapest repair of ``(role, text, fault)``."""

    def with_new(states):
        for _ in range(4):
            for state, (cost, edits, out) in list(states.items()):
                better(states, NEW[state], (cost + 3, edits + "I", [*out, (ROLES[NEW[state]], "")]))
        return states

    states = with_new({"": (0, "", [])})
    for role, text, fault in turns:
        following = {}
        for state, (cost, edits, out) in states.items():
            better(following, state, (cost + 4, edits + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            cost += 3 * (fault == "truncated")
            if role[:1] and role[:1] in FOLLOWS[state]:
                better(following, role[:1], (cost, edits + "K", [*out, (role, text)]))
            better(following, NEW[state], (cost + 3, edits + "R", [*out, (ROLES[NEW[state]], text)]))
        states = with_new(following)
    return min((states[s] for s in ("", "a") if s in states), key=lambda found: found[:2])


def expected(rows):
    result = {}
    for conv_id in {r[0] for r in rows}:
        turns = sorted(
            ((t is not None, t or 0, role or "", text or "") for c, t, role, text, *_ in rows if c == conv_id),
            key=lambda x: (x[0], x[1], x[2].encode(), x[3].encode()),
        )
        seen, faults = set(), []
        for _, _, role, text in turns:
            said = text.strip(" \t\n\v\f\r")
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else "sound" if said[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, edits, out = repaired([(role, text, fault) for (_, _, role, text), fault in zip(turns, faults)])
        numbers = [t for known, t, *_ in turns if known]
        result[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(kind) for kind in ("blank", "duplicate", "truncated")],
            sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, edits, sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest(),
        )
    return result


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    made = []
    for conv_id in [None, *range(40), *[99] * 30]:
        for _ in range(pick.randrange(1, 14)):
            role = pick.choice(["user", "assistant", "assistant", "user", "system", None, "", "tool"])
            text = pick.choice(["Yes.", "No!", "Why?", "and then", " \n", "", None, "ünd so.", "Fine. "]) or pick.choice([None, ""])
            made.append((conv_id, pick.choice([None, *range(12)]), role, text, "clash", 1))
    return made


@pytest.mark.parametrize("bits", [1, 3, 14])
def test_equals_a_search_over_whole_edit_strings(spark, rows, bits):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    report = {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(frame, fragment_bits=bits).collect()}
    assert report == expected(rows)


def test_repaired_turns_in_order(spark):
    rows = [(1, 1, "system", "Be kind."), (1, 2, "assistant", "Hello."), (1, 3, "user", " "), (1, 4, "user", "Bye."), (1, 5, "user", "Bye.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = turn_repair.repair_conversations(frame).where("edit != 'D'").orderBy("fragment", "step")
    assert [(r["edit"], r["role"], r["text"]) for r in made.collect()] == [
        ("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Bye."), ("I", "assistant", ""),
    ]


def test_walk_keeps_to_the_costs_of_a_long_conversation():
    marks = [("ua"[k % 2], turn_repair.SOUND) for k in range(5000)]
    assert {made for made, _, _ in turn_repair.walk(marks, turn_repair.START, turn_repair.END)} == {"K"}
    del marks[2500]
    assert sorted({made for made, _, _ in turn_repair.walk(marks, turn_repair.START, turn_repair.END)}) == ["IK", "K"]


def test_empty_table(spark):
    assert turn_repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
