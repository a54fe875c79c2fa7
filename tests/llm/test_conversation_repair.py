"""Repaired conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from recordshift.llm.conversation_repair import SEGMENT, repair_audits, repaired_turns

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_audit(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits of (role initial, fault) pairs: every edit at every place is tried."""

    @lru_cache(maxsize=None)
    def best(i: int, last: str, inserted: int) -> tuple[float, str]:
        options = [(0, "")] if i == len(turns) and last in ("", "a") else [(float("inf"), "")]
        steps = [(2, "I", i, role, inserted + 1) for role in NEXT[last] if role != "s" and inserted < 3]
        if i < len(turns):
            initial, fault = turns[i]
            steps.append((3, "D", i + 1, last, 0))
            if fault in ("", "truncated"):
                cut_off = 1 if fault else 0
                steps += [(cut_off, "K", i + 1, role, 0) for role in NEXT[last] if role == initial]
                steps += [(2 + cut_off, "R", i + 1, role, 0) for role in NEXT[last] if role != "s"]
        for cost, letter, *then in steps:
            rest = best(*then)
            options.append((cost + rest[0], letter + rest[1]))
        return min(options)

    return best(0, "", 0)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    """Made-up conversations with every kind of fault, some longer than a segment."""
    pick, made = random.Random(3), {}
    for conv_id in range(120):
        length = pick.choice([1, 2, 3, 5, 9, SEGMENT, 3 * SEGMENT + 5])
        made[conv_id] = [(turn, pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                          pick.choice(["", "Same.", f"Text {turn}.", f"Text {turn}!", f"cut {turn}", " \t"])) for turn in range(length)]
    made[200] = [(None, None, "No number."), (0, "user", None), (2, "assistant", "Ends\xa0?")]
    return made


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(conv_id, *turn, "x") for conv_id, turns in conversations.items() for turn in turns]
    random.Random(4).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    audits = repair_audits(turns, spark.createDataFrame([(0,), (0,), (999,)], "conv_id long"))
    found = {row.conv_id: row for row in audits.collect()}
    repaired: dict[int, list[tuple]] = {}
    for row in repaired_turns(turns, audits).orderBy("conv_id", "turn").collect():
        repaired.setdefault(row.conv_id, []).append((row.turn, row.role, row.text))
    assert set(found) == {*conversations, 999}
    for conv_id, made in conversations.items():
        seen, marked = set(), []
        for _, role, text in made:
            ending = (text or "").rstrip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not ending else "duplicate" if (role, text) in seen else "" if ending in ".!?" else "truncated"
            seen.add((role, text))
            marked.append(((role or "")[:1], fault))
        row = found[conv_id]
        assert (row.cost, row.audit) == plain_audit(marked)
        assert [row.blank, row.duplicate, row.truncated] == [sum(f == fault for _, f in marked) for fault in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        after = repaired.get(conv_id, [])
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in after).encode()).hexdigest()
        roles = "".join(role[0] for _, role, _ in after)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s" and [turn for turn, _, _ in after] == list(range(len(after)))
    assert found[200].gaps == 1
    assert tuple(found[999]) == (999, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_turns(spark):
    assert repair_audits(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
