"""Repair of conversations whose turns are missing, repeated, empty, cut off or under the wrong role.

Roles must alternate: an optional system turn, then user and assistant in pairs. The
roles of a conversation are aligned to such strings by edit distance (Wagner-Fischer):

    K  keep a turn                       0
    R  change its role                   2
    I  insert an empty turn              2
    D  delete it                         3   (empty and repeated turns must go)
       a cut-off turn that stays         1 more

Targets of every length that can still win are tried, the nearest first. The
cheapest cost so far bounds the lengths and the band of cells that an alignment
fills (Ukkonen). Of equally cheap edits, the first by their letters win.

A long conversation is aligned segment by segment. How a segment may begin depends
only on the last role before it, so the best edits up to each last role are carried
along, and time grows with the number of turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import inf
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP_CUT_OFF, REROLE, INSERT, DELETE = 1, 2, 2, 3
SEGMENT = 32

_SPACE = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
# The edit of one turn, with the turns inserted before it and, at the end, after it.
_STEP = re.compile(r"I*[DKR](?:I+$)?")
_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@lru_cache(maxsize=None)
def _edits(turn: str, wanted: str) -> list[tuple[str, int, int, int]]:
    """Edits where ``turn`` meets the role ``wanted``: letter, turns used, roles written, cost. Either can be empty."""
    found = [("D", 1, 0, DELETE)] if turn else []
    if wanted in _ROLES:
        found.append(("I", 0, 1, INSERT))
    if turn and turn != "-":
        cut_off = KEEP_CUT_OFF if turn.isupper() else 0
        if turn.lower() == wanted:
            found.append(("K", 1, 1, cut_off))
        if wanted in _ROLES:
            found.append(("R", 1, 1, REROLE + cut_off))
    return found


def _least(turns: int, wanted: int) -> int:
    """The least cost of making ``turns`` turns ``wanted`` turns."""
    return INSERT * (wanted - turns) if wanted > turns else DELETE * (turns - wanted)


def align(turns: str, target: str, limit: float = inf) -> tuple[int, str] | None:
    """Cost and letters of the best edits from ``turns`` to ``target``; None if they cost more than ``limit``.

    ``turns`` has a letter per turn: the initial of its role, as a capital if the
    turn is cut off, or ``-`` if it must go.
    """
    n, m = len(turns), len(target)
    costs = {(n, m): 0}
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if (i, j) != (n, m) and _least(i, j) + _least(n - i, m - j) <= limit:
                costs[i, j] = min((cost + costs.get((i + used, j + written), inf)
                                   for _, used, written, cost in _edits(turns[i:i + 1], target[j:j + 1])), default=inf)
    if costs.get((0, 0), inf) > min(limit, DELETE * n + INSERT * m):
        return None
    letters, i, j = "", 0, 0
    while (i, j) != (n, m):
        letter, used, written = next((letter, used, written) for letter, used, written, cost in _edits(turns[i:i + 1], target[j:j + 1])
                                     if cost + costs.get((i + used, j + written), inf) == costs[i, j])
        letters, i, j = letters + letter, i + used, j + written
    return costs[0, 0], letters


@lru_cache(maxsize=100_000)
def best_edits(turns: str, last: str) -> dict[str, tuple[int, str]]:
    """The best edits of ``turns`` after a turn of role ``last`` (empty: none), by the last role they leave."""
    must_go = turns.count("-")
    stay = len(turns) - must_go
    best: dict[str, tuple[int, str]] = {}
    # Two inserted turns side by side can be left out, so no useful target is longer than this.
    for length in sorted(range(2 * stay + 3), key=lambda length: _least(stay, length)):
        for first in _NEXT[last] if length else " ":
            target = (first + {"s": "ua", "u": "au", "a": "ua"}[first] * length)[:length] if length else ""
            end = target[-1:] or last
            limit = best[end][0] if end in best else inf
            if DELETE * must_go + _least(stay, length) <= limit and (found := align(turns, target, limit)):
                best[end] = min(best.get(end, found), found)
    return best


def edited(turns: list[tuple[str, str]], letters: str, last: str = "") -> list[tuple[str, str]]:
    """Role and text of the turns that the edits ``letters`` make of ``turns``."""
    left, out = iter(turns), []
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = _ROLES[_NEXT[last][-1]]
        out.append((role, text))
        last = role[:1]
    return out


@dataclass
class _Path:
    """The best edits so far that leave a certain last role."""

    cost: int = 0
    letters: str = ""  # those after the ones that all paths share
    digest: object = field(default_factory=hashlib.sha256)


@dataclass
class _Repair:
    """What is known of a conversation whose turns arrive in order."""

    conv_id: int
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    paths: dict[str, _Path] = field(default_factory=lambda: {"": _Path()})
    shared: list[str] = field(default_factory=list)
    waiting: list[tuple[str, str, str]] = field(default_factory=list)
    before: str | None = None
    first: int | None = None
    last: int | None = None
    numbers: int = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = initial
        letter = initial if initial and initial in "sua" else "x"
        self.waiting.append(("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter, role, text))
        if len(self.waiting) == SEGMENT:
            self.align_waiting()

    def align_waiting(self) -> None:
        letters = "".join(letter for letter, _, _ in self.waiting)
        turns = [(role, text) for _, role, text in self.waiting]
        found: dict[str, tuple[int, str, str, str]] = {}
        for last, path in self.paths.items():
            for end, (cost, edits) in best_edits(letters, last).items():
                new = path.cost + cost, path.letters + edits, last, edits
                found[end] = min(found.get(end, new), new)
        paths = {}
        for end, (cost, all_edits, last, edits) in found.items():
            digest = self.paths[last].digest.copy()
            written = "\n".join(f"{role}:{text}" for role, text in edited(turns, edits, last))
            if written:
                digest.update(("\n" * bool(last) + written).encode("utf-8", "surrogatepass"))
            paths[end] = _Path(cost, all_edits, digest)
        common = commonprefix([path.letters for path in paths.values()])
        for path in paths.values():
            path.letters = path.letters[len(common):]
        self.shared.append(common)
        self.paths, self.waiting = paths, []

    def row(self) -> dict[str, int | str]:
        self.align_waiting()
        best = min((self.paths[end] for end in ("", "a") if end in self.paths), key=lambda path: (path.cost, path.letters))
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": best.cost,
                "audit": "".join(self.shared) + best.letters, "repaired_sha256": best.digest.hexdigest()}


def _checked(turns: DataFrame) -> DataFrame:
    """``turns`` with their first ``fault``: blank, duplicate (role and text came earlier), truncated, or null."""
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    ending = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    return turns.withColumn("fault", F.when(ending == "", "blank").when(earlier, "duplicate").when(~ending.isin(".", "!", "?"), "truncated"))


def repair_audits(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    ignored. Turns are ordered by number, nulls first; those of equal number by role
    and text. Null roles and texts count as empty. ``conversations`` (``conv_id``)
    names conversations to report even if they have no turns left.

    Returns ``conv_id``, the counts ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (neighbours whose roles cannot follow
    each other), ``cost``, ``audit`` (a letter per edit) and ``repaired_sha256`` (of
    the repaired turns as lines ``role:text``). A conversation streams through its
    task, which keeps one letter per turn of it.
    """
    rows = _checked(turns).withColumn("is_turn", F.lit(True))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(named.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Repair | None = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, fault, is_turn in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Repair(conv_id)
                if is_turn:
                    now.add(turn, role, text, fault)
            yield _audit_batch(done)
        if now:
            yield _audit_batch([now.row()])

    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(repair, _AUDIT)


def _audit_batch(rows: list[dict]) -> pa.RecordBatch:
    names = [part.split()[0] for part in _AUDIT.split(", ")]
    types = [pa.string() if part.endswith("string") else pa.int64() for part in _AUDIT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kind) for name, kind in zip(names, types)], names=names)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0, without gaps), ``role`` and ``text``.

    ``audits`` is what ``repair_audits`` returned for these ``turns``.
    """
    rows = _checked(turns).drop("fault").withColumn("audit", F.lit(None).cast("string")).unionByName(
        audits.select("conv_id", "audit"), allowMissingColumns=True)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, _, role, text, audit in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is not None:  # comes before the turns of its conversation
                    steps, last, written = iter(_STEP.findall(audit)), "", 0
                    continue
                for new_role, new_text in edited([(role, text)], next(steps), last):
                    out.append((conv_id, written, new_role, new_text))
                    last, written = new_role[:1], written + 1
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))], names=["conv_id", "turn", "role", "text"])

    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").asc_nulls_last(), F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(
        edit, "conv_id long, turn long, role string, text string")
