"""Repair the structure of chat conversations: who speaks when, and which turns are unfit.

A sound conversation has at most one system turn, at the start, and then user and assistant
turns in pairs. Turns are aligned with every length that such a string of roles can have, and
the cheapest edits win. Long conversations are aligned a few turns at a time: an alignment can
only depend on what was said last, so the best one for each last role is carried on.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
_NEXT = {"": "us", "s": "u", "u": "a", "a": "u"}
# Turns that are aligned at once.
_STRETCH = 8
_LAST_CHARACTER = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


class Turn(NamedTuple):
    role: str
    text: str
    fault: str


def fault_of(text: str, seen: bool) -> str:
    """The first fault of a turn: ``blank``, ``duplicate``, ``truncated`` or none."""
    last = _LAST_CHARACTER.search(text)
    if not last:
        return "blank"
    if seen:
        return "duplicate"
    return "" if last[1] in ".!?" else "truncated"


def _fit(turn: Turn, role: str) -> tuple[int, str] | None:
    """Cost and letter of the edit that leaves ``turn`` with this role, if there is one."""
    if turn.fault in ("blank", "duplicate"):
        return None
    extra = TRUNCATED if turn.fault else 0
    if turn.role[:1] == role:
        return extra, "K"
    return (extra + REROLE, "R") if role in ROLES else None


def align(turns: list[Turn], target: str, limit: float) -> tuple[float, str]:
    """The cheapest edits that turn ``turns`` into the roles of ``target``, if they cost at most ``limit``.

    Among equal costs the first audit in ASCII order. Edits within the limit insert and delete only
    so many turns, which bounds how far turns and target can be apart.
    """
    n, m, far = len(turns), len(target), float("inf")
    most_deleted = n if limit == far else int(limit) // DELETE
    most_inserted = m if limit == far else int(limit) // INSERT
    # rest[i][j]: what it costs to finish from turn i and role j.
    rest = [[far] * (m + 2) for _ in range(n + 2)]
    rest[n][m] = 0

    def edits(i: int, j: int) -> Iterator[tuple[float, str, int, int]]:
        if i < n:
            yield DELETE + rest[i + 1][j], "D", i + 1, j
        if j < m and target[j] in ROLES:
            yield INSERT + rest[i][j + 1], "I", i, j + 1
        if i < n and j < m and (fit := _fit(turns[i], target[j])):
            yield fit[0] + rest[i + 1][j + 1], fit[1], i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + most_inserted), max(-1, i - most_deleted - 1), -1):
            if i < n or j < m:
                rest[i][j] = min((cost for cost, *_ in edits(i, j)), default=far)
    if rest[0][0] > limit or rest[0][0] == far:
        return far, ""
    # From the start, the first letter among the cheapest edits gives the first audit.
    audit, i, j = "", 0, 0
    while i < n or j < m:
        _, letter, i, j = min(edits(i, j))
        audit += letter
    return rest[0][0], audit


def _targets(last: str, length: int) -> Iterator[str]:
    """The role strings of this length that may follow the role ``last``."""
    for first in _NEXT[last] if length else ():
        pair = "au" if first == "a" else "ua"
        head = "s" if first == "s" else ""
        yield head + (pair * length)[: length - len(head)]
    if not length:
        yield ""


def alignments(turns: list[Turn], last: str, wanted: str) -> dict[str, tuple[float, str]]:
    """The best alignment for each role of ``wanted`` that the result may end with.

    ``last`` is the role before the turns, empty at the start of a conversation; if no
    turn is left, the result still ends with that role.
    """
    n = len(turns)
    best: dict[str, tuple[float, str]] = {}
    least = {length: max(DELETE * (n - length), INSERT * (length - n)) for length in range(2 * n + 3)}
    for length in sorted(least, key=least.get):
        for target in _targets(last, length):
            end = target[-1:] or last
            incumbent = best.get(end, (float("inf"), ""))
            if (end or "-") in wanted and least[length] <= incumbent[0]:
                found = align(turns, target, incumbent[0])
                if found[0] < float("inf"):
                    best[end] = min(incumbent, found)
    return best


class Repair:
    """Repairs one conversation whose turns arrive in order; ``emit`` gets those of the result."""

    def __init__(self, emit: Callable[[str, str], None]) -> None:
        self._emit = emit
        self._open: deque[Turn] = deque()
        self._new: list[Turn] = []
        self._said = ""
        # Per last role: the cost so far and the edits that are not settled yet.
        self._paths: dict[str, tuple[float, str]] = {"": (0, "")}
        self._settled: list[str] = []
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = 0
        self._before: str | None = None

    def add(self, role: str, text: str, seen: bool) -> None:
        if len(self._new) == _STRETCH:
            self._advance("-sua")
        turn = Turn(role, text, fault_of(text, seen))
        self._new.append(turn)
        if turn.fault:
            self.faults[turn.fault] += 1
        self.illegal += self._before is not None and self._before + role[:1] not in _LEGAL
        self._before = role[:1]

    def _advance(self, wanted: str) -> None:
        paths: dict[str, tuple[float, str]] = {}
        for last, (cost, audit) in self._paths.items():
            for end, (more, edits) in alignments(self._new, last, wanted).items():
                path = cost + more, audit + edits
                paths[end] = min(path, paths.get(end, path))
        self._open += self._new
        self._new = []
        # What all paths begin with is certain.
        first, final = min(a for _, a in paths.values()), max(a for _, a in paths.values())
        common = next((k for k, (x, y) in enumerate(zip(first, final)) if x != y), min(len(first), len(final)))
        self._settle(first[:common])
        self._paths = {end: (cost, audit[common:]) for end, (cost, audit) in paths.items()}

    def _settle(self, edits: str) -> None:
        self._settled.append(edits)
        for edit in edits:
            turn = Turn("", "", "") if edit == "I" else self._open.popleft()
            if edit == "D":
                continue
            # A new role is the one that is due; a system turn can only be kept.
            role = turn.role if edit == "K" else ROLES[_NEXT[self._said][0]]
            self._said = role[:1]
            self._emit(role, turn.text)

    def finish(self) -> tuple[int, str]:
        """Cost and audit of the whole conversation, which ends with an assistant turn or is empty."""
        self._advance("-a")
        cost, audit = min(path for end, path in self._paths.items() if end in ("", "a"))
        self._settle(audit)
        return int(cost), "".join(self._settled)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns of a conversation together and in order, with whether role and text were seen before."""
    named = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (
        named.withColumn("seen", F.row_number().over(same) > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    )


def _batch(names: list[str], types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def conversation_audits(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns go
    by ``turn``, NULL first, then role and text; NULL roles and texts are empty. Per ``conv_id``:
    ``gaps`` in the turn numbers; turns that are ``blank``, repeat an earlier one (``duplicate``) or
    end without a full stop, exclamation or question mark (``truncated``), each counted by its first
    fault; ``illegal`` changes of role; ``cost`` and ``audit`` of the repair, a letter per edit
    (Keep, Rerole, Delete, Insert); and ``repaired_sha256`` over role, colon and text of the result's
    turns, joined by line breaks. A table without rows has no conversations.

    Turns stream through, so a conversation of any length needs little memory.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        current: _Audit | None = None
        for batch in batches:
            types = types or [batch.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
            done = []
            for conv, turn, role, text, seen in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv:
                    done += [current.row()] if current else []
                    current = _Audit(conv)
                current.add(turn, role, text, seen)
            yield _batch(names, types, done)
        if current:
            yield _batch(names, types, [current.row()])

    kind = turns.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} bigint" for name in names[1:7])
    return _ordered(turns).mapInArrow(audits, f"conv_id {kind}, {numbers}, audit string, repaired_sha256 string")


class _Audit:
    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self._digest, self._joint = hashlib.sha256(), b""
        self._repair = Repair(self._take)
        self._first = self._last = None
        self._distinct = 0

    def _take(self, role: str, text: str) -> None:
        self._digest.update(self._joint + f"{role}:{text}".encode())
        self._joint = b"\n"

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self._last:
            self._first = turn if self._first is None else self._first
            self._last = turn
            self._distinct += 1
        self._repair.add(role, text, seen)

    def row(self) -> tuple:
        cost, audit = self._repair.finish()
        gaps = 0 if self._first is None else self._last - self._first + 1 - self._distinct
        faults = self._repair.faults.values()
        return self.conv_id, gaps, *faults, self._repair.illegal, cost, audit, self._digest.hexdigest()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` counted from 0, ``role`` and ``text``.

    Takes and treats turns as ``conversation_audits`` does.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        rows: list[tuple] = []
        current, conv_id, count = None, None, 0

        def take(role: str, text: str) -> None:
            nonlocal count
            rows.append((conv_id, count, role, text))
            count += 1

        for batch in batches:
            types = types or [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
            for conv, _, role, text, seen in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != conv:
                    if current:
                        current.finish()
                    current, conv_id, count = Repair(take), conv, 0
                current.add(role, text, seen)
            yield _batch(["conv_id", "turn", "role", "text"], types, rows)
            rows.clear()
        if current:
            current.finish()
            yield _batch(["conv_id", "turn", "role", "text"], types, rows)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _ordered(turns).mapInArrow(repair, f"conv_id {kind}, turn bigint, role string, text string")
