"""Conversation repair against trying every edit. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from touchline.llm import turns
from touchline.llm.turns import Repair

TURNS = "conv_id long, turn long, role string, text string"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def brute_force(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cheapest cost, first audit and result, from a search through all states of the grammar."""
    seen: set[tuple[str, str]] = set()
    # Per roles so far, as far as they matter: cost, audit and result.
    states = {"": (0, "", ())}

    def inserted(states):
        for _ in range(3):
            for said, (cost, audit, out) in list(states.items()):
                for role in ("user", "assistant"):
                    offer(states, said, role, (cost + 5, audit + "I", (*out, (role, ""))))
        return states

    def offer(states, said, role, path):
        now = said + role[:1]
        if not re.fullmatch(r"s?(ua)*u?", now):
            return
        now = {"s": "s"}.get(now, "u" if now.endswith("u") else "ua")
        states[now] = min(path, states.get(now, path))

    states = inserted(states)
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        bad = not bare or (role, text) in seen
        seen.add((role, text))
        extra = 0 if bare[-1:] in (".", "!", "?") else 5
        after: dict = {}
        for said, (cost, audit, out) in states.items():
            path = cost + 2, audit + "D", out
            after[said] = min(path, after.get(said, path))
            if not bad:
                offer(after, said, role or " ", (cost + extra, audit + "K", (*out, (role, text))))
                for new in ("user", "assistant"):
                    offer(after, said, new, (cost + extra + 1, audit + "R", (*out, (new, text))))
        states = inserted(after)
    cost, audit, out = min(states[s] for s in ("", "ua") if s in states)
    return cost, audit, "\n".join(f"{role}:{text}" for role, text in out)


@pytest.mark.parametrize("longest", [6, 40])
def test_repairs_are_the_cheapest(longest):
    rng = random.Random(longest)
    for _ in range(400 if longest == 6 else 60):
        roles = ["user", "assistant"] * longest
        rows = [
            (
                roles[i] if rng.random() < 0.7 else rng.choice(["user", "assistant", "system", " ", "", "sys"]),
                rng.choice([f"{i}.", f"{i}!", f"{i}? \n", "Yes.", "cut", f"cut {i}", " ", "", "\xa0"]),
            )
            for i in range(rng.randint(0, longest))
        ]
        out: list[str] = []
        repair = Repair(lambda role, text: out.append(f"{role}:{text}"))
        for i, row in enumerate(rows):
            repair.add(*row, row in rows[:i])
        assert (*repair.finish(), "\n".join(out)) == brute_force(rows), rows


def test_faults_of_whole_tables(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 3, "user", "Hi."),
        (1, 3, "assistant", "Well"),
        (1, 5, "assistant", "Good day!"),
        (1, None, "system", "Be kind."),
        (2, None, None, None),
        (3, 7, "assistant", "Alone."),
        (3, 7, "assistant", "Alone."),
        (None, 1, "user", "?"),
    ]
    table = spark.createDataFrame(rows, TURNS).withColumn("seen", F.lit("clash")).repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in turns.conversation_audits(table).collect()}

    def digest(*said: str) -> str:
        return hashlib.sha256("\n".join(said).encode()).hexdigest()

    assert got[1] == (3, 0, 1, 1, 0, 4, "KKDDK", digest("system:Be kind.", "user:Hi.", "assistant:Good day!"))
    assert got[2] == (0, 1, 0, 0, 0, 2, "D", digest(""))
    assert got[3] == (0, 0, 1, 0, 1, 4, "DD", digest(""))
    assert got[None] == (0, 0, 0, 0, 0, 2, "D", digest(""))
    kept = turns.repaired_turns(table).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in kept] == [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi."),
        (1, 2, "assistant", "Good day!"),
    ]


def test_empty_table(spark):
    assert turns.conversation_audits(spark.createDataFrame([], TURNS)).count() == 0
