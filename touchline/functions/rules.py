"""Attribution rules: how much of a conversion's credit a touch receives.

A rule maps a touch's 1-based position ``p`` in its journey and the journey
length ``n`` to a credit between 0 and 1; the credits of one conversion sum
to 1 under every rule. Rules are plain Column expressions, so new ones can be
added to ``RULES`` without touching the operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = Callable[[Column, Column], Column]


def first_touch(p: Column, n: Column) -> Column:
    """All credit to the first session of the journey."""
    return F.when(p == 1, F.lit(1.0)).otherwise(F.lit(0.0))


def last_touch(p: Column, n: Column) -> Column:
    """All credit to the converting session (the last of the journey)."""
    return F.when(p == n, F.lit(1.0)).otherwise(F.lit(0.0))


def linear(p: Column, n: Column) -> Column:
    """Equal credit to every session of the journey."""
    return F.lit(1.0) / n.cast("double")


def position_based(p: Column, n: Column) -> Column:
    """40% to each end, 20% spread over the middle (U-shaped).

    One touch takes everything and two touches split evenly.
    """
    return (
        F.when(n == 1, F.lit(1.0))
        .when(n == 2, F.lit(0.5))
        .when((p == 1) | (p == n), F.lit(0.4))
        .otherwise(F.lit(0.2) / (n - 2).cast("double"))
    )


RULES: dict[str, Rule] = {
    "first_touch": first_touch,
    "last_touch": last_touch,
    "linear": linear,
    "position_based": position_based,
}


def rules_for(models: tuple[str, ...] | list[str] | None) -> dict[str, Rule]:
    if models is None:
        return dict(RULES)
    unknown = [m for m in models if m not in RULES]
    if unknown:
        raise ValueError(f"unknown attribution models: {unknown}; known: {list(RULES)}")
    return {m: RULES[m] for m in models}
