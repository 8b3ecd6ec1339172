"""Level shifts against trying all cuts; expected revenue on made-up sessions."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators.breaks import channel_breaks, level_shifts
from touchline.operators.value import customer_value

START = dt.date(2025, 3, 3)


def total_cost(values, cuts, penalty):
    edges = [0, *cuts, len(values)]
    parts = [values[a:b] for a, b in zip(edges, edges[1:])]
    return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + penalty * len(cuts)


def test_level_shifts_are_the_best_cuts():
    rng = random.Random(1)
    for _ in range(60):
        values = [rng.choice([0, 1, 5]) + rng.choice([0, 0.5]) for _ in range(rng.randint(1, 8))]
        penalty = rng.choice([0.1, 1, 4])
        every = [cuts for n in range(len(values)) for cuts in combinations(range(1, len(values)), n)]
        best = min(total_cost(values, cuts, penalty) for cuts in every)
        fewest = next(len(cuts) for cuts in every if total_cost(values, cuts, penalty) <= best + 1e-9)
        found = level_shifts(np.array(values, float), penalty)
        assert total_cost(values, found, penalty) == pytest.approx(best) and len(found) == fewest


def test_channel_breaks(spark):
    days = [START + dt.timedelta(days=i) for i in range(56)]
    wave = [10 * math.sin(i) for i in range(56)]
    rows = [("Email", day, 100 * (day.weekday() < 5), 7.0) for day in days]
    rows += [("Social", day, 50 + 60 * (i >= 28), None if i % 9 == 0 else 1000 + wave[i]) for i, day in enumerate(days)]
    report = spark.createDataFrame(rows, "channel_name string, date_day date, sessions long, spend double")
    found = {(r.channel_name, r.measure, r.break_date): (r.mean_before, r.mean_after) for r in channel_breaks(report).collect()}
    assert found["Social", "sessions", days[28]] == (50, 110)
    assert not [key for key in found if key[0] == "Email"]
    scaled = channel_breaks(report.withColumns({"sessions": F.col("sessions") * 3, "spend": F.col("spend") * 0.1}))
    assert {tuple(r)[:3] for r in scaled.collect()} == found.keys()


def buying_users(days: int) -> list[tuple]:
    """Regulars who buy every few days, and others who come once."""
    rng = random.Random(9)
    rows = []
    for user in range(200):
        regular = user % 5 == 0
        visits = range(rng.randint(0, 5), days, rng.randint(4, 7)) if regular else [rng.randint(0, days - 1)]
        for day in visits:
            buys = regular and rng.random() < 0.5
            rows.append((f"u{user}", START + dt.timedelta(days=day), buys, 20.0 if buys else 0.0))
    return rows


SESSIONS = "user_pseudo_id string, session_date date, has_purchase boolean, purchase_revenue_usd double"


def test_customer_value_ranks_buyers_and_does_not_look_ahead(spark):
    rows = buying_users(90)
    as_of = START + dt.timedelta(days=59)
    found = customer_value(spark.createDataFrame(rows, SESSIONS), F.lit(as_of)).collect()
    actual = {r.user_pseudo_id: r.actual_revenue_usd for r in found}
    for user, revenue in actual.items():
        assert revenue == sum(r[3] for r in rows if r[0] == user and 0 < (r[1] - as_of).days <= 30)
    assert actual.keys() == {r[0] for r in rows if r[1] <= as_of}
    best = sorted(found, key=lambda r: -r.expected_revenue_usd)[: len(found) // 5]
    assert sum(r.actual_revenue_usd for r in best) > 0.5 * sum(actual.values())
    assert sum(r.expected_revenue_usd for r in found) == pytest.approx(sum(actual.values()), rel=0.4)

    known = spark.createDataFrame([r for r in rows if r[1] <= as_of], SESSIONS)
    again = {r.user_pseudo_id: r.expected_revenue_usd for r in customer_value(known, F.lit(as_of)).collect()}
    assert again == pytest.approx({r.user_pseudo_id: r.expected_revenue_usd for r in found})


def test_customer_value_without_purchases(spark):
    rows = [("a", START, False, 0.0), ("b", START + dt.timedelta(days=40), False, 0.0)]
    assert [tuple(r) for r in customer_value(spark.createDataFrame(rows, SESSIONS)).collect()] == [("a", 0.0, 0.0)]
