"""Journeys against a brute-force pairing, in one block per user and in many."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from touchline.operators.credit import attribution_credit, session_revenue
from touchline.operators.journeys import journey_length_distribution, journeys
from touchline.plans import jobs
from touchline.schemas import ATTRIBUTION_MODELS

SESSION_SCHEMA = (
    "session_key string, user_pseudo_id string, session_start_ts timestamp, "
    "session_date date, channel string, has_purchase boolean, purchase_revenue_usd double"
)


def random_sessions(seed: int, users: int = 12, max_sessions: int = 25):
    """Made-up sessions: a few users, many with equal start times, one heavy user."""
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    for u in range(users):
        n = max_sessions * 4 if u == 0 else rng.randint(1, max_sessions)
        for s in range(n):
            # Coarse times make equal starts common; some sessions share an hour bucket.
            start = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5) // 30 * 30)
            channel = rng.choice(["Direct", "Email", "Social", None])
            buys = rng.random() < 0.3
            revenue = round(rng.uniform(0, 200), 2) if buys and rng.random() > 0.1 else 0.0
            rows.append((f"user{u}-{s:03d}", f"user{u}", start, start.date(), channel, buys, revenue))
    return rows


def brute_force(rows):
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    out = set()
    for sessions in by_user.values():
        for c in sessions:
            if not c[5]:
                continue
            touches = sorted(
                (s for s in sessions if s[2] <= c[2]),
                key=lambda s: (s[2], s[0].encode("utf-8")),
            )
            n = len(touches)
            for p, t in enumerate(touches, start=1):
                out.add((c[0], t[0], c[1], t[3], t[4], p, n, c[6]))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("block_rows", [1, 7, 1_000])
def test_journeys_match_brute_force(spark, seed, block_rows):
    rows = random_sessions(seed)
    sessions = spark.createDataFrame(rows, SESSION_SCHEMA).repartition(5)
    got = [tuple(r) for r in journeys(sessions, block_rows, bucket_micros=3_600_000_000).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows)


def test_sessions_are_positioned_once_for_both_roles(spark, scratch):
    """Two reads: the sessions, and their numbers per user and minute. Ties need no further shuffle."""
    spark.createDataFrame(random_sessions(6), SESSION_SCHEMA).write.parquet(f"{scratch}/sessions")
    plan = journeys(spark.read.parquet(f"{scratch}/sessions"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
    assert "hashpartitioning(user_pseudo_id" in plan
    assert "session_start_ts" not in "".join(p.split(")")[0] for p in plan.split("hashpartitioning(")[1:])


def test_session_revenue_adds_up_the_credit(spark):
    """Running sums give what adding up all (conversion, touch, model) rows gives."""
    rows = random_sessions(5)
    sessions = spark.createDataFrame(rows, SESSION_SCHEMA)
    expected = {}
    for r in attribution_credit(journeys(sessions)).collect():
        key = (r["touch_session_key"], r["attribution_model"])
        expected[key] = expected.get(key, 0.0) + r["attributed_revenue_usd"]
    got = {r["session_key"]: r for r in session_revenue(sessions).collect()}
    assert set(got) == {key for key, _ in expected}
    for key, row in got.items():
        for model in ATTRIBUTION_MODELS:
            assert row[f"{model}_revenue_usd"] == pytest.approx(expected.get((key, model), 0.0), abs=1e-9)


def test_credit_laws(spark):
    rows = random_sessions(3)
    sessions = spark.createDataFrame(rows, SESSION_SCHEMA)
    j = journeys(sessions, block_rows=3)
    credit = attribution_credit(j)
    per_model = credit.groupBy("conversion_session_key", "attribution_model").agg(
        F.sum("credit").alias("c"),
        F.sum("attributed_revenue_usd").alias("r"),
        F.first("touch_count").alias("n"),
    )
    revenue = {r[0]: r[6] for r in rows if r[5]}
    for r in per_model.collect():
        assert r["c"] == pytest.approx(1.0)
        assert r["r"] == pytest.approx(revenue[r["conversion_session_key"]])
    rows_per_conversion = credit.groupBy("conversion_session_key").agg(
        F.count("*").alias("rows"), F.first("touch_count").alias("n")
    )
    for r in rows_per_conversion.collect():
        assert r["rows"] == 2 + 2 * r["n"]


def test_length_distribution_counts_each_conversion_once(spark):
    rows = random_sessions(4)
    sessions = spark.createDataFrame(rows, SESSION_SCHEMA)
    dist = journey_length_distribution(sessions).collect()
    assert sum(r["conversions"] for r in dist) == sum(1 for r in rows if r[5])
    assert sum(r["revenue_usd"] for r in dist) == pytest.approx(sum(r[6] for r in rows if r[5]))


def test_blocks_of_heavy_users_on_real_sessions(spark, data_root):
    """The kiosk browser and other heavy users give the same journeys in many blocks."""
    sessions = jobs.open_models(spark, os.path.join(data_root, "sf0.01")).sessions
    heaviest = sessions.groupBy("user_pseudo_id").count().agg(F.max("count")).first()[0]
    assert heaviest > 100
    plain = journeys(sessions).collect()
    cut = journeys(sessions, block_rows=10).collect()
    assert sorted(map(tuple, cut)) == sorted(map(tuple, plain))
