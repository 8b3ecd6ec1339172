"""Laws the profiles and estimates must satisfy on real tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from touchline.operators import profiling
from touchline.operators.credit import revenue_by_channel_and_model
from touchline.operators.sessions import (
    approx_channel_daily_users,
    approx_channel_users,
    channel_daily_sessions,
)
from touchline.plans import jobs


@pytest.fixture(scope="module")
def models(spark, data_root):
    return jobs.open_models(spark, os.path.join(data_root, "sf0.01"))


def _close(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_daily_user_estimates(models):
    exact = {
        (r["session_date"], r["channel"]): (r["users"], r["sessions"])
        for r in channel_daily_sessions(models.sessions).collect()
    }
    approx = approx_channel_daily_users(models.sessions).collect()
    assert len(approx) == len(exact)
    for r in approx:
        users, sessions = exact[(r["session_date"], r["channel"])]
        assert _close(r["users_estimate"], users)
        assert r["sessions"] == sessions


def test_channel_user_estimates(models):
    exact = {
        r["channel"]: (r["u"], r["s"])
        for r in models.sessions.groupBy("channel")
        .agg(F.countDistinct("user_pseudo_id").alias("u"), F.count("*").alias("s"))
        .collect()
    }
    for r in approx_channel_users(models.sessions).collect():
        users, sessions = exact[r["channel"]]
        assert _close(r["users_estimate"], users)
        assert r["sessions"] == sessions


def test_anonymous_activity_balances(models):
    a = profiling.anonymous_activity(models.stage_events).first()
    in_sessions = models.sessions.agg(F.sum("event_count")).first()[0]
    assert a["excluded_events"] + in_sessions == models.stage_events.count()


def test_revenue_columns_sum_to_conversion_revenue(models):
    total = models.conversions.agg(F.sum("conversion_revenue_usd")).first()[0]
    sums = revenue_by_channel_and_model(models.session_revenue).agg(
        *[F.sum(c).alias(c) for c in (
            "first_touch_revenue_usd", "last_touch_revenue_usd",
            "linear_revenue_usd", "position_based_revenue_usd",
        )]
    ).first()
    for value in sums:
        assert value == pytest.approx(total)


def test_journey_lengths_cover_every_conversion(models):
    dist = jobs.journey_ops.journey_length_distribution(models.sessions).collect()
    assert sum(r["conversions"] for r in dist) == models.conversions.count()
