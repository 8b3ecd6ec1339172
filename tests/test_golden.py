"""The hand-worked build: every model's size and the per-channel metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import golden
from touchline.functions.metrics import ALL_METRICS, query_metrics
from touchline.operators import quality
from touchline.plans.models import build_models


@pytest.fixture(scope="module")
def models(spark):
    return build_models(golden.events_df(spark), golden.spend_df(spark), golden.groups_df(spark))


EXPECTED_ROWS = {
    "stage_events": 9,
    "stage_ad_spend": 6,
    "sessions": 7,
    "channel_daily_spend": 5,
    "channel_daily_sessions": 7,
    "attribution_credit": 20,
    "channel_dimension": 5,
    "date_dimension": 6,
    "session_facts": 7,
    "spend_facts": 5,
    "credit_facts": 20,
    "marketing_performance": 30,
}


@pytest.mark.parametrize("name,rows", sorted(EXPECTED_ROWS.items()))
def test_model_sizes(models, name, rows):
    assert models.model(name).count() == rows


def test_report_null_spend(models):
    assert models.marketing_performance.where(F.col("spend").isNull()).count() == 26


def test_session_crossing_midnight(models):
    s = models.session_facts.where(F.col("session_key") == "u1-4").first()
    assert s["session_date"] == dt.date(2024, 1, 7)
    assert s["session_duration_seconds"] == 119
    assert s["traffic_source"] == "mail.example"
    assert s["country"] == "Canada"
    session = models.sessions.where(F.col("session_key") == "u1-4").first()
    assert session["channel"] == "Direct"
    direct = models.channel_dimension.where(F.col("channel_name") == "Direct").first()
    assert direct["channel_key"] == "fd1dd0c603be8170f9eae0be9f2f6afb"
    assert s["channel_key"] == direct["channel_key"]


def test_currency_relabelled(models):
    labels = {r["currency"] for r in models.stage_events.where(F.col("currency").isNotNull()).collect()}
    assert labels == {"USD"}


NULL = None
EXPECTED_METRICS = {
    "total_spend": (50, 10, NULL, NULL, 0),
    "total_impressions": (2500, 1000, NULL, NULL, 200),
    "total_clicks": (50, 40, NULL, NULL, 4),
    "total_sessions": (2, 3, 1, 1, 0),
    "total_purchasing_sessions": (1, 1, 0, 1, 0),
    "total_purchase_revenue": (60, 40, 0, 100, 0),
    "first_touch_revenue": (100, 100, 0, 0, 0),
    "last_touch_revenue": (60, 40, 0, 100, 0),
    "linear_revenue": (55, 95, 25, 25, 0),
    "position_based_revenue": (70, 80, 10, 40, 0),
    "roas_first_touch": (2, 10, NULL, NULL, NULL),
    "roas_last_touch": (1.2, 4, NULL, NULL, NULL),
    "roas_linear": (1.1, 9.5, NULL, NULL, NULL),
    "roas_position_based": (1.4, 8, NULL, NULL, NULL),
    "cost_per_click": (1, 0.25, NULL, NULL, 0),
    "click_through_rate": (0.02, 0.04, NULL, NULL, 0.02),
    "session_conversion_rate": (0.5, 1 / 3, 0, 1, NULL),
    "cost_per_purchase": (50, 10, NULL, NULL, NULL),
}
CHANNEL_ORDER = ("Paid Search", "Social", "Email", "Direct", "Referral")


def test_metrics_by_channel(models):
    rows = {
        r["channel_name"]: r
        for r in query_metrics(models.marketing_performance, ALL_METRICS, ["channel_name"]).collect()
    }
    assert set(rows) == set(CHANNEL_ORDER)
    for metric, expected in EXPECTED_METRICS.items():
        for channel, want in zip(CHANNEL_ORDER, expected):
            got = rows[channel][metric]
            if want is None:
                assert got is None, (metric, channel, got)
            else:
                assert got == pytest.approx(want), (metric, channel, got)


def test_all_checks_pass(models):
    rows = quality.run_checks(models.model).collect()
    assert len(rows) == 79
    failing = [(r["check"], r["model"], r["column_name"], r["failures"]) for r in rows if r["failures"]]
    assert failing == []


def test_check_kinds(models):
    counts = {
        r["check"]: r["n"]
        for r in quality.run_checks(models.model).groupBy("check").agg(F.count("*").alias("n")).collect()
    }
    assert counts == {
        "not_null": 38,
        "unique": 7,
        "accepted_values": 9,
        "relationships": 10,
        "accepted_range": 2,
        "unique_combination": 6,
        "credit_sums_to_one": 1,
        "attributed_revenue_matches": 1,
        "session_facts_reconcile": 1,
        "spend_facts_reconcile": 1,
        "last_touch_matches_purchases": 1,
        "spine_complete": 1,
        "report_totals": 1,
    }


def test_column_orders(models):
    from touchline.operators.credit import CREDIT_COLUMNS
    from touchline.operators.journeys import JOURNEY_COLUMNS
    from touchline.operators.sessions import SESSION_COLUMNS
    from touchline.operators.staging import STAGED_EVENT_COLUMNS, STAGED_SPEND_COLUMNS
    from touchline.operators.star import REPORT_COLUMNS

    assert tuple(models.stage_events.columns) == STAGED_EVENT_COLUMNS
    assert tuple(models.stage_ad_spend.columns) == STAGED_SPEND_COLUMNS
    assert tuple(models.sessions.columns) == SESSION_COLUMNS
    assert tuple(models.journeys.columns) == JOURNEY_COLUMNS
    assert tuple(models.attribution_credit.columns) == CREDIT_COLUMNS
    assert tuple(models.marketing_performance.columns) == REPORT_COLUMNS


def test_same_results_under_any_input_partitioning(spark, models):
    def rows(df):
        return sorted(map(str, df.collect()))

    for parts in (1, 7):
        shuffled = build_models(
            golden.events_df(spark).repartition(parts),
            golden.spend_df(spark).repartition(parts),
            golden.groups_df(spark),
        )
        assert rows(shuffled.attribution_credit) == rows(models.attribution_credit)
        assert rows(shuffled.marketing_performance) == rows(models.marketing_performance)
