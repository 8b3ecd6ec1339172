"""Calendar, time grains, funnel and profiles with expected rows written by hand. All inputs are made up."""

from __future__ import annotations

import datetime as dt

from touchline.functions.metrics import metric_time, query_metrics
from touchline.operators.profiling import raw_spend_defects, repeated_transactions, spend_gap_channel_days
from touchline.operators.sessions import funnel_by_channel
from touchline.operators.staging import stage_ad_spend
from touchline.operators.star import date_dimension
from touchline.schemas import RAW_AD_SPEND

D = dt.date


def test_calendar_over_a_year_change(spark):
    sessions = spark.createDataFrame([(D(2024, 12, 29),), (D(2025, 1, 1),)], "session_date date")
    spend = spark.createDataFrame([(D(2025, 1, 6),)], "spend_date date")
    days = {r.date_day: r.asDict() for r in date_dimension(sessions, spend).collect()}
    assert sorted(days) == [D(2024, 12, 29) + dt.timedelta(days=i) for i in range(9)]

    def attributes(day: dt.date) -> tuple:
        row = days[day]
        return tuple(row[c] for c in ("year_number", "month_number", "month_name", "day_of_week_number", "day_of_week_name", "week_start_date", "is_weekend"))

    assert attributes(D(2024, 12, 29)) == (2024, 12, "December", 7, "Sunday", D(2024, 12, 23), True)
    assert attributes(D(2024, 12, 30)) == (2024, 12, "December", 1, "Monday", D(2024, 12, 30), False)
    assert attributes(D(2025, 1, 1)) == (2025, 1, "January", 3, "Wednesday", D(2024, 12, 30), False)
    assert attributes(D(2025, 1, 4)) == (2025, 1, "January", 6, "Saturday", D(2024, 12, 30), True)
    assert attributes(D(2025, 1, 6)) == (2025, 1, "January", 1, "Monday", D(2025, 1, 6), False)


def test_metrics_by_time(spark):
    days = [(D(2024, 12, 29), 1), (D(2024, 12, 30), 2), (D(2025, 1, 1), 4), (D(2025, 3, 31), 8), (D(2025, 4, 1), 16)]
    report = spark.createDataFrame(days, "date_day date, sessions long")

    def sessions(grain: str) -> dict:
        rows = query_metrics(report, ("total_sessions",), [metric_time(grain).alias("metric_time")]).collect()
        return {r.metric_time: r.total_sessions for r in rows}

    assert sessions("day") == dict(days)
    assert sessions("week") == {D(2024, 12, 23): 1, D(2024, 12, 30): 6, D(2025, 3, 31): 24}
    assert sessions("month") == {D(2024, 12, 1): 3, D(2025, 1, 1): 4, D(2025, 3, 1): 8, D(2025, 4, 1): 16}
    assert sessions("quarter") == {D(2024, 10, 1): 3, D(2025, 1, 1): 12, D(2025, 4, 1): 16}
    assert sessions("year") == {D(2024, 1, 1): 3, D(2025, 1, 1): 28}


def test_funnel(spark):
    events = [("ann", 1, "session_start"), ("ann", 1, "purchase"), ("ann", 2, "session_start"), ("bob", 1, "scroll"), (None, 1, "purchase")]
    day = D(2025, 3, 3)
    sessions = [("ann", 1, day, "Email"), ("ann", 2, day, "Email"), ("bob", 1, day, None)]
    found = funnel_by_channel(
        spark.createDataFrame(events, "user_pseudo_id string, ga_session_id long, event_name string"),
        spark.createDataFrame(sessions, "user_pseudo_id string, ga_session_id long, session_date date, channel string"),
    ).collect()
    assert len(found) == 16
    assert {(r.channel, r.funnel_step): r.sessions for r in found if r.sessions} == {("Email", "session_start"): 2, ("Email", "purchase"): 1}


def test_spend_defects(spark):
    rows = [
        ("20250303", "email", "a", 1, 1, 1.0, "USD"),
        ("20250303", "Email", "a", 1, 1, 1.0, "USD"),
        ("20250303", "Email", "b", 1, 1, -2.0, None),
        ("20250303", "SOCIAL", "b", 1, 1, None, None),
    ]
    raw = spark.createDataFrame(rows, RAW_AD_SPEND)
    found = {r.defect: r.rows for r in raw_spend_defects(raw, stage_ad_spend(raw)).collect()}
    assert found.pop("missing_spend") == 1 and found.pop("negative_spend") == 1 and found.pop("channel_case") == 2
    assert list(found.values()) == [1]


def test_spend_gaps(spark):
    day = D(2025, 3, 3)
    report = [("k", day, "Email", None), ("k", D(2025, 3, 4), "Email", None), ("k", D(2025, 3, 5), "Email", 0.0)]
    facts = spark.createDataFrame([("k", day, None)], "channel_key string, spend_date date, spend double")
    found = spend_gap_channel_days(
        spark.createDataFrame(report, "channel_key string, date_day date, channel_name string, spend double"), facts
    ).collect()
    assert {r.date_day: r.reason for r in found} == {day: "all_spend_invalid", D(2025, 3, 4): "no_spend_rows"}


def test_repeated_transactions(spark):
    rows = [("ann", 1, "purchase", "t1", 5.0), ("ann", 1, "purchase", "t1", None), ("bob", 1, "purchase", "t1", 2.0)]
    rows += [("bob", 1, "purchase", "t2", 1.0), ("bob", 1, "add_to_cart", "t2", 1.0), ("bob", 1, "purchase", None, 1.0)]
    staged = spark.createDataFrame(rows, "user_pseudo_id string, ga_session_id long, event_name string, transaction_id string, purchase_revenue double")
    assert [(r.transaction_id, r.purchase_events, r.sessions, r.revenue_usd) for r in repeated_transactions(staged).collect()] == [("t1", 3, 2, 7.0)]
