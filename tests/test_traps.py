"""Edge cases of cleaning, sessions, journeys and the report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import golden
from touchline.functions.columns import title_case, whole_seconds_between
from touchline.operators import quality, staging
from touchline.plans.models import build_models


def _models(spark, events=None, spend=None):
    return build_models(
        golden.events_df(spark, events), golden.spend_df(spark, spend), golden.groups_df(spark)
    )


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("guinea-bissau", "Guinea-Bissau"),
        ("côte d'ivoire", "Côte D'Ivoire"),
        ("UNITED STATES", "United States"),
        ("(not set)", "(Not Set)"),
        ("paid search", "Paid Search"),
        ("a  b", "A  B"),
        ("x\ty", "X\tY"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(title_case("s").alias("t")).first()["t"] == expected


def test_whole_seconds_truncate(spark):
    df = spark.createDataFrame([(900_000, 2_100_000)], "a long, b long").select(
        F.timestamp_micros("a").alias("a"), F.timestamp_micros("b").alias("b")
    )
    assert df.select(whole_seconds_between("a", "b").alias("d")).first()["d"] == 1


def test_same_start_sessions_are_mutual_touches(spark):
    rows = golden.golden_event_rows() + [
        golden.event("u2", 3, golden.micros(7, 12, 0, 0), "page_view", "Email")
    ]
    m = _models(spark, rows)
    credit = m.attribution_credit.where(
        (F.col("conversion_session_key") == "u2-2") & (F.col("attribution_model") == "last_touch")
    ).first()
    assert credit["touch_session_key"] == "u2-3"
    j = m.journeys.where(F.col("conversion_session_key") == "u2-2").count()
    assert j == 3
    assert quality.last_touch_matches_purchases(m.marketing_performance).count() == 2


def test_no_spend_rows_uses_session_dates(spark):
    m = _models(spark, spend=[])
    days = [r["date_day"] for r in m.date_dimension.orderBy("date_day").collect()]
    assert days[0] == dt.date(2024, 1, 5) and days[-1] == dt.date(2024, 1, 9)
    assert len(days) == 5


def test_no_rows_at_all_gives_empty_calendar(spark):
    m = _models(spark, events=[], spend=[])
    assert m.date_dimension.count() == 0
    assert m.marketing_performance.count() == 0


def test_missing_params_staged_but_sessionless(spark):
    rows = golden.golden_event_rows()
    rows.append(golden.event("u3", 1, golden.micros(6, 1, 0, 0), "page_view", "Social", params=False))
    empty = list(golden.event("u4", 1, golden.micros(6, 2, 0, 0), "page_view", "Social"))
    empty[8] = []
    rows.append(tuple(empty))
    m = _models(spark, rows)
    staged = m.stage_events.where(F.col("user_pseudo_id").isin("u3", "u4")).collect()
    assert len(staged) == 2 and all(r["ga_session_id"] is None for r in staged)
    assert m.sessions.where(F.col("user_pseudo_id").isin("u3", "u4")).count() == 0
    not_null = {
        (r["model"], r["column_name"]): r["failures"] for r in quality.check_not_null(m.model).collect()
    }
    assert not_null[("stage_events", "ga_session_id")] == 2


def test_repeated_param_key_first_wins_and_wrong_slot_is_null(spark):
    row = list(golden.event("u5", 7, golden.micros(6, 3, 0, 0), "page_view", "Social"))
    row[8] = [
        ("ga_session_id", (None, 7, None)),
        ("ga_session_id", (None, 8, None)),
        ("ga_session_number", ("1", None, None)),
    ]
    m = _models(spark, golden.golden_event_rows() + [tuple(row)])
    staged = m.stage_events.where(F.col("user_pseudo_id") == "u5").first()
    assert staged["ga_session_id"] == 7
    assert staged["ga_session_number"] is None


def test_bad_event_date_fails(spark):
    rows = golden.golden_event_rows()
    rows.append(
        golden.event("u6", 1, golden.micros(6, 4, 0, 0), "page_view", "Social", date="20240231")
    )
    m = _models(spark, rows)
    with pytest.raises(Exception):
        m.sessions.collect()
    with pytest.raises(ValueError):
        staging.assert_dates_parse(m.raw_events, m.raw_spend)


def test_null_channel_session(spark):
    rows = golden.golden_event_rows() + [
        golden.event("u7", 1, golden.micros(6, 5, 0, 0), "page_view", None)
    ]
    m = _models(spark, rows)
    dim = m.channel_dimension.where(F.col("channel_name").isNull()).first()
    assert dim["channel_type"] == "Unmapped"
    assert dim["has_sessions"] is False and dim["has_ad_spend"] is False
    fact = m.session_facts.where(F.col("session_key") == "u7-1").first()
    assert fact["channel_key"] is None
    results = {(r["check"], r["model"], r["column_name"]): r["failures"] for r in quality.run_checks(m.model).collect()}
    assert results[("not_null", "stage_events", "channel")] == 1
    assert results[("accepted_values", "channel_dimension", "channel_type")] == 1
    assert results[("report_totals", None, None)] == 1


def test_unmapped_channel_still_reconciles(spark):
    rows = golden.golden_event_rows() + [
        golden.event("u8", 1, golden.micros(6, 6, 0, 0), "page_view", "Affiliate")
    ]
    m = _models(spark, rows)
    results = {(r["check"], r["model"], r["column_name"]): r["failures"] for r in quality.run_checks(m.model).collect()}
    assert results[("accepted_values", "stage_events", "channel")] == 1
    assert results[("report_totals", None, None)] == 0


def test_repeated_transaction_counts_once_revenue_twice(spark):
    ts = golden.micros(5, 12, 0, 30)
    rows = golden.golden_event_rows() + [
        golden.event("u2", 1, ts, "purchase", "Social", 40, transaction_id="T-dup"),
        golden.event("u2", 1, ts + 2_000_000, "purchase", "Social", 5, transaction_id="T-dup"),
    ]
    m = _models(spark, rows)
    s = m.sessions.where(F.col("session_key") == "u2-1").first()
    assert s["transaction_count"] == 2
    assert s["purchase_revenue_usd"] == pytest.approx(85.0)


def test_duplicate_keys_same_survivor_under_any_partitioning(spark):
    base = golden.event("u9", 1, golden.micros(6, 7, 0, 0), "page_view", "Social")
    variant = list(base)
    variant[6] = ("Kenya", "Nairobi")
    raw = golden.events_df(spark, [base, tuple(variant)] * 3)
    results = set()
    for parts in (1, 3, 7):
        staged = staging.stage_events(raw.repartition(parts)).collect()
        assert len(staged) == 1
        results.add(staged[0]["country"])
    assert len(results) == 1
