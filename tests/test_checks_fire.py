"""Each check fires on a deliberately corrupted copy of a built table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import golden
from touchline.operators import quality
from touchline.plans.models import build_models


@pytest.fixture(scope="module")
def base(spark):
    m = build_models(golden.events_df(spark), golden.spend_df(spark), golden.groups_df(spark))
    names = [
        "stage_events", "stage_ad_spend", "sessions", "channel_daily_spend", "channel_daily_sessions",
        "attribution_credit", "channel_dimension", "date_dimension", "session_facts", "spend_facts",
        "credit_facts", "marketing_performance",
    ]
    # Materialise once so every corrupted variant starts from the same rows.
    return {n: spark.createDataFrame(m.model(n).collect(), m.model(n).schema) for n in names}


def _with(base, **changes):
    tables = dict(base)
    tables.update(changes)
    return tables


def _failures(tables):
    return {
        (r["check"], r["model"], r["column_name"]): r["failures"]
        for r in quality.run_checks(tables).collect()
    }


def test_clean_tables_pass(base):
    assert all(v == 0 for v in _failures(base).values())


def test_missing_model_flagged(base):
    cf = base["credit_facts"].where(F.col("attribution_model") != "linear")
    rows = quality.attributed_revenue_matches(cf, base["session_facts"]).collect()
    assert [r["check_name"] for r in rows] == ["expected_4_models"]
    assert rows[0]["actual_value"] == 3.0


def test_dropped_credit_row(base):
    one = base["attribution_credit"].where(F.col("attribution_model") == "linear").limit(1)
    credit = base["attribution_credit"].exceptAll(one)
    assert quality.credit_sums_to_one(credit).count() == 1


def test_dropped_session_fact(base):
    sf = base["session_facts"].where(F.col("session_key") != "u1-1")
    f = _failures(_with(base, session_facts=sf))
    assert f[("relationships", "credit_facts", "touch_session_key")] > 0
    assert f[("session_facts_reconcile", None, None)] == 1


def test_repeated_session_fact(base):
    sf = base["session_facts"].unionByName(base["session_facts"].limit(1))
    f = _failures(_with(base, session_facts=sf))
    assert f[("unique", "session_facts", "session_key")] == 1
    assert f[("session_facts_reconcile", None, None)] == 1


def test_negated_spend(base):
    spend = base["spend_facts"].withColumn(
        "spend", F.when(F.col("spend") > 0, -F.col("spend")).otherwise(F.col("spend"))
    )
    f = _failures(_with(base, spend_facts=spend))
    assert f[("accepted_range", "spend_facts", "spend")] > 0
    assert f[("spend_facts_reconcile", None, None)] == 1


def test_repeated_report_row(base):
    report = base["marketing_performance"].unionByName(base["marketing_performance"].limit(1))
    f = _failures(_with(base, marketing_performance=report))
    assert f[("unique_combination", "marketing_performance", "date_day,channel_key")] == 1
    assert f[("spine_complete", None, None)] == 1


def test_not_null_and_accepted_values(base):
    events = base["stage_events"].withColumn(
        "event_name", F.when(F.col("event_name") == "page_view", F.lit("scroll")).otherwise(F.col("event_name"))
    ).withColumn("country", F.lit(None).cast("string"))
    f = _failures(_with(base, stage_events=events))
    assert f[("accepted_values", "stage_events", "event_name")] == 1
    assert f[("not_null", "stage_events", "country")] == 9


def test_orphan_channel_key(base):
    dim = base["channel_dimension"].where(F.col("channel_name") != "Referral")
    f = _failures(_with(base, channel_dimension=dim))
    assert f[("relationships", "spend_facts", "channel_key")] == 1


def test_uniqueness_is_decided_by_hashes_first(spark):
    columns = ("a", "b")
    schema = "a string, b string"
    sound = spark.createDataFrame([("x", "y"), ("y", "x"), (None, "x"), ("x", None), (None, None)], schema)
    faulty = sound.unionByName(spark.createDataFrame([(None, "x"), (None, None), (None, None)], schema))
    for table, failures in ((sound, 0), (faulty, 2)):
        found = quality.unique_combination_failures(table, "made_up", columns)
        assert found.first()["failures"] == failures
        assert "xxhash64(" in found._jdf.queryExecution().optimizedPlan().toString()


def test_unique_values_are_decided_by_hashes_first(spark):
    table = spark.createDataFrame([("x",), ("x",), ("y",), (None,), (None,)], "a string")
    found = quality.unique_failures(table, "made_up", "a")
    assert found.first()["failures"] == 1
    assert "xxhash64(" in found._jdf.queryExecution().optimizedPlan().toString()
