"""Staging and merging move every row once, and hold no more of it than needed."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from touchline.operators import staging
from touchline.plans import jobs
from touchline.schemas import RAW_AD_SPEND, RAW_WEB_EVENTS
from touchline.sources.tables import read_table

USER, SESSION = "u1", [("ga_session_id", (None, 7, None))]


def _events(spark, *times):
    """Made-up events of one session."""
    blank = dict.fromkeys(RAW_WEB_EVENTS.fieldNames())
    rows = [
        blank | {"event_name": "page_view", "event_timestamp": t, "user_pseudo_id": USER, "event_params": SESSION}
        for t in times
    ]
    return spark.createDataFrame([tuple(r.values()) for r in rows], RAW_WEB_EVENTS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_events_are_not_sorted_before_they_are_shuffled(spark):
    staged = staging.stage_events(_events(spark, 1, 1, 2))
    after, exchange, before = _plan(staged).partition("Exchange ")
    assert exchange and "Sort" in after
    assert not any(step in before for step in ("Sort", "WindowGroupLimit", "Exchange"))
    assert staged.count() == 2


def test_known_events_are_left_out_in_the_same_shuffle(spark):
    known = staging.stage_events(_events(spark, 2, 3)).localCheckpoint()
    fresh = staging.stage_events(_events(spark, 1, 1, 2, None), known=known)
    assert _plan(fresh).count("Exchange ") == 1
    assert sorted((r.event_timestamp or 0) for r in fresh.collect()) == [0, 1]


def test_models_for_checks_are_built_from_written_ones(spark, scratch, monkeypatch):
    spend = [("20240101", "email", "c", 1, 1, 1.0, "USD")]
    spark.createDataFrame(spend, RAW_AD_SPEND).write.parquet(f"{scratch}/ad_spend.parquet")
    _events(spark, 1).write.parquet(f"{scratch}/web_events.parquet")
    spark.createDataFrame([("Email", "Paid")], "channel_name string, channel_type string").write.parquet(
        f"{scratch}/channel_groups.parquet"
    )
    read, write = {}, jobs.write_table

    def noted(df, root, name):
        read[name] = df.inputFiles()
        return write(df, root, name)

    monkeypatch.setattr(jobs, "write_table", noted)
    model = jobs._written_models(spark, scratch)
    assert model("stage_ad_spend").count() == model("channel_daily_spend").count() == 1
    assert all("stage_ad_spend" in file for file in read["channel_daily_spend"])


def test_facts_are_not_gathered_by_channel(spark, scratch):
    spark.createDataFrame([("20240101", "email", "c", 1, 1, 1.0, "USD")], RAW_AD_SPEND).write.parquet(
        f"{scratch}/ad_spend.parquet"
    )
    _events(spark, 1).write.parquet(f"{scratch}/web_events.parquet")
    spark.createDataFrame([("Email", "Paid")], "channel_name string, channel_type string").write.parquet(
        f"{scratch}/channel_groups.parquet"
    )
    for job in (jobs.session_facts, jobs.credit_facts):
        assert "hashpartitioning(channel" not in _plan(job(spark, scratch))


def test_large_tables_are_read_in_small_parts(spark, scratch):
    os.mkdir(f"{scratch}/table")
    for n in range(12):
        pq.write_table(pa.table({"block": [os.urandom(2**20) for _ in range(8)]}), f"{scratch}/table/{n}.parquet")
    read = read_table(spark, scratch, "table").groupBy(F.spark_partition_id()).agg(F.sum(F.length("block")).alias("n"))
    sizes = [row.n for row in read.collect()]
    assert sum(sizes) == 96 * 2**20
    assert max(sizes) <= 16 * 2**20
