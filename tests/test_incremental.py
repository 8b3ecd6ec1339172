"""Incremental builds, batch merges and streams end equal to the full build."""

from __future__ import annotations

import math
import os
import posixpath

import pytest
from pyspark.sql import functions as F

from touchline.operators.staging import stage_events
from touchline.plans import jobs
from touchline.plans.incremental import (
    merge_event_batches,
    with_batch_number,
)
from touchline.schemas import ARRIVAL


def _rows(df):
    def norm(v):
        return round(v, 6) if isinstance(v, float) and not math.isnan(v) else v

    return sorted(
        (tuple(norm(v) for v in r) for r in df.collect()),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "odd")


def test_batches_are_consecutive_and_cover_all_rows(spark, tables_dir):
    raw = jobs.read_raw_events(spark, tables_dir)
    numbered = with_batch_number(raw, 4)
    stats = numbered.groupBy("batch").agg(
        F.count("*").alias("n"), F.min(ARRIVAL).alias("lo"), F.max(ARRIVAL).alias("hi")
    ).orderBy("batch").collect()
    assert [r["batch"] for r in stats] == [0, 1, 2, 3]
    assert sum(r["n"] for r in stats) == raw.count()
    for a, b in zip(stats, stats[1:]):
        assert a["hi"] < b["lo"]


def test_merge_accepts_events_without_a_time(spark, tables_dir, scratch):
    raw = jobs.read_raw_events(spark, tables_dir)
    known = F.when(F.col(ARRIVAL)["row"] % 3 > 0, F.col("event_timestamp"))
    raw = raw.withColumn("event_timestamp", known)
    assert _rows(merge_event_batches(raw, 2, scratch)) == _rows(stage_events(raw))


def _split_into_files(spark, tables_dir, table, parts, folder):
    """Write the raw table as ``parts`` files in delivery order, named so they sort in order."""
    reader = jobs.read_raw_events if table == "web_events" else jobs.read_raw_spend
    numbered = with_batch_number(reader(spark, tables_dir), parts)
    for b in range(parts):
        (
            numbered.where(F.col("batch") == b)
            .orderBy(ARRIVAL)
            .drop("batch", ARRIVAL)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(posixpath.join(folder, f"part-{b:04d}"))
        )
    return [posixpath.join(folder, f"part-{b:04d}") for b in range(parts)]
