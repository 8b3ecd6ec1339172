"""Raw readers and loaders keep every row and field as delivered."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from touchline.operators.staging import stage_events
from touchline.plans.incremental import merge_event_batches
from touchline.sources import read_ad_spend, read_web_events, with_arrival_order
from touchline.streaming.jobs import stream_staged_events


def _multiset(df):
    return sorted(map(str, df.collect()))


def test_json_missing_fields_are_null(spark, scratch):
    path = os.path.join(scratch, "sparse.json")
    with open(path, "w") as fh:
        # Made-up records for the test: one without nested fields, one with an unknown field.
        fh.write('{"event_date": "20240105", "event_timestamp": 1, "event_name": "page_view"}\n')
        fh.write('{"event_date": "20240105", "event_timestamp": 2, "event_name": "x", "extra": 5, '
                 '"device": {"category": "mobile"}}\n')
    df = read_web_events(spark, path, fmt="json").orderBy("event_timestamp").collect()
    assert df[0]["device"] is None and df[0]["event_params"] is None
    assert df[1]["device"]["category"] == "mobile" and df[1]["device"]["web_info"] is None


def test_arrival_order_spans_files(spark, scratch):
    raw = golden.events_df(spark)
    folder = os.path.join(scratch, "multi")
    raw.coalesce(1).write.parquet(os.path.join(folder, "a"))
    raw.coalesce(1).write.mode("append").parquet(os.path.join(folder, "a"))
    df = with_arrival_order(spark.read.parquet(os.path.join(folder, "a")))
    arrivals = [r["_arrival"] for r in df.collect()]
    assert len(set(arrivals)) == len(arrivals) == 2 * raw.count()
    files = {r["file"] for r in arrivals}
    assert len(files) == 2 and {r["row"] for r in arrivals} == set(range(raw.count()))


def test_batch_and_stream_keep_the_copy_delivered_first(spark, scratch):
    """File names and times disagree; the city tells the copies of one event apart."""
    raw = golden.events_df(spark)
    folder = os.path.join(scratch, "delivered")
    for time, name in enumerate(["c", "a", "b"]):
        copy = raw.withColumn("geo", F.struct("geo.country", F.lit(name).alias("city")))
        copy.coalesce(1).write.parquet(os.path.join(folder, name))
        for file in glob.glob(os.path.join(folder, name, "*.parquet")):
            os.utime(file, (1_700_000_000 + time, 1_700_000_000 + time))
    batch = stage_events(read_web_events(spark, folder + "/*", "parquet", with_arrival=True))
    merged = merge_event_batches(
        read_web_events(spark, folder + "/*", "parquet", with_arrival=True), 2, os.path.join(scratch, "merged")
    )
    stream = stream_staged_events(spark, folder + "/*", os.path.join(scratch, "stream"), max_files_per_trigger=1)
    assert {r["city"] for r in batch.collect()} == {"c"}
    assert _multiset(batch) == _multiset(merged) == _multiset(stream)


def test_parquet_reader_applies_fixed_schema(spark, scratch):
    path = os.path.join(scratch, "narrow")
    golden.events_df(spark).select("event_date", "event_timestamp", "event_name").write.parquet(path)
    df = read_web_events(spark, path)
    assert df.columns[-1] == "items"
    assert df.where(F.col("geo").isNotNull()).count() == 0


HEADER = "spend,event_date,channel,campaign,impressions,clicks,currency\n"


def test_csv_tells_quoted_blanks_from_missing_fields(spark, scratch):
    with open(f"{scratch}/spend.csv", "w") as file:
        file.write(HEADER + '1.5,20250303,"",c,7,,\n"",20250303,Email,"",,2,""\n')
    first, second = read_ad_spend(spark, f"{scratch}/spend.csv", "csv").orderBy("impressions", ascending=False).collect()
    assert tuple(first) == ("20250303", "", "c", 7, None, 1.5, None)
    assert tuple(second) == ("20250303", "Email", "", None, 2, None, "")


def test_csv_with_an_unreadable_number_fails(spark, scratch):
    with open(f"{scratch}/spend.csv", "w") as file:
        file.write(HEADER + "1.5,20250303,Email,c,many,1,USD\n")
    with pytest.raises(Exception, match="impressions is not a number: many"):
        read_ad_spend(spark, f"{scratch}/spend.csv", "csv").collect()
