"""Inputs that arrive in another shape than usual: column order, bad dates, missing dates."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from touchline.functions.columns import parse_compact_date
from touchline.operators.profiling import param_key_coverage
from touchline.schemas import RAW_WEB_EVENTS
from touchline.sources.readers import read_ad_spend


def test_csv_columns_go_by_their_names(spark, scratch):
    path = os.path.join(scratch, "spend.csv")
    with open(path, "w") as file:
        file.write("campaign,spend,channel,event_date,currency,clicks,impressions\nspring,1.5,Social,20250303,,2,30\n")
    row = read_ad_spend(spark, path).first()
    assert (row.channel, row.campaign, row.impressions, row.clicks) == ("Social", "spring", 30, 2)
    assert (row.event_date, row.spend, row.currency) == ("20250303", 1.5, None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_bad_date_fails_whatever_the_ansi_setting(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        days = spark.createDataFrame([("20250303",), (None,)], "d string")
        parsed = [r[0] for r in days.select(parse_compact_date("d")).collect()]
        assert parsed == [datetime.date(2025, 3, 3), None]
        with pytest.raises(PySparkException):
            spark.createDataFrame([("2025-13-99",)], "d string").select(parse_compact_date("d")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_events_without_a_date_are_counted_as_a_day_of_their_own(spark):
    events = spark.createDataFrame([], RAW_WEB_EVENTS)
    kind = events.schema["event_params"].dataType
    param = F.from_json(F.lit('[{"key": "value"}]'), kind)
    rows = spark.createDataFrame([("20250303",), (None,), (None,)], "event_date string").withColumn("event_params", param)
    got = {r.event_date: (r.param_key, r.events_with_key, r.events) for r in param_key_coverage(rows).collect()}
    assert got == {"20250303": ("value", 1, 1), None: ("value", 2, 2)}
