"""A small hand-worked build: raw events and spend whose results are known.

All users, channels, amounts and ids here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import CHANNEL_GROUPS, RAW_AD_SPEND, RAW_WEB_EVENTS


def micros(day: int, hh: int, mm: int, ss: float) -> int:
    whole = int(ss)
    frac = round((ss - whole) * 1_000_000)
    dt = datetime(2024, 1, day, hh, mm, whole, tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + frac


def event(
    user,
    session,
    ts,
    name,
    channel,
    revenue=None,
    source="a.example",
    country="Canada",
    currency="USD",
    transaction_id=None,
    params=True,
    date=None,
):
    day = datetime.fromtimestamp(ts / 1_000_000, tz=timezone.utc)
    event_params = None
    if params:
        event_params = [
            ("ga_session_id", (None, session, None)),
            ("ga_session_number", (None, session, None)),
            ("page_location", (f"https://shop.example/{name}", None, None)),
            ("page_title", (name, None, None)),
            ("engagement_time_msec", (None, 1000, None)),
        ]
        if revenue is not None:
            event_params += [("value", (None, None, float(revenue))), ("currency", (currency, None, None))]
    ecommerce = None
    if name == "purchase":
        ecommerce = (transaction_id or f"T-{user}-{session}-{ts}", float(revenue), None)
    return (
        date or day.strftime("%Y%m%d"),
        ts,
        name,
        user,
        None,
        ("desktop", "Linux", ("Firefox",)),
        (country, "Town"),
        (channel, source),
        event_params,
        ecommerce,
        [],
    )


def golden_event_rows() -> list[tuple]:
    return [
        event("u1", 1, micros(5, 10, 0, 0), "session_start", "Paid Search", country="canada"),
        event("u1", 1, micros(5, 10, 0, 0), "session_start", "Paid Search", country="canada"),
        event("u1", 2, micros(6, 10, 0, 0), "page_view", "Social"),
        event("u1", 3, micros(6, 15, 0, 0), "page_view", "Email"),
        event("u1", 4, micros(7, 23, 59, 0.9), "session_start", "Direct", source=None),
        event(
            "u1", 4, micros(8, 0, 1, 0.1), "purchase", "Email", 100, source="mail.example", currency="MYR"
        ),
        event("u1", 5, micros(9, 9, 0, 0), "page_view", "Social"),
        event("u2", 1, micros(5, 12, 0, 0), "purchase", "Social", 40),
        event("u2", 2, micros(7, 12, 0, 0), "purchase", "Paid Search", 60),
        event("", 9, micros(5, 13, 0, 0), "purchase", "Direct", 999),
    ]


GOLDEN_SPEND = [
    ("20240104", "Paid Search", "Brand", 1000, 20, 30.0, "USD"),
    ("20240104", "paid search", "Brand", 1000, 20, 30.0, "USD"),
    ("20240104", "Paid Search", "Generic", 1000, 20, None, "USD"),
    ("20240105", "Paid Search", "Brand", 500, 10, 20.0, "USD"),
    ("20240105", "Social", "Video", 400, 10, -5.0, "USD"),
    ("20240106", "Social", "Video", 600, 30, 10.0, "USD"),
    ("20240106", "Referral", "Affiliate", 200, 4, 0.0, "USD"),
]

GROUPS = [
    ("Direct", "Unpaid"),
    ("Organic Search", "Unpaid"),
    ("Paid Search", "Paid"),
    ("Referral", "Unpaid"),
    ("Social", "Paid"),
    ("Email", "Unpaid"),
]


def events_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else golden_event_rows(), RAW_WEB_EVENTS)


def spend_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else GOLDEN_SPEND, RAW_AD_SPEND)


def groups_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GROUPS, CHANNEL_GROUPS)
