"""The last campaign click against looking through all landings, on made-up events."""

from __future__ import annotations

import random

from touchline.operators.as_of import HOUR_MICROS, last_campaign_click, latest_until

EVENTS = "user_pseudo_id string, ga_session_id long, event_name string, event_timestamp long, purchase_revenue double"
LANDINGS = "landing_timestamp long, user_pseudo_id string, ga_session_id long, campaign string"


def test_last_campaign_click(spark):
    rng = random.Random(8)
    users = ["ann", "bob", "kiosk", "kiosk", "kiosk", None]
    moments = [n * HOUR_MICROS // 3 for n in range(60)]
    events = [
        (rng.choice(users), rng.choice([1, 2, 3, 4, None]), rng.choice(["purchase", "page_view"]), rng.choice(moments), rng.choice([None, 2.5]))
        for _ in range(80)
    ]
    landings = [
        (rng.choice(moments), rng.choice([*users, ""]), None, rng.choice(["x", "B", "a", None])) for _ in range(40)
    ]
    expected = {}
    for user, session in {e[:2] for e in events if None not in e[:2] and e[2] == "purchase"}:
        own = [e for e in events if e[:3] == (user, session, "purchase")]
        bought = min(e[3] for e in own)
        clicks = [(-at, campaign) for at, u, _, campaign in landings if u == user and campaign and at <= bought]
        at, campaign = min(clicks, default=(None, None))
        expected[f"{user}-{session}"] = (bought, sum(e[4] or 0 for e in own), campaign, None if at is None else -at)
    found = last_campaign_click(spark.createDataFrame(events, EVENTS), spark.createDataFrame(landings * 2, LANDINGS))
    rows = found.selectExpr("session_key", "unix_micros(purchase_ts)", "purchase_revenue_usd", "campaign", "unix_micros(landing_ts)")
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == expected
    assert {e[2] for e in expected.values()} > {None}


def test_block_width_does_not_matter(spark):
    rows = spark.createDataFrame([("k", t) for t in (0, 5, 9, 9, 30)], "k string, at long")
    history = spark.createDataFrame([("k", 5, "a"), ("k", 8, "b"), ("other", 9, "c")], "k string, since long, name string")
    for block in (1, 3, 100):
        found = latest_until(rows, history, "k", "at", "since", "match", block).select("at", "match.name").collect()
        assert sorted(map(tuple, found), key=str) == [(0, None), (30, "b"), (5, "a"), (9, "b"), (9, "b")]
