"""Customer reports against plain Python, on made-up sessions."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_journeys import SESSION_SCHEMA, random_sessions
from touchline.operators.credit import attribution_credit
from touchline.operators.customers import acquisition_cost, channel_overlap, time_to_purchase
from touchline.operators.journeys import journeys
from touchline.operators.sessions import device_engagement
from touchline.schemas import ATTRIBUTION_MODELS


def spread_sessions(seed: int) -> list[tuple]:
    """Sessions over two months; every third user buys at most late, every fifth never."""
    rows = []
    for i, r in enumerate(random_sessions(seed, users=20, max_sessions=4)):
        user, later = int(r[1][4:]), dt.timedelta(days=i % 7 * 9)
        buys = r[5] and user % 5 > 0 and (user % 3 > 0 or later.days > 20)
        rows.append((*r[:2], r[2] + later, r[3] + later, r[4], buys, r[6] if buys else 0.0))
    return rows


def test_time_to_purchase(spark):
    rows = spread_sessions(1)
    last = max(r[3] for r in rows)
    users: dict = {}
    for r in sorted(rows, key=lambda r: (r[3], r[2], r[0])):
        own = users.setdefault(r[1], {"channel": r[4], "first": r[3], "bought": None})
        if r[5] and own["bought"] is None:
            own["bought"] = (r[3] - own["first"]).days
    expected = {}
    for channel in {u["channel"] for u in users.values()}:
        own, left = [u for u in users.values() if u["channel"] == channel], 1.0
        for day in range(100):
            waiting = [
                u for u in own if (u["bought"] is None or u["bought"] >= day) and day <= (last - u["first"]).days
            ]
            if waiting:
                buyers = sum(u["bought"] == day for u in waiting)
                left *= 1 - buyers / len(waiting)
                expected[channel, day] = (len(waiting), buyers, pytest.approx(1 - left, abs=1e-12))
    found = time_to_purchase(spark.createDataFrame(rows, SESSION_SCHEMA)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def test_channel_overlap(spark):
    rows = spread_sessions(2)
    users: dict = {}
    for r in rows:
        own = users.setdefault(r[1], [set(), False, 0.0])
        own[0] |= {r[4]} - {None}
        own[1:] = own[1] or r[5], own[2] + r[6]
    expected: dict = {}
    for channels, buys, revenue in users.values():
        own = expected.setdefault(tuple(sorted(channels)), [0, 0, 0.0])
        own[:] = own[0] + 1, own[1] + buys, own[2] + revenue
    found = channel_overlap(spark.createDataFrame(rows, SESSION_SCHEMA)).collect()
    assert {tuple(r[0]): tuple(r)[1:] for r in found} == {k: pytest.approx(tuple(v)) for k, v in expected.items()}


def test_acquisition_cost(spark):
    rows = spread_sessions(3)
    sessions = spark.createDataFrame(rows, SESSION_SCHEMA)
    first: dict = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        if r[5]:
            first.setdefault(r[1], r[0])
    spend = [(dt.date(2025, 3, 5), "Email", 10.0), (dt.date(2025, 3, 9), "Email", None), (dt.date(2025, 5, 9), "Print", None)]
    expected = {(day.replace(day=1), channel): [None, 0, 0, 0, 0] for day, channel, _ in spend}
    expected[dt.date(2025, 3, 1), "Email"][0] = 10.0
    # All credit, of which only that of first conversions is taken.
    for c in attribution_credit(journeys(sessions)).collect():
        if c.conversion_session_key == first[c.user_pseudo_id]:
            own = expected.setdefault((c.touch_date.replace(day=1), c.channel), [None, 0, 0, 0, 0])
            own[1 + ATTRIBUTION_MODELS.index(c.attribution_model)] += c.credit
    found = acquisition_cost(sessions, spark.createDataFrame(spend, "spend_date date, channel string, spend double"))
    got = {(r.month, r.channel): tuple(r)[2:] for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, (spent, *won) in expected.items():
        assert got[key][:5] == pytest.approx((spent, *won))
        assert got[key][5:] == pytest.approx([spent / w if spent is not None and w else None for w in won])
    assert sum(r[1] for r in got.values()) == pytest.approx(len(first))


def test_device_engagement(spark):
    events = [
        ("ann", 1, "page_view", 1, None, "iOS", "Safari", 5, None),
        ("ann", 1, "purchase", 2, "mobile", "Android", None, None, 3.0),
        ("ann", 2, "page_view", 3, "mobile", "iOS", "Chrome", 7, 9.0),
        ("bob", 1, "page_view", 4, None, None, None, None, None),
        (None, 1, "purchase", 4, "mobile", None, None, 1, 1.0),
    ]
    schema = (
        "user_pseudo_id string, ga_session_id long, event_name string, event_timestamp long, device_category string, "
        "device_operating_system string, browser string, engagement_time_msec long, purchase_revenue double"
    )
    found = device_engagement(spark.createDataFrame(events, schema)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == {
        (0, None, None, None): (3, 2, 1, 12, 3.0),
        (1, "mobile", None, None): (2, 1, 1, 12, 3.0),
        (1, None, None, None): (1, 1, 0, 0, 0.0),
        (2, "mobile", "iOS", None): (2, 1, 1, 12, 3.0),
        (2, None, None, None): (1, 1, 0, 0, 0.0),
        (3, "mobile", "iOS", "Safari"): (1, 1, 1, 5, 3.0),
        (3, "mobile", "iOS", "Chrome"): (1, 1, 0, 7, 0.0),
        (3, None, None, None): (1, 1, 0, 0, 0.0),
    }
