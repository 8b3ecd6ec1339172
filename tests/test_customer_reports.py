"""Product, cart, cohort, campaign and removal-effect reports on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_journeys import SESSION_SCHEMA, random_sessions
from touchline.operators.campaigns import attribution_by_campaign
from touchline.operators.cohorts import cohort_retention
from touchline.operators.credit import session_revenue
from touchline.operators.products import abandoned_carts, product_performance
from touchline.operators.removal import data_driven_attribution

EVENTS = (
    "user_pseudo_id string, ga_session_id long, event_name string, event_timestamp long, purchase_revenue double, "
    "event_value_usd double, items array<struct<item_id: string, item_name: string, item_category: string, price: double>>"
)


def item(name, price):
    return (name, name and f"the {name}", None, price)


def by_first(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_product_performance(spark):
    events = [
        ("ann", 1, "add_to_cart", 10, None, 5.0, [item("cup", 5.0)]),
        ("ann", 1, "add_to_cart", 11, None, 5.0, [item("cup", 5.0)]),
        ("ann", 1, "begin_checkout", 12, None, None, [item("cup", 5.0), item("pan", None)]),
        ("ann", 1, "purchase", 13, 40.0, None, [item("cup", 10.0), item("cup", 10.0), item("pan", 20.0), item(None, -3.0)]),
        ("bob", 1, "purchase", 14, 9.0, None, [item("cup", 0.0), item("pan", None), item(None, None)]),
        ("bob", 2, "purchase", 15, None, None, [item("pan", 1.0)]),
        ("bob", 3, "view_item", 16, None, None, [item("lid", 1.0)]),
        (None, 4, "purchase", 17, 99.0, None, [item("lid", 1.0)]),
        ("eve", 5, "purchase", 18, 7.0, None, None),
    ]
    assert by_first(product_performance(spark.createDataFrame(events, EVENTS))) == {
        "cup": ("the cup", None, 1, 1, 2, 23.0),
        "pan": ("the pan", None, 0, 1, 3, 23.0),
        "lid": ("the lid", None, 0, 0, 0, 0.0),
        None: (None, None, 0, 0, 2, 3.0),
    }


def test_abandoned_carts(spark):
    cup = [item("cup", 5.0), item(None, 1.0), item("cup", 5.0)]
    events = [
        ("ann", 1, "add_to_cart", 1_000_001, None, 5.0, cup),
        ("ann", None, "add_to_cart", 1_000_001, None, 6.0, None),
        ("ann", 1, "purchase", 1_000_000, 1.0, None, None),
        ("bob", 1, "add_to_cart", 10, None, 5.0, cup),
        ("bob", 2, "purchase", 10, 5.0, None, None),
        ("cat", None, "add_to_cart", 10, None, None, None),
        ("dan", 1, "purchase", 10, 5.0, None, None),
        (None, 1, "add_to_cart", 10, None, 5.0, cup),
    ]
    got = abandoned_carts(spark.createDataFrame(events, EVENTS)).selectExpr(
        "user_pseudo_id", "ga_session_id", "unix_micros(cart_ts)", "cart_value_usd", "item_ids"
    )
    assert by_first(got) == {
        "ann": (1, 1_000_001, 5.0, ["cup", None, "cup"]),
        "cat": (None, 10, None, []),
    }


def test_cohort_retention_matches_brute_force(spark):
    rows = [
        # Made-up sessions, moved apart by whole weeks so that some weeks are quiet.
        (*r[:2], r[2] + dt.timedelta(weeks=i % 3 * 2), r[3] + dt.timedelta(weeks=i % 3 * 2), *r[4:])
        for i, r in enumerate(random_sessions(6, users=9, max_sessions=4))
    ]
    monday = {r[0]: r[3] - dt.timedelta(days=r[3].weekday()) for r in rows}
    cohort = {}
    for r in sorted(rows, key=lambda r: (r[3], r[2], r[0])):
        cohort.setdefault(r[1], (monday[r[0]], r[4]))
    expected = {}
    for key in set(cohort.values()):
        users = {u for u, c in cohort.items() if c == key}
        so_far = 0.0
        for n in range((max(monday.values()) - key[0]).days // 7 + 1):
            now = [r for r in rows if r[1] in users and monday[r[0]] == key[0] + dt.timedelta(weeks=n)]
            revenue = sum(r[6] for r in now)
            so_far += revenue
            active, buying = {r[1] for r in now}, {r[1] for r in now if r[5]}
            expected[(*key, n)] = pytest.approx((len(users), len(active), len(buying), revenue, so_far))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cohort_retention(spark.createDataFrame(rows, SESSION_SCHEMA)).collect()}
    assert got == expected


def test_attribution_by_campaign(spark):
    day = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    sessions = spark.createDataFrame(
        [
            ("ann-1", "ann", day, day.date(), "Email", False, 0.0, 1),
            ("ann-2", "ann", day + dt.timedelta(days=1), day.date(), "Direct", True, 10.0, 2),
            ("bob-1", "bob", day, day.date(), "Email", False, 0.0, 1),
        ],
        SESSION_SCHEMA + ", ga_session_id long",
    )
    landings = spark.createDataFrame(
        [(5, "ann", 1, "b"), (5, "ann", 1, "a"), (1, "ann", 1, None), (9, "ann", 1, "c"), (5, "ann", 1, "a"), (1, "", 1, "z"), (1, "bob", 7, "z")],
        "landing_timestamp long, user_pseudo_id string, ga_session_id long, campaign string",
    )
    spend = spark.createDataFrame(
        [("a", 2.0, 10, 1), ("a", None, 5, 1), ("d", None, None, 3)],
        "campaign string, spend double, impressions long, clicks long",
    )
    assert by_first(attribution_by_campaign(sessions, session_revenue(sessions), spend, landings)) == {
        "a": (2.0, 15, 2, 1, 10.0, 0.0, 5.0, 5.0),
        "d": (None, None, 3, 0, 0.0, 0.0, 0.0, 0.0),
        None: (None, None, None, 2, 0.0, 10.0, 5.0, 5.0),
    }


def channel_paths(rows):
    """Every conversion's journey and every other user's sessions, as lists of channels."""
    users = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        users.setdefault(r[1], []).append(r)
    for visits in users.values():
        ends = [r[2] for r in visits if r[5]]
        for end in ends:
            yield [r[4] for r in visits if r[2] <= end], "conversion"
        if not ends:
            yield [r[4] for r in visits], "exit"


def test_removal_effects_match_simulated_walks(spark):
    """Spread probability over the chain of all written-out paths until none is left on the way."""
    rows = [r if int(r[1][4:]) % 3 else (*r[:5], False, 0.0) for r in random_sessions(7, users=15, max_sessions=5)]
    moves = {}
    for path, end in channel_paths(rows):
        steps = ["start", *[("channel", c) for c in path], end]
        for a, b in zip(steps, steps[1:]):
            moves.setdefault(a, {}).setdefault(b, 0)
            moves[a][b] += 1

    def converted(removed=None):
        here, done = {"start": 1.0}, 0.0
        for _ in range(3_000):
            onward = {}
            for a, share in here.items():
                for b, n in moves[a].items():
                    part = share * n / sum(moves[a].values())
                    if b == "conversion":
                        done += part
                    elif b not in ("exit", removed):
                        onward[b] = onward.get(b, 0.0) + part
            here = onward
        return done

    channels = {r[4] for r in rows}
    effects = {c: 1 - converted(("channel", c)) / converted() for c in channels}
    revenue = sum(r[6] for r in rows)
    sessions = spark.createDataFrame(rows, SESSION_SCHEMA)
    assert by_first(data_driven_attribution(sessions)) == {
        c: pytest.approx((e, revenue * e / sum(effects.values()))) for c, e in effects.items()
    }
    assert data_driven_attribution(sessions.where("NOT has_purchase AND user_pseudo_id = 'user0'")).collect() == []
