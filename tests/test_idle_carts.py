"""Alerts for idle carts against looking at every pair of events, also when events come late. Events are made up."""

from __future__ import annotations

import os
import random

from touchline.schemas import RAW_WEB_EVENTS
from touchline.streaming.carts import WAIT_MICROS, stream_idle_carts

NAMES = ["add_to_cart", "add_to_cart", "purchase", "page_view"]


def event(user, name, at, session, value):
    params = [("ga_session_id", (None, session, None)), ("value", (None, None, value))]
    items = None if value is None else [(f"item{value}", None, None, value), (None, None, None, 1.0)]
    return ("20250303", at, name, user, None, None, None, None, params, None, items)


def random_events(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        # Whole and half days make equal times and waits of exactly a day common.
        at = rng.randint(0, 40) * WAIT_MICROS // 2 + rng.choice([0, 0, 1, -1])
        user, session = rng.choice(["ann", "bob", "cat", "dan", "", None]), rng.choice([1, 2, None])
        # Repeats of an event are equal.
        value = float((at + (session or 0)) % 7) if session else None
        rows.append(event(user, rng.choice(NAMES), at, session, value))
    return rows


def expected_alerts(rows: list[tuple]) -> dict:
    found = {}
    clock = max(r[1] for r in rows)
    for row in rows:
        at, name, user = row[1:4]
        if name != "add_to_cart" or not user or at + WAIT_MICROS > clock:
            continue
        own = [(r[2], r[1] - at) for r in rows if r[3] == user]
        if any(n == "purchase" and 0 <= d <= WAIT_MICROS or n == "add_to_cart" and 0 < d <= WAIT_MICROS for n, d in own):
            continue
        same = max((r for r in rows if r[1:4] == row[1:4]), key=lambda r: r[8][0][1][1] or -1)
        found[user, at] = (at + WAIT_MICROS, same[8][1][1][2], [i[0] for i in same[10] or []])
    return found


def alerts(df) -> dict:
    rows = df.selectExpr("user_pseudo_id", "unix_micros(cart_ts)", "unix_micros(alert_ts)", "cart_value_usd", "item_ids")
    return {tuple(r)[:2]: tuple(r)[2:] for r in rows.collect()}


def test_alerts_follow_late_events_and_survive_a_stop(spark, scratch):
    rows = random_events(2, 90)
    folder, root = os.path.join(scratch, "events"), os.path.join(scratch, "stream")
    withdrawn = set()
    so_far: dict = {}
    for part in range(3):
        spark.createDataFrame(rows[part * 30 : part * 30 + 30], RAW_WEB_EVENTS).repartition(2).write.mode("append").parquet(folder)
        # Each call goes on from the checkpoint of the last, one file at a time.
        now = alerts(stream_idle_carts(spark, folder, root, max_files_per_trigger=1))
        assert now == expected_alerts(rows[: part * 30 + 30])
        withdrawn |= so_far.keys() - now.keys()
        so_far = now
    assert so_far and withdrawn
    assert alerts(stream_idle_carts(spark, folder, root)) == so_far
