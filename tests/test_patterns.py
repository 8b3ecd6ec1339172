"""Product sets and page paths against trying every combination, on made-up sessions."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from touchline.operators import patterns

EVENTS = (
    "user_pseudo_id string, ga_session_id long, event_name string, event_timestamp long, page_location string, "
    "items array<struct<item_id: string>>"
)


def test_every_common_product_set_is_found(spark):
    rng = random.Random(3)
    rows = [
        (f"u{i % 9}", i // 2, rng.choice(["purchase", "purchase", "add_to_cart"]), i, None, [(rng.choice(["a", "b", "c", "D", None]),) for _ in range(rng.randint(0, 5))])
        for i in range(120)
    ]
    rows += [(None, 1, "purchase", 1, None, [("a",), ("b",)]), ("u", None, "purchase", 1, None, [("a",)]), ("u", 1, "purchase", 1, None, None)]
    baskets: dict = {}
    for user, session, name, _, _, items in rows:
        if user and session is not None and name == "purchase":
            baskets.setdefault((user, session), set()).update(i for (i,) in items or [] if i)
    baskets = [b for b in baskets.values() if b]

    def share(*items):
        return sum(set(items) <= b for b in baskets) / len(baskets)

    for one_in in (1_000, 7):
        expected = {}
        for size in range(2, 5):
            for items in combinations("Dabc", size):
                count = round(share(*items) * len(baskets))
                if count >= 2 and count * one_in >= len(baskets):
                    lift = share(*items)
                    for item in items:
                        lift /= share(item)
                    expected[items] = (count, pytest.approx(lift))
        found = patterns.products_bought_together(patterns.baskets(spark.createDataFrame(rows, EVENTS)), one_in)
        assert {tuple(r.item_ids): (r.baskets, r.lift) for r in found.collect()} == expected and expected


def contains(visits: list[tuple[int, str]], path: tuple[str, ...]) -> bool:
    after = -1
    for page in path:
        after = min((t for t, p in visits if t > after and p == page), default=None)
        if after is None:
            return False
    return True


def test_every_common_path_is_found(spark):
    rng = random.Random(4)
    rows = []
    for session in range(60):
        for _ in range(rng.randint(2, 12)):
            page = rng.choice(["/", "/?q=1", "/#top", "/a", "/b?x#y", None])
            rows.append(("u", session, "page_view", rng.randint(0, 5), page, None))
        if session % 2:
            rows.append(("u", session, "purchase", rng.randint(3, 6), "/b", None))
            rows.append(("u", session, "purchase", 7, "/thanks", None))
    visits, bought = {}, {}
    for _, session, name, at, page, _ in rows:
        visits.setdefault(session, [])
        if page:
            visits[session].append((at, page.split("?")[0].split("#")[0]))
        if name == "purchase":
            bought[session] = min(at, bought.get(session, at))
    visits = {s: [v for v in seen if v[0] < bought.get(s, 99)] for s, seen in visits.items()}
    expected = {}
    for size in range(1, 7):
        for path in product(["/", "/a", "/b"], repeat=size):
            buying = sum(contains(visits[s], path) for s in bought)
            if buying * 10 >= len(bought):
                expected[path] = (buying, sum(contains(v, path) for s, v in visits.items() if s not in bought))
    found = patterns.paths_to_purchase(patterns.page_views(spark.createDataFrame(rows, EVENTS)), 10).collect()
    assert {tuple(r.pages): (r.purchasing_sessions, r.other_sessions) for r in found} == expected
    assert max(map(len, expected)) > 2


def test_nothing_was_bought(spark):
    events = spark.createDataFrame([("u", 1, "page_view", 1, "/", None)], EVENTS)
    assert patterns.products_bought_together(patterns.baskets(events)).collect() == []
    assert patterns.paths_to_purchase(patterns.page_views(events)).collect() == []
