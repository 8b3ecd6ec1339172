"""Patterns that many sessions share: products bought together, and pages on the way to a purchase."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.sessions import identified_events

_ANY_LENGTH = 2**31 - 1


def _support(least: int, rows: int) -> float:
    """The share of ``rows`` that the mining functions round up to ``least`` rows."""
    return min(1.0, (least - 0.5) / max(rows, 1))


def baskets(staged: DataFrame) -> DataFrame:
    """The distinct products bought in each session: ``item_ids``. ``staged`` holds ``items``."""
    bought = identified_events(staged).where("event_name = 'purchase'")
    return (
        bought.select("user_pseudo_id", "ga_session_id", F.explode("items.item_id").alias("item_id"))
        .where("item_id IS NOT NULL")
        .groupBy("user_pseudo_id", "ga_session_id")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def products_bought_together(bought: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Sets of two or more products that at least one in ``one_in`` baskets, and at least two, contain.

    ``bought`` comes from ``baskets`` and is read several times, so it should be a written table.
    ``lift`` compares a set's share of the baskets with the product of its members' own shares.
    """
    total = bought.count()
    least = max(2, -(-total // one_in))
    frequent = FPGrowth(itemsCol="item_ids", minSupport=_support(least, total)).fit(bought).freqItemsets
    sets = frequent.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("item_ids"), F.col("freq").alias("baskets")
    )
    single = bought.select(F.explode("item_ids").alias("item_id")).groupBy("item_id").agg((F.count("*") / total).alias("share"))
    return (
        sets.select("*", F.explode("item_ids").alias("item_id"))
        .join(single, "item_id")
        .groupBy("item_ids", "baskets")
        .agg((F.first("baskets") / total / F.product("share")).alias("lift"))
    )


def page_views(staged: DataFrame) -> DataFrame:
    """Pages of each session in order, up to its first purchase: ``purchased`` and ``pages``.

    ``pages`` has one entry per moment, the set of pages seen at it. A page is its address
    without query string and fragment.
    """
    moments = (
        identified_events(staged)
        .groupBy("user_pseudo_id", "ga_session_id", "event_timestamp")
        .agg(
            F.collect_set(F.regexp_extract("page_location", r"^[^?#]*", 0)).alias("pages"),
            F.bool_or(F.col("event_name") == "purchase").alias("buys"),
        )
    )
    order = F.array_sort(F.collect_list(F.struct("event_timestamp", "pages")))
    by_session = moments.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min(F.when(F.col("buys"), F.col("event_timestamp"))).alias("bought"), order.alias("moments")
    )
    counted = F.filter(
        "moments", lambda m: (F.size(m["pages"]) > 0) & F.coalesce(m["event_timestamp"] < F.col("bought"), F.lit(True))
    )
    return by_session.select(F.col("bought").isNotNull().alias("purchased"), counted["pages"].alias("pages"))


def paths_to_purchase(views: DataFrame, one_in: int = 20) -> DataFrame:
    """Page sequences that at least one in ``one_in`` purchasing sessions contain, of any length.

    Other pages may lie between those of a path. ``views`` comes from ``page_views`` and is read
    several times, so it should be a written table.

    How many paths are that common depends on the share asked for, not on the number of
    sessions. They are sent to all tasks to count the sessions without a purchase.
    """
    buying = views.where("purchased").select("pages")
    total = buying.count()
    least = max(1, -(-total // one_in))
    miner = PrefixSpan(minSupport=_support(least, total), maxPatternLength=_ANY_LENGTH, sequenceCol="pages")
    # Pages of one moment have no order, so they are never two steps of a path.
    steps = F.col("sequence")
    common = (
        miner.findFrequentSequentialPatterns(buying)
        .where(~F.exists(steps, lambda pages: F.size(pages) > 1) & (F.size(steps) > 0) & (F.col("freq") >= least))
        .select(F.flatten(steps).alias("pages"), F.col("freq").alias("purchasing_sessions"))
        .collect()
    )
    tree: dict = {}
    for number, row in enumerate(common):
        node = tree
        for page in row.pages[:-1]:
            node = node.setdefault(page, [None, {}])[1]
        node.setdefault(row.pages[-1], [None, {}])[0] = number
    spark = views.sparkSession
    shared = spark.sparkContext.broadcast(tree)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, int] = {}
        for batch in batches:
            for moments in batch["pages"].to_pylist():
                for number in _contained(moments, shared.value):
                    found[number] = found.get(number, 0) + 1
        yield pa.RecordBatch.from_pydict(
            {"number": pa.array(found.keys(), pa.int64()), "sessions": pa.array(found.values(), pa.int64())}
        )

    others = views.where("NOT purchased").select("pages").mapInArrow(count, "number long, sessions long")
    numbered = spark.createDataFrame(
        [(number, *row) for number, row in enumerate(common)], "number long, pages array<string>, purchasing_sessions long"
    )
    return numbered.join(others.groupBy("number").agg(F.sum("sessions").alias("others")), "number", "left").select(
        "pages", "purchasing_sessions", F.coalesce("others", F.lit(0)).alias("other_sessions")
    )


def _contained(moments: list[list[str]], tree: dict) -> Iterator[int]:
    """Numbers of the paths in ``tree`` that a session contains."""
    places: dict[str, list[int]] = {}
    for place, pages in enumerate(moments):
        for page in pages:
            places.setdefault(page, []).append(place)
    waiting = [(tree, 0)]
    while waiting:
        node, start = waiting.pop()
        for page in node.keys() & places.keys():
            # The earliest next visit leaves most room for the rest of a path.
            at = bisect_left(places[page], start)
            if at < len(places[page]):
                number, onward = node[page]
                if number is not None:
                    yield number
                waiting.append((onward, places[page][at] + 1))
