"""Products in carts, checkouts and purchases, from the item lists of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import micros_to_timestamp
from touchline.operators.sessions import identified_events


def product_performance(staged: DataFrame) -> DataFrame:
    """Sessions that carted, checked out and bought each product, and its revenue.

    ``staged`` holds staged events with their ``items``. A purchase's revenue is
    divided among its entries by price, or equally when no entry has a positive
    one. Entries without an item id share the NULL row.

    A product is first brought to one row per session, so the distinct sessions
    of a bestseller are counted without gathering them in one task.
    """
    is_purchase = F.col("event_name") == "purchase"
    priced = (
        identified_events(staged)
        .select(
            "user_pseudo_id",
            "ga_session_id",
            "event_name",
            "items",
            F.when(is_purchase, F.col("purchase_revenue")).alias("_revenue"),
            F.transform("items", lambda item: F.greatest(item["price"], F.lit(0.0))).alias("_prices"),
        )
        .withColumn("_sum", F.aggregate("_prices", F.lit(0.0), lambda total, price: total + price))
    )
    entries = priced.select("*", F.inline(F.arrays_zip(F.col("items").alias("item"), F.col("_prices").alias("price"))))
    share = F.when(F.col("_sum") > 0, F.col("price") / F.col("_sum")).otherwise(1 / F.size("items"))
    per_session = entries.groupBy(F.col("item.item_id").alias("item_id"), "user_pseudo_id", "ga_session_id").agg(
        F.min("item.item_name").alias("item_name"),
        F.min("item.item_category").alias("item_category"),
        F.bool_or(F.col("event_name") == "add_to_cart").alias("_cart"),
        F.bool_or(F.col("event_name") == "begin_checkout").alias("_checkout"),
        F.bool_or(is_purchase).alias("_purchase"),
        F.sum(F.col("_revenue") * share).alias("_revenue"),
    )
    return per_session.groupBy("item_id").agg(
        F.min("item_name").alias("item_name"),
        F.min("item_category").alias("item_category"),
        F.count_if("_cart").alias("cart_sessions"),
        F.count_if("_checkout").alias("checkout_sessions"),
        F.count_if("_purchase").alias("purchase_sessions"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue_usd"),
    )


def abandoned_carts(staged: DataFrame) -> DataFrame:
    """Each known user's last cart, unless the user bought at that time or later.

    ``staged`` holds staged events with their ``items``. One aggregation keeps a
    single cart and a single purchase time per user.
    """
    cart = F.struct("ga_session_id", "event_timestamp", "event_value_usd", F.col("items.item_id").alias("item_ids"))
    last = (
        staged.where(F.col("user_pseudo_id").isNotNull() & F.col("event_name").isin("add_to_cart", "purchase"))
        .groupBy("user_pseudo_id")
        .agg(
            F.max_by(
                cart, F.when(F.col("event_name") == "add_to_cart", F.struct("event_timestamp", "ga_session_id"))
            ).alias("cart"),
            F.max(F.when(F.col("event_name") == "purchase", F.col("event_timestamp"))).alias("bought"),
        )
    )
    bought_since = F.coalesce(F.col("bought") >= F.col("cart.event_timestamp"), F.lit(False))
    return last.where(F.col("cart").isNotNull() & ~bought_since).select(
        "user_pseudo_id",
        "cart.ga_session_id",
        micros_to_timestamp("cart.event_timestamp").alias("cart_ts"),
        F.col("cart.event_value_usd").alias("cart_value_usd"),
        F.coalesce("cart.item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
