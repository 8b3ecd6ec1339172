"""Alerts for carts that their user has left idle, kept up to date from a stream of events.

Time is cut into blocks as long as the wait. A cart with another one less than that behind it
is not idle, so a user has at most one idle cart per block: the last. Whether it is idle
follows from the first and last carts and purchases of its block and the next. These are
minima and maxima, so repeated events change nothing and late ones can be added at any time.

Under the stream's folder lie
``blocks``: for each batch, what it adds to the blocks of the users in it;
``alerts``: for each batch, the alerts that it raises or, with a NULL cart, withdraws;
``clock``: for each batch, the latest event time in it.
A batch that is run again replaces its own rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import micros_to_timestamp
from touchline.operators.staging import clean_events
from touchline.plans.incremental import BatchStore
from touchline.streaming.jobs import event_stream, run_stream

WAIT_MICROS = 24 * 3_600_000_000
_KEY = ["user_pseudo_id", "block"]
_CART = "struct<at: bigint, ga_session_id: bigint, value: double, item_ids: array<string>>"


def _block(at: Column | str) -> Column:
    return F.floor((F.col(at) if isinstance(at, str) else at) / WAIT_MICROS)


def cart_blocks(events: DataFrame) -> DataFrame:
    """First and last carts and purchases per known user and block of time."""
    at = F.col("event_timestamp")
    is_cart, is_purchase = F.col("event_name") == "add_to_cart", F.col("event_name") == "purchase"
    # Of carts at one time the one with the largest session id is last, NULL being the smallest.
    cart = F.struct(at.alias("at"), "ga_session_id", F.col("event_value_usd").alias("value"), F.col("items.item_id").alias("item_ids"))
    return (
        events.where(F.col("user_pseudo_id").isNotNull() & (is_cart | is_purchase))
        .groupBy("user_pseudo_id", _block("event_timestamp").alias("block"))
        .agg(
            F.max(F.when(is_cart, cart)).alias("last_cart"),
            F.min(F.when(is_cart, at)).alias("first_cart"),
            F.max(F.when(is_purchase, at)).alias("last_purchase"),
            F.min(F.when(is_purchase, at)).alias("first_purchase"),
        )
    )


def idle_carts(blocks: DataFrame) -> DataFrame:
    """The idle cart of each user and block, or NULL. ``blocks`` may have several rows for one."""
    own = blocks.select(*_KEY, "last_cart", "last_purchase")
    following = blocks.select(
        "user_pseudo_id", (F.col("block") - 1).alias("block"), F.least("first_cart", "first_purchase").alias("next")
    )
    states = own.unionByName(following, allowMissingColumns=True).groupBy(*_KEY).agg(
        F.max("last_cart").alias("cart"), F.max("last_purchase").alias("bought"), F.min("next").alias("next")
    )
    at = F.col("cart.at")
    stirred = F.coalesce(F.col("bought") >= at, F.lit(False)) | F.coalesce(F.col("next") <= at + WAIT_MICROS, F.lit(False))
    return states.select(*_KEY, F.when(~stirred, F.col("cart")).alias("cart"))


def _clock(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The latest event time of all batches, or of those before one."""
    times = BatchStore(spark, posixpath.join(root, "clock"), lambda: F.lit(0)).read(before=before)
    return times.agg(F.max("latest")).first()[0] if times else None


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand, from what batches have raised and withdrawn so far."""
    log = BatchStore(spark, posixpath.join(root, "alerts"), lambda: F.col("block")).read()
    if log is None:
        log = spark.createDataFrame([], f"user_pseudo_id string, block bigint, cart {_CART}, version bigint")
    latest = log.groupBy(*_KEY).agg(F.max_by("cart", "version").alias("cart")).where("cart IS NOT NULL")
    return latest.select(
        "user_pseudo_id",
        micros_to_timestamp("cart.at").alias("cart_ts"),
        micros_to_timestamp(F.col("cart.at") + WAIT_MICROS).alias("alert_ts"),
        F.col("cart.value").alias("cart_value_usd"),
        F.coalesce("cart.item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def stream_idle_carts(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Alert for every cart that is left for 24 hours without a purchase or another cart.

    An alert is due once the stream has reached its time. A batch reads back only the
    days around its own events and those whose alerts have become due since the last one.
    """
    blocks = BatchStore(spark, posixpath.join(root, "blocks"), lambda: F.col("block"))
    alerts = BatchStore(spark, posixpath.join(root, "alerts"), lambda: F.col("block"))
    clock = BatchStore(spark, posixpath.join(root, "clock"), lambda: F.lit(0))

    def fold(batch: DataFrame, batch_id: int) -> None:
        before = _clock(spark, root, before=batch_id)
        clock.write(batch.agg(F.max("event_timestamp").alias("latest")), batch_id)
        now = _clock(spark, root, before=batch_id + 1)
        if now is None:
            return
        added = blocks.write(cart_blocks(clean_events(batch, extra=("items",))), batch_id)
        # An event can stir the cart of its own block and of the one before.
        touched = added.select("user_pseudo_id", F.explode(F.array("block", F.col("block") - 1)).alias("block")).distinct()
        days = {day + step for day in blocks.days_of(added) for step in (-1, 0, 1)}
        if before is not None:
            days.update(range(before // WAIT_MICROS - 1, now // WAIT_MICROS + 1))
        stored = blocks.read(upto=batch_id, days=sorted(days))
        if stored is None:
            return
        due = F.col("cart.at") + WAIT_MICROS
        states = idle_carts(stored).join(touched.withColumn("touched", F.lit(True)), _KEY, "left")
        changed = states.where(F.col("touched") | due.between((before or 0) + 1, now)).select(
            *_KEY, F.when(due <= now, F.col("cart")).alias("cart"), F.lit(batch_id).cast("long").alias("version")
        )
        alerts.write(changed, batch_id)

    run_stream(event_stream(spark, source, max_files_per_trigger), fold, root, trigger)
    return current_alerts(spark, root)
