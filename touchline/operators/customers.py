"""What channels do for customers: time to the first purchase, overlap, and cost per new customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.credit import attribution_credit
from touchline.operators.journeys import journeys
from touchline.schemas import ATTRIBUTION_MODELS


def time_to_purchase(sessions: DataFrame) -> DataFrame:
    """Share of users who have bought by each day since their first session, per its channel.

    Users who have not bought count as waiting until the last day of the data and then drop out
    (the Kaplan-Meier estimate), so newly won users don't make a channel look slow.
    """
    first = F.min(F.struct("session_date", "session_start_ts", "session_key", "channel"))
    users = sessions.groupBy("user_pseudo_id").agg(
        first.alias("first"), F.min(F.when(F.col("has_purchase"), F.col("session_date"))).alias("bought")
    )
    last_day = sessions.agg(F.max("session_date")).scalar()
    leaving = (
        users.select(
            F.col("first.channel").alias("channel"),
            F.datediff(F.coalesce("bought", last_day), "first.session_date").cast("long").alias("day"),
            F.col("bought").isNotNull().alias("buys"),
        )
        .groupBy("channel", "day")
        .agg(F.count("*").alias("leaving"), F.count_if("buys").alias("buyers"))
    )
    zero = F.lit(0).cast("long")
    every_day = leaving.groupBy("channel").agg(F.max("day").alias("last")).select(
        "channel", F.explode(F.sequence(zero, "last")).alias("day"), zero.alias("leaving"), zero.alias("buyers")
    )
    daily = leaving.unionByName(every_day).groupBy("channel", "day").agg(
        F.sum("leaving").alias("leaving"), F.sum("buyers").alias("buyers")
    )
    # One row per day of the data in each channel's windows.
    waiting = daily.select(
        "channel", "day", F.sum("leaving").over(Window.partitionBy("channel").orderBy(F.desc("day"))).alias("waiting_users"), "buyers"
    )
    still = F.product(1 - F.col("buyers") / F.col("waiting_users")).over(Window.partitionBy("channel").orderBy("day"))
    return waiting.select("*", (1 - still).alias("bought_share"))


def channel_overlap(sessions: DataFrame) -> DataFrame:
    """Users, buyers and revenue per combination of channels that users have come by."""
    users = sessions.groupBy("user_pseudo_id").agg(
        F.array_sort(F.collect_set("channel")).alias("channels"),
        F.bool_or("has_purchase").alias("buys"),
        F.sum("purchase_revenue_usd").alias("revenue"),
    )
    return users.groupBy("channels").agg(
        F.count("*").alias("users"),
        F.count_if("buys").alias("buying_users"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_usd"),
    )


def acquisition_cost(sessions: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Spend per newly won customer by month and channel, under each attribution model.

    A user is won with the first conversion; its journey shares the customer among channels
    and the months of their touches. Later conversions are left out before journeys are built.
    """
    conversion = F.struct("session_start_ts", "session_key")
    won = sessions.where("has_purchase").groupBy("user_pseudo_id").agg(F.min(conversion)["session_key"].alias("won"))
    until_won = sessions.join(won, "user_pseudo_id").withColumn("has_purchase", F.col("session_key") == F.col("won"))
    credit = attribution_credit(journeys(until_won.drop("won")))
    customers = {m: f"{m}_customers" for m in ATTRIBUTION_MODELS}
    gained = credit.select(
        F.trunc("touch_date", "month").alias("month"),
        "channel",
        *[F.when(F.col("attribution_model") == m, F.col("credit")).alias(name) for m, name in customers.items()],
    )
    spent = daily_spend.select(F.trunc("spend_date", "month").alias("month"), "channel", "spend")
    totals = (
        spent.unionByName(gained, allowMissingColumns=True)
        .groupBy("month", "channel")
        .agg(F.sum("spend").alias("spend"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in customers.values()])
    )
    return totals.select(
        "*", *[(F.col("spend") / F.nullif(F.col(c), F.lit(0.0))).alias(f"{m}_cost") for m, c in customers.items()]
    )
