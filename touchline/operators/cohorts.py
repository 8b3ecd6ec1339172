"""Retention: what users do in the weeks after their first session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Active and buying users and revenue per cohort and week since its start.

    A cohort is the users whose first session fell in the same week (from
    Monday) and channel. Every cohort has a row for each week up to the latest
    session of any user.
    """
    week = F.trunc("session_date", "week")
    first = F.struct("session_date", "session_start_ts", "session_key", "channel")
    user_weeks = sessions.groupBy("user_pseudo_id", week.alias("week")).agg(
        F.min(first).alias("first"),
        F.bool_or("has_purchase").alias("buys"),
        F.sum("purchase_revenue_usd").alias("revenue"),
    )
    # At most one row per week of the data in each user's window.
    joined = F.min("first").over(Window.partitionBy("user_pseudo_id"))
    active = (
        user_weeks.withColumn("first", joined)
        .groupBy(F.trunc("first.session_date", "week").alias("cohort_week"), F.col("first.channel").alias("channel"), "week")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if("buys").alias("buying_users"),
            F.sum("revenue").alias("revenue_usd"),
        )
    )
    last_week = sessions.agg(F.max(week)).scalar()
    zero = F.lit(0).cast("long")
    quiet = active.where(F.col("week") == F.col("cohort_week")).select(
        "cohort_week",
        "channel",
        F.explode(F.sequence("cohort_week", last_week, F.expr("INTERVAL 7 DAYS"))).alias("week"),
        zero.alias("active_users"),
        zero.alias("buying_users"),
        F.lit(0.0).alias("revenue_usd"),
    )
    counts = ("active_users", "buying_users", "revenue_usd")
    weekly = active.unionByName(quiet).groupBy("cohort_week", "channel", "week").agg(*[F.sum(c).alias(c) for c in counts])
    so_far = Window.partitionBy("cohort_week", "channel").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select(
        "cohort_week",
        "channel",
        F.floor(F.datediff("week", "cohort_week") / 7).alias("weeks_since"),
        # Everyone in a cohort is active in its first week.
        F.first("active_users").over(so_far).alias("cohort_users"),
        "active_users",
        "buying_users",
        "revenue_usd",
        F.sum("revenue_usd").over(so_far).alias("cumulative_revenue_usd"),
    )
