"""As-of join: for every row the latest earlier row of another table with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import micros_to_timestamp

HOUR_MICROS = 3_600_000_000


def latest_until(
    rows: DataFrame, history: DataFrame, key: str, at: str, since: str, into: str, block: int = HOUR_MICROS
) -> DataFrame:
    """Add to ``rows`` the latest row of ``history`` with the same ``key``, as the struct ``into``.

    Latest is the largest ``since`` that is not after the row's ``at``; both are whole
    numbers. ``history`` has one row per key and ``since``. ``into`` is NULL without a match.

    The two tables are sorted together instead of being joined, so no pairs are built.
    Time is cut into blocks: a key with a large share of all rows spreads over as many
    tasks as it has blocks, and only the last row of each block is carried to later ones.
    """
    both = rows.select(key, F.col(at).alias("_at"), F.struct("*").alias("_row")).unionByName(
        history.select(key, F.col(since).alias("_at"), F.struct(since, *[c for c in history.columns if c not in (key, since)]).alias("_seen")),
        allowMissingColumns=True,
    ).withColumn("_block", F.floor(F.col("_at") / block))
    # The frame of an ordered window includes rows of equal time.
    here = F.max("_seen").over(Window.partitionBy(key, "_block").orderBy("_at"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy(key, "_block")
        .agg(F.max("_seen").alias("_last"))
        .select(key, "_block", F.max("_last").over(earlier).alias("_before"))
    )
    return (
        both.withColumn("_here", here)
        .where("_row IS NOT NULL")
        .join(carried, [key, "_block"], "left")
        .select("_row.*", F.coalesce("_here", "_before").alias(into))
    )


def last_campaign_click(staged: DataFrame, landings: DataFrame) -> DataFrame:
    """For each purchasing session the last campaign link its user had followed by then.

    A session's purchase is timed at its first purchase event. A landing counts in whatever
    session it was logged, however old it is; of landings at one time the first campaign
    by name does.
    """
    purchases = (
        staged.where("user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_name = 'purchase'")
        .groupBy("user_pseudo_id", "ga_session_id")
        .agg(
            F.min("event_timestamp").alias("bought"),
            F.coalesce(F.sum("purchase_revenue"), F.lit(0.0)).alias("purchase_revenue_usd"),
        )
    )
    clicks = (
        landings.where("user_pseudo_id <> '' AND campaign IS NOT NULL")
        .groupBy("user_pseudo_id", "landing_timestamp")
        .agg(F.min("campaign").alias("campaign"))
    )
    found = latest_until(purchases, clicks, "user_pseudo_id", "bought", "landing_timestamp", "click")
    return found.select(
        F.concat_ws("-", "user_pseudo_id", "ga_session_id").alias("session_key"),
        "user_pseudo_id",
        micros_to_timestamp("bought").alias("purchase_ts"),
        "purchase_revenue_usd",
        "click.campaign",
        micros_to_timestamp("click.landing_timestamp").alias("landing_ts"),
    )
