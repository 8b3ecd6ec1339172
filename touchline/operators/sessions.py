"""Sessions and their daily rollups.

A session is the staged events of one ``user_pseudo_id`` with one
``ga_session_id``; there is no inactivity gap, the id is supplied by the
tracker. All rollups here are hash/sort aggregations with partial
aggregation before the shuffle, so a browser with a huge share of the events
(an in-store kiosk, a bot) is reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import micros_to_timestamp, parse_compact_date
from touchline.schemas import FUNNEL_EVENTS

SESSION_COLUMNS = (
    "session_key",
    "user_pseudo_id",
    "ga_session_id",
    "ga_session_number",
    "session_date",
    "session_start_ts",
    "session_end_ts",
    "channel",
    "traffic_source",
    "device_category",
    "country",
    "event_count",
    "page_view_count",
    "engagement_time_msec",
    "has_purchase",
    "transaction_count",
    "purchase_revenue_usd",
)


def _earliest_non_null(value: str) -> Column:
    """Value of the earliest event where ``value`` is non-NULL, else NULL.

    ``min`` over a (timestamp, value) struct keeps constant state per group
    and merges partially, unlike collecting and sorting; on equal timestamps
    the smaller value wins, so the result is deterministic.
    """
    pair = F.struct(F.col("event_timestamp").alias("t"), F.col(value).alias("v"))
    return F.min(F.when(F.col(value).isNotNull(), pair))["v"]


def identified_events(staged: DataFrame) -> DataFrame:
    """Staged events that belong to a session: user and session id both known."""
    return staged.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())


def sessionize(staged: DataFrame) -> DataFrame:
    """Roll staged events up into one row per (user_pseudo_id, ga_session_id).

    ``session_date`` is the smallest event date, so a session crossing
    midnight keeps its first day. Channel, source, device and country are each
    the earliest non-NULL value. Revenue adds every purchase event, even when
    a transaction id repeats; ``transaction_count`` counts distinct ids.
    """
    is_purchase = F.col("event_name") == F.lit("purchase")
    return (
        identified_events(staged)
        .groupBy("user_pseudo_id", "ga_session_id")
        .agg(
            F.min("ga_session_number").alias("ga_session_number"),
            F.min(parse_compact_date("event_date")).alias("session_date"),
            F.min("event_timestamp").alias("_start_us"),
            F.max("event_timestamp").alias("_end_us"),
            _earliest_non_null("channel").alias("channel"),
            _earliest_non_null("traffic_source").alias("traffic_source"),
            _earliest_non_null("device_category").alias("device_category"),
            _earliest_non_null("country").alias("country"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("event_name") == F.lit("page_view")).alias("page_view_count"),
            F.coalesce(F.sum("engagement_time_msec"), F.lit(0).cast("long")).alias(
                "engagement_time_msec"
            ),
            F.bool_or(is_purchase).alias("has_purchase"),
            F.count_distinct(F.when(is_purchase, F.col("transaction_id"))).alias(
                "transaction_count"
            ),
            F.coalesce(
                F.sum(F.when(is_purchase, F.col("purchase_revenue"))), F.lit(0.0)
            ).alias("purchase_revenue_usd"),
        )
        .select(
            F.concat(
                F.col("user_pseudo_id"), F.lit("-"), F.col("ga_session_id").cast("string")
            ).alias("session_key"),
            "user_pseudo_id",
            "ga_session_id",
            "ga_session_number",
            "session_date",
            micros_to_timestamp("_start_us").alias("session_start_ts"),
            micros_to_timestamp("_end_us").alias("session_end_ts"),
            "channel",
            "traffic_source",
            "device_category",
            "country",
            "event_count",
            "page_view_count",
            "engagement_time_msec",
            "has_purchase",
            "transaction_count",
            "purchase_revenue_usd",
        )
    )


def conversions(sessions: DataFrame) -> DataFrame:
    """Every purchasing session is one conversion, timed at its session start."""
    return sessions.where(F.col("has_purchase")).select(
        F.col("session_key").alias("conversion_session_key"),
        "user_pseudo_id",
        F.col("session_start_ts").alias("conversion_ts"),
        F.col("purchase_revenue_usd").alias("conversion_revenue_usd"),
    )


def channel_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions, distinct users, first sessions, conversions and revenue per day and channel.

    The distinct user count is done in two aggregations: first per (day,
    channel, user), shuffled on all three so the work spreads evenly, then per
    (day, channel) where each user is one row. Spark's own distinct
    aggregation would shuffle on (day, channel) alone and leave each group's
    distinct users to a single task.
    """
    per_user = sessions.groupBy("session_date", "channel", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.count_if(F.col("ga_session_number") == 1).alias("_first"),
        F.count_if(F.col("has_purchase")).alias("_converting"),
        F.sum("purchase_revenue_usd").alias("_revenue"),
    )
    return per_user.groupBy("session_date", "channel").agg(
        F.sum("_sessions").cast("long").alias("sessions"),
        F.count("user_pseudo_id").alias("users"),
        F.sum("_first").cast("long").alias("first_sessions"),
        F.sum("_converting").cast("long").alias("converting_sessions"),
        F.sum("_revenue").alias("purchase_revenue_usd"),
    )


# Sketch size for distinct-user estimates: 2^16 registers, a relative
# standard error of about 0.4%, so 5% is over ten standard errors. Small
# counts are held as an exact list inside the sketch.
USER_SKETCH_LG_K = 16


def channel_daily_user_sketches(sessions: DataFrame, lg_k: int = USER_SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of users per (session_date, channel).

    Sketches are fixed-size binary values that merge with ``hll_union_agg``,
    so any period's distinct users can be estimated from daily sketches
    without re-reading sessions.
    """
    return sessions.groupBy("session_date", "channel").agg(
        F.hll_sketch_agg("user_pseudo_id", lg_k).alias("users_sketch"),
        F.count(F.lit(1)).alias("sessions"),
    )


def approx_channel_daily_users(sessions: DataFrame, lg_k: int = USER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users and exact sessions per (session_date, channel)."""
    return channel_daily_user_sketches(sessions, lg_k).select(
        "session_date",
        "channel",
        F.hll_sketch_estimate("users_sketch").cast("double").alias("users_estimate"),
        "sessions",
    )


def approx_channel_users(sessions: DataFrame, lg_k: int = USER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per channel over all days, from merged daily sketches."""
    return (
        channel_daily_user_sketches(sessions, lg_k)
        .groupBy("channel")
        .agg(
            F.hll_union_agg("users_sketch").alias("users_sketch"),
            F.sum("sessions").cast("long").alias("sessions"),
        )
        .select(
            "channel",
            F.hll_sketch_estimate("users_sketch").cast("double").alias("users_estimate"),
            "sessions",
        )
    )


def funnel_by_channel(staged: DataFrame, sessions: DataFrame, steps: tuple[str, ...] | None = None) -> DataFrame:
    """Sessions per session day and channel that reached each funnel step.

    A session reaches a step when it has at least one event of that name.
    Step flags are one hash aggregation per session (partial aggregation
    before the shuffle); they are joined to the sessions on the session key
    for day and channel, counted per (day, channel) and turned into one row
    per step with ``inline``, zero counts included.
    """
    steps = steps or FUNNEL_EVENTS
    flags = identified_events(staged).groupBy("user_pseudo_id", "ga_session_id").agg(
        *[F.bool_or(F.col("event_name") == F.lit(step)).alias(f"_s{i}") for i, step in enumerate(steps)]
    )
    per_group = (
        flags.join(
            sessions.select("user_pseudo_id", "ga_session_id", "session_date", "channel"),
            ["user_pseudo_id", "ga_session_id"],
        )
        .groupBy("session_date", "channel")
        .agg(*[F.count_if(F.col(f"_s{i}")).alias(f"_n{i}") for i in range(len(steps))])
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("long").alias("step_number"),
                F.lit(step).alias("funnel_step"),
                F.col(f"_n{i}").cast("long").alias("sessions"),
            )
            for i, step in enumerate(steps)
        ]
    )
    return per_group.select("session_date", "channel", F.inline(rows))


def device_engagement(staged: DataFrame) -> DataFrame:
    """Sessions, users, purchases and engagement per device, with subtotals.

    ``level`` is the number of columns that a row is split by, of device category, operating
    system and browser in this order. A session has the earliest known value of each.

    Every subtotal is first taken per user, so distinct users are counted without
    gathering them in one task.
    """
    device = ["device_category", "operating_system", "browser"]
    sessions = (
        identified_events(staged)
        .groupBy("user_pseudo_id", "ga_session_id")
        .agg(
            _earliest_non_null("device_category").alias("device_category"),
            _earliest_non_null("device_operating_system").alias("operating_system"),
            _earliest_non_null("browser").alias("browser"),
            F.bool_or(F.col("event_name") == "purchase").alias("buys"),
            F.sum("engagement_time_msec").alias("engagement"),
            F.sum(F.when(F.col("event_name") == "purchase", F.col("purchase_revenue"))).alias("revenue"),
        )
    )
    columns = ["user_pseudo_id", *device]
    # The grouping id has a bit for each column that a row is not split by.
    level = len(device) - F.bit_count(F.grouping_id(*columns))
    per_user = sessions.groupingSets([columns[: n + 1] for n in range(len(columns))], *columns).agg(
        level.cast("int").alias("level"),
        F.count("*").alias("sessions"),
        F.count_if("buys").alias("purchasing"),
        F.sum("engagement").alias("engagement"),
        F.sum("revenue").alias("revenue"),
    )
    return per_user.groupBy("level", *device).agg(
        F.sum("sessions").alias("sessions"),
        F.count("*").alias("users"),
        F.sum("purchasing").alias("purchasing_sessions"),
        F.coalesce(F.sum("engagement"), F.lit(0)).alias("engagement_time_msec"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("purchase_revenue_usd"),
    )
