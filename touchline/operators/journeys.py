"""Journeys: each conversion paired with every earlier session of its user.

A conversion's journey is every session of the same user that started at or
before the converting session (no lookback limit; earlier purchases do not
end it). Ordering a user's sessions by (start, session_key) makes each
journey a prefix of that order, so:

* a session's ``touch_position`` is its rank in its user's order, the same
  in every journey it belongs to, and
* a conversion's ``touch_count`` is the number of the user's sessions that
  started no later than it.

Both come from running sums that never put a whole user into one task: sums
per (user, minute) give the offset of each minute, and a window inside the
minute does the rest.

The pairs are built block by block. A user's sessions and conversions are
each numbered in time order and cut into blocks of a fixed size; one block of
sessions and one block of conversions meet in a group and are paired there, so
each session is positioned and shuffled once for both roles. A user with few
sessions has one block of each. A browser with a large share of all sessions
(an in-store kiosk, a crawler) has many, which spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets of a user's running sums: one minute.
BUCKET_MICROS = 60_000_000
# Sessions, and conversions, of one user that meet in one group of the journey join.
BLOCK_ROWS = 1_000

JOURNEY_COLUMNS = (
    "conversion_session_key",
    "touch_session_key",
    "user_pseudo_id",
    "touch_date",
    "channel",
    "touch_position",
    "touch_count",
    "conversion_revenue_usd",
)


def running_sums(
    rows: DataFrame,
    at: Column,
    values: dict[str, Column],
    bucket_width: int = BUCKET_MICROS,
    users: Column | None = None,
) -> DataFrame:
    """Sum each of ``values`` over the user's rows before, beside and including every row.

    Adds ``<name>_before`` (the user's rows with a smaller ``at``),
    ``<name>_tied`` (an equal ``at``) and ``<name>_total`` (all). Rows without
    a user or ``at`` are left out, and so are users whose totals fail ``users``.
    Rows come out spread by user and ``_bucket``, which further windows can use.
    """
    rows = rows.select("*", at.alias("_at"), *[v.alias(f"_{n}") for n, v in values.items()]).withColumn(
        "_bucket", F.floor(F.col("_at") / F.lit(bucket_width))
    )
    # A user has at most one row per bucket here, so the window over a whole
    # user grows with the time span of the data, not with how busy the user is.
    by_user = Window.partitionBy("user_pseudo_id")
    earlier = by_user.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy("user_pseudo_id", "_bucket")
        .agg(*[F.sum(f"_{n}").alias(n) for n in values])
        .select(
            "user_pseudo_id",
            "_bucket",
            *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}_offset") for n in values],
            *[F.sum(n).over(by_user).alias(f"{n}_total") for n in values],
        )
    )
    if users is not None:
        buckets = buckets.where(users)
    in_bucket = Window.partitionBy("user_pseudo_id", "_bucket")
    before = in_bucket.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    tied = Window.partitionBy("user_pseudo_id", "_bucket", "_at")
    return (
        rows.join(buckets, ["user_pseudo_id", "_bucket"])
        .select(
            "*",
            *[
                (F.col(f"_{n}_offset") + F.coalesce(F.sum(f"_{n}").over(before), F.lit(0))).alias(f"{n}_before")
                for n in values
            ],
            *[F.sum(f"_{n}").over(tied).alias(f"{n}_tied") for n in values],
        )
        .drop("_at", *[f"_{n}" for n in values], *[f"_{n}_offset" for n in values])
    )


def session_positions(
    sessions: DataFrame, bucket_micros: int = BUCKET_MICROS, buyers_only: bool = False
) -> DataFrame:
    """Add each session's place in its user's order and among the user's conversions.

    ``touch_position``: 1-based rank among the user's sessions by start time,
    then session key compared as binary strings. ``sessions_through``: how
    many of the user's sessions started at or before this one (ties at the
    same instant included), which is the length of the journey this session
    ends when it converts. ``conversions_before``, ``conversions_tied`` and
    ``conversions_total``: the user's conversions that started earlier, at the
    same instant, and all of them. ``sessions_total``: the user's sessions.
    ``buyers_only`` leaves out users without a conversion.
    """
    s = sessions.select(
        "session_key",
        "user_pseudo_id",
        "session_start_ts",
        "session_date",
        "channel",
        "has_purchase",
        "purchase_revenue_usd",
    )
    start = F.unix_micros("session_start_ts")
    counted = running_sums(
        s,
        start,
        {"sessions": F.lit(1), "conversions": F.when(F.col("has_purchase"), 1).otherwise(0)},
        bucket_micros,
        F.col("conversions_total") > 0 if buyers_only else None,
    )
    # Sessions that start together share a bucket; naming it saves another shuffle.
    among_ties = Window.partitionBy("user_pseudo_id", "_bucket", "session_start_ts").orderBy("session_key")
    return counted.select(
        *s.columns,
        (F.col("sessions_before") + F.row_number().over(among_ties)).alias("touch_position"),
        (F.col("sessions_before") + F.col("sessions_tied")).alias("sessions_through"),
        "sessions_total",
        "conversions_before",
        "conversions_tied",
        "conversions_total",
    )


def journeys(
    sessions: DataFrame, block_rows: int = BLOCK_ROWS, bucket_micros: int = BUCKET_MICROS
) -> DataFrame:
    """One row per (conversion, touch session) of the same user started no later.

    Sessions that start at the same instant are touches of each other, so a
    conversion is its own last touch only if its key sorts last among them.
    """
    size = F.lit(block_rows)
    # Sessions after their user's last conversion are in no journey.
    touches = (
        session_positions(sessions, bucket_micros, buyers_only=True)
        .where("conversions_before < conversions_total")
        .withColumns(
            {
                "_own_conversions": F.floor(F.col("conversions_before") / size),
                "_own_touches": F.floor((F.col("touch_position") - 1) / size),
            }
        )
    )
    # A session meets, as a touch, every block of conversions from its own on, and as a
    # conversion every block of touches up to the end of its journey.
    as_touch = F.transform(
        F.sequence("_own_conversions", F.floor((F.col("conversions_total") - 1) / size)),
        lambda block: F.struct(block.alias("_conversions"), F.col("_own_touches").alias("_touches")),
    )
    as_conversion = F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("sessions_through") - 1) / size)),
        lambda block: F.struct(F.col("_own_conversions").alias("_conversions"), block.alias("_touches")),
    )
    meetings = F.when(F.col("has_purchase"), F.array_union(as_touch, as_conversion)).otherwise(as_touch)
    conversion = F.struct(
        F.col("session_key").alias("conversion_session_key"),
        F.col("sessions_through").alias("touch_count"),
        F.col("purchase_revenue_usd").alias("conversion_revenue_usd"),
    )
    touch = F.struct(
        F.col("session_key").alias("touch_session_key"),
        F.col("session_date").alias("touch_date"),
        "channel",
        "touch_position",
    )
    is_conversion = F.col("has_purchase") & (F.col("_conversions") == F.col("_own_conversions"))
    return (
        touches.select("*", F.inline(meetings))
        .groupBy("user_pseudo_id", "_conversions", "_touches")
        .agg(
            F.collect_list(F.when(is_conversion, conversion)).alias("_paid"),
            F.collect_list(F.when(F.col("_touches") == F.col("_own_touches"), touch)).alias("_seen"),
        )
        .select("user_pseudo_id", "_seen", F.inline("_paid"))
        .select("*", F.inline("_seen"))
        .where(F.col("touch_position") <= F.col("touch_count"))
        .select(*JOURNEY_COLUMNS)
    )


def journey_length_distribution(sessions: DataFrame) -> DataFrame:
    """Conversions and their revenue by journey length, each conversion once."""
    return (
        session_positions(sessions, buyers_only=True)
        .where("has_purchase")
        .groupBy(F.col("sessions_through").alias("touch_count"))
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            F.sum("purchase_revenue_usd").alias("revenue_usd"),
        )
    )
