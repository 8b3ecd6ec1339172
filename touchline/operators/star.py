"""Star schema and the dense channel-by-day report.

Dimensions are small (channels seen, days in range); facts are as large as
their sources. Fact-to-dimension lookups are plain left joins: a dimension read
from a written table has a known size and is broadcast when it is small, so
facts are not gathered by channel, and no size is assumed.
Facts are aggregated to the report's grain before they are joined, which also
keeps a join from multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import calendar_attributes, surrogate_key, whole_seconds_between
from touchline.schemas import ATTRIBUTION_MODELS

REPORT_COLUMNS = (
    "channel_key",
    "date_day",
    "channel_name",
    "channel_type",
    "month_name",
    "day_of_week_name",
    "week_start_date",
    "spend",
    "impressions",
    "clicks",
    "sessions",
    "purchasing_sessions",
    "purchase_revenue_usd",
    "first_touch_revenue_usd",
    "last_touch_revenue_usd",
    "linear_revenue_usd",
    "position_based_revenue_usd",
)


def channel_daily_spend(staged_spend: DataFrame) -> DataFrame:
    """Spend, impressions and clicks per day and channel, with the campaign count.

    Sums skip NULLs and stay NULL when every value is NULL, so a day whose
    every campaign lacks valid spend has NULL spend but keeps its clicks. The
    distinct campaign count is done as a per-campaign aggregation followed by
    a count, which shuffles on (day, channel, campaign) instead of collecting
    each day's campaigns in one task.
    """
    per_campaign = staged_spend.groupBy("spend_date", "channel", "campaign").agg(
        F.sum("spend").alias("_spend"),
        F.sum("impressions").alias("_impressions"),
        F.sum("clicks").alias("_clicks"),
    )
    return per_campaign.groupBy("spend_date", "channel").agg(
        F.sum("_spend").alias("spend"),
        F.sum("_impressions").cast("long").alias("impressions"),
        F.sum("_clicks").cast("long").alias("clicks"),
        F.count("campaign").alias("campaign_count"),
    )


def channel_dimension(
    daily_sessions: DataFrame, daily_spend: DataFrame, channel_groups: DataFrame
) -> DataFrame:
    """Every channel seen in sessions or spend, NULL included, with key, type and flags.

    Only the ``channel`` column of the two inputs is read, so the daily
    rollups or the session and staged spend tables they are built from give
    the same dimension. The two channel lists are tagged, unioned and
    aggregated once, which gives the distinct list and both presence flags
    without self-joins. A NULL channel equals nothing, so both of its flags
    are false and its type is Unmapped.
    """
    seen = (
        daily_sessions.select("channel", F.lit(True).alias("_s"), F.lit(False).alias("_p"))
        .unionByName(daily_spend.select("channel", F.lit(False).alias("_s"), F.lit(True).alias("_p")))
        .groupBy("channel")
        .agg(F.bool_or("_s").alias("_s"), F.bool_or("_p").alias("_p"))
    )
    groups = channel_groups.select(
        F.col("channel_name").alias("channel"), F.col("channel_type").alias("_type")
    )
    known = F.col("channel").isNotNull()
    return seen.join(groups, "channel", "left").select(
        surrogate_key("channel").alias("channel_key"),
        F.col("channel").alias("channel_name"),
        F.when(known, F.coalesce(F.col("_type"), F.lit("Unmapped")))
        .otherwise(F.lit("Unmapped"))
        .alias("channel_type"),
        (known & F.col("_s")).alias("has_sessions"),
        (known & F.col("_p")).alias("has_ad_spend"),
    )


def _calendar_bounds(daily_sessions: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """One row: the first and last date over both sources (NULLs if both empty).

    Reads ``session_date`` of the first input and ``spend_date`` of the
    second: the daily rollups or the tables they are built from.
    """
    dates = daily_sessions.select(F.col("session_date").alias("d")).unionByName(
        daily_spend.select(F.col("spend_date").alias("d"))
    )
    return dates.agg(F.min("d").alias("start_date"), F.max("d").alias("end_date"))


def calendar_days(daily_sessions: DataFrame, daily_spend: DataFrame):
    """Column expression: the array of every day from the first to the last date.

    The bounds are scalar subqueries, evaluated once and shipped to tasks as
    values, so the calendar can be generated next to any row without a join.
    An empty source is ignored; both empty gives NULL, which explodes to no rows.
    """
    bounds = (
        _calendar_bounds(daily_sessions, daily_spend)
        .select(F.struct("start_date", "end_date").alias("bounds"))
        .scalar()
    )
    return F.sequence(bounds["start_date"], bounds["end_date"], F.expr("INTERVAL 1 DAY"))


def date_dimension(daily_sessions: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """A gap-free calendar over both sources' dates, with calendar attributes."""
    spark = daily_sessions.sparkSession
    days = spark.range(1).select(
        F.explode(calendar_days(daily_sessions, daily_spend)).alias("date_day")
    )
    attrs = calendar_attributes("date_day")
    return days.select("date_day", *[c.alias(name) for name, c in attrs.items()])


def _with_channel_key(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Left lookup of the dimension key by exact channel name; no row is lost."""
    keys = channels.where(F.col("channel_name").isNotNull()).select(
        F.col("channel_name").alias("channel"), "channel_key"
    )
    return df.join(keys, "channel", "left")


def session_facts(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Sessions with the channel swapped for its key and the duration added."""
    return _with_channel_key(sessions, channels).select(
        "session_key",
        "channel_key",
        "session_date",
        "user_pseudo_id",
        "session_start_ts",
        "session_end_ts",
        whole_seconds_between("session_start_ts", "session_end_ts").alias(
            "session_duration_seconds"
        ),
        "ga_session_number",
        "traffic_source",
        "device_category",
        "country",
        "event_count",
        "page_view_count",
        "engagement_time_msec",
        "transaction_count",
        "purchase_revenue_usd",
        "has_purchase",
    )


def spend_facts(daily_spend: DataFrame, channels: DataFrame) -> DataFrame:
    """Daily channel spend with the channel swapped for its key."""
    return _with_channel_key(daily_spend, channels).select(
        "channel_key", "spend_date", "spend", "impressions", "clicks", "campaign_count"
    )


def credit_facts(credit: DataFrame, channels: DataFrame) -> DataFrame:
    """Credit rows with the channel swapped for its key and the user id dropped."""
    return _with_channel_key(credit, channels).select(
        "credit_key",
        "conversion_session_key",
        "touch_session_key",
        "channel_key",
        "touch_date",
        "attribution_model",
        "touch_position",
        "touch_count",
        "credit",
        "attributed_revenue_usd",
    )


def report_spine(channels: DataFrame, calendar) -> DataFrame:
    """Every dimension channel on every calendar day.

    Each channel row generates its days from the calendar array; the date
    attributes are computed from the day with the same expressions as the
    date dimension, so no join with it is needed.
    """
    attrs = calendar_attributes("date_day")
    return channels.select(
        "channel_key", "channel_name", "channel_type", F.explode(calendar).alias("date_day")
    ).select(
        "channel_key",
        "date_day",
        "channel_name",
        "channel_type",
        attrs["month_name"].alias("month_name"),
        attrs["day_of_week_name"].alias("day_of_week_name"),
        attrs["week_start_date"].alias("week_start_date"),
    )


def marketing_performance(
    channels: DataFrame,
    calendar,
    spend_fact: DataFrame,
    session_fact: DataFrame,
    session_revenue: DataFrame,
) -> DataFrame:
    """The dense channel-by-day report.

    Spend columns stay NULL when a channel-day has no spend fact (or its
    value is NULL); session and revenue columns default to 0. Model revenue
    (``credit.session_revenue``) is dated by the touch day. Facts with a NULL
    channel key match no row.
    ``calendar`` is the array from ``calendar_days``.
    """
    spend = spend_fact.where(F.col("channel_key").isNotNull()).select(
        "channel_key", F.col("spend_date").alias("date_day"), "spend", "impressions", "clicks"
    )
    sessions = (
        session_fact.where(F.col("channel_key").isNotNull())
        .groupBy("channel_key", F.col("session_date").alias("date_day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("has_purchase")).alias("purchasing_sessions"),
            F.sum("purchase_revenue_usd").alias("purchase_revenue_usd"),
        )
    )
    earned = session_revenue.groupBy("channel", F.col("session_date").alias("date_day")).agg(
        *[F.sum(f"{m}_revenue_usd").alias(f"{m}_revenue_usd") for m in ATTRIBUTION_MODELS]
    )
    attributed = _with_channel_key(earned, channels).drop("channel")
    keys = ["channel_key", "date_day"]
    zero_long = F.lit(0).cast("long")
    return (
        report_spine(channels, calendar)
        .join(spend, keys, "left")
        .join(sessions, keys, "left")
        .join(attributed, keys, "left")
        .select(
            "channel_key",
            "date_day",
            "channel_name",
            "channel_type",
            "month_name",
            "day_of_week_name",
            "week_start_date",
            "spend",
            "impressions",
            "clicks",
            F.coalesce("sessions", zero_long).alias("sessions"),
            F.coalesce("purchasing_sessions", zero_long).alias("purchasing_sessions"),
            F.coalesce("purchase_revenue_usd", F.lit(0.0)).alias("purchase_revenue_usd"),
            *[
                F.coalesce(f"{m}_revenue_usd", F.lit(0.0)).alias(f"{m}_revenue_usd")
                for m in ATTRIBUTION_MODELS
            ],
        )
    )
