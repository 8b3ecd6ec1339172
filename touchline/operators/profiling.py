"""Profiles of the raw and staged data: defect counts and coverage.

Each profile is one aggregation pass (partial aggregation before the
shuffle) whose few result rows are then reshaped with ``inline``; none
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import event_param, title_case
from touchline.schemas import CHANNELS, FUNNEL_EVENTS


def _as_rows(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per defect into (defect, rows)."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("defect"), F.col(n).cast("long").alias("rows")) for n in names]
    )
    return counts.select(F.inline(pairs))


def raw_event_defects(raw_events: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Raw rows showing each known defect, before cleaning (eight rows).

    ``repeated_event`` is raw rows minus staged rows; the staged count is a
    scalar subquery over the staged table.
    """
    user = F.col("user_pseudo_id")
    country = F.col("geo.country")
    currency = event_param("event_params", "currency", "string_value")
    medium = F.col("traffic_source.medium")
    staged_rows = staged_events.agg(F.count(F.lit(1))).scalar()
    counts = raw_events.agg(
        F.count_if(user == F.lit("")).alias("blank_user_id"),
        F.count_if(user.isNull()).alias("null_user_id"),
        F.count(F.lit(1)).alias("_raw_rows"),
        F.count_if(country.isNotNull() & (country != title_case(country))).alias("country_case"),
        F.count_if(currency.isNotNull() & (currency != F.lit("USD"))).alias("currency_label"),
        F.count_if(event_param("event_params", "ga_session_id", "int_value").isNull()).alias(
            "missing_session_id"
        ),
        F.count_if(medium.isNull() | ~medium.isin(*CHANNELS)).alias("unmapped_channel"),
        F.count_if(~F.col("event_name").isin(*FUNNEL_EVENTS)).alias("unknown_event_name"),
    ).withColumn("repeated_event", F.col("_raw_rows") - staged_rows)
    return _as_rows(
        counts,
        [
            "blank_user_id",
            "null_user_id",
            "repeated_event",
            "country_case",
            "currency_label",
            "missing_session_id",
            "unmapped_channel",
            "unknown_event_name",
        ],
    )


def raw_spend_defects(raw_spend: DataFrame, staged_spend: DataFrame) -> DataFrame:
    """Raw spend rows showing each known defect, before cleaning (four rows)."""
    channel = F.col("channel")
    staged_rows = staged_spend.agg(F.count(F.lit(1))).scalar()
    counts = raw_spend.agg(
        F.count(F.lit(1)).alias("_raw_rows"),
        F.count_if(channel != title_case(channel)).alias("channel_case"),
        F.count_if(F.col("spend").isNull()).alias("missing_spend"),
        F.count_if(F.col("spend") < 0).alias("negative_spend"),
    ).withColumn("repeated_report", F.col("_raw_rows") - staged_rows)
    return _as_rows(counts, ["repeated_report", "channel_case", "missing_spend", "negative_spend"])


def anonymous_activity(staged_events: DataFrame) -> DataFrame:
    """Staged activity that sessions leave out for lack of a user or session id.

    ``anonymous_sessions`` counts distinct session ids of rows without a
    user: a group-by on the id followed by a count, so the distinct set is
    spread over the shuffle rather than gathered in one task.
    """
    user, sid = F.col("user_pseudo_id"), F.col("ga_session_id")
    excluded = user.isNull() | sid.isNull()
    purchase = F.col("event_name") == F.lit("purchase")
    anonymous_sessions = (
        staged_events.where(user.isNull() & sid.isNotNull())
        .groupBy("ga_session_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    return staged_events.agg(
        F.count_if(excluded).alias("excluded_events"),
        F.count_if(excluded & purchase).alias("excluded_purchases"),
        F.coalesce(
            F.sum(F.when(excluded & purchase, F.col("purchase_revenue"))), F.lit(0.0)
        ).alias("excluded_revenue_usd"),
        F.count_if(purchase).alias("total_purchases"),
    ).select(
        "excluded_events",
        anonymous_sessions.cast("long").alias("anonymous_sessions"),
        "excluded_purchases",
        "excluded_revenue_usd",
        "total_purchases",
    )


def param_key_coverage(raw_events: DataFrame) -> DataFrame:
    """Per event day and param key: raw rows carrying the key, and all raw rows.

    A key repeated within one row counts that row once (``array_distinct``).
    Both counts are aggregated to (day, key) and (day) grain before they are
    joined, so the join is between two small tables.
    """
    keys = F.array_distinct(F.transform(F.col("event_params"), lambda p: p["key"]))
    with_key = (
        raw_events.select("event_date", F.explode(keys).alias("param_key"))
        .where(F.col("param_key").isNotNull())
        .groupBy("event_date", "param_key")
        .agg(F.count(F.lit(1)).alias("events_with_key"))
    )
    per_day = raw_events.groupBy(F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    return with_key.join(per_day, F.col("event_date").eqNullSafe(F.col("day"))).select(
        "event_date", "param_key", "events_with_key", "events"
    )


def spend_gap_channel_days(report: DataFrame, spend_facts: DataFrame) -> DataFrame:
    """Report channel-days with NULL spend, and whether spend was missing or all invalid."""
    reported = (
        spend_facts.where(F.col("channel_key").isNotNull())
        .select("channel_key", F.col("spend_date").alias("date_day"), F.lit(True).alias("_reported"))
        .distinct()
    )
    return (
        report.where(F.col("spend").isNull())
        .select("channel_key", "channel_name", "date_day")
        .join(reported, ["channel_key", "date_day"], "left")
        .select(
            "channel_key",
            "channel_name",
            "date_day",
            F.when(F.col("_reported"), F.lit("all_spend_invalid"))
            .otherwise(F.lit("no_spend_rows"))
            .alias("reason"),
        )
    )


def repeated_transactions(staged_events: DataFrame) -> DataFrame:
    """Transaction ids recorded on two or more purchase events.

    ``sessions`` counts distinct (user, session id) pairs, NULLs equal, as
    distinct structs.
    """
    purchases = staged_events.where(
        (F.col("event_name") == F.lit("purchase")) & F.col("transaction_id").isNotNull()
    )
    session_of: Column = F.struct("user_pseudo_id", "ga_session_id")
    return (
        purchases.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_events"),
            F.count_distinct(session_of).alias("sessions"),
            F.coalesce(F.sum("purchase_revenue"), F.lit(0.0)).alias("revenue_usd"),
        )
        .where(F.col("purchase_events") >= 2)
    )
