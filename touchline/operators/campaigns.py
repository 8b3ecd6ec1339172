"""Campaigns: ad spend beside the sessions and revenue that their links brought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schemas import ATTRIBUTION_MODELS


def session_campaigns(landings: DataFrame) -> DataFrame:
    """The campaign of each session: that of its earliest landing which names one."""
    known = landings.where("user_pseudo_id <> '' AND ga_session_id IS NOT NULL AND campaign IS NOT NULL")
    return known.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min(F.struct("landing_timestamp", "campaign"))["campaign"].alias("campaign")
    )


def attribution_by_campaign(
    sessions: DataFrame, session_revenue: DataFrame, staged_spend: DataFrame, landings: DataFrame
) -> DataFrame:
    """Spend, sessions and revenue under each attribution model per campaign.

    Sessions without a campaign share the NULL row. Spend columns are NULL for
    a campaign without reported values; sessions and revenue are then 0.
    """
    revenue = [f"{m}_revenue_usd" for m in ATTRIBUTION_MODELS]
    spend = ["spend", "impressions", "clicks"]
    visits = (
        sessions.select("session_key", "user_pseudo_id", "ga_session_id")
        .join(session_campaigns(landings), ["user_pseudo_id", "ga_session_id"], "left")
        .join(session_revenue.select("session_key", *revenue), "session_key", "left")
        .select("campaign", F.lit(1).alias("sessions"), *revenue)
    )
    totals = (
        staged_spend.select("campaign", *spend)
        .unionByName(visits, allowMissingColumns=True)
        .groupBy("campaign")
        .agg(*[F.sum(c).alias(c) for c in [*spend, "sessions", *revenue]])
    )
    return totals.select(
        "campaign", *spend, *[F.coalesce(c, F.lit(0)).alias(c) for c in ["sessions", *revenue]]
    )
