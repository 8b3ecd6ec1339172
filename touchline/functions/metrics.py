"""Metric definitions over the channel-by-day reporting table.

Simple metrics are sums of one report column. Ratio metrics divide two of
those sums after aggregation (never averaging per-row ratios); a NULL
numerator, or a NULL or zero denominator, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Simple metrics: output name -> report column that is summed.
SIMPLE_METRICS: dict[str, str] = {
    "total_spend": "spend",
    "total_impressions": "impressions",
    "total_clicks": "clicks",
    "total_sessions": "sessions",
    "total_purchasing_sessions": "purchasing_sessions",
    "total_purchase_revenue": "purchase_revenue_usd",
    "first_touch_revenue": "first_touch_revenue_usd",
    "last_touch_revenue": "last_touch_revenue_usd",
    "linear_revenue": "linear_revenue_usd",
    "position_based_revenue": "position_based_revenue_usd",
}

# Ratio metrics: output name -> (numerator metric, denominator metric).
RATIO_METRICS: dict[str, tuple[str, str]] = {
    "roas_first_touch": ("first_touch_revenue", "total_spend"),
    "roas_last_touch": ("last_touch_revenue", "total_spend"),
    "roas_linear": ("linear_revenue", "total_spend"),
    "roas_position_based": ("position_based_revenue", "total_spend"),
    "cost_per_click": ("total_spend", "total_clicks"),
    "click_through_rate": ("total_clicks", "total_impressions"),
    "session_conversion_rate": ("total_purchasing_sessions", "total_sessions"),
    "cost_per_purchase": ("total_spend", "total_purchasing_sessions"),
}

ALL_METRICS: tuple[str, ...] = tuple(SIMPLE_METRICS) + tuple(RATIO_METRICS)

# Time grains a query can roll the report's day up to.
TIME_GRAINS = ("day", "week", "month", "quarter", "year")


def metric_time(grain: str, day: str | Column = "date_day") -> Column:
    """The first day of the period of ``grain`` containing ``day``.

    Weeks start on Monday. ``day`` is returned as is for the day grain.
    """
    d = F.col(day) if isinstance(day, str) else day
    if grain == "day":
        return d
    if grain == "week":
        return F.date_sub(d, F.weekday(d))
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown time grain {grain!r}; use one of {TIME_GRAINS}")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL on a NULL or zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def query_metrics(
    report: DataFrame,
    metrics: tuple[str, ...] | list[str] = ALL_METRICS,
    group_by: tuple[str | Column, ...] | list[str | Column] = (),
) -> DataFrame:
    """Compute ``metrics`` over ``report`` at the grouping ``group_by``.

    ``group_by`` holds report column names or named Column expressions (for
    example ``metric_time("month").alias("metric_time")``); empty gives one
    grand-total row, also on an empty report. One aggregation computes every
    needed sum (partial aggregation runs before the shuffle), then a
    projection forms the ratios.
    """
    unknown = [m for m in metrics if m not in SIMPLE_METRICS and m not in RATIO_METRICS]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}; known: {list(ALL_METRICS)}")
    needed: list[str] = []
    for m in metrics:
        parts = RATIO_METRICS[m] if m in RATIO_METRICS else (m,)
        for part in parts:
            if part not in needed:
                needed.append(part)
    sums = [F.sum(SIMPLE_METRICS[m]).alias(m) for m in needed]
    grouped = report.groupBy(*group_by).agg(*sums)
    keys = [c for c in grouped.columns if c not in needed]
    out = []
    for m in metrics:
        if m in RATIO_METRICS:
            num, den = RATIO_METRICS[m]
            out.append(ratio(F.col(num), F.col(den)).alias(m))
        else:
            out.append(F.col(m))
    return grouped.select(*keys, *out)
