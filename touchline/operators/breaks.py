"""Level shifts in a channel's daily sessions and spend, apart from the weekly rhythm."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 3.0


def level_shifts(values: np.ndarray, penalty: float) -> list[int]:
    """Where a series is best cut into stretches of one level each: the first place of every later stretch.

    The cuts have the least sum of squared distances from the stretches' means plus ``penalty``
    per cut, over all ways to cut; among equals, the fewest.
    """
    n = len(values)
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values**2)])
    # What rounding may add to a cost; smaller differences are ties.
    blur = 1e-9 * (squares[-1] + penalty)
    best, cuts, before = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        costs = best[:end] + np.maximum(spread, 0) + np.where(start > 0, penalty, 0)
        counts = cuts[:end] + (start > 0)
        near = np.flatnonzero(costs <= costs.min() + blur)
        chosen = near[np.argmin(counts[near])]
        best[end], cuts[end], before[end] = costs[chosen], counts[chosen], chosen
    found, end = [], n
    while before[end]:
        end = before[end]
        found.append(int(end))
    return found[::-1]


def series_breaks(series: pd.DataFrame) -> pd.DataFrame:
    """The breaks of one channel's series of ``date_day`` and ``value``."""
    series = series.sort_values("date_day", ignore_index=True)
    values = series["value"].to_numpy(float)
    weekday = pd.to_datetime(series["date_day"]).dt.weekday
    adjusted = (series["value"] - series["value"].groupby(weekday).transform("mean")).to_numpy(float)
    noise = np.mean(np.diff(adjusted) ** 2) / 2 if len(values) > 1 else 0.0
    scale = np.abs(values).max(initial=0)
    # A series that only follows its weekly rhythm has nothing left but rounding.
    shifts = [] if np.abs(adjusted).max(initial=0) <= 1e-12 * scale else level_shifts(adjusted, PENALTY * np.log(len(values)) * noise)
    edges = [0, *shifts, len(values)]
    means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
    return pd.DataFrame(
        {
            "channel_name": series["channel_name"].iloc[:1].repeat(len(shifts)).to_numpy(),
            "measure": series["measure"].iloc[:1].repeat(len(shifts)).to_numpy(),
            "break_date": series["date_day"].iloc[shifts].to_numpy(),
            "mean_before": means[:-1],
            "mean_after": means[1:],
        }
    )


def channel_breaks(report: DataFrame) -> DataFrame:
    """Days on which sessions or spend of a channel moved to a new level, with the levels.

    ``report`` is the channel-by-day report. A group is one channel's series, with as many
    rows as the report has days, however much traffic there was.
    """
    measures = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in ("sessions", "spend")]
    )
    series = report.select("channel_name", "date_day", F.inline(measures)).where("value IS NOT NULL")
    return series.groupBy("channel_name", "measure").applyInPandas(
        series_breaks, "channel_name string, measure string, break_date date, mean_before double, mean_after double"
    )
