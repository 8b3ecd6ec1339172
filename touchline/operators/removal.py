"""Data-driven attribution: what would be lost without a channel.

Journeys are read as a Markov chain over channels. A channel's removal effect
is the share of conversions that fail when every move into it ends the journey.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.journeys import session_positions


def channel_moves(sessions: DataFrame) -> DataFrame:
    """How often paths move between channels, one row per pair of states.

    ``source`` and ``target`` are structs of a state (start, channel,
    conversion or exit) and a channel. Every conversion's journey is a path; so
    is all that a user without conversions did. Journeys of one user share
    their beginning, so a session counts once for each path that holds it and
    no path is built.
    """
    positioned = session_positions(sessions)
    buyer = F.col("conversions_total") > 0
    here = F.struct(F.lit("channel").alias("state"), "channel")

    def end(state: str):
        return F.struct(F.lit(state).alias("state"), F.lit(None).cast("string").alias("channel"))

    visits = positioned.select(
        "user_pseudo_id",
        "touch_position",
        here.alias("target"),
        F.when(buyer, F.col("conversions_total") - F.col("conversions_before")).otherwise(1).alias("moves"),
    ).where("moves > 0")
    previous = positioned.select("user_pseudo_id", (F.col("touch_position") + 1).alias("touch_position"), here.alias("source"))
    between = visits.join(previous, ["user_pseudo_id", "touch_position"], "left").select(
        F.coalesce("source", end("start")).alias("source"), "target", "moves", F.lit(0.0).alias("revenue")
    )
    # Sessions that start together end their journeys at the last of them.
    last = positioned.where("touch_position = sessions_through")
    bought = last.where("conversions_tied > 0").select(
        here.alias("source"), end("conversion").alias("target"), F.col("conversions_tied").alias("moves"), F.lit(0.0).alias("revenue")
    )
    left = last.where(~buyer & (F.col("touch_position") == F.col("sessions_total"))).select(
        here.alias("source"), end("exit").alias("target"), F.lit(1).alias("moves"), F.lit(0.0).alias("revenue")
    )
    earned = positioned.where("has_purchase").select(
        here.alias("source"), end("conversion").alias("target"), F.lit(0).alias("moves"), F.col("purchase_revenue_usd").alias("revenue")
    )
    return (
        between.unionByName(bought)
        .unionByName(left)
        .unionByName(earned)
        .groupBy("source", "target")
        .agg(F.sum("moves").alias("moves"), F.sum("revenue").alias("revenue"))
    )


def removal_effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve the chain: one row per channel. The input has a row per pair of channels."""
    moves = pd.concat(batches)
    states = [(s["state"], s["channel"]) for s in moves["source"]]
    targets = [(t["state"], t["channel"]) for t in moves["target"]]
    channels = list(dict.fromkeys(t for t in targets if t[0] == "channel"))
    ends = {"conversion": len(channels), "exit": len(channels) + 1}
    row = {state: i for i, state in enumerate([*channels, ("start", None)])}
    column = {**row, **{(end, None): i for end, i in ends.items()}}
    counts = np.zeros((len(channels) + 1, len(channels) + 2))
    for source, target, n in zip(states, targets, moves["moves"]):
        counts[row[source], column[target]] += n
    if not counts[:, ends["conversion"]].any():
        return
    chance = counts / counts.sum(axis=1, keepdims=True)
    onward, converts, start = chance[:-1, : len(channels)], chance[:-1, ends["conversion"]], chance[-1, : len(channels)]

    # How often a path visits each channel, from every channel and from the start.
    visits = np.linalg.inv(np.eye(len(channels)) - onward)
    from_start, reach = start @ visits, visits @ converts
    # Lost are the conversions of paths that ever get to the channel.
    effects = np.clip(from_start / np.diag(visits) * reach / (start @ reach), 0, 1)
    yield pd.DataFrame(
        {
            "channel": [name for _, name in channels],
            "removal_effect": effects,
            "attributed_revenue_usd": moves["revenue"].sum() * effects / effects.sum(),
        }
    )


def data_driven_attribution(sessions: DataFrame) -> DataFrame:
    """Share all revenue among channels by their removal effects; no rows without conversions.

    Only the counts of moves, one row per pair of channels, meet in one task.
    """
    return (
        channel_moves(sessions)
        .repartition(1)
        .mapInPandas(removal_effects, "channel string, removal_effect double, attributed_revenue_usd double")
    )
