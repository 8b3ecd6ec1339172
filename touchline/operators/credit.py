"""Attribution credit: split each conversion's revenue over its journey."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.rules import rules_for
from touchline.operators.journeys import running_sums, session_positions
from touchline.schemas import ATTRIBUTION_MODELS

CREDIT_COLUMNS = (
    "credit_key",
    "conversion_session_key",
    "touch_session_key",
    "user_pseudo_id",
    "touch_date",
    "channel",
    "touch_position",
    "touch_count",
    "attribution_model",
    "credit",
    "attributed_revenue_usd",
)

SINGLE_MODEL_COLUMNS = (
    "conversion_session_key",
    "touch_session_key",
    "channel",
    "touch_date",
    "credit",
    "attributed_revenue_usd",
)


def attribution_credit(journey_rows: DataFrame, models: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (conversion, touch, model) with non-zero credit.

    All requested rules are evaluated on each journey row at once and the row
    is expanded with ``inline``, a generator inside the same stage, so the
    journey is read once rather than once per model. Zero-credit rows are
    dropped; a zero-revenue conversion keeps its rows. Revenue is credit times
    the conversion's revenue, unrounded.
    """
    rules = rules_for(models)
    p, n = F.col("touch_position"), F.col("touch_count")
    per_model = F.array(
        *[
            F.struct(F.lit(name).alias("attribution_model"), rule(p, n).alias("credit"))
            for name, rule in rules.items()
        ]
    )
    return (
        journey_rows.select("*", F.inline(per_model))
        .where(F.col("credit") > 0)
        .select(
            F.concat(
                F.col("conversion_session_key"),
                F.lit("|"),
                F.col("attribution_model"),
                F.lit("|"),
                F.col("touch_session_key"),
            ).alias("credit_key"),
            "conversion_session_key",
            "touch_session_key",
            "user_pseudo_id",
            "touch_date",
            "channel",
            "touch_position",
            "touch_count",
            "attribution_model",
            "credit",
            (F.col("credit") * F.col("conversion_revenue_usd")).alias("attributed_revenue_usd"),
        )
    )


def credit_for_model(journey_rows: DataFrame, model: str) -> DataFrame:
    """Credit rows of a single attribution model."""
    return attribution_credit(journey_rows, (model,)).select(*SINGLE_MODEL_COLUMNS)


def session_revenue(sessions: DataFrame, models: tuple[str, ...] = ATTRIBUTION_MODELS) -> DataFrame:
    """What each session earns from all conversions it led to, one column per model.

    The same as adding up ``attribution_credit`` per touch session, without
    building the pairs: every rule gives one share to a journey's first touch,
    one to its last and one to each touch between, so a session's revenue is a
    running sum over its user's later conversions. Sessions in no journey are
    left out.
    """
    rules = rules_for(models)
    n = F.col("sessions_through")
    # A touch in the middle of a journey is second to some of three or more.
    shares = {"first": F.lit(1), "middle": F.lit(2), "last": n}
    values = {
        f"{name}_{part}": F.when(
            F.col("has_purchase") & ((n > 2) if part == "middle" else F.lit(True)),
            rule(position, n) * F.col("purchase_revenue_usd"),
        ).otherwise(F.lit(0.0))
        for name, rule in rules.items()
        for part, position in shares.items()
    }
    touches = session_positions(sessions, buyers_only=True).where("conversions_before < conversions_total")
    # Counted backwards in time, so that "before" holds the later conversions.
    summed = running_sums(touches, -F.unix_micros("session_start_ts"), values)

    def revenue(model: str) -> Column:
        beside = F.when(F.col("touch_position") == n, F.col(f"{model}_last_tied")).otherwise(
            F.col(f"{model}_middle_tied")
        )
        return F.when(F.col("touch_position") == 1, F.col(f"{model}_first_total")).otherwise(
            F.col(f"{model}_middle_before") + beside
        )

    return summed.select(
        "session_key", "session_date", "channel", *[revenue(m).alias(f"{m}_revenue_usd") for m in rules]
    )


def revenue_by_channel_and_model(
    revenue: DataFrame, models: tuple[str, ...] = ATTRIBUTION_MODELS
) -> DataFrame:
    """Revenue each channel earns under each model, from ``session_revenue``."""
    return revenue.groupBy("channel").agg(
        *[F.sum(f"{m}_revenue_usd").alias(f"{m}_revenue_usd") for m in models]
    )
