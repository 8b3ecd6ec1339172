"""Data checks over the built models.

A check is a query whose rows are violations; zero rows (or a failure count
of 0) is a pass. The generic checks (not null, unique, accepted values,
relationships, accepted range, unique combination) are listed as data below
and each runs as one aggregation that returns a single count, so the check
table never carries the violating rows themselves. The seven cross-table
checks compare totals: each stacks its inputs with a tag and aggregates once,
instead of joining one-row aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.metrics import SIMPLE_METRICS
from touchline.schemas import (
    ATTRIBUTION_MODELS,
    CHANNEL_TYPES,
    CHANNELS,
    EVENT_KEY,
    FUNNEL_EVENTS,
    SPEND_CHANNELS,
)

CHECK_COLUMNS = ("model", "column_name", "failures")

# Columns that must never be NULL, per model.
NOT_NULL_CHECKS: dict[str, tuple[str, ...]] = {
    "stage_events": (
        "event_name",
        "event_date",
        "event_timestamp",
        "ga_session_id",
        "channel",
        "country",
    ),
    "stage_ad_spend": ("spend_date", "channel"),
    "sessions": ("session_key", "user_pseudo_id", "session_start_ts"),
    "channel_daily_spend": ("spend_date", "channel"),
    "channel_daily_sessions": ("session_date", "channel"),
    "attribution_credit": ("credit_key", "channel"),
    "channel_dimension": ("channel_key", "channel_name", "channel_type"),
    "date_dimension": ("date_day",),
    "session_facts": ("session_key", "channel_key", "session_date"),
    "spend_facts": ("channel_key", "spend_date"),
    "credit_facts": (
        "credit_key",
        "conversion_session_key",
        "touch_session_key",
        "channel_key",
        "touch_date",
        "attribution_model",
    ),
    "marketing_performance": (
        "channel_key",
        "date_day",
        "channel_name",
        "channel_type",
        "sessions",
        "purchase_revenue_usd",
    ),
}

# Columns whose non-NULL values must each appear once.
UNIQUE_CHECKS: tuple[tuple[str, str], ...] = (
    ("sessions", "session_key"),
    ("attribution_credit", "credit_key"),
    ("channel_dimension", "channel_key"),
    ("channel_dimension", "channel_name"),
    ("date_dimension", "date_day"),
    ("session_facts", "session_key"),
    ("credit_facts", "credit_key"),
)

# Columns whose non-NULL values must come from a list (exact match).
ACCEPTED_VALUES_CHECKS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stage_events", "event_name", FUNNEL_EVENTS),
    ("stage_events", "channel", CHANNELS),
    ("stage_events", "currency", ("USD",)),
    ("stage_ad_spend", "channel", SPEND_CHANNELS),
    ("attribution_credit", "attribution_model", ATTRIBUTION_MODELS),
    ("credit_facts", "attribution_model", ATTRIBUTION_MODELS),
    ("channel_dimension", "channel_name", CHANNELS),
    ("channel_dimension", "channel_type", CHANNEL_TYPES),
    ("marketing_performance", "channel_type", CHANNEL_TYPES),
)

# Foreign keys of the star schema: child model, child column, parent model, parent column.
RELATIONSHIP_CHECKS: tuple[tuple[str, str, str, str], ...] = (
    ("session_facts", "channel_key", "channel_dimension", "channel_key"),
    ("session_facts", "session_date", "date_dimension", "date_day"),
    ("spend_facts", "channel_key", "channel_dimension", "channel_key"),
    ("spend_facts", "spend_date", "date_dimension", "date_day"),
    ("credit_facts", "conversion_session_key", "session_facts", "session_key"),
    ("credit_facts", "touch_session_key", "session_facts", "session_key"),
    ("credit_facts", "channel_key", "channel_dimension", "channel_key"),
    ("credit_facts", "touch_date", "date_dimension", "date_day"),
    ("marketing_performance", "channel_key", "channel_dimension", "channel_key"),
    ("marketing_performance", "date_day", "date_dimension", "date_day"),
)

# Columns whose non-NULL values must be at least a minimum.
ACCEPTED_RANGE_CHECKS: tuple[tuple[str, str, float], ...] = (
    ("stage_ad_spend", "spend", 0.0),
    ("spend_facts", "spend", 0.0),
)

# Models whose grain is a column combination (NULLs equal each other).
UNIQUE_COMBINATION_CHECKS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stage_events", EVENT_KEY),
    ("stage_ad_spend", ("spend_date", "channel", "campaign")),
    ("channel_daily_spend", ("spend_date", "channel")),
    ("channel_daily_sessions", ("session_date", "channel")),
    ("spend_facts", ("spend_date", "channel_key")),
    ("marketing_performance", ("date_day", "channel_key")),
)

# A mapping of model names to tables, or a function returning a model by name.
ModelSource = Mapping[str, DataFrame] | Callable[[str], DataFrame]


def _model(models: ModelSource, name: str) -> DataFrame:
    return models(name) if callable(models) else models[name]


def _one_row(df: DataFrame, model: str, column_name: str, failures: Column) -> DataFrame:
    return df.agg(failures.cast("long").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column_name).alias("column_name"), "failures"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Generic checks -----------------------------------------------------------------


def not_null_failures(df: DataFrame, model: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per column: the number of rows where it is NULL. One pass over ``df``."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("failures"))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.lit(model).alias("model"), F.inline(pairs))


def _repeated(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct tuples of ``columns`` seen more than once; NULLs equal each other.

    Hashes of the tuples are counted first, which shuffles a few bytes a row. The tuples
    themselves are only shuffled and counted if some hash repeats; in a sound table none does.
    """

    def more_than_once(rows: DataFrame, *keys: Column | str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)

    hashes = more_than_once(df, F.xxhash64(*columns).alias("_hash"))
    return more_than_once(df.where(hashes.agg(F.count(F.lit(1)) > 0).scalar()), *columns)


def unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` seen more than once."""
    repeated = _repeated(df.where(F.col(column).isNotNull()), (column,))
    return _one_row(repeated, model, column, F.count(F.lit(1)))


def accepted_values_failures(
    df: DataFrame, model: str, column: str, values: tuple[str, ...]
) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values``."""
    outside = (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .select(column)
        .distinct()
    )
    return _one_row(outside, model, column, F.count(F.lit(1)))


def relationship_failures(
    child: DataFrame, model: str, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``.

    The child is first counted per key (partial aggregation collapses a key
    repeated millions of times, such as a long journey's conversion key)
    and only the distinct keys are anti-joined with the parent's keys.
    """
    keys = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    parents = parent.select(F.col(field).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = keys.join(parents, "_k", "left_anti")
    return _one_row(orphans, model, column, F.coalesce(F.sum("_n"), F.lit(0)))


def accepted_range_failures(df: DataFrame, model: str, column: str, min_value: float) -> DataFrame:
    """Rows whose non-NULL ``column`` is below ``min_value``."""
    return _one_row(df, model, column, F.count_if(F.col(column) < F.lit(min_value)))


def unique_combination_failures(df: DataFrame, model: str, columns: tuple[str, ...]) -> DataFrame:
    """Distinct key tuples seen more than once; NULLs equal each other."""
    return _one_row(_repeated(df, columns), model, ",".join(columns), F.count(F.lit(1)))


def check_not_null(models: ModelSource) -> DataFrame:
    return _union(
        [not_null_failures(_model(models, m), m, cols) for m, cols in NOT_NULL_CHECKS.items()]
    )


def check_unique(models: ModelSource) -> DataFrame:
    return _union([unique_failures(_model(models, m), m, c) for m, c in UNIQUE_CHECKS])


def check_accepted_values(models: ModelSource) -> DataFrame:
    return _union(
        [
            accepted_values_failures(_model(models, m), m, c, values)
            for m, c, values in ACCEPTED_VALUES_CHECKS
        ]
    )


def check_relationships(models: ModelSource) -> DataFrame:
    return _union(
        [
            relationship_failures(_model(models, child), child, col, _model(models, parent), field)
            for child, col, parent, field in RELATIONSHIP_CHECKS
        ]
    )


def check_accepted_range(models: ModelSource) -> DataFrame:
    return _union(
        [
            accepted_range_failures(_model(models, m), m, c, low)
            for m, c, low in ACCEPTED_RANGE_CHECKS
        ]
    )


def check_unique_combination(models: ModelSource) -> DataFrame:
    return _union(
        [unique_combination_failures(_model(models, m), m, cols) for m, cols in UNIQUE_COMBINATION_CHECKS]
    )


# Cross-table checks -------------------------------------------------------------


def credit_sums_to_one(credit: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """(conversion, model) pairs whose credits are off 1 by more than ``tolerance``."""
    return (
        credit.groupBy("conversion_session_key", "attribution_model")
        .agg(F.sum("credit").alias("total_credit"))
        .where(F.abs(F.col("total_credit") - F.lit(1.0)) > F.lit(tolerance))
    )


def attributed_revenue_matches(
    credit_facts: DataFrame,
    session_facts: DataFrame,
    models: tuple[str, ...] = ATTRIBUTION_MODELS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Models whose attributed total is off purchase revenue, plus a missing-model flag.

    ``expected`` is the purchase revenue of purchasing sessions, evaluated
    once as a scalar subquery. A NULL comparison gives no row.
    """
    expected = (
        session_facts.where(F.col("has_purchase"))
        .agg(F.sum("purchase_revenue_usd").alias("e"))
        .scalar()
    )
    per_model = (
        credit_facts.groupBy("attribution_model")
        .agg(F.sum("attributed_revenue_usd").alias("actual_value"))
        .select(
            F.col("attribution_model").alias("check_name"),
            F.col("actual_value").cast("double").alias("actual_value"),
            expected.cast("double").alias("expected_value"),
        )
        .where(F.abs(F.col("actual_value") - F.col("expected_value")) > F.lit(tolerance))
    )
    model_count = (
        credit_facts.agg(F.count_distinct("attribution_model").alias("_n"))
        .where(F.col("_n") != len(models))
        .select(
            F.lit("expected_4_models").alias("check_name"),
            F.col("_n").cast("double").alias("actual_value"),
            F.lit(float(len(models))).alias("expected_value"),
        )
    )
    return per_model.unionByName(model_count)


def _tagged(df: DataFrame, tag: str, **values: Column) -> DataFrame:
    return df.select(F.lit(tag).alias("_tag"), *[c.alias(k) for k, c in values.items()])


def session_facts_reconcile(
    session_facts: DataFrame, sessions: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """One row if the session fact lost, added or changed sessions or revenue."""
    rev = F.col("purchase_revenue_usd").cast("double")
    stacked = _tagged(session_facts, "fact", r=rev).unionByName(_tagged(sessions, "src", r=rev))
    fact, src = F.col("_tag") == "fact", F.col("_tag") == "src"
    totals = stacked.agg(
        F.count_if(fact).alias("fact_rows"),
        F.count_if(src).alias("source_rows"),
        F.sum(F.when(fact, F.col("r"))).alias("fact_revenue"),
        F.sum(F.when(src, F.col("r"))).alias("source_revenue"),
    )
    return totals.where(
        (F.col("fact_rows") != F.col("source_rows"))
        | (F.abs(F.col("fact_revenue") - F.col("source_revenue")) > F.lit(tolerance))
    )


def spend_facts_reconcile(
    spend_facts: DataFrame, daily_spend: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """One row if the spend fact lost, added or changed rows or spend (NULL as 0)."""
    spend = F.col("spend").cast("double")
    stacked = _tagged(spend_facts, "fact", s=spend).unionByName(_tagged(daily_spend, "src", s=spend))
    fact, src = F.col("_tag") == "fact", F.col("_tag") == "src"
    totals = stacked.agg(
        F.count_if(fact).alias("fact_rows"),
        F.count_if(src).alias("source_rows"),
        F.coalesce(F.sum(F.when(fact, F.col("s"))), F.lit(0.0)).alias("fact_spend"),
        F.coalesce(F.sum(F.when(src, F.col("s"))), F.lit(0.0)).alias("source_spend"),
    )
    return totals.where(
        (F.col("fact_rows") != F.col("source_rows"))
        | (F.abs(F.col("fact_spend") - F.col("source_spend")) > F.lit(tolerance))
    )


def last_touch_matches_purchases(report: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Channel-days whose last-touch revenue differs from that day's purchase revenue.

    Sessions that start together with a converting session can take its last
    touch, so rows can appear on correct data; the check reports them.
    """
    return report.where(
        F.abs(F.col("purchase_revenue_usd") - F.col("last_touch_revenue_usd")) > F.lit(tolerance)
    ).select("channel_key", "date_day", "purchase_revenue_usd", "last_touch_revenue_usd")


def spine_complete(report: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """One row unless the report has exactly channels x days rows."""
    stacked = (
        report.select(F.lit("r").alias("_tag"))
        .unionByName(channels.select(F.lit("c").alias("_tag")))
        .unionByName(dates.select(F.lit("d").alias("_tag")))
    )
    counts = stacked.agg(
        F.count_if(F.col("_tag") == "r").alias("actual_rows"),
        F.count_if(F.col("_tag") == "c").alias("_channels"),
        F.count_if(F.col("_tag") == "d").alias("_dates"),
    )
    return counts.select(
        "actual_rows", (F.col("_channels") * F.col("_dates")).alias("expected_rows")
    ).where(F.col("actual_rows") != F.col("expected_rows"))


def report_totals(
    report: DataFrame,
    spend_facts: DataFrame,
    session_facts: DataFrame,
    credit_facts: DataFrame,
    tolerance: float = 0.01,
) -> DataFrame:
    """One row if the report's totals differ from the facts' totals.

    Compares spend (NULL as 0), the session count, purchase revenue and each
    model's attributed revenue. Stacks the four inputs with a tag and
    aggregates them in a single pass.
    """
    model_cols = {m: SIMPLE_METRICS[f"{m}_revenue"] for m in ATTRIBUTION_MODELS}
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("long")

    null_s = F.lit(None).cast("string")

    def row(tag, spend=null_d, sessions=null_l, revenue=null_d, model=null_s, credit=null_d, models=None):
        cols = {
            "_tag": F.lit(tag),
            "spend": spend,
            "sessions": sessions,
            "revenue": revenue,
            "model": model,
            "credit": credit,
        }
        for m in ATTRIBUTION_MODELS:
            cols[f"m_{m}"] = (models or {}).get(m, null_d)
        return [c.alias(k) for k, c in cols.items()]

    stacked = (
        report.select(
            *row(
                "report",
                spend=F.col("spend").cast("double"),
                sessions=F.col("sessions").cast("long"),
                revenue=F.col("purchase_revenue_usd").cast("double"),
                models={m: F.col(c).cast("double") for m, c in model_cols.items()},
            )
        )
        .unionByName(spend_facts.select(*row("spend", spend=F.col("spend").cast("double"))))
        .unionByName(
            session_facts.select(
                *row("session", sessions=F.lit(1).cast("long"), revenue=F.col("purchase_revenue_usd").cast("double"))
            )
        )
        .unionByName(
            credit_facts.select(
                *row(
                    "credit",
                    model=F.col("attribution_model"),
                    credit=F.col("attributed_revenue_usd").cast("double"),
                )
            )
        )
    )
    def is_tag(tag: str) -> Column:
        return F.col("_tag") == tag

    totals = stacked.agg(
        F.coalesce(F.sum(F.when(is_tag("report"), F.col("spend"))), F.lit(0.0)).alias("mart_spend"),
        F.coalesce(F.sum(F.when(is_tag("spend"), F.col("spend"))), F.lit(0.0)).alias("source_spend"),
        F.coalesce(F.sum(F.when(is_tag("report"), F.col("sessions"))), F.lit(0).cast("long")).alias(
            "mart_sessions"
        ),
        F.count_if(is_tag("session")).alias("source_sessions"),
        F.sum(F.when(is_tag("report"), F.col("revenue"))).alias("mart_purchase_revenue"),
        F.sum(F.when(is_tag("session"), F.col("revenue"))).alias("source_purchase_revenue"),
        *[F.sum(F.when(is_tag("report"), F.col(f"m_{m}"))).alias(f"_mart_{m}") for m in ATTRIBUTION_MODELS],
        *[
            F.sum(F.when(is_tag("credit") & (F.col("model") == m), F.col("credit"))).alias(f"_src_{m}")
            for m in ATTRIBUTION_MODELS
        ],
    )
    differs = [
        F.abs(F.col("mart_spend") - F.col("source_spend")) > tolerance,
        F.col("mart_sessions") != F.col("source_sessions"),
        F.abs(F.col("mart_purchase_revenue") - F.col("source_purchase_revenue")) > tolerance,
        *[
            F.abs(F.coalesce(F.col(f"_mart_{m}"), F.lit(0.0)) - F.coalesce(F.col(f"_src_{m}"), F.lit(0.0)))
            > tolerance
            for m in ATTRIBUTION_MODELS
        ],
    ]
    any_differs = F.lit(False)
    for cond in differs:
        any_differs = any_differs | F.coalesce(cond, F.lit(False))
    return totals.where(any_differs).select(
        "mart_spend",
        "source_spend",
        "mart_sessions",
        "source_sessions",
        "mart_purchase_revenue",
        "source_purchase_revenue",
    )


# Which model tables each cross-table check reads, in argument order.
CUSTOM_CHECKS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "credit_sums_to_one": (credit_sums_to_one, ("attribution_credit",)),
    "attributed_revenue_matches": (attributed_revenue_matches, ("credit_facts", "session_facts")),
    "session_facts_reconcile": (session_facts_reconcile, ("session_facts", "sessions")),
    "spend_facts_reconcile": (spend_facts_reconcile, ("spend_facts", "channel_daily_spend")),
    "last_touch_matches_purchases": (last_touch_matches_purchases, ("marketing_performance",)),
    "spine_complete": (spine_complete, ("marketing_performance", "channel_dimension", "date_dimension")),
    "report_totals": (
        report_totals,
        ("marketing_performance", "spend_facts", "session_facts", "credit_facts"),
    ),
}

GENERIC_CHECKS: dict[str, Callable[[ModelSource], DataFrame]] = {
    "not_null": check_not_null,
    "unique": check_unique,
    "accepted_values": check_accepted_values,
    "relationships": check_relationships,
    "accepted_range": check_accepted_range,
    "unique_combination": check_unique_combination,
}


def custom_check(models: ModelSource, name: str) -> DataFrame:
    fn, inputs = CUSTOM_CHECKS[name]
    return fn(*[_model(models, m) for m in inputs])


def run_checks(models: ModelSource) -> DataFrame:
    """Every check with its failure count: 72 generic rows and 7 cross-table rows.

    Cross-table rows have NULL model and column, and their failure count is
    the number of rows the check returns. Failures are reported, not raised.
    """
    frames = [
        fn(models).select(F.lit(kind).alias("check"), *CHECK_COLUMNS)
        for kind, fn in GENERIC_CHECKS.items()
    ]
    for name in CUSTOM_CHECKS:
        frames.append(
            custom_check(models, name)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(
                F.lit(name).alias("check"),
                F.lit(None).cast("string").alias("model"),
                F.lit(None).cast("string").alias("column_name"),
                "failures",
            )
        )
    return _union(frames)
