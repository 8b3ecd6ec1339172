"""Staging: clean the raw event export and the vendor spend feed.

Both steps are one projection (flatten, read typed params, normalise labels)
followed by a de-duplication on the table's key. The de-duplication keeps the
first delivered copy when rows carry ``_arrival`` (see
``touchline.sources.with_arrival_order``) and otherwise the smallest row by
content, so the survivor never depends on partitioning. Batch staging,
incremental merges and the streaming stage all keep the same survivor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import (
    blank_to_null,
    event_param,
    label_currency_usd,
    null_if_negative,
    parse_compact_date,
    title_case,
)
from touchline.schemas import ARRIVAL, EVENT_KEY, SPEND_KEY

STAGED_EVENT_COLUMNS = (
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_first_touch_timestamp",
    "device_category",
    "device_operating_system",
    "browser",
    "country",
    "city",
    "channel",
    "traffic_source",
    "ga_session_id",
    "ga_session_number",
    "page_location",
    "page_title",
    "engagement_time_msec",
    "discount_code",
    "transaction_id",
    "purchase_revenue",
    "event_value_usd",
    "currency",
)

# Helper column: the hour of an event, counted from 1970.
_HOUR = "_hour"
# Helper column: true for keys that are staged already.
_KNOWN = "_known"

STAGED_SPEND_COLUMNS = ("spend_date", "channel", "campaign", "impressions", "clicks", "spend")


def _carry_arrival(df: DataFrame) -> list[Column]:
    return [F.col(ARRIVAL)] if ARRIVAL in df.columns else []


def clean_events(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flatten and normalise raw events, one output row per input row.

    ``user_pseudo_id`` '' becomes NULL, ``country`` is title-cased, the
    traffic medium becomes ``channel``, eight params are read by key and type,
    and any non-NULL currency label becomes USD (amounts are already USD).
    Raw columns named in ``extra`` are carried along.
    """
    params = F.col("event_params")
    return raw.select(
        F.col("event_date"),
        F.col("event_timestamp"),
        F.col("event_name"),
        blank_to_null("user_pseudo_id").alias("user_pseudo_id"),
        F.col("user_first_touch_timestamp"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("device_operating_system"),
        F.col("device.web_info.browser").alias("browser"),
        title_case(F.col("geo.country")).alias("country"),
        F.col("geo.city").alias("city"),
        F.col("traffic_source.medium").alias("channel"),
        F.col("traffic_source.source").alias("traffic_source"),
        event_param(params, "ga_session_id", "int_value").alias("ga_session_id"),
        event_param(params, "ga_session_number", "int_value").alias("ga_session_number"),
        event_param(params, "page_location", "string_value").alias("page_location"),
        event_param(params, "page_title", "string_value").alias("page_title"),
        event_param(params, "engagement_time_msec", "int_value").alias("engagement_time_msec"),
        event_param(params, "discount_code", "string_value").alias("discount_code"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        event_param(params, "value", "double_value").alias("event_value_usd"),
        label_currency_usd(event_param(params, "currency", "string_value")).alias("currency"),
        *extra,
        *_carry_arrival(raw),
    )


def beside_known(df: DataFrame, known: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    """``df`` with the keys of ``known`` as further rows, so that ``keep_first`` leaves out what they repeat."""
    if known is None:
        return df
    marked = known.select(*keys, F.lit(True).alias(_KNOWN))
    return df.withColumn(_KNOWN, F.lit(False)).unionByName(marked, allowMissingColumns=True)


def keep_first(df: DataFrame, keys: tuple[str, ...] | list[str], columns: tuple[str, ...]) -> DataFrame:
    """One row per ``keys`` (NULLs equal), the earliest delivered or smallest; none for known keys."""
    # Arrival alone decides where it is known, so columns that the caller does
    # not use are neither read nor shuffled.
    order = [ARRIVAL] if ARRIVAL in df.columns else [F.col(c).asc_nulls_last() for c in columns if c not in keys]
    if _KNOWN in df.columns:
        order.insert(0, F.col(_KNOWN).desc())
    window = Window.partitionBy(*keys).orderBy(*order)
    first = df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")
    return first.where(~F.col(_KNOWN)).drop(_KNOWN) if _KNOWN in df.columns else first


def by_session_hour(events: DataFrame) -> DataFrame:
    """Bring the events of one session and hour into one partition, with the hour as a column.

    Copies of an event share both, so they meet without another shuffle. Rows are
    shuffled as they are read: sorting them first to drop repeats early would hold a
    whole input split in memory. Staged tables also lie session by session, so rolling
    them up shuffles little, and a session with very many events still spreads by hour.
    """
    hour = F.floor(F.col("event_timestamp") / F.lit(3_600_000_000))
    return events.withColumn(_HOUR, hour).repartition("user_pseudo_id", "ga_session_id", _HOUR)


def stage_events(raw: DataFrame, extra: tuple[str, ...] = (), known: DataFrame | None = None) -> DataFrame:
    """Clean raw events and keep one row per event key.

    The key is (user_pseudo_id, ga_session_id, event_name, event_timestamp),
    NULL equal to NULL. Anonymous rows stay. Raw columns named in ``extra`` follow
    the staged ones. Events whose key is in ``known`` are left out.
    """
    cols = [*STAGED_EVENT_COLUMNS, *extra]
    rows = beside_known(clean_events(raw, extra), known, EVENT_KEY)
    return keep_first(by_session_hour(rows), (*EVENT_KEY, _HOUR), tuple(cols)).select(*cols)


def clean_ad_spend(raw: DataFrame) -> DataFrame:
    """Parse dates, title-case channels and null out negative spend, per row."""
    return raw.select(
        parse_compact_date("event_date").alias("spend_date"),
        title_case("channel").alias("channel"),
        F.col("campaign"),
        F.col("impressions"),
        F.col("clicks"),
        null_if_negative("spend").alias("spend"),
        *_carry_arrival(raw),
    )


def stage_ad_spend(raw: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Clean vendor spend, then keep one row per (spend_date, channel, campaign).

    Cleaning comes first, so ``paid search`` and ``Paid Search`` reports of the
    same campaign and day collapse into one. ``currency`` is dropped. Rows whose
    key is in ``known`` are left out.
    """
    rows = beside_known(clean_ad_spend(raw), known, SPEND_KEY)
    return keep_first(rows, SPEND_KEY, STAGED_SPEND_COLUMNS).select(*STAGED_SPEND_COLUMNS)


def assert_dates_parse(raw_events: DataFrame, raw_spend: DataFrame) -> None:
    """Fail if any ``event_date`` of either raw table is not ``YYYYMMDD``.

    Runs one small aggregate per table (partial aggregation, one row back to
    the driver) so a build can stop before it replaces any table.
    """
    for name, df in (("web events", raw_events), ("ad spend", raw_spend)):
        bad = (
            df.select("event_date")
            .where(
                F.col("event_date").isNotNull()
                & F.try_to_timestamp(F.col("event_date").cast("string"), F.lit("yyyyMMdd")).isNull()
            )
            .agg(F.count(F.lit(1)).alias("bad"), F.min("event_date").alias("example"))
            .first()
        )
        if bad is not None and bad["bad"]:
            raise ValueError(
                f"{bad['bad']} {name} rows have an unparseable event_date, e.g. {bad['example']!r}"
            )
