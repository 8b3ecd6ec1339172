"""Structured Streaming versions of staging and the session and spend rollups.

Each job reads raw files as a stream and folds every micro-batch into
tables under ``root`` with ``foreachBatch``, using the same idempotent steps
as the incremental build (``touchline.plans.incremental``):

* new staged rows are the micro-batch's rows whose key no earlier batch
  holds, written to a folder named by the micro-batch id, so a batch that
  Spark replays after a restart rewrites its own folder and nothing else;
* sessions touched by new events, and day-channel groups touched by those
  sessions or by new spend, are recomputed and written as a new version;
* a log records each finished micro-batch and the table versions it left.

Progress (which files each micro-batch read) lives in the stream's
checkpoint under ``root``, the seen keys in the staged tables, so a stop and
restart neither loses nor repeats a row. The default trigger processes
everything available and stops; pass ``trigger`` (for example
``{"processingTime": "1 minute"}``) to keep a stream running.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import staging
from touchline.plans.incremental import (
    SESSION_KEY,
    BatchLog,
    BatchStore,
    TableVersions,
    changed_days,
    event_day,
    merge_events,
    merge_spend,
    session_days,
    spend_day,
    upsert_daily_sessions,
    upsert_daily_spend,
    upsert_sessions,
)
from touchline.schemas import RAW_AD_SPEND, RAW_WEB_EVENTS
from touchline.sources.readers import with_arrival_order

Fold = Callable[[DataFrame, int], None]


def _raw_stream(
    spark: SparkSession, source: str, schema, max_files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_arrival_order(reader.parquet(source))


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw web events read as a stream from Parquet files at ``source`` (a folder or glob)."""
    return _raw_stream(spark, source, RAW_WEB_EVENTS, max_files_per_trigger)


def spend_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw vendor spend read as a stream from Parquet files at ``source``."""
    return _raw_stream(spark, source, RAW_AD_SPEND, max_files_per_trigger)


def run_stream(stream: DataFrame, fold: Fold, root: str, trigger: dict | None = None) -> None:
    """Run ``fold`` on every micro-batch of ``stream`` with a checkpoint under ``root``."""
    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", posixpath.join(root, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def stream_staged_events(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Stage raw events from a stream, dropping keys staged by any earlier micro-batch."""
    store = BatchStore(spark, posixpath.join(root, "stage_events"), event_day)

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_events(batch, store, batch_id)

    run_stream(event_stream(spark, source, max_files_per_trigger), fold, root, trigger)
    staged = store.read()
    if staged is None:
        return spark.createDataFrame([], staging.stage_events(spark.createDataFrame([], RAW_WEB_EVENTS)).schema)
    return staged.select(*staging.STAGED_EVENT_COLUMNS)


def _session_fold(spark: SparkSession, root: str, with_daily: bool) -> Fold:
    store = BatchStore(spark, posixpath.join(root, "stage_events"), event_day)
    log = BatchLog(spark, posixpath.join(root, "_log"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        versions = TableVersions(spark, root, log.versions_before(batch_id))
        new_events = merge_events(batch, store, batch_id)
        identified = new_events.where(
            F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
        )
        affected = identified.select(*SESSION_KEY).distinct()
        previous = versions.read("sessions")
        touched = store.read(
            upto=batch_id, days=session_days(store, identified, previous, affected)
        )
        sessions = versions.write("sessions", upsert_sessions(previous, touched, affected), batch_id)
        if with_daily:
            groups = changed_days(previous, sessions, affected)
            versions.write(
                "channel_daily_sessions",
                upsert_daily_sessions(versions.read("channel_daily_sessions"), sessions, groups),
                batch_id,
            )
        log.record(batch_id, versions.current)

    return fold


def _latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    log = BatchLog(spark, posixpath.join(root, "_log"))
    entries = log.entries()
    if not entries:
        raise ValueError(f"the stream under {root} has not finished a micro-batch yet")
    return TableVersions(spark, root, entries[max(entries)]).read(name)


def stream_sessions(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Maintain the session table from raw events read as a stream."""
    run_stream(
        event_stream(spark, source, max_files_per_trigger),
        _session_fold(spark, root, with_daily=False),
        root,
        trigger,
    )
    return _latest(spark, root, "sessions")


def stream_channel_daily_sessions(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Maintain per day and channel session counts from raw events read as a stream.

    A late event that changes a session's day or first channel moves the
    session between groups: both its old and new group are recomputed.
    """
    run_stream(
        event_stream(spark, source, max_files_per_trigger),
        _session_fold(spark, root, with_daily=True),
        root,
        trigger,
    )
    return _latest(spark, root, "channel_daily_sessions")


def stream_spend_upsert(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Upsert vendor spend arriving as a stream into the day-channel spend table.

    A repeated (day, channel, campaign) report, in any channel case, counts
    once; the first delivered copy is kept.
    """
    store = BatchStore(spark, posixpath.join(root, "stage_ad_spend"), spend_day)
    log = BatchLog(spark, posixpath.join(root, "_log"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        versions = TableVersions(spark, root, log.versions_before(batch_id))
        new_rows = merge_spend(batch, store, batch_id)
        versions.write(
            "channel_daily_spend",
            upsert_daily_spend(
                versions.read("channel_daily_spend"),
                store.read(upto=batch_id, days=store.days_of(new_rows)),
                new_rows,
            ),
            batch_id,
        )
        log.record(batch_id, versions.current)

    run_stream(spend_stream(spark, source, max_files_per_trigger), fold, root, trigger)
    return _latest(spark, root, "channel_daily_spend")
