"""Incremental maintenance: fold batches of new raw rows into the built tables.

Storage layout under one root folder:

``stage_events/batch=<b>``, ``stage_ad_spend/batch=<b>``
    Append-only staged rows, one folder per batch. Batch ``b`` holds only the
    rows whose key no earlier batch holds, so a repeated delivery adds
    nothing, and rerunning batch ``b`` rewrites its own folder only.
``<table>/v=<b>``
    Copy-on-write versions of derived tables. Batch ``b`` writes a new
    version of each table it changes; unchanged rows are carried over.
``_log/batch=<b>``
    One small record per applied batch naming the current version of every
    table, and how many rows of each raw file have been read. A batch counts as applied once its record exists; after a stop,
    the next run reads the log and resumes with the following batch, and
    folders a stopped run left behind for an unlogged batch are overwritten.

Only the work a batch can affect is recomputed: sessions whose key appears in
the batch's new staged events, and journeys and credit of those sessions'
users (a late, earlier session shifts every later position of its user).
Tables that are aggregates or lookups over those (daily rollups, dimensions,
facts, the report, the checks) are recomputed from the current versions.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from touchline.operators import credit as credit_ops
from touchline.operators import journeys as journey_ops
from touchline.operators import quality, staging, star
from touchline.operators.sessions import channel_daily_sessions, sessionize
from touchline.plans.build import CHECK_RESULTS
from touchline.schemas import ARRIVAL

SESSION_KEY = ("user_pseudo_id", "ga_session_id")
DAY_CHANNEL = ("session_date", "channel")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Iterable[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL (``<=>``), keeping left's key columns."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


@dataclass(frozen=True)
class FileRows:
    """A raw file with its rows read so far, and all its rows."""

    path: str
    read: int
    rows: int


def unread_files(raw: DataFrame, read: dict[str, int]) -> list[FileRows]:
    """The files of a raw table, in delivery order, with the rows that ``read`` says are done.

    ``raw`` carries ``_arrival``; the list has one entry per file.
    """
    place = F.col(ARRIVAL)
    counts = raw.groupBy(place["time"].alias("time"), place["file"].alias("file")).agg(
        (F.max(place["row"]) + 1).alias("rows")
    )
    return [
        FileRows(r["file"], min(read.get(r["file"], 0), r["rows"]), r["rows"])
        for r in counts.orderBy("time", "file").collect()
    ]


def with_batch_number(raw: DataFrame, batches: int, files: list[FileRows] | None = None) -> DataFrame:
    """Number unread rows into ``batches`` consecutive, near-equal batches in delivery order.

    Running offsets of the files give every row a dense position without a
    global sort or a single-partition window over the data.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    files = unread_files(raw, {}) if files is None else files
    *before, unread = accumulate((f.rows - f.read for f in files), initial=0)
    offsets = raw.sparkSession.createDataFrame(
        [(f.path, f.read, offset) for f, offset in zip(files, before)], "_file string, _read long, _offset long"
    )
    row_no = F.col(ARRIVAL)["row"]
    return (
        raw.withColumn("_file", F.col(ARRIVAL)["file"])
        .join(F.broadcast(offsets), "_file")
        .withColumn("_position", F.col("_offset") + row_no - F.col("_read"))
        .where(row_no >= F.col("_read"))
        .withColumn("batch", F.expr(f"CAST(_position * {batches} DIV {max(1, unread)} AS INT)"))
        .drop("_file", "_read", "_offset", "_position")
    )


# Storage -------------------------------------------------------------------


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


# Partition column of the staged stores: a day number (days since 1970-01-01).
DAY = "day"
# Where rows without a timestamp or date are stored; no event is that old.
NO_DAY = -1_000_000
_MICROS_PER_DAY = 86_400_000_000


def micros_day(micros: Column) -> Column:
    """Day number of an epoch-microsecond instant (UTC)."""
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("long")


def event_day() -> Column:
    """Day of a staged event, from its timestamp; repeated copies share it."""
    return micros_day(F.col("event_timestamp"))


def spend_day() -> Column:
    """Day of a staged spend row, from its date."""
    return F.datediff(F.col("spend_date"), F.lit("1970-01-01").cast("date")).cast("long")


@dataclass
class BatchStore:
    """Append-only table with one folder per batch, partitioned by day inside it.

    The day is a function of the row's key (``day``), so every copy of a key
    lands in the same day partition and a batch only needs to read the days
    it touches.
    """

    spark: SparkSession
    path: str
    day: Callable[[], Column]

    def _day_or_none(self) -> Column:
        return F.coalesce(self.day(), F.lit(NO_DAY).cast("long"))

    def batch_path(self, batch: int) -> str:
        return posixpath.join(self.path, f"batch={batch}")

    def read(
        self,
        before: int | None = None,
        upto: int | None = None,
        days: list[int] | None = None,
    ) -> DataFrame | None:
        """Rows of batches ``< before`` or ``<= upto``, of ``days`` only if given.

        Batch and day are partition columns, so both filters prune folders
        instead of reading them. None when nothing is stored.
        """
        df = _read_if_present(self.spark, self.path)
        if df is None:
            return None
        if before is not None:
            df = df.where(F.col("batch") < before)
        if upto is not None:
            df = df.where(F.col("batch") <= upto)
        if days is not None:
            df = df.where(F.col(DAY).isin(days))
        return df.drop("batch", DAY)

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Replace batch ``batch``'s folder with ``df``; return the rows read back.

        The read uses the written schema, so a batch with no new rows (which
        leaves no day folders) reads back as an empty table.
        """
        with_day = df.withColumn(DAY, self._day_or_none())
        with_day.write.mode("overwrite").partitionBy(DAY).parquet(self.batch_path(batch))
        return self.spark.read.schema(with_day.schema).parquet(self.batch_path(batch)).drop(DAY)

    def days_of(self, df: DataFrame) -> list[int]:
        """The distinct days of ``df``'s rows: at most one value per calendar day."""
        return sorted(r[0] for r in df.select(self._day_or_none().alias(DAY)).distinct().collect())


def session_days(
    store: BatchStore, new_events: DataFrame, previous: DataFrame | None, affected: DataFrame
) -> list[int]:
    """Days holding any staged event of the affected sessions.

    Those are the days of the batch's new events plus, for sessions that
    existed before, every day between their previous start and end: all their
    earlier events lie in that span or have no timestamp. Reading only these day partitions keeps
    a batch's work proportional to what it touches, not to the history.
    """
    days = set(store.days_of(new_events))
    if previous is not None:
        spans = (
            previous.join(affected, list(SESSION_KEY), "left_semi")
            .select(
                F.explode(
                    F.sequence(
                        micros_day(F.unix_micros("session_start_ts")),
                        micros_day(F.unix_micros("session_end_ts")),
                    )
                ).alias(DAY)
            )
            .distinct()
        )
        days.update(r[0] for r in spans.collect())
        days.add(NO_DAY)
    return sorted(days)


@dataclass
class BatchLog:
    """Which batches are applied and which version of each table is current."""

    spark: SparkSession
    path: str

    def entries(self) -> dict[int, dict[str, int]]:
        log = _read_if_present(self.spark, self.path)
        if log is None:
            return {}
        # One row per (batch, table): a few dozen rows per applied batch.
        rows = log.collect()
        out: dict[int, dict[str, int]] = {}
        for r in rows:
            out.setdefault(r["batch"], {})[r["table_name"]] = r["version"]
        return out

    def versions_before(self, batch: int) -> dict[str, int]:
        """Current versions as of the last applied batch before ``batch``."""
        entries = self.entries()
        earlier = [b for b in entries if b < batch]
        return entries[max(earlier)] if earlier else {}

    def record(self, batch: int, versions: dict[str, int]) -> None:
        rows = [(name, int(v)) for name, v in sorted(versions.items())]
        (
            self.spark.createDataFrame(rows, "table_name string, version long")
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(posixpath.join(self.path, f"batch={batch}"))
        )


@dataclass
class TableVersions:
    """Copy-on-write versions of the derived tables under one root."""

    spark: SparkSession
    root: str
    current: dict[str, int] = field(default_factory=dict)

    def path(self, name: str, version: int) -> str:
        return posixpath.join(self.root, name, f"v={version}")

    def read(self, name: str) -> DataFrame | None:
        if name not in self.current:
            return None
        return self.spark.read.parquet(self.path(name, self.current[name]))

    def write(self, name: str, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name, version))
        self.current[name] = version
        return self.spark.read.parquet(self.path(name, version))


# Folding one batch ------------------------------------------------------------


def _merge(
    raw: DataFrame,
    store: BatchStore,
    batch: int,
    clean: Callable[[DataFrame], DataFrame],
    stage: Callable[..., DataFrame],
) -> DataFrame:
    # A repeated key has the same day, so only the batch's own days can hold it. They
    # are read off the cleaned rows, before repeats are looked for. The earlier keys then
    # take part in that search, which shuffles the batch just once.
    earlier = store.read(before=batch, days=store.days_of(clean(raw)))
    return store.write(stage(raw, known=earlier), batch)


def merge_events(raw: DataFrame, store: BatchStore, batch: int) -> DataFrame:
    """Stage the raw events whose key no earlier batch holds; return them.

    A key already present keeps its earlier row; a repeated or replayed batch
    therefore writes nothing new.
    """
    return _merge(raw, store, batch, staging.clean_events, staging.stage_events)


def merge_spend(raw: DataFrame, store: BatchStore, batch: int) -> DataFrame:
    """Stage the raw spend rows whose key no earlier batch holds; return them."""
    return _merge(raw, store, batch, staging.clean_ad_spend, staging.stage_ad_spend)


def upsert_sessions(previous: DataFrame | None, staged_all: DataFrame, affected: DataFrame) -> DataFrame:
    """New session table: previous rows minus affected keys, plus those sessions recomputed."""
    recomputed = sessionize(staged_all.join(affected, list(SESSION_KEY), "left_semi"))
    if previous is None:
        return recomputed
    # A join on key names puts the keys first; restore the table's column order.
    kept = previous.join(affected, list(SESSION_KEY), "left_anti").select(*recomputed.columns)
    return kept.unionByName(recomputed)


def changed_days(previous: DataFrame | None, sessions: DataFrame, affected: DataFrame) -> DataFrame:
    """Day and channel of every affected session, as it was and as it is now.

    ``sessions`` is the written new table, so no session is rolled up again for this.
    """
    if previous is None:
        return sessions.select(*DAY_CHANNEL)
    columns = [*SESSION_KEY, *DAY_CHANNEL]
    both = sessions.select(*columns).unionByName(previous.select(*columns))
    return both.join(affected, list(SESSION_KEY), "left_semi").select(*DAY_CHANNEL)


def upsert_credit(
    previous: DataFrame | None, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """New credit table: previous rows of unaffected users plus affected users' journeys re-credited."""
    affected_sessions = sessions.join(users, "user_pseudo_id", "left_semi")
    fresh = credit_ops.attribution_credit(journey_ops.journeys(affected_sessions))
    if previous is None:
        return fresh
    kept = previous.join(users, "user_pseudo_id", "left_anti").select(*fresh.columns)
    return kept.unionByName(fresh)


def upsert_daily_sessions(
    previous: DataFrame | None,
    sessions: DataFrame,
    changed_groups: DataFrame,
) -> DataFrame:
    """New daily session rollup: unaffected (day, channel) rows kept, affected ones recomputed."""
    groups = changed_groups.select(*DAY_CHANNEL).distinct()
    fresh = channel_daily_sessions(null_safe_join(sessions, groups, DAY_CHANNEL, "left_semi"))
    if previous is None:
        return fresh
    return null_safe_join(previous, groups, DAY_CHANNEL, "left_anti").unionByName(fresh)


def upsert_daily_spend(
    previous: DataFrame | None, staged_spend: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """New daily spend rollup: (day, channel) groups touched by new staged rows recomputed."""
    groups = new_rows.select("spend_date", "channel").distinct()
    fresh = star.channel_daily_spend(
        null_safe_join(staged_spend, groups, ("spend_date", "channel"), "left_semi")
    )
    if previous is None:
        return fresh
    return null_safe_join(previous, groups, ("spend_date", "channel"), "left_anti").unionByName(
        fresh
    )


@dataclass
class IncrementalBuild:
    """Folds batches of raw events and spend into every model table under ``root``."""

    spark: SparkSession
    root: str
    channel_groups: DataFrame

    def __post_init__(self) -> None:
        self.events = BatchStore(self.spark, posixpath.join(self.root, "stage_events"), event_day)
        self.spend = BatchStore(self.spark, posixpath.join(self.root, "stage_ad_spend"), spend_day)
        self.log = BatchLog(self.spark, posixpath.join(self.root, "_log"))

    def applied_batches(self) -> list[int]:
        return sorted(self.log.entries())

    def tables(self, batch: int | None = None) -> TableVersions:
        """Table versions as of the last applied batch (or the last before ``batch``)."""
        if batch is None:
            applied = self.applied_batches()
            current = self.log.entries()[applied[-1]] if applied else {}
        else:
            current = self.log.versions_before(batch)
        return TableVersions(self.spark, self.root, dict(current))

    def model(self, name: str) -> DataFrame:
        """A model table as of the last applied batch."""
        applied = self.applied_batches()
        if name == "stage_events":
            return self.events.read(upto=applied[-1])
        if name == "stage_ad_spend":
            return self.spend.read(upto=applied[-1])
        return self.tables().read(name)

    def apply(
        self, batch: int, raw_events: DataFrame, raw_spend: DataFrame, read: dict[str, int] | None = None
    ) -> None:
        """Fold one batch of raw rows in; a batch already applied is skipped.

        ``read`` is logged with the batch: how far each raw file has been read.
        """
        if batch in self.log.entries():
            return
        staging.assert_dates_parse(raw_events, raw_spend)
        versions = self.tables(batch)

        new_events = merge_events(raw_events, self.events, batch)
        new_spend = merge_spend(raw_spend, self.spend, batch)
        staged_events = self.events.read(upto=batch)
        staged_spend = self.spend.read(upto=batch)

        identified = new_events.where(
            F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
        )
        affected = identified.select(*SESSION_KEY).distinct()
        previous_sessions = versions.read("sessions")
        touched = self.events.read(
            upto=batch, days=session_days(self.events, identified, previous_sessions, affected)
        )
        sessions_df = versions.write("sessions", upsert_sessions(previous_sessions, touched, affected), batch)

        users = affected.select("user_pseudo_id").distinct()
        credit = versions.write(
            "attribution_credit",
            upsert_credit(versions.read("attribution_credit"), sessions_df, users),
            batch,
        )

        changed_groups = changed_days(previous_sessions, sessions_df, affected)
        daily_sessions = versions.write(
            "channel_daily_sessions",
            upsert_daily_sessions(versions.read("channel_daily_sessions"), sessions_df, changed_groups),
            batch,
        )
        daily_spend = versions.write(
            "channel_daily_spend",
            upsert_daily_spend(
                versions.read("channel_daily_spend"),
                self.spend.read(upto=batch, days=self.spend.days_of(new_spend)),
                new_spend,
            ),
            batch,
        )

        channels = versions.write(
            "channel_dimension",
            star.channel_dimension(daily_sessions, daily_spend, self.channel_groups),
            batch,
        )
        versions.write("date_dimension", star.date_dimension(daily_sessions, daily_spend), batch)
        session_fact = versions.write("session_facts", star.session_facts(sessions_df, channels), batch)
        spend_fact = versions.write("spend_facts", star.spend_facts(daily_spend, channels), batch)
        versions.write("credit_facts", star.credit_facts(credit, channels), batch)
        versions.write(
            "marketing_performance",
            star.marketing_performance(
                channels,
                star.calendar_days(daily_sessions, daily_spend),
                spend_fact,
                session_fact,
                credit_ops.session_revenue(sessions_df),
            ),
            batch,
        )

        def model(name: str) -> DataFrame:
            if name == "stage_events":
                return staged_events
            if name == "stage_ad_spend":
                return staged_spend
            return versions.read(name)

        versions.write(CHECK_RESULTS, quality.run_checks(model), batch)
        self.log.record(batch, versions.current | (read or {}))

    def run(self, raw_events: DataFrame, raw_spend: DataFrame, batches: int) -> DataFrame:
        """Fold all rows that no earlier run has read, in ``batches`` delivery-order batches.

        The log says how far each raw file was read, so a run after a stop goes
        on behind the last applied batch, and a run over tables that have grown
        reads just the new rows. They are landed once, partitioned by batch, so
        each batch is a pruned read. Returns the final report.
        """
        entries = self.log.entries()
        last = max(entries, default=-1)
        done = entries.get(last, {})
        events = land_batches(raw_events, batches, posixpath.join(self.root, "_incoming_events"), done)
        spend = land_batches(raw_spend, batches, posixpath.join(self.root, "_incoming_spend"), done)
        if events.unread or spend.unread or last < 0:
            for b in range(batches):
                self.apply(last + 1 + b, events(b), spend(b), events.read_after(b) | spend.read_after(b))
        return self.model("marketing_performance")


@dataclass(frozen=True)
class Delivery:
    """Unread rows of a raw table, landed in batches."""

    landed: DataFrame
    files: list[FileRows]
    batches: int

    @property
    def unread(self) -> int:
        return sum(f.rows - f.read for f in self.files)

    def __call__(self, batch: int) -> DataFrame:
        return self.landed.where(F.col("batch") == batch).drop("batch")

    def read_after(self, batch: int) -> dict[str, int]:
        """Rows read of each file once ``batch`` is applied."""
        left = -(-(batch + 1) * self.unread // self.batches)
        read = {}
        for file in self.files:
            taken = min(left, file.rows - file.read)
            read[file.path] = file.read + taken
            left -= taken
        return read


def land_batches(raw: DataFrame, batches: int, path: str, read: dict[str, int] | None = None) -> Delivery:
    """Write the unread rows of ``raw`` numbered into batches, partitioned by batch."""
    files = unread_files(raw, read or {})
    numbered = with_batch_number(raw, batches, files)
    numbered.write.mode("overwrite").partitionBy("batch").parquet(path)
    return Delivery(raw.sparkSession.read.schema(numbered.schema).parquet(path), files, batches)


def merge_event_batches(raw_events: DataFrame, batches: int, root: str) -> DataFrame:
    """Merge raw events batch by batch into a staged events table under ``root``.

    Each batch is cleaned and de-duplicated like ``stage_events``, then only
    keys not already staged are inserted. Returns the staged table after the
    last batch, which equals ``stage_events`` on the whole input.
    """
    spark = raw_events.sparkSession
    store = BatchStore(spark, posixpath.join(root, "stage_events"), event_day)
    incoming = land_batches(raw_events, batches, posixpath.join(root, "_incoming_events"))
    for b in range(batches):
        merge_events(incoming(b), store, b)
    return store.read(upto=batches - 1).select(*staging.STAGED_EVENT_COLUMNS)

