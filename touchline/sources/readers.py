"""Readers for the raw inputs, always with their fixed schemas.

Schema inference is never used: the web export has a dynamic parameter list
and the vendor CSV has no declared types, so a fixed schema keeps every run
(and every file) typed the same way and lets Parquet prune nested columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from touchline.schemas import ARRIVAL, CHANNEL_GROUPS, RAW_AD_SPEND, RAW_WEB_EVENTS

_FORMATS = ("parquet", "json", "csv")

# What the CSV reader puts for an empty field, to tell it from a quoted one. Not a legal character in text files.
_MISSING = "\x00"


def _format_of(path: str, fmt: str | None, default: str) -> str:
    if fmt:
        if fmt not in _FORMATS:
            raise ValueError(f"unsupported format {fmt!r}; use one of {_FORMATS}")
        return fmt
    lowered = path.rstrip("/").lower()
    if lowered.endswith((".json", ".jsonl", ".ndjson", ".json.gz", ".jsonl.gz")):
        return "json"
    if lowered.endswith((".csv", ".csv.gz")):
        return "csv"
    if lowered.endswith(".parquet"):
        return "parquet"
    return default


def read_web_events(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    with_arrival: bool = False,
) -> DataFrame:
    """Read raw web events (newline-delimited JSON or Parquet).

    Fields missing from a record are NULL at any depth and fields outside the
    schema are ignored. With ``with_arrival`` a ``_arrival`` column gives each
    row's position in delivery order (Parquet only), which staging uses to keep
    the first delivered copy of a repeated event.
    """
    kind = _format_of(path, fmt, "parquet")
    reader = spark.read.schema(RAW_WEB_EVENTS)
    if kind == "json":
        df = reader.option("mode", "PERMISSIVE").json(path)
    elif kind == "parquet":
        df = reader.parquet(path)
    else:
        raise ValueError("web events are read from JSON or Parquet")
    return with_arrival_order(df) if with_arrival else df


def _typed(column: StructField) -> Column:
    """A CSV column in its own type; fails on a number that cannot be read."""
    text = F.col(column.name)
    if column.dataType == StringType():
        return text
    value = text.try_cast(column.dataType)
    unreadable = value.isNull() & (F.trim(text) != "")
    message = F.concat(F.lit(f"{column.name} is not a number: "), text)
    return F.when(unreadable, F.raise_error(message)).otherwise(value).alias(column.name)


def read_ad_spend(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    with_arrival: bool = False,
) -> DataFrame:
    """Read raw vendor ad spend (CSV with a header, or Parquet).

    In a CSV an empty field is NULL and a quoted one an empty text; a number can only
    be NULL. A number that cannot be read fails the job that reads the rows. ``event_date``
    stays text so that a bad date is caught by the strict parse in staging.
    """
    kind = _format_of(path, fmt, "parquet")
    reader = spark.read.schema(RAW_AD_SPEND)
    if kind == "csv":
        # Columns go by their names in the header, in whatever order they come.
        text = spark.read.option("header", "true").option("nullValue", _MISSING).csv(path)
        df = text.select(*[_typed(f) for f in RAW_AD_SPEND])
    elif kind == "parquet":
        df = reader.parquet(path)
    else:
        df = reader.json(path)
    return with_arrival_order(df) if with_arrival else df


def read_channel_groups(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the channel-to-type reference table."""
    kind = _format_of(path, fmt, "parquet")
    reader = spark.read.schema(CHANNEL_GROUPS)
    if kind == "csv":
        return reader.option("header", "true").csv(path)
    if kind == "json":
        return reader.json(path)
    return reader.parquet(path)


def with_arrival_order(df: DataFrame, by_time: bool = True) -> DataFrame:
    """Add ``_arrival``: a row's position in delivery order, also to a stream.

    Files were delivered in order of their modification time, those of one time by
    name, and rows as they stand in the file. Streams read files in the same order.
    Without ``by_time`` only names count: the files of one write finish in any order.
    All of it comes from Parquet's hidden ``_metadata`` column, so ``df`` must be the
    scan itself.
    """
    time = F.col("_metadata.file_modification_time") if by_time else F.lit(None).cast("timestamp")
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    return df.withColumn(ARRIVAL, F.struct(time.alias("time"), file.alias("file"), row.alias("row")))


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal out an input that arrives in fewer partitions than the cluster has cores.

    A small file with one row group scans as one task; cleaning it (nested
    field reads, regex title casing) would then run on one core. Large inputs
    already split into many partitions and pass through unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        # By place where it is known: dealing rows out in turn sorts each task's raw rows first.
        return df.repartition(target, *([ARRIVAL] if ARRIVAL in df.columns else []))
    return df

