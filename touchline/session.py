"""Spark session defaults for the attribution jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on. UTC makes timestamp_micros and date parsing
# independent of the machine's zone; AQE re-plans joins from runtime sizes
# (so a dimension is broadcast only once its measured size is small) and
# splits skewed shuffle partitions. Sorts and windows hold a partition's rows
# unpacked, at many times their shuffled size, so partitions are kept small.
# So are the parts in which files are read: rolling staged events up into
# sessions sorts all that a task reads.
# A task that writes to a few folders writes them side by side, without a sort.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "touchline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the defaults above.

    ``master`` is only set when given, so on a cluster the launcher's choice
    stands. ``shuffle_partitions`` should follow the data size: roughly the
    shuffled bytes divided by 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.") and key != "spark.sql.ansi.enabled":
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only when that is unset
    (a test or a laptop) is ``fallback`` used, and it is then registered as the
    session's checkpoint folder so that ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not fallback:
        raise ValueError(
            "spark.checkpoint.dir is not set; pass a shared folder as fallback"
        )
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a temporary one on a local master.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; only a
    local session (tests, a laptop) falls back to a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or (
        spark.sparkContext.getCheckpointDir()
    )
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    import tempfile

    return checkpoint_root(spark, tempfile.mkdtemp(prefix="touchline-"))
