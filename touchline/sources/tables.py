"""Writing and reading the built tables.

Built tables are Parquet folders. Each write fully replaces the table
(``mode("overwrite")``), so a rerun never appends; every built table is a
deterministic function of its inputs, so a rerun after a stop rewrites the
same rows.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.session import ensure_checkpoint_dir


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), name)


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str] | None = None,
) -> str:
    """Replace table ``name`` under ``root`` with the rows of ``df``."""
    path = table_path(root, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table's folder. Only for folders that the caller wrote in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate tables and stream checkpoints.

    It lives under the shared folder the cluster names in
    ``spark.checkpoint.dir``; see ``touchline.session.ensure_checkpoint_dir``.
    """
    root = ensure_checkpoint_dir(spark)
    return table_path(root, f"touchline/{purpose}/{uuid.uuid4().hex}")
