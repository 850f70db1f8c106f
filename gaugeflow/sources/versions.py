"""Versioned tables: publish a complete new version, readers take the newest.

Plain Parquet has no transactions, so a table that is read while it is
being replaced is kept as a folder of versions ``<table>/v=<stamp>-<id>``.
A version counts only once Spark's commit has written its ``_SUCCESS``
marker; readers take the newest complete version, so a failed or running
write never disturbs them and a retried job just writes another version.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gaugeflow import session

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    fs, folder, _ = _fs(spark, path)
    fs.mkdirs(folder)


def new_version_path(table_dir: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_dir.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet",
            options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    path = new_version_path(table_dir)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work area and read back.

    For results that a plan uses several times: they are computed once, and a
    lost executor costs at most a re-read.
    """
    path = session.run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended."""
    fs, marker, _ = _fs(spark, f"{path.rstrip('/')}/{SUCCESS}")
    return fs.exists(marker)


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the complete versions, oldest first."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)
            if fs.exists(marker):
                found.append(status.getPath().toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = complete_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame | None:
    """The newest complete version, read by ``schema``; None when there is none."""
    path = current_version(spark, table_dir)
    if path is None:
        return None
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load(path)
