"""Session settings and the shared work folder.

All instants are UTC.  Jobs that take a ``SparkSession`` call
:func:`prepare` so that timestamp parsing without an offset, the
``TIMESTAMP`` to wall-clock casts and CSV timestamps behave the same on
every cluster.  Adaptive execution settings are left to the cluster.

Intermediate and published tables go under the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage visible to every
executor, so lost executors can be replaced without losing written work.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job needs for correct results; applied to the session the
# caller passes in.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings the plans are designed for: adaptive execution re-plans joins
# (broadcast when a side turns out small), splits skewed join partitions
# and sizes shuffle partitions at run time.  They are Spark's defaults; a
# session built here sets them explicitly, a session passed in keeps its own.
PLAN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# Readings are stored very compactly: 128 MB of them, Spark's default for one
# task, take some 3.6 GB when the task sorts them.  A session that sets its
# own value keeps it.
SCAN_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
}

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to ``spark``, and :data:`SCAN_CONF` where it has no value of its own; returns it."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in SCAN_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of writes in this block are removed as soon as the write is done, not when memory runs low."""
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def build_session(master: str = "local[*]", app_name: str = "gaugeflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job and plan settings; for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {"spark.ui.enabled": "false", **JOB_CONF, **PLAN_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session.  Only a local session without one gets a fresh
    private folder; a cluster without ``spark.checkpoint.dir`` is an error,
    because a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="gaugeflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work area, ``<checkpoint dir>/gaugeflow/<parts>``."""
    root = checkpoint_dir(spark).rstrip("/")
    path = "/".join([root, "gaugeflow", *parts])
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_strip_scheme(path), exist_ok=True)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``; never reused, so retries are harmless."""
    return "/".join([work_dir(spark, job), uuid.uuid4().hex])


def ship_package(spark: SparkSession) -> None:
    """Make ``gaugeflow`` importable on executors (for its Python data source).

    Zips the installed package once per application and adds it with
    ``addPyFile``, the programmatic form of ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_gaugeflow_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="gaugeflow-pkg-"), "gaugeflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._gaugeflow_shipped = True
