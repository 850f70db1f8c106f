"""Reading the stored tables by name.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads use the
declared schema, so a column is never re-typed by inference and a scan
reads only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
