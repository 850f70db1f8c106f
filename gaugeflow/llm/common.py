"""Helpers shared by the corpus operators."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import session
from gaugeflow.session import freed_shuffles
from gaugeflow.sources.tables import table_path

# Rows per Arrow batch: bounds what a Python worker holds when texts are long.
BATCH_ROWS = 1000

# Bits of a table that tells which values may be in a set: 32 MB, whatever the size of the set.
FILTER_BITS = 1 << 28


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the corpus jobs; executors get the package for their Python functions."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    session.ship_package(spark)
    return spark


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Corpus table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def save(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and read it back.

    Cuts the lineage without keeping anything on one executor, so a lost
    executor costs at most a re-read.  ``options`` go to the Parquet writer.
    """
    return _save_in(session.run_dir(df.sparkSession, job), df, **options)


def _save_in(path: str, df: DataFrame, **options: str) -> DataFrame:
    with freed_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that saves as :func:`save` does; the tables it wrote are removed at the end of the block."""
    made = []

    def save_for_now(df: DataFrame) -> DataFrame:
        made.append(session.run_dir(spark, job))
        return _save_in(made[-1], df)

    try:
        yield save_for_now
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Marks(np.ndarray):
    """A table of bits that is sent and stored compressed: the fewer are set, the smaller it is."""

    def __reduce__(self) -> tuple:
        return _unpacked, (zlib.compress(self, 1),)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bit of each value is set; a value's place is its remainder by the number of bits."""
    at = values & values.dtype.type(len(table) * 8 - 1)
    return table[at >> at.dtype.type(3)] >> (at & at.dtype.type(7)).astype(np.uint8) & 1 > 0


def marks(df: DataFrame, place: Column) -> np.ndarray:
    """``FILTER_BITS`` bits, with those at the ``place`` of every row of ``df`` set."""
    at = place + 1
    parts = df.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table.view(Marks)


def may_be_in(ids: DataFrame, column: str) -> Column:
    """Whether the value of ``column`` may be one of ``ids``, a table with a column of that name and type.

    Never false for one that is.  How often it is true for another grows with
    the number of ids (0.4 % at a million), so what passes still needs a join.
    """
    place = F.xxhash64(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    table = ids.sparkSession.sparkContext.broadcast(marks(ids, place))

    @F.pandas_udf("boolean")
    def is_marked(places: pd.Series) -> pd.Series:
        return pd.Series(marked(table.value, places.to_numpy()))

    return is_marked(place)


def without(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not among ``ids``; only rows that may be are moved for the comparison.

    Rows with a NULL there stay.
    """
    maybe = may_be_in(ids, column)
    return df.where(~maybe).unionByName(df.where(maybe).join(ids.select(column), column, "left_anti"))


def numbered(df: DataFrame, job: str, column: str, **options: str) -> DataFrame:
    """``df`` written to shared storage, with its rows numbered 0, 1, ... in ``column``.

    Rows count on in partition order, so a sorted frame is numbered in its
    order.  Only one row count per written file reaches the driver.
    """
    saved = save(df, job, **options)
    place = saved.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = sorted(tuple(r) for r in place.groupBy("_file").agg(F.count("*")).collect())
    before = {name: at - n for (name, n), at in zip(counts, accumulate(n for _, n in counts))}
    if not before:
        return saved.withColumn(column, F.lit(0).cast("long"))
    offsets = F.from_json(F.lit(json.dumps(before)), "map<string,bigint>")
    return place.withColumn(column, F.col("_row") + offsets[F.col("_file")]).drop("_file", "_row")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``fn`` to every non-empty Arrow batch of ``df``, row groups staying where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = fn(batch)
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of a text column, NULL as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
