"""Exact order statistics that never gather a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _holds(rank: Column, first: str, end: str) -> Column:
    """The 0-based ``rank`` falls in ``[first, end)``."""
    return (rank >= F.col(first)) & (rank < F.col(end))


def exact_median_micros(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Per ``keys``, the exact median of an integer microsecond column (mean of the two middle values).

    Two histogram passes instead of one buffer per group: counts per whole
    second locate the second(s) holding the middle ranks, then counts of
    the exact values inside just those seconds (at most a million distinct
    values each) give the middle values.  Both passes are grouped counts,
    partially aggregated before their shuffles; the windows run over the
    histograms, whose size is bounded by distinct seconds and distinct
    values, not by rows.  Returns ``keys`` and ``out`` (in microseconds,
    as a double).
    """
    v = F.col(value)
    rows = df.filter(v.isNotNull()).select(*keys, v.alias("_v"),
                                           F.floor(v / MICROS_PER_SECOND).alias("_s"))
    coarse = rows.groupBy(*keys, "_s").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = (coarse.withColumn("_end", F.sum("_c").over(upto))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
              .withColumn("_begin", F.col("_end") - F.col("_c")))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    wanted = coarse.filter(_holds(lo, "_begin", "_end") | _holds(hi, "_begin", "_end")).select(
        *keys, "_s", "_begin", lo.alias("_lo"), hi.alias("_hi"))
    fine = (rows.join(wanted, [*keys, "_s"]).groupBy(*keys, "_s", "_begin", "_lo", "_hi", "_v")
            .agg(F.count(F.lit(1)).alias("_c")))
    within = (Window.partitionBy(*keys, "_s").orderBy("_v")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fine = fine.withColumn("_end", F.col("_begin") + F.sum("_c").over(within))
    fine = fine.withColumn("_first", F.col("_end") - F.col("_c"))
    return (fine.groupBy(*keys)
            .agg(F.max(F.when(_holds(F.col("_lo"), "_first", "_end"), F.col("_v"))).alias("_a"),
                 F.max(F.when(_holds(F.col("_hi"), "_first", "_end"), F.col("_v"))).alias("_b"))
            .select(*keys, ((F.col("_a") + F.col("_b")) / 2).alias(out)))
