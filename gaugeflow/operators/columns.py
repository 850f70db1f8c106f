"""Column-set operators for tables whose columns vary between producers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns added as missing when a producer does not carry them at all.
FILLED_WHEN_ABSENT = {"p90_flow_cfs": "double"}


def select_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the listed columns that exist, in list order.

    A threshold column that is wholly absent is first added as missing, so
    reports keep their shape when no baseline was joined.
    """
    for name, dtype in FILLED_WHEN_ABSENT.items():
        if name in columns and name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df.select(*[c for c in columns if c in df.columns])


def union_batches(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing on one side are NULL.  Duplicates are kept."""
    if not dfs:
        raise ValueError("nothing to union")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def time_ordered(df: DataFrame, by_site: bool = True) -> DataFrame:
    """Ascending by gauge and instant (or by instant alone), missing values last.

    A global sort: use it only at the output edge, on a result meant to be
    read in order.
    """
    keys = [F.col("site_no").asc_nulls_last()] if by_site else []
    return df.orderBy(*keys, F.col("timestamp_utc").asc_nulls_last())
