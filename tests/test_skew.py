"""A gauge holding most of the store is spread over many tasks by the bucketed series."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gaugeflow import schemas
from gaugeflow.operators import readings as rd

T0 = datetime(2025, 11, 1)
HOT_ROWS = 12 * 24 * 60


def skewed_store(spark):
    rows = [("00099001", "HOT GAUGE", T0 + timedelta(minutes=i), float(i % 50), 37.4, -76.3, i, T0)
            for i in range(HOT_ROWS)]
    rows += [(f"0100000{k}", f"GAUGE {k}", T0 + timedelta(minutes=15 * i), 1.0, 38.0, -78.0, i, T0)
             for k in range(5) for i in range(100)]
    return spark.createDataFrame(rows, schemas.GAUGE_READINGS)


def test_hot_gauge_is_split_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        series_df = rd.delivered_series(skewed_store(spark), co_bucket=True)
        hot = (series_df.filter(F.col("site_no") == "00099001")
               .groupBy(F.spark_partition_id().alias("p")).count().collect())
        total = sum(r["count"] for r in hot)
        assert total == HOT_ROWS
        assert len(hot) >= 4
        assert max(r["count"] for r in hot) / total < 0.5
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
