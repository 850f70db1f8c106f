"""Plan shape: one shuffle of the store for the snapshot, no Python evaluation, pushed filters, pruned scans."""

from __future__ import annotations

import pytest

from gaugeflow.plans import snapshot, store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_shuffles_the_store_once(spark, data_dir):
    df = snapshot._snapshot(spark, f"{data_dir}/sf0.01")
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    assert "PushedFilters: [IsNotNull(timestamp_utc)]" in df._jdf.queryExecution().explainString(formatted)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert "BatchEvalPython" not in final and "ArrowEvalPython" not in final
    # The store is shuffled once, by (site_no, time bucket); the edge repair reads that shuffle again.
    store_shuffles = [line for line in final.splitlines()
                      if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(store_shuffles) == 1
    assert "ReusedExchange" in final


def test_audits_read_only_needed_columns(spark, data_dir):
    df = store.sentinel_audit_job(spark, f"{data_dir}/sf0.01")
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(formatted)
    assert "ReadSchema: struct<site_no:string,flow_cfs:double>" in explained


def test_detail_page_shares_the_snapshot_shuffle(spark, data_dir):
    df = snapshot.site_detail_job(spark, f"{data_dir}/sf0.01")
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    store_shuffles = [line for line in final.splitlines()
                      if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(store_shuffles) == 1


@pytest.mark.parametrize("job", [store.latest_per_site_job, store.gauge_regions_job, store.local_time_series_job,
                                 store.store_duplicates_job])
def test_readings_are_not_sorted_before_they_are_moved(spark, data_dir, job):
    """A task reads far more rows than it can sort in memory, since readings are stored very compactly."""
    plan = plan_of(job(spark, f"{data_dir}/sf0.01"))
    assert "Exchange" in plan
    assert "Sort" not in plan[plan.rindex("Exchange"):]
