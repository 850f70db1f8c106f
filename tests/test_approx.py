"""Approximate quantiles are one of the group's values within the promised rank distance."""

from __future__ import annotations

from collections import defaultdict

from gaugeflow.plans import history, store


def within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    positions = [i for i, v in enumerate(values) if v == got]
    return bool(positions) and min(abs(i - q * (n - 1)) for i in positions) <= 1 + 0.01 * n


def test_approx_seasonal_p90(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {tuple(r[:4]): r[4] for r in history.approx_seasonal_p90_job(spark, root).collect()}
    from gaugeflow.operators import baseline as bl
    from gaugeflow.sources.tables import read_table

    groups = defaultdict(list)
    for r in bl.seasonal_values(read_table(spark, root, "daily_flows")).collect():
        groups[(r.site_no, r.site_name, r.north_south, r.day_of_year)].append(r.flow_cfs)
    assert set(got) == set(groups)
    assert all(within_rank(groups[k], 0.9, v) for k, v in got.items())


def test_approx_site_flow_quantiles(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    from gaugeflow.operators import readings as rd
    from gaugeflow.sources.tables import read_table

    values = defaultdict(list)
    for r in rd.delivered_series(read_table(spark, root, "gauge_readings")).filter("flow_cfs IS NOT NULL").collect():
        values[r.site_no].append(r.flow_cfs)
    rows = store.approx_site_flow_quantiles_job(spark, root).collect()
    assert {r.site_no for r in rows} == set(values)
    for r in rows:
        assert r.n_values == len(values[r.site_no])
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            assert within_rank(values[r.site_no], q, got)
