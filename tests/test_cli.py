"""The command-line runner."""

from __future__ import annotations

from gaugeflow import __main__ as cli


def test_runner_writes_output(spark, data_dir, tmp_path):
    out = str(tmp_path / "p90")
    assert cli.main(["seasonal_p90", f"{data_dir}/sf0.01", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
