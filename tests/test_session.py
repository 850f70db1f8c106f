"""Session settings of the jobs."""

from __future__ import annotations

from gaugeflow import session

SPLIT = "spark.sql.files.maxPartitionBytes"


def test_tasks_read_little_at_once_unless_the_session_says_otherwise(spark):
    spark.conf.unset(SPLIT)
    assert session.prepare(spark).conf.get(SPLIT) == session.SCAN_CONF[SPLIT]
    spark.conf.set(SPLIT, "64m")
    assert session.prepare(spark).conf.get(SPLIT) == "64m"
    spark.conf.unset(SPLIT)
    session.prepare(spark)
