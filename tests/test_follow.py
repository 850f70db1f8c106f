"""Following the service: failed windows are asked for again, answered ones never."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

from gaugeflow.streaming import follow


def test_no_window_is_lost_or_asked_for_in_vain(spark, tmp_path):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "fake_service.py"))
    start, folder, requests = datetime(2025, 11, 29, tzinfo=timezone.utc), str(tmp_path / "followed"), tmp_path / "requests"
    requests.mkdir()

    def run(hours, finish):
        follow.follow_until(spark, folder, start, start + timedelta(hours=hours), finish=finish, pause=timedelta(0),
                            transport="fake_service:fetch_flaky", base_url=str(requests))

    run(2, False)
    assert follow.unanswered(spark, folder) == [("VA", "2025-11-29T01:00", "2025-11-29T02:00")]
    run(4, False)  # Also asks for the failed window again.
    assert follow.unanswered(spark, folder) == [("VA", "2025-11-29T03:00", "2025-11-29T04:00")]
    run(4, True)
    run(4, True)
    asked = Counter(name.split("-")[2][2:5] for name in os.listdir(requests))
    assert asked == {"T00": 1, "T01": 2, "T02": 1, "T03": 2}
    got = sorted((r.window_start_utc.hour, r.timestamp_utc.hour, r.failed_requests)
                 for r in follow.followed_readings(spark, folder).collect())
    assert got == [(0, 0, 0), (1, 1, 1), (2, 2, 0), (3, 3, 1)]
