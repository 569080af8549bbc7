"""Hourly counts of a stream of release records."""

from __future__ import annotations

import datetime as dt

from sorted_rows import rows

from vinylgraph.streaming import releases

SCHEMA = "pos bigint, source_file string, record string, fetched_at timestamp"


def test_very_late_records_are_counted(spark, tmp_path):
    # Records made up for the test; those of January land after those of June.
    june, january = dt.datetime(2020, 6, 1, 12, 5), dt.datetime(2020, 1, 1, 8, 30)
    release = '<release id="{}"><title>T</title></release>'
    landings = [
        [(1, "r", release.format(1), june), (2, "r", release.format(2), june)],
        [(3, "r", release.format(1), june), (4, "r", release.format(3), january), (5, "r", "<release", january)],
    ]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for landed in landings:
        spark.createDataFrame(landed, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        releases.await_all(releases.start_arrivals_per_hour(spark, landing, out, checkpoint, {"availableNow": True}))
    got = rows(releases.arrivals_per_hour(spark, out), "window_start", "records", "releases", "malformed")
    assert got == [(january.replace(minute=0), 2, 1, 1), (june.replace(minute=0), 3, 2, 0)]
