"""Wall times of a zone as moments, around both clock changes."""

from __future__ import annotations

import datetime as dt

from moodcast.functions.time import instant


def test_clock_changes(spark):
    cases = {
        "2024-03-08 09:30:00": "2024-03-08 14:30:00",  # standard time
        "2024-03-10 01:55:00": "2024-03-10 06:55:00",
        "2024-03-10 02:30:00": None,  # skipped
        "2024-03-10 03:00:00": "2024-03-10 07:00:00",
        "2024-07-01 16:00:00": "2024-07-01 20:00:00",  # daylight saving
        "2024-11-03 00:55:00": "2024-11-03 04:55:00",
        "2024-11-03 01:30:00": None,  # shown twice
        "2024-11-03 02:00:00": "2024-11-03 07:00:00",
    }
    walls = spark.createDataFrame([(w,) for w in cases], "w string").selectExpr("w", "cast(w AS timestamp_ntz) AS wall")
    for zone in ("UTC", "Europe/Berlin"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = {r.w: r.micros for r in walls.select("w", instant("wall", "America/New_York").alias("t")).selectExpr("w", "unix_micros(t) AS micros").collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == {w: t and int(dt.datetime.fromisoformat(t + "+00:00").timestamp()) * 1_000_000 for w, t in cases.items()}
