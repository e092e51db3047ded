"""Strict parsing of timestamps and dates, calendar helpers and ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from usagelens.functions import day_range, event_time, iso_date, ratio, release_window_end, truncated_ratio, week_start


def test_event_time_accepts_only_the_exact_layout(spark):
    # Made-up texts for the test, several deliberately malformed.
    cases = {
        "2024-03-01 12:48:25.268796": dt.datetime(2024, 3, 1, 12, 48, 25, 268796),
        "2024-03-01T12:48:25": dt.datetime(2024, 3, 1, 12, 48, 25),
        "2024-03-01 12:48:25.1": dt.datetime(2024, 3, 1, 12, 48, 25, 100000),
        "2024-02-29 00:00:00": dt.datetime(2024, 2, 29),
        "2024-02-30 10:00:00": None,
        "2024-03-01 24:00:00": None,
        "2024-03-01 12:48:25.1234567": None,
        "NaT": None,
        "": None,
        "31/05/2024 10:11:12": None,
        "2024-03-01 12:48:25\n": None,
        " 2024-03-01 12:48:25": None,
        "2024-03-01": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", event_time("s").alias("t")).collect()}
    assert got == cases


def test_iso_date_rejects_other_orders_and_impossible_days(spark):
    # Made-up texts for the test, several deliberately malformed.
    cases = {
        "2024-02-29": dt.date(2024, 2, 29),
        "2024-02-30": None,
        "2024/04/05": None,
        "05.04.2024": None,
        "2024-4-5": None,
        "2024-04-05 ": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", iso_date("s").alias("d")).collect()}
    assert got == cases


def test_release_window_clamps_to_month_end(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 31),), (dt.date(2024, 1, 25),), (dt.date(2024, 12, 15),)], "d date"
    )
    got = [r[0] for r in df.select(release_window_end("d")).collect()]
    assert got == [dt.date(2024, 2, 28), dt.date(2024, 2, 24), dt.date(2025, 1, 14)]


def test_week_start_is_monday(spark):
    days = [dt.date(2024, 5, 26) + dt.timedelta(days=i) for i in range(8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2024, 5, 20)] + [dt.date(2024, 5, 27)] * 7


def test_day_range():
    assert day_range("2024-06-01", 5) == (dt.date(2024, 5, 27), dt.date(2024, 5, 31))
    assert day_range("2024-06-01", 12) == (dt.date(2024, 5, 20), dt.date(2024, 5, 31))


def test_ratios_never_fail_on_zero(spark):
    df = spark.createDataFrame([(3, 4), (8, 3), (1, 0), (None, 2)], "a long, b long")
    got = df.select(ratio(F.col("a"), F.col("b")), truncated_ratio(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(0.75, 0.0), (8 / 3, 2.0), (None, None), (None, None)]
