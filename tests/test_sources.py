"""Daily delivery files, SQL over named frames and type conformance."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import event, events_df
from usagelens.sources.events import MissingBatchError, daily_file_paths, distinct_records, read_daily_files
from usagelens.sources.schemas import ADOPTION
from usagelens.sources.tables import conform, new_run_folder
from usagelens.sources.views import sql_over_views

D = dt.date


def test_daily_files_are_read_with_their_day_and_a_gap_fails(spark):
    root = new_run_folder(spark, "t-daily")
    # Made-up deliveries for the test, one file per day.
    for k, path in enumerate(daily_file_paths(root, "2024-05-05")):
        day = D(2024, 5, 1) + dt.timedelta(days=k)
        rows = events_df(spark, [event(f"{day} 10:00:00", k, 5)]).drop("batch_day")
        rows.coalesce(1).write.parquet(path)
    got = read_daily_files(spark, root, "2024-05-05").select("user_id", "batch_day").collect()
    assert sorted(tuple(r) for r in got) == [(k, D(2024, 5, 1) + dt.timedelta(days=k)) for k in range(5)]
    with pytest.raises(MissingBatchError):
        read_daily_files(spark, root, "2024-05-06")


def test_sql_over_views_binds_parameters(spark):
    frames = {"events": events_df(spark, [event("2024-05-01 10:00:00", 1, 5), event("2024-05-03 10:00:00", 2, 5)])}
    out = sql_over_views(spark, frames, "SELECT user_id FROM events WHERE batch_day >= :day", day=D(2024, 5, 2))
    assert [r[0] for r in out.collect()] == [2]


def test_conform_orders_and_casts_columns(spark):
    df = spark.createDataFrame([(7, 3, "a", D(2024, 5, 1), 9)], "number_of_new_users int, feature_id int, product string, value_date date, number_of_users_use_feature int")
    out = conform(df, ADOPTION.schema)
    assert out.schema == ADOPTION.schema
    assert tuple(out.collect()[0]) == (D(2024, 5, 1), "a", 3, 9, 7)


def test_large_logs_are_dealt_to_more_tasks_than_the_default(spark, monkeypatch):
    rows = events_df(spark, [event("2024-05-01 10:00:00", u) for u in range(40)])
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr("usagelens.sources.events.RECORDS_PER_TASK", 1)
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    try:
        found = distinct_records(rows)
        assert found.rdd.getNumPartitions() == 40
        assert found.count() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
