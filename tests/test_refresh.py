"""Range replacement, layer tables and refresh jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck, duck_rows
from tests.helpers import event, events_df, users_df
from usagelens.plans import adoption, refresh, upgrades
from usagelens.plans.inputs import Inputs
from usagelens.sources.events import MissingBatchError, require_batches
from usagelens.sources.schemas import ADOPTION, LAYER_TABLES, RETENTION_MART
from usagelens.sources.tables import new_run_folder, read_table, replace_range, write_table

D = dt.date


def _adoption_rows(spark, rows):
    return spark.createDataFrame(rows, ADOPTION.schema)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_range_swaps_only_the_range_and_empties_withdrawn_days(spark):
    path = new_run_folder(spark, "t-replace")
    before = [
        (D(2024, 5, 1), "a", 1, 5, 10),
        (D(2024, 5, 2), "a", 1, 6, 10),
        (D(2024, 5, 3), "a", 1, 7, 10),
        (D(2024, 5, 4), "a", 1, 8, 10),
    ]
    write_table(_adoption_rows(spark, before), path, ADOPTION)
    new = [(D(2024, 5, 2), "a", 1, 60, 11), (D(2024, 5, 9), "a", 1, 99, 11)]
    replace_range(spark, _adoption_rows(spark, new), path, ADOPTION, D(2024, 5, 2), D(2024, 5, 3))
    after = _sorted(read_table(spark, path, ADOPTION.schema))
    assert after == [
        (D(2024, 5, 1), "a", 1, 5, 10),
        (D(2024, 5, 2), "a", 1, 60, 11),
        (D(2024, 5, 4), "a", 1, 8, 10),
    ]
    # Repeating the same replacement changes nothing.
    replace_range(spark, _adoption_rows(spark, new), path, ADOPTION, D(2024, 5, 2), D(2024, 5, 3))
    assert _sorted(read_table(spark, path, ADOPTION.schema)) == after


def test_failed_computation_leaves_the_table_unchanged(spark):
    path = new_run_folder(spark, "t-fail")
    rows = [(D(2024, 5, 2), "a", 1, 6, 10)]
    write_table(_adoption_rows(spark, rows), path, ADOPTION)
    broken = _adoption_rows(spark, rows).withColumn(
        "number_of_users_use_feature", F.raise_error(F.lit("boom")).cast("long")
    )
    with pytest.raises(Exception):
        replace_range(spark, broken, path, ADOPTION, D(2024, 5, 1), D(2024, 5, 5))
    assert _sorted(read_table(spark, path, ADOPTION.schema)) == rows


def test_absent_table_reads_empty_and_creation_leaves_existing_tables(spark):
    wh = refresh.Warehouse(spark, new_run_folder(spark, "t-wh"))
    assert wh.read(RETENTION_MART).count() == 0
    assert wh.read(RETENTION_MART).schema == RETENTION_MART.schema
    wh.adopt(ADOPTION, _adoption_rows(spark, [(D(2024, 5, 2), "a", 1, 6, 10)]))
    created = wh.create_absent()
    assert ADOPTION not in created and len(created) == len(LAYER_TABLES) - 1
    assert wh.read(ADOPTION).count() == 1
    assert wh.create_absent() == []


def test_missing_batch_fails_before_any_write(spark):
    rows = [event("2024-05-30 10:00:00", 1, 5), event("2024-06-01 10:00:00", 1, 5)]
    with pytest.raises(MissingBatchError, match="2024-05-31"):
        require_batches(events_df(spark, rows), D(2024, 5, 30), D(2024, 6, 1))


def test_created_tables_hold_their_schema_on_disk(spark):
    wh = refresh.Warehouse(spark, new_run_folder(spark, "t-schemas"))
    wh.create_absent()
    for table in LAYER_TABLES:
        found = {f.name: f.dataType for f in spark.read.parquet(wh.path(table)).schema.fields}
        assert found == {f.name: f.dataType for f in table.schema.fields}
        assert wh.read(table).count() == 0
    df = refresh.layer_columns(wh)
    assert df.count() == 28
    parts = {(r.table_name, r.column_name) for r in df.where("is_partition").collect()}
    assert ("feature_retention_rate", "day_zero_dt") in parts and len(parts) == 6


def test_daily_refresh_twice_gives_identical_tables(spark):
    path = data_dir("sf0.001")
    wh = refresh.Warehouse(spark, new_run_folder(spark, "t-twice"))
    i = Inputs(spark, path)
    wh.adopt(ADOPTION, i.core_new_user_adoption())
    refresh.refresh_new_user_adoption_core(wh, i.usage_events(), i.app_users(), "2024-06-01")
    first = _sorted(wh.read(ADOPTION))
    refresh.refresh_new_user_adoption_core(wh, i.usage_events(), i.app_users(), "2024-06-01")
    assert _sorted(wh.read(ADOPTION)) == first


CASES = [
    (refresh.run_refresh_retention_cohorts_core, refresh.REFRESH_RETENTION_COHORTS_CORE_SQL),
    (refresh.run_refresh_new_user_adoption_core, refresh.REFRESH_NEW_USER_ADOPTION_CORE_SQL),
    (refresh.run_refresh_release_upgrades_core, refresh.REFRESH_RELEASE_UPGRADES_CORE_SQL),
    (refresh.run_refresh_retention_mart, refresh.REFRESH_RETENTION_MART_SQL),
    (refresh.run_refresh_adoption_mart, refresh.REFRESH_ADOPTION_MART_SQL),
    (refresh.run_refresh_upgrade_mart, refresh.REFRESH_UPGRADE_MART_SQL),
    (refresh.run_daily_adoption_user_days_table, adoption.DAILY_ADOPTION_USER_DAYS_SQL),
    (refresh.run_daily_upgrade_user_days_table, upgrades.DAILY_UPGRADE_USER_DAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_refresh_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck_rows(duck(path), sql))


def test_backfill_matches_replayed_runs(spark):
    path = data_dir("sf0.001")
    got = refresh.run_backfill_run_dates(spark, path, "2024-05-25", "2024-06-01")
    sql = refresh.BACKFILL_RUN_DATES_SQL.replace("2024-04-26", "2024-05-20").replace(
        "2024-05-01", "2024-05-25"
    )
    assert_same_rows(got, duck_rows(duck(path), sql))


@pytest.mark.parametrize(
    "job,sql",
    [
        (refresh.run_refresh_distinct_adoption_mart, refresh.REFRESH_DISTINCT_ADOPTION_MART_SQL),
        (refresh.run_refresh_distinct_upgrade_mart, refresh.REFRESH_DISTINCT_UPGRADE_MART_SQL),
    ],
)
def test_distinct_user_shares_match_replayed_runs(spark, job, sql):
    path = data_dir("odd")
    sql = sql.replace("2024-04-26", "2024-05-24")
    assert_same_rows(job(spark, path, "2024-05-29", "2024-06-01"), duck_rows(duck(path), sql))


def test_a_month_of_stored_user_days_counts_each_user_once(spark):
    wh = refresh.Warehouse(spark, new_run_folder(spark, "t-distinct"))
    users = users_df(spark, [(1, "2024-05-01", "ann"), (2, "2024-05-02", "bo")])
    # Made-up use of one feature: user 1 on two days.
    events = events_df(spark, [event("2024-05-06 10:00:00", 1, 5), event("2024-05-08 10:00:00", 1, 5)])
    for _ in range(2):  # repeating the run changes nothing
        shares = refresh.refresh_distinct_adoption_mart(wh, events, users, "2024-05-07", "2024-05-10")
        assert _sorted(shares) == [(D(2024, 5, 1), "alpha", 5, 0.5)]


def test_range_coverage_for_days_and_months():
    from usagelens.sources.tables import _covers

    days = {D(2024, 5, 27) + dt.timedelta(days=i) for i in range(5)}
    assert _covers(days, D(2024, 5, 27), D(2024, 5, 31))
    assert not _covers(days - {D(2024, 5, 29)}, D(2024, 5, 27), D(2024, 5, 31))
    months = {D(2024, 4, 1), D(2024, 5, 1)}
    assert _covers(months, D(2024, 4, 1), D(2024, 5, 1))
    assert not _covers({D(2024, 5, 1)}, D(2024, 4, 1), D(2024, 5, 1))
