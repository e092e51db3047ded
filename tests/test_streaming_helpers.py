"""Streamed sessions and adoption: late records, replays and heavy accounts."""

from __future__ import annotations

import datetime as dt

from tests.helpers import event, events_df, users_df
from usagelens.plans.activity import session_records, session_stretches, user_sessions
from usagelens.sources.schemas import ADOPTION
from usagelens.sources.tables import new_run_folder, read_table, write_together
from usagelens.streaming import landing, refresh, sessions

D = dt.date
T = dt.datetime


def _sessions(df):
    return sorted((r.user_id, r.product_id, r.session_start, r.session_end, r.records) for r in df.collect())


def test_sessions_join_within_the_gap_and_across_hours(spark):
    # Made-up records for the test.
    times = [
        ("2024-05-01 09:50:00", 1, 7),
        ("2024-05-01 10:20:00", 1, 7),  # exactly 30 minutes later: same session
        ("2024-05-01 10:40:00", 1, 7),
        ("2024-05-01 11:10:01", 1, 7),  # 30 min 1 s later: new session
        ("2024-05-01 09:55:00", 1, 8),  # other product
        ("2024-05-01 23:50:00", 2, 7),  # spans midnight
        ("2024-05-02 00:05:00", 2, 7),
    ]
    df = events_df(spark, [event(t, u, product_id=p) for t, u, p in times])
    assert _sessions(user_sessions(df)) == [
        (1, 7, T(2024, 5, 1, 9, 50), T(2024, 5, 1, 10, 40), 3),
        (1, 7, T(2024, 5, 1, 11, 10, 1), T(2024, 5, 1, 11, 10, 1), 1),
        (1, 8, T(2024, 5, 1, 9, 55), T(2024, 5, 1, 9, 55), 1),
        (2, 7, T(2024, 5, 1, 23, 50), T(2024, 5, 2, 0, 5), 2),
    ]


def test_a_late_record_moves_a_session_to_the_day_before_and_a_replay_adds_nothing(spark):
    landed, stored = new_run_folder(spark, "t-landed"), new_run_folder(spark, "t-stretches")
    # Made-up deliveries for the test.
    first = events_df(spark, [event("2024-05-02 00:05:00", 1), event("2024-05-02 00:50:00", 1)])
    late = events_df(
        spark, [event("2024-05-01 23:50:00", 1, batch=D(2024, 5, 3)), event("2024-05-02 00:25:00", 1, batch=D(2024, 5, 3))]
    )
    for epoch, batch in enumerate([first, late]):
        landing.land_batch(spark, batch, epoch, landed)
        sessions.store_stretches(spark, landed, epoch, stored)
    expected = [(1, 1, T(2024, 5, 1, 23, 50), T(2024, 5, 2, 0, 50), 4)]
    assert _sessions(sessions.read_sessions(spark, stored)) == expected
    landing.land_batch(spark, late, 1, landed)
    sessions.store_stretches(spark, landed, 1, stored)
    assert _sessions(sessions.read_sessions(spark, stored)) == expected


def test_a_heavy_account_is_combined_to_one_row_per_half_hour(spark):
    # Made-up account that sends a record every second for two hours.
    start = T(2024, 5, 1, 8)
    df = events_df(spark, [event(str(start + dt.timedelta(seconds=i)), 1) for i in range(7200)])
    assert session_stretches(session_records(df)).count() == 4
    assert _sessions(user_sessions(df)) == [(1, 1, start, start + dt.timedelta(seconds=7199), 7200)]


def test_each_batch_day_restates_its_own_five_days(spark):
    landed, table = new_run_folder(spark, "t-landed"), new_run_folder(spark, "t-adoption")
    users = users_df(spark, [(1, "2024-05-01", "ann"), (2, "2024-05-10", "bo")])
    # Made-up deliveries for the test: the second brings a late record of user 2.
    batches = [
        events_df(spark, [event("2024-05-09 10:00:00", 1, 5, batch=D(2024, 5, 10))]),
        events_df(spark, [event("2024-05-09 11:00:00", 2, 5, batch=D(2024, 5, 12))]),
    ]
    seen = []
    for epoch, (batch, day) in enumerate(zip(batches, [D(2024, 5, 10), D(2024, 5, 12)])):
        landing.land_batch(spark, batch, epoch, landed)
        refresh.refresh_adoption_for_batch(spark, landed, day, users, table)
        seen.append([tuple(r) for r in read_table(spark, table, ADOPTION.schema).collect()])
    assert seen == [[(D(2024, 5, 9), "alpha", 5, 1, 1)], [(D(2024, 5, 9), "alpha", 5, 2, 2)]]


def test_batches_that_arrive_together_restate_adoption_as_single_ones_do(spark):
    landed = new_run_folder(spark, "t-landed")
    together, single = new_run_folder(spark, "t-adoption"), new_run_folder(spark, "t-adoption")
    users = users_df(spark, [(1, "2024-05-01", "ann"), (2, "2024-05-10", "bo")])
    days = [D(2024, 5, 10), D(2024, 5, 11), D(2024, 5, 16)]
    # Made-up deliveries for the test: the last brings a record of a day that only the first two restate.
    rows = [
        event("2024-05-09 10:00:00", 1, 5, batch=days[0]),
        event("2024-05-09 11:00:00", 2, 5, batch=days[1]),
        event("2024-05-10 11:00:00", 1, 5, batch=days[2]),
        event("2024-05-12 11:00:00", 2, 5, batch=days[2]),
    ]
    landing.land_batch(spark, events_df(spark, rows), 0, landed)
    refresh.refresh_adoption_for_batches(spark, landed, days, users, together)
    for day in days:
        refresh.refresh_adoption_for_batch(spark, landed, day, users, single)
    got, expected = (sorted(tuple(r) for r in read_table(spark, t, ADOPTION.schema).collect()) for t in (together, single))
    assert got == expected == [(D(2024, 5, 9), "alpha", 5, 2, 2), (D(2024, 5, 12), "alpha", 5, 1, 2)]


def test_late_records_and_replays_keep_window_counts_right_in_few_files(spark):
    landed, table = new_run_folder(spark, "t-landed"), new_run_folder(spark, "t-counts")
    days = [D(2024, 3, 1) + dt.timedelta(days=i) for i in range(40)]
    # Made-up deliveries for the test: the second brings one known and two late users of the first day.
    first = events_df(spark, [event(f"{d} 10:00:00", 1, batch=D(2024, 5, 1)) for d in days])
    late = events_df(
        spark,
        [
            event("2024-03-01 10:00:00", 1, batch=D(2024, 5, 2)),  # re-delivery
            event("2024-03-01 10:20:00", 1, batch=D(2024, 5, 2)),
            event("2024-03-01 10:59:59.5", 2, batch=D(2024, 5, 2)),
            event("2024-03-01 11:00:00", None, batch=D(2024, 5, 2)),
        ],
    )
    for epoch, batch in [(0, first), (1, late), (1, late)]:
        landing.land_batch(spark, batch, epoch, landed)
        refresh.refresh_window_counts(spark, landed, epoch, f"{table}/day", refresh.DAY)
        refresh.refresh_window_counts(spark, landed, epoch, f"{table}/hour", refresh.HOUR)
    counts = {
        name: {r.window_start: (r.active_users, r.records) for r in refresh.read_window_counts(spark, f"{table}/{name}").collect()}
        for name in ("day", "hour")
    }
    rest = {T(d.year, d.month, d.day): (1, 1) for d in days[1:]}
    assert counts["day"] == {T(2024, 3, 1): (2, 4)} | rest
    assert counts["hour"] == {T(2024, 3, 1, 10): (2, 3), T(2024, 3, 1, 11): (0, 1)} | {
        t + dt.timedelta(hours=10): n for t, n in rest.items()
    }
    assert len(spark.read.parquet(f"{table}/day/counts").inputFiles()) <= 8


def test_records_that_share_a_fingerprint_all_land_once(spark):
    landed = new_run_folder(spark, "t-landed")
    # Made-up records for the test: fingerprints skip nulls, so both kinds have the same one.
    row = event("NaT", None, 5)
    before, after = (row[:8] + ((True, *states, None),) + row[9:] for states in (("x", None), (None, "x")))
    landing.land_batch(spark, events_df(spark, [before, before]), 0, landed)
    landing.land_batch(spark, events_df(spark, [after, before, after]), 1, landed)
    rows = landing.read_landed(spark, landed).collect()
    assert len({r.fingerprint for r in rows}) == 1
    assert sorted((r.epoch, r.event_context.prev_state or "") for r in rows) == [(0, "x"), (1, "")]


def test_a_micro_batch_adds_only_its_own_records_to_the_window_counts(spark):
    landed, table = new_run_folder(spark, "t-landed"), new_run_folder(spark, "t-counts")
    # Made-up deliveries for the test: a late record reaches a window that has three records.
    first = events_df(spark, [event(f"2024-05-01 10:0{i}:00", i) for i in range(3)])
    late = events_df(spark, [event("2024-05-01 10:30:00", 1, batch=D(2024, 5, 3))])
    for epoch, batch in enumerate([first, late]):
        landing.land_batch(spark, batch, epoch, landed)
        refresh.refresh_window_counts(spark, landed, epoch, table, refresh.HOUR)
    assert [r.records for r in spark.read.parquet(f"{table}/counts/epoch=1").collect()] == [1]
    assert [(r.active_users, r.records) for r in refresh.read_window_counts(spark, table).collect()] == [(3, 4)]


def test_clean_and_quarantined_records_of_a_micro_batch_are_written_at_once(spark, monkeypatch):
    landed, clean, bad = (new_run_folder(spark, f"t-{name}") for name in ("landed", "clean", "bad"))
    # Made-up records for the test.
    rows = [event("2024-05-01 10:00:00", 1), event("2024-05-01 10:00:00", None), event("NaT", 2), event(None, 3)]
    landing.land_batch(spark, events_df(spark, rows), 0, landed)
    together = []
    monkeypatch.setattr(refresh, "write_together", lambda s, t: (together.append(sorted(t)), write_together(s, t)))
    for _ in range(2):  # the second time as after a restart
        refresh.quarantine_epoch(spark, landed, 0, clean, bad)
    assert together == [sorted([f"{clean}/epoch=0", f"{bad}/epoch=0"])] * 2
    assert [r.user_id for r in spark.read.parquet(clean).collect()] == [1]
    flags = {(r.user_id, r.timestamp_text): (r.bad_timestamp, r.no_user) for r in spark.read.parquet(bad).collect()}
    assert flags == {
        (None, "2024-05-01 10:00:00"): (False, True),
        (2, "NaT"): (True, False),
        (3, None): (True, False),
    }
