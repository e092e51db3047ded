"""Landing micro-batches: each record once, across epochs and replays."""

from __future__ import annotations

import datetime as dt
import os

from tests.helpers import event, events_df
from usagelens.sources.tables import new_run_folder
from usagelens.streaming import landing

D = dt.date


def _landed(spark, path):
    return sorted(
        (r.timestamp_text or "", r.user_id, r.product_version, r.first_batch_day)
        for r in landing.landed_flat(spark, path).collect()
    )


def test_each_record_lands_once_across_epochs_and_replays(spark):
    path = new_run_folder(spark, "t-land")
    # Made-up deliveries for the test.
    first = events_df(
        spark,
        [
            event("2024-05-01 10:00:00", 1, 5, batch=D(2024, 5, 1)),
            event("2024-05-01 10:00:00", 1, 5, batch=D(2024, 5, 1)),  # repeat inside the batch
            event("NaT", 2, 5, batch=D(2024, 5, 1)),  # unreadable time: no event day
            event(None, 3, 5, batch=D(2024, 5, 1)),
        ],
    )
    second = events_df(
        spark,
        [
            event("2024-05-01 10:00:00", 1, 5, batch=D(2024, 5, 2)),  # re-delivery
            event("2024-05-01 10:00:00", 1, 5, batch=D(2024, 5, 2), version="1.1"),  # corrected re-send
            event("NaT", 2, 5, batch=D(2024, 5, 2)),  # re-delivery without event day
            event("2024-05-02 08:00:00", 4, 5, batch=D(2024, 5, 2)),
        ],
    )
    landing.land_batch(spark, first, 0, path)
    landing.land_batch(spark, second, 1, path)
    expected = [
        ("", 3, "1.0", D(2024, 5, 1)),
        ("2024-05-01 10:00:00", 1, "1.0", D(2024, 5, 1)),
        ("2024-05-01 10:00:00", 1, "1.1", D(2024, 5, 2)),
        ("2024-05-02 08:00:00", 4, "1.0", D(2024, 5, 2)),
        ("NaT", 2, "1.0", D(2024, 5, 1)),
    ]
    assert _landed(spark, path) == expected
    # Replaying epoch 1 (as after a crash) replaces its own output only.
    landing.land_batch(spark, second, 1, path)
    assert _landed(spark, path) == expected


def test_null_struct_and_struct_of_nulls_are_different_records(spark):
    path = new_run_folder(spark, "t-land-null")
    row = event("2024-05-01 10:00:00", 1, 5, batch=D(2024, 5, 1))
    no_user_context = row[:8] + ((True, None, None, (None, (1, 7, "Team", 3, 5))),) + row[9:]
    nulls_user_context = row[:8] + ((True, None, None, ((None, None, None), (1, 7, "Team", 3, 5))),) + row[9:]
    landing.land_batch(spark, events_df(spark, [no_user_context]), 0, path)
    landing.land_batch(spark, events_df(spark, [nulls_user_context, no_user_context]), 1, path)
    assert landing.read_landed(spark, path).count() == 2


def test_a_micro_batch_of_many_event_days_lands_in_few_files(spark):
    path = new_run_folder(spark, "t-land-days")
    # Made-up delivery with one late record for each of forty days.
    days = [D(2024, 3, 1) + dt.timedelta(days=i) for i in range(40)]
    landing.land_batch(spark, events_df(spark, [event(f"{d} 10:00:00", 1, 5, batch=D(2024, 5, 1)) for d in days]), 0, path)
    landed = landing.read_landed(spark, path)
    assert sorted(r.event_day for r in landed.collect()) == days
    assert len(landed.inputFiles()) <= 8


def test_a_micro_batch_keeps_its_fingerprints_and_the_shared_ones_as_its_only_working_tables(spark):
    path = new_run_folder(spark, "t-land-work")
    # Made-up delivery for the test, sent twice.
    for epoch in range(2):
        landing.land_batch(spark, events_df(spark, [event("2024-05-01 10:00:00", 1, 5)]), epoch, path)
    assert landing.read_landed(spark, path).count() == 1
    assert sorted(f for f in os.listdir(path) if f.startswith("_")) == ["_incoming", "_shared"]
