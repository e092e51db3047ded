"""Keep published daily tables true to the log when records arrive late.

The daily run restates the last five days.  Records can be weeks late, though:
``restate_changed_days`` takes in one batch and restates exactly the days it
changed, and ``audit_daily_core_tables`` finds published days that no longer match
the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date
from usagelens.plans import adoption, duckdb_sql as q, upgrades
from usagelens.plans.inputs import Inputs
from usagelens.plans.refresh import Warehouse, published_warehouse
from usagelens.sources.event_store import EventStore
from usagelens.sources.events import event_day, up_to
from usagelens.sources.schemas import ADOPTION, RECORD_COLUMNS, UPGRADES, USAGE_EVENTS

ITEM_KEY = ["table_name", "value_date", "product", "item_id"]


def daily_items(daily_adoption: DataFrame, daily_upgrades: DataFrame) -> DataFrame:
    """Both daily tables as one: table_name, value_date, product, item_id, users, population."""
    return daily_adoption.select(
        F.lit("core_new_user_adoption").alias("table_name"),
        "value_date",
        "product",
        F.col("feature_id").cast("string").alias("item_id"),
        F.col("number_of_users_use_feature").alias("users"),
        F.col("number_of_new_users").alias("population"),
    ).unionByName(
        daily_upgrades.select(
            F.lit("core_release_upgrades").alias("table_name"),
            "value_date",
            "product",
            F.col("release_id").alias("item_id"),
            F.col("number_of_users_upgraded_version").alias("users"),
            F.col("number_of_users").alias("population"),
        )
    )


def audit_daily_core_tables(
    daily_adoption: DataFrame,
    daily_upgrades: DataFrame,
    events: DataFrame,
    users: DataFrame,
    product_releases: DataFrame,
    as_of: str | dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Published counts before D that differ from a full recomputation, or stand on one side only.

    Both sides are stacked and grouped by their key, so null products meet each
    other and one shuffle does the comparison.
    """
    d = as_date(as_of)
    seen = up_to(events, d)
    first = seen.select(event_day().alias("day")).where(F.col("day") < F.lit(d)).agg(F.min("day")).first()[0] or d
    days = (d, first, d - dt.timedelta(days=1))
    expected = daily_items(
        adoption.daily_new_user_adoption(seen, users, *days),
        upgrades.daily_release_upgrades(seen, users, product_releases, *days),
    )
    published = daily_items(daily_adoption, daily_upgrades).where(F.col("value_date") < F.lit(d))
    nothing = F.lit(None).cast("long")
    sides = published.select(*ITEM_KEY, F.col("users").alias("published"), nothing.alias("expected")).unionByName(
        expected.select(*ITEM_KEY, nothing.alias("published"), F.col("users").alias("expected"))
    )
    return (
        sides.groupBy(*ITEM_KEY)
        .agg(F.max("published").alias("published_users"), F.max("expected").alias("expected_users"))
        .where(~F.col("published_users").eqNullSafe(F.col("expected_users")))
    )


def changed_days(store: EventStore, batch: DataFrame) -> list[dt.date]:
    """Event days of the batch's records that no stored batch holds.

    Only the folders of the batch's own event days are read.  The lists of days are
    bounded by the calendar.
    """
    days = [r[0] for r in batch.select("event_day").distinct().collect()]
    known = store.read().where(F.col("event_day").isin(days))
    columns = [*RECORD_COLUMNS, "event_day"]
    both = batch.select(*columns, F.lit(False).alias("known")).unionByName(known.select(*columns, F.lit(True).alias("known")))
    new = both.groupBy(*columns).agg(F.bool_or("known").alias("known")).where(~F.col("known"))
    return sorted(r[0] for r in new.select("event_day").distinct().collect())


def restate_changed_days(
    wh: Warehouse, events: DataFrame, users: DataFrame, product_releases: DataFrame, as_of: str | dt.date
) -> list[dt.date]:
    """Take in the batch of day D and restate the days before D that its new records belong to.

    Records taken in stay in the warehouse by event day, so each batch of the log is
    read once.  The batch joins them after the tables are restated: a run that stops
    half-way finds the same changes again, and one that ended finds none.  Returns
    the restated days.
    """
    d = as_date(as_of)
    store = EventStore(wh.spark, f"{wh.root}/state/records_by_day")
    store.add(events, before=d)
    is_batch = F.col("batch_day") == F.lit(d)
    batch = events.where(is_batch).withColumn("event_day", event_day()).where(F.col("event_day") < F.lit(d))
    days = [] if d in store.batches() else changed_days(store, batch)
    if days:
        columns = [f.name for f in USAGE_EVENTS.fields]
        stored = store.read().where(F.col("event_day").isin(days) & (F.col("batch_day") <= F.lit(d)))
        recent = stored.select(*columns).unionByName(batch.where(F.col("event_day").isin(days)).select(*columns))
        wh.replace_days(ADOPTION, adoption.daily_new_user_adoption(recent, users, d, days[0], days[-1]), days)
        wh.replace_days(UPGRADES, upgrades.daily_release_upgrades(recent, users, product_releases, d, days[0], days[-1]), days)
    store.add(events.where(is_batch), before=d + dt.timedelta(days=1))
    return days


def run_audit_daily_core_tables(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    published = i.core_new_user_adoption(), i.core_release_upgrades()
    return audit_daily_core_tables(*published, i.usage_events(), i.app_users(), i.product_releases(), as_of)


def run_restate_changed_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Both daily tables after taking in the batch of ``as_of``."""
    wh, i = published_warehouse(spark, data_dir, ADOPTION, UPGRADES)
    restate_changed_days(wh, i.usage_events(), i.app_users(), i.product_releases(), as_of)
    return daily_items(wh.read(ADOPTION), wh.read(UPGRADES))


# What the jobs return, in DuckDB SQL, for the default run date ---------------

_D = as_date(DEFAULT_RUN_DATE)
_ALL_DAYS = (dt.date(1, 1, 1), _D - dt.timedelta(days=1))


def _items(adoption_rows: str, upgrade_rows: str) -> str:
    return f"""
SELECT 'core_new_user_adoption' AS table_name, value_date, product, CAST(feature_id AS VARCHAR) AS item_id,
       number_of_users_use_feature AS users, number_of_new_users AS population FROM ({adoption_rows}) x
UNION ALL
SELECT 'core_release_upgrades', value_date, product, release_id, number_of_users_upgraded_version, number_of_users
FROM ({upgrade_rows}) y"""


_PUBLISHED = _items("FROM core_new_user_adoption", "FROM core_release_upgrades")
_EXPECTED = _items(adoption.daily_adoption_sql(*_ALL_DAYS), upgrades.daily_upgrades_sql(*_ALL_DAYS))

AUDIT_DAILY_CORE_TABLES_SQL = f"""
WITH p AS ({_PUBLISHED}), e AS ({_EXPECTED})
SELECT coalesce(p.table_name, e.table_name) AS table_name, coalesce(p.value_date, e.value_date) AS value_date,
       coalesce(p.product, e.product) AS product, coalesce(p.item_id, e.item_id) AS item_id,
       p.users AS published_users, e.users AS expected_users
FROM (FROM p WHERE value_date < {q.d(_D)}) p FULL JOIN e
  ON p.table_name = e.table_name AND p.value_date = e.value_date AND p.item_id = e.item_id
 AND p.product IS NOT DISTINCT FROM e.product
WHERE p.users IS DISTINCT FROM e.users
"""

RESTATE_CHANGED_DAYS_SQL = f"""
WITH p AS ({_PUBLISHED}), e AS ({_EXPECTED}),
  arrived AS (SELECT * EXCLUDE (batch_day), min(batch_day) AS first_batch FROM usage_events GROUP BY ALL),
  changed AS (SELECT DISTINCT {q.EVENT_DAY} AS day FROM arrived WHERE first_batch = {q.d(_D)} AND {q.EVENT_DAY} < {q.d(_D)})
SELECT * FROM p WHERE value_date NOT IN (SELECT day FROM changed)
UNION ALL
SELECT * FROM e WHERE value_date IN (SELECT day FROM changed)
"""
