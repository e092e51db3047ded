"""Daily refresh of the core and mart layers, repeatable for a run date D.

Core tables keep one partition per day.  A run recomputes the days late
data can still change (D-5..D-1; D-12..D-1 for cohorts, whose day-7 return
can arrive a week after first use) and replaces exactly those partitions.
Marts keep one partition per month and are rebuilt for every month the
restated days touch, so a month's last day and late corrections reach them.
Every step computes before it replaces, and running a day twice changes
nothing.  In the daily run, cohorts come from a merged cohort state
(``cohort_state``) so that history is not rescanned every day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date, day_range, month_start
from usagelens.plans import adoption, cohort_state, duckdb_sql as q, retention, upgrades
from usagelens.plans.inputs import Inputs
from usagelens.sources.dimensions import released_features
from usagelens.sources.event_store import EventStore
from usagelens.sources.events import batches_between, require_batches, up_to
from usagelens.sources.schemas import (
    ADOPTION,
    ADOPTION_MART,
    ADOPTION_USER_DAYS,
    COHORTS,
    LAYER_TABLES,
    RETENTION_MART,
    UPGRADE_MART,
    UPGRADE_USER_DAYS,
    UPGRADES,
    LayerTable,
)
from usagelens.sources.tables import (
    create_table,
    new_run_folder,
    read_table,
    replace_days,
    replace_range,
    table_exists,
    table_path,
    write_table,
)

COHORT_DAYS = 12
DAILY_DAYS = 5

MERGED_BATCHES = StructType([StructField("batch_day", DateType())])


def touched_months(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """First days of the first and last month a day range touches."""
    return start.replace(day=1), end.replace(day=1)


class Warehouse:
    """The published layer tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: LayerTable) -> str:
        return table_path(self.root, table)

    def read(self, table: LayerTable) -> DataFrame:
        return read_table(self.spark, self.path(table), table.schema)

    def create_absent(self) -> list[LayerTable]:
        """Create every absent layer table empty; existing ones are untouched."""
        return [t for t in LAYER_TABLES if create_table(self.spark, self.path(t), t)]

    def adopt(self, table: LayerTable, snapshot: DataFrame) -> None:
        """Publish an existing snapshot as the table, unless it already exists."""
        if not table_exists(self.spark, self.path(table)):
            write_table(snapshot, self.path(table), table, mode="errorifexists")

    def replace(self, table: LayerTable, rows: DataFrame, start: dt.date, end: dt.date) -> None:
        replace_range(self.spark, rows, self.path(table), table, start, end)

    def replace_days(self, table: LayerTable, rows: DataFrame, days: list[dt.date]) -> None:
        replace_days(self.spark, rows, self.path(table), table, days)

    @property
    def state_path(self) -> str:
        """Merged day-7 cohort state (see ``cohort_state``)."""
        return f"{self.root}/state/feature_cohorts"

    @property
    def merged_log_path(self) -> str:
        """Batch days already merged into the cohort state."""
        return f"{self.root}/state/merged_batches"


# Core layer -----------------------------------------------------------------


def refresh_retention_cohorts_core(wh: Warehouse, events: DataFrame, feature_releases: DataFrame, as_of) -> None:
    d = as_date(as_of)
    start, end = day_range(d, COHORT_DAYS)
    rows = retention.retention_cohorts(events, feature_releases, d, start, end)
    wh.replace(COHORTS, rows, start, end)


def refresh_retention_cohorts_from_state(wh: Warehouse, events: DataFrame, feature_releases: DataFrame, as_of) -> None:
    """Restate cohorts D-12..D-1 from the merged cohort state instead of all history.

    A merge cannot take records back, so only batches that can no longer change,
    those before D-5, are stored.  The last six are read anew in every run and
    added to what is stored.  Each release calendar has a state of its own: when
    the calendar changes, the next run merges all settled batches again.  The
    result always equals a recomputation from history, which is what a run for
    a date older than the stored batches does.
    """
    d = as_date(as_of)
    start, end = day_range(d, COHORT_DAYS)
    unsettled = d - dt.timedelta(days=DAILY_DAYS)
    calendar = released_features(feature_releases)
    version = calendar.agg(F.bit_xor(F.xxhash64(*calendar.columns))).first()[0] or 0
    state_path, log_path = f"{wh.state_path}/{version:x}", f"{wh.merged_log_path}/{version:x}"

    merged = {r[0] for r in read_table(wh.spark, log_path, MERGED_BATCHES).select("batch_day").distinct().collect()}
    if merged and max(merged) >= unsettled:
        refresh_retention_cohorts_core(wh, events, feature_releases, d)
        return
    settled = events.where(F.col("batch_day") < F.lit(unsettled))
    pending = sorted({r[0] for r in settled.select("batch_day").distinct().collect()} - merged)
    if pending:
        cohort_state.merge_batches(wh.spark, state_path, settled.where(F.col("batch_day").isin(pending)), feature_releases)
        wh.spark.createDataFrame([(b,) for b in pending], MERGED_BATCHES).write.mode("append").parquet(log_path)
    recent = cohort_state.batch_use_days(up_to(events, d).where(F.col("batch_day") >= F.lit(unsettled)), feature_releases)
    state = cohort_state.read_state(wh.spark, state_path, recent)
    rows = cohort_state.cohorts_from_state(state, d).where(F.col("day_zero_dt").between(F.lit(start), F.lit(end)))
    wh.replace(COHORTS, rows, start, end)


def refresh_new_user_adoption_core(wh: Warehouse, events: DataFrame, users: DataFrame, as_of) -> None:
    d = as_date(as_of)
    start, end = day_range(d, DAILY_DAYS)
    wh.replace(ADOPTION, adoption.daily_new_user_adoption(events, users, d, start, end), start, end)


def refresh_release_upgrades_core(
    wh: Warehouse, events: DataFrame, users: DataFrame, product_releases: DataFrame, as_of
) -> None:
    d = as_date(as_of)
    start, end = day_range(d, DAILY_DAYS)
    rows = upgrades.daily_release_upgrades(events, users, product_releases, d, start, end)
    wh.replace(UPGRADES, rows, start, end)


def refresh_adoption_user_days(wh: Warehouse, events: DataFrame, users: DataFrame, as_of) -> None:
    """User-grain daily adoption, from which monthly shares count users once."""
    d = as_date(as_of)
    start, end = day_range(d, DAILY_DAYS)
    wh.replace(ADOPTION_USER_DAYS, adoption.adoption_user_days(events, users, d, start, end), start, end)


def refresh_upgrade_user_days(
    wh: Warehouse, events: DataFrame, users: DataFrame, product_releases: DataFrame, as_of
) -> None:
    """User-grain daily upgrades, from which monthly shares count users once."""
    d = as_date(as_of)
    start, end = day_range(d, DAILY_DAYS)
    wh.replace(UPGRADE_USER_DAYS, upgrades.upgrade_user_days(events, users, product_releases, d, start, end), start, end)


def restated_events(wh: Warehouse, events: DataFrame, as_of) -> DataFrame:
    """Log rows of the event days D-5..D-1, without reading the whole log.

    Batches before D-5 can no longer change.  They are read once, and their rows of
    days that a daily run may still restate are kept by event day.  The last six
    batches come from the log.  A run for a date older than the stored batches takes
    the whole log.
    """
    d = as_date(as_of)
    start, end = day_range(d, DAILY_DAYS)
    store = EventStore(wh.spark, f"{wh.root}/state/open_days")
    if max(store.batches(), default=dt.date.min) >= start:
        return up_to(events, d)
    store.add(events, before=start, first_day=start)
    settled = store.read().where(F.col("event_day").between(F.lit(start), F.lit(end))).drop("event_day")
    return settled.unionByName(batches_between(events, start, d).select(*settled.columns))


def refresh_core_layer(wh: Warehouse, inputs: Inputs, as_of, incremental_cohorts: bool = True) -> None:
    """Restate the three core tables; cohorts come from the merged state by default."""
    events = inputs.usage_events()
    users = inputs.app_users()
    if incremental_cohorts:
        refresh_retention_cohorts_from_state(wh, events, inputs.feature_releases(), as_of)
    else:
        refresh_retention_cohorts_core(wh, events, inputs.feature_releases(), as_of)
    recent = restated_events(wh, events, as_of)
    refresh_new_user_adoption_core(wh, recent, users, as_of)
    refresh_release_upgrades_core(wh, recent, users, inputs.product_releases(), as_of)


# Mart layer -----------------------------------------------------------------


def _in_months(df: DataFrame, col: str, first: dt.date, last: dt.date) -> DataFrame:
    return df.where(month_start(col).between(F.lit(first), F.lit(last)))


def refresh_retention_mart(wh: Warehouse, cohorts: DataFrame, as_of) -> None:
    first, last = touched_months(*day_range(as_of, COHORT_DAYS))
    rates = retention.monthly_retention(_in_months(cohorts, "day_zero_dt", first, last))
    wh.replace(RETENTION_MART, rates, first, last)


def refresh_adoption_mart(wh: Warehouse, daily: DataFrame, as_of) -> None:
    first, last = touched_months(*day_range(as_of, DAILY_DAYS))
    wh.replace(ADOPTION_MART, adoption.adoption_mart(_in_months(daily, "value_date", first, last)), first, last)


def refresh_upgrade_mart(wh: Warehouse, daily: DataFrame, as_of) -> None:
    first, last = touched_months(*day_range(as_of, DAILY_DAYS))
    wh.replace(UPGRADE_MART, upgrades.upgrade_mart(_in_months(daily, "value_date", first, last)), first, last)


def refresh_mart_layer(wh: Warehouse, as_of) -> None:
    refresh_retention_mart(wh, wh.read(COHORTS), as_of)
    refresh_adoption_mart(wh, wh.read(ADOPTION), as_of)
    refresh_upgrade_mart(wh, wh.read(UPGRADES), as_of)


def daily_full_refresh(wh: Warehouse, inputs: Inputs, as_of) -> None:
    """One daily run: check batches, restate core, rebuild touched mart months."""
    d = as_date(as_of)
    require_batches(inputs.usage_events(), d - dt.timedelta(days=DAILY_DAYS), d)
    refresh_core_layer(wh, inputs, d)
    refresh_mart_layer(wh, d)


def _adoption_runs(
    wh: Warehouse, events: DataFrame, users: DataFrame, first_run, last_run
) -> Iterator[tuple[dt.date, dt.date, DataFrame]]:
    """First day, last day and user-grain adoption of every run date, strictly in order.

    Each run sees only batches delivered up to its own date.  The feature-use
    rows of all restated days are reduced once and kept (memory and disk,
    recomputed from the log if an executor is lost), so each run reads that
    bounded window instead of the raw log.
    """
    a, b = as_date(first_run), as_date(last_run)
    window = (
        adoption.feature_use_rows(events)
        .where(
            F.col("value_date").between(F.lit(a - dt.timedelta(days=DAILY_DAYS)), F.lit(b))
            & (F.col("batch_day") <= F.lit(b))
        )
        .distinct()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        for day in run_days(a, b):
            start, end = day_range(day, DAILY_DAYS)
            yield start, end, adoption.adoption_from_facts(window, users, adoption.run_dates(wh.spark, start, end, day))
    finally:
        window.unpersist()


def run_days(first_run: dt.date, last_run: dt.date) -> list[dt.date]:
    return [first_run + dt.timedelta(days=i) for i in range((last_run - first_run).days + 1)]


def backfill_new_user_adoption(wh: Warehouse, events: DataFrame, users: DataFrame, first_run, last_run) -> None:
    """Replay the daily adoption refresh for every run date.

    A failing run stops the backfill; runs already done stay written, and
    replaying the whole backfill gives the same table.  The loop is over run
    dates, a handful of days, never over data.
    """
    for start, end, user_days in _adoption_runs(wh, events, users, first_run, last_run):
        rows = user_days.groupBy("value_date", "product", "feature_id", "number_of_new_users").agg(
            F.count("*").alias("number_of_users_use_feature")
        )
        wh.replace(ADOPTION, rows, start, end)


def refresh_distinct_adoption_mart(
    wh: Warehouse, events: DataFrame, users: DataFrame, first_run, last_run
) -> DataFrame:
    """Bring the user-grain adoption table up to date run by run; return its last month's distinct-user shares."""
    for start, end, user_days in _adoption_runs(wh, events, users, first_run, last_run):
        wh.replace(ADOPTION_USER_DAYS, user_days, start, end)
    _, month = touched_months(*day_range(last_run, 1))
    return adoption.distinct_adoption_mart(_in_months(wh.read(ADOPTION_USER_DAYS), "value_date", month, month))


def refresh_distinct_upgrade_mart(
    wh: Warehouse, events: DataFrame, users: DataFrame, product_releases: DataFrame, first_run, last_run
) -> DataFrame:
    """Bring the user-grain upgrade table up to date run by run; return its last month's distinct-user shares.

    As for adoption, the rows of all restated days are reduced once for all runs.
    """
    a, b = as_date(first_run), as_date(last_run)
    window = (
        upgrades.upgrade_facts(up_to(events, b), "batch_day")
        .where(F.col("event_day").between(F.lit(a - dt.timedelta(days=DAILY_DAYS)), F.lit(b)) & F.col("user_id").isNotNull())
        .distinct()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        for day in run_days(a, b):
            start, end = day_range(day, DAILY_DAYS)
            known = window.where((F.col("batch_day") <= F.lit(day)) & F.col("event_day").between(F.lit(start), F.lit(end)))
            wh.replace(UPGRADE_USER_DAYS, upgrades.user_days(known, users, product_releases), start, end)
    finally:
        window.unpersist()
    _, month = touched_months(*day_range(last_run, 1))
    return upgrades.distinct_upgrade_mart(_in_months(wh.read(UPGRADE_USER_DAYS), "value_date", month, month))


def restated_ranges(as_of) -> dict[LayerTable, tuple[dt.date, dt.date]]:
    """Partition ranges a run for D replaces, per layer table."""
    cohorts = day_range(as_of, COHORT_DAYS)
    daily = day_range(as_of, DAILY_DAYS)
    return {
        COHORTS: cohorts,
        ADOPTION: daily,
        UPGRADES: daily,
        RETENTION_MART: touched_months(*cohorts),
        ADOPTION_MART: touched_months(*daily),
        UPGRADE_MART: touched_months(*daily),
    }


def table_overview(wh: Warehouse, tables: list[LayerTable], as_of) -> DataFrame:
    """Rows per restated partition of the named tables: what a run wrote.

    Filters on the partition column, so only the restated folders are read.
    """
    ranges = restated_ranges(as_of)
    frames = [
        wh.read(t)
        .where(F.col(t.partition).between(F.lit(ranges[t][0]), F.lit(ranges[t][1])))
        .groupBy(F.col(t.partition).alias("partition_value"))
        .agg(F.count("*").alias("rows"))
        .select(F.lit(t.qualified_name).alias("table_name"), "partition_value", "rows")
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def layer_columns(wh: Warehouse) -> DataFrame:
    """One row per column of the six layer tables, as a plain read of their folders finds them."""
    rows = [
        (t.layer, t.name, f.name, f.dataType.simpleString(), f.name == t.partition)
        for t in LAYER_TABLES
        for f in wh.spark.read.parquet(wh.path(t)).schema.fields
    ]
    return wh.spark.createDataFrame(
        rows, "layer string, table_name string, column_name string, data_type string, is_partition boolean"
    )


# Runners over a data folder -------------------------------------------------
#
# A runner starts a warehouse in a fresh folder under the session's shared
# scratch folder, adopts the core tables stored in ``data_dir`` as the tables
# earlier runs published, runs the job and returns the resulting table.


def published_warehouse(spark: SparkSession, data_dir: str, *tables: LayerTable) -> tuple[Warehouse, Inputs]:
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    i = Inputs(spark, data_dir)
    snapshots = {
        COHORTS: i.core_feature_cohorts,
        ADOPTION: i.core_new_user_adoption,
        UPGRADES: i.core_release_upgrades,
    }
    for t in tables:
        wh.adopt(t, snapshots[t]())
    return wh, i


def run_refresh_retention_cohorts_core(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir, COHORTS)
    refresh_retention_cohorts_core(wh, i.usage_events(), i.feature_releases(), as_of)
    return wh.read(COHORTS)


def run_refresh_new_user_adoption_core(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir, ADOPTION)
    refresh_new_user_adoption_core(wh, i.usage_events(), i.app_users(), as_of)
    return wh.read(ADOPTION)


def run_refresh_release_upgrades_core(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir, UPGRADES)
    refresh_release_upgrades_core(wh, i.usage_events(), i.app_users(), i.product_releases(), as_of)
    return wh.read(UPGRADES)


def run_refresh_retention_mart(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir)
    refresh_retention_mart(wh, i.core_feature_cohorts(), as_of)
    return wh.read(RETENTION_MART)


def run_refresh_adoption_mart(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir)
    refresh_adoption_mart(wh, i.core_new_user_adoption(), as_of)
    return wh.read(ADOPTION_MART)


def run_refresh_upgrade_mart(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir)
    refresh_upgrade_mart(wh, i.core_release_upgrades(), as_of)
    return wh.read(UPGRADE_MART)


def run_refresh_core_layer(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir, COHORTS, ADOPTION, UPGRADES)
    refresh_core_layer(wh, i, as_of)
    return table_overview(wh, [COHORTS, ADOPTION, UPGRADES], as_of)


def run_refresh_mart_layer(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, _ = published_warehouse(spark, data_dir, COHORTS, ADOPTION, UPGRADES)
    refresh_mart_layer(wh, as_of)
    return table_overview(wh, [RETENTION_MART, ADOPTION_MART, UPGRADE_MART], as_of)


def run_daily_full_refresh(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir, COHORTS, ADOPTION, UPGRADES)
    daily_full_refresh(wh, i, as_of)
    return table_overview(wh, LAYER_TABLES, as_of)


def run_backfill_run_dates(spark, data_dir, first_run="2024-05-01", last_run=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir, ADOPTION)
    backfill_new_user_adoption(wh, i.usage_events(), i.app_users(), first_run, last_run)
    return wh.read(ADOPTION)


def run_refresh_distinct_adoption_mart(spark, data_dir, first_run="2024-05-01", last_run=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir)
    return refresh_distinct_adoption_mart(wh, i.usage_events(), i.app_users(), first_run, last_run)


def run_refresh_distinct_upgrade_mart(spark, data_dir, first_run="2024-05-01", last_run=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir)
    return refresh_distinct_upgrade_mart(
        wh, i.usage_events(), i.app_users(), i.product_releases(), first_run, last_run
    )


def run_create_layer_tables(spark, data_dir):
    wh, _ = published_warehouse(spark, data_dir, COHORTS, ADOPTION, UPGRADES)
    wh.create_absent()
    return layer_columns(wh)


def run_daily_adoption_user_days_table(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    """The user-grain adoption table after a refresh into an empty warehouse."""
    wh, i = published_warehouse(spark, data_dir)
    refresh_adoption_user_days(wh, i.usage_events(), i.app_users(), as_of)
    return wh.read(ADOPTION_USER_DAYS)


def run_daily_upgrade_user_days_table(spark, data_dir, as_of=DEFAULT_RUN_DATE):
    wh, i = published_warehouse(spark, data_dir)
    refresh_upgrade_user_days(wh, i.usage_events(), i.app_users(), i.product_releases(), as_of)
    return wh.read(UPGRADE_USER_DAYS)


# What the jobs leave behind, in DuckDB SQL, for the default run date --------

_D = as_date(DEFAULT_RUN_DATE)
_C = day_range(_D, COHORT_DAYS)
_R = day_range(_D, DAILY_DAYS)

REFRESH_RETENTION_COHORTS_CORE_SQL = f"""
SELECT * FROM core_feature_cohorts WHERE day_zero_dt NOT BETWEEN {q.d(_C[0])} AND {q.d(_C[1])}
UNION ALL ({retention.RETENTION_COHORTS_SQL})
"""

REFRESH_NEW_USER_ADOPTION_CORE_SQL = f"""
SELECT * FROM core_new_user_adoption WHERE value_date NOT BETWEEN {q.d(_R[0])} AND {q.d(_R[1])}
UNION ALL ({adoption.DAILY_NEW_USER_ADOPTION_SQL})
"""

REFRESH_RELEASE_UPGRADES_CORE_SQL = f"""
SELECT * FROM core_release_upgrades WHERE value_date NOT BETWEEN {q.d(_R[0])} AND {q.d(_R[1])}
UNION ALL ({upgrades.DAILY_RELEASE_UPGRADES_SQL})
"""

REFRESH_RETENTION_MART_SQL = f"""
SELECT * FROM ({retention.MONTHLY_RETENTION_SQL})
WHERE value_date BETWEEN {q.d(_C[0].replace(day=1))} AND {q.d(_C[1].replace(day=1))}
"""

REFRESH_ADOPTION_MART_SQL = f"""
SELECT CAST(date_trunc('month', value_date) AS DATE) AS value_date, product, feature_id,
       sum(number_of_users_use_feature)::DOUBLE / nullif(max(number_of_new_users), 0) AS fraction_of_new_feature_users
FROM core_new_user_adoption
WHERE date_trunc('month', value_date) BETWEEN {q.d(_R[0].replace(day=1))} AND {q.d(_R[1].replace(day=1))}
GROUP BY ALL
"""

REFRESH_UPGRADE_MART_SQL = f"""
SELECT CAST(date_trunc('month', value_date) AS DATE) AS value_date, product, release_id,
       sum(number_of_users_upgraded_version)::DOUBLE / nullif(max(number_of_users), 0)
         AS fraction_of_users_upgraded_version
FROM core_release_upgrades
WHERE date_trunc('month', value_date) BETWEEN {q.d(_R[0].replace(day=1))} AND {q.d(_R[1].replace(day=1))}
GROUP BY ALL
"""

_A, _B = dt.date(2024, 5, 1), _D

_RUNS = f"""days AS (SELECT CAST(unnest(generate_series({q.d(_A - dt.timedelta(days=5))}, {q.d(_B - dt.timedelta(days=1))},
                     INTERVAL 1 DAY)) AS DATE) AS d),
  runs AS (SELECT d, least(CAST(d + 5 AS DATE), {q.d(_B)}) AS run FROM days)"""

_ADOPTION_BY_RUN = f"""{_RUNS},
  u AS (SELECT user_id, {q.iso_date('sign_in_date')} AS s FROM app_users WHERE user_id IS NOT NULL),
  act AS (SELECT DISTINCT {q.EVENT_DAY} AS value_date, product, {q.FEATURE_ID} AS feature_id, user_id, batch_day
          FROM usage_events),
  a AS (SELECT DISTINCT r.d AS value_date, r.run, act.product, act.feature_id, act.user_id
        FROM act JOIN runs r ON act.value_date = r.d AND act.batch_day <= r.run
        WHERE act.feature_id IS NOT NULL AND act.feature_id <> 0 AND act.user_id IS NOT NULL),
  elig AS (SELECT a.* FROM a WHERE EXISTS (
             SELECT 1 FROM u WHERE u.user_id = a.user_id AND u.s < a.run
               AND u.s >= CAST(date_trunc('month', a.value_date) - INTERVAL 1 MONTH AS DATE)
               AND u.s <= last_day(a.value_date))),
  pop AS (SELECT r.d, count(*) AS n FROM runs r JOIN u ON u.s < r.run
            AND u.s >= CAST(date_trunc('month', r.d) - INTERVAL 1 MONTH AS DATE) AND u.s <= last_day(r.d)
          GROUP BY r.d)"""

BACKFILL_RUN_DATES_SQL = f"""
WITH {_ADOPTION_BY_RUN}
SELECT * FROM core_new_user_adoption
WHERE value_date < {q.d(_A - dt.timedelta(days=5))} OR value_date >= {q.d(_B)}
UNION ALL
SELECT e.value_date, e.product, e.feature_id, count(*) AS number_of_users_use_feature, p.n AS number_of_new_users
FROM elig e JOIN pop p ON p.d = e.value_date
GROUP BY e.value_date, e.product, e.feature_id, p.n
"""

_LAST_MONTH = q.d((_B - dt.timedelta(days=1)).replace(day=1))

REFRESH_DISTINCT_ADOPTION_MART_SQL = f"""
WITH {_ADOPTION_BY_RUN}
SELECT {_LAST_MONTH} AS value_date, e.product, e.feature_id,
       count(DISTINCT e.user_id)::DOUBLE / max(p.n) AS fraction_of_new_feature_users
FROM elig e JOIN pop p ON p.d = e.value_date
WHERE date_trunc('month', e.value_date) = {_LAST_MONTH}
GROUP BY e.product, e.feature_id
"""

REFRESH_DISTINCT_UPGRADE_MART_SQL = f"""
WITH {_RUNS}, rw AS ({q.RELEASE_WINDOWS}),
  up AS (SELECT {q.EVENT_DAY} AS day, product, {q.PRODUCT_ID} AS product_id, user_id, batch_day
         FROM usage_events WHERE group_id = 'upgrade' AND user_id IS NOT NULL)
SELECT {_LAST_MONTH} AS value_date, up.product, rw.release_id,
       count(DISTINCT up.user_id)::DOUBLE / nullif((SELECT count(user_id) FROM app_users), 0)
         AS fraction_of_users_upgraded_version
FROM up JOIN runs r ON up.day = r.d AND up.batch_day <= r.run
JOIN rw ON up.product_id = rw.product_id AND up.day BETWEEN rw.release_date AND rw.window_end
WHERE date_trunc('month', up.day) = {_LAST_MONTH}
GROUP BY up.product, rw.release_id
"""
