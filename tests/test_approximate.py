"""Approximate reports against exact answers, and exact top-k against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir, duck, duck_rows
from usagelens.operators.ranking import top_k
from usagelens.plans import activity, upgrades


def _exact_rank_ok(values: list[int], q: float, got: int, tolerance: float = 0.01) -> bool:
    """True when some rank holding ``got`` lies within tolerance*n of ceil(q*n)."""
    s = sorted(values)
    n = len(s)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n + 1e-9


def test_approx_daily_active_users_within_five_percent(spark):
    path = data_dir("sf0.01")
    approx = {(r[0], r[1]): r[2] for r in activity.run_approx_daily_active_users(spark, path).collect()}
    exact = (
        activity.fact_rows(
            activity.Inputs(spark, path).usage_events(),
            "event_day",
            "product_id",
            "user_id",
            extra=F.col("user_id").isNotNull(),
        )
        .groupBy("event_day", "product_id")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for day, pid, n in exact:
        assert abs(approx[(day, pid)] - n) <= 0.05 * n


def test_approx_monthly_feature_users_within_five_percent(spark):
    path = data_dir("odd")
    approx = {tuple(r[:3]): r[3] for r in activity.run_approx_monthly_feature_users(spark, path).collect()}
    sql = """
    SELECT CAST(date_trunc('month', CAST(try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) AS DATE)) AS DATE) AS m,
           event_context['additional']['product']['product_id'] AS p,
           event_context['additional']['product']['feature_id'] AS f, count(DISTINCT user_id) AS n
    FROM usage_events
    WHERE regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}[ T]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d{1,6})?')
      AND try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
      AND user_id IS NOT NULL AND event_context['additional']['product']['product_id'] IS NOT NULL
      AND event_context['additional']['product']['feature_id'] IS NOT NULL
      AND event_context['additional']['product']['feature_id'] <> 0
    GROUP BY ALL
    """
    exact = duck_rows(duck(path), sql)
    assert len(exact) == len(approx)
    for m, p, f, n in exact.itertuples(index=False):
        assert abs(approx[(m, p, f)] - n) <= 0.05 * n


def test_events_per_user_quantiles_have_near_exact_rank(spark):
    path = data_dir("sf0.01")
    per_user = activity.records_per_user(activity.Inputs(spark, path).usage_events()).collect()
    by_product: dict[int, list[int]] = {}
    for pid, _user, records, _days in per_user:
        by_product.setdefault(pid, []).append(records)
    rows = activity.run_approx_events_per_user_quantiles(spark, path).collect()
    assert len(rows) == len(by_product)
    for r in rows:
        values = by_product[r.product_id]
        assert r.users == len(values) and r.max_records == max(values)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _exact_rank_ok(values, q, got)


def test_upgrade_quantiles_have_near_exact_rank(spark):
    path = data_dir("sf0.01")
    i = upgrades.Inputs(spark, path)
    firsts = upgrades.first_upgrades(i.usage_events(), i.product_releases()).collect()
    by_release: dict[tuple, list[int]] = {}
    for r in firsts:
        by_release.setdefault((r.product_id, r.release_id, r.release_date), []).append(r.days)
    rows = upgrades.run_approx_time_to_upgrade_quantiles(spark, path).collect()
    assert len(rows) == len(by_release)
    for r in rows:
        values = by_release[(r.product_id, r.release_id, r.release_date)]
        assert r.users == len(values)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _exact_rank_ok(values, q, got)


def test_top_k_equals_brute_force_with_ties_and_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", u, rnd.randint(0, 20)) for u in range(3000)]
    rows += [(g, u, rnd.randint(0, 5)) for g in ("a", "b", None) for u in range(rnd.randint(1, 15))]
    df = spark.createDataFrame(rows, "g string, u long, v long")
    got = top_k(df, ["g"], [F.col("v").desc(), F.col("u").asc()], k=10, salt_by="u", salts=16)
    got_rows = sorted((r.g or "", r.rank, r.u, r.v) for r in got.collect())
    expected = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        expected += [(g or "", i + 1, m[1], m[2]) for i, m in enumerate(members)]
    assert got_rows == sorted(expected)
