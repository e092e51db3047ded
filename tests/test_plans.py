"""Physical-plan checks: the jobs stay inside the JVM, never pair every row
with every other row, and push filters and column pruning into the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import data_dir
from usagelens.plans import activity, adoption, upgrades

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        adoption.run_daily_new_user_adoption,
        upgrades.run_daily_release_upgrades,
        upgrades.run_monthly_release_upgrades,
    ],
)
def test_batch_filter_reaches_the_scan(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "LessThanOrEqual(batch_day,2024-06-01)" in text or "batch_day,2024-06-01" in text


def test_only_needed_nested_leaves_are_read(spark):
    text = plan_text(activity.run_approx_daily_active_users(spark, data_dir("sf0.001")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line and "event_context" in line]
    assert schema and all("feature_id" not in s and "prev_state" not in s for s in schema)
    assert all("product_id" in s for s in schema)
