"""The command line runs a report and the daily job."""

from __future__ import annotations

from tests.conftest import data_dir
from usagelens.__main__ import main
from usagelens.sources.schemas import ADOPTION
from usagelens.sources.tables import new_run_folder, read_table


def test_daily_command_fills_the_warehouse(spark):
    wh = new_run_folder(spark, "t-cli-daily")
    assert main(["daily", data_dir("sf0.001"), wh, "--as-of", "2024-06-01"]) == 0
    assert read_table(spark, f"{wh}/core/{ADOPTION.name}", ADOPTION.schema).count() > 0
