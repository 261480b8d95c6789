"""The command-line entry runs a job and prints or publishes its result."""

from __future__ import annotations

from spokes.__main__ import job_names, main
from spokes.sources.storage import read_current


def test_job_names_cover_the_reports():
    names = job_names()
    assert {"build_warehouse", "ride_time_by_weekday", "cast_failures", "late_delivery_lag"} <= set(names)
    assert "Sources" not in names


def test_main_publishes_a_report(spark, sf_small, scratch, capsys):
    assert main(["ride_time_by_weekday", sf_small, "--output", f"{scratch}/weekday"], spark=spark) == 0
    assert read_current(spark, f"{scratch}/weekday").count() == 7
    assert main(["revenue_by_year", sf_small, "--rows", "3"], spark=spark) == 0
    assert "revenue" in capsys.readouterr().out
