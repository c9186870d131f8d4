"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerkit.__main__ import main, resolve
from ledgerkit.plans import period_jobs
from tests.conftest import data_dir


def test_resolve_finds_jobs_and_rejects_others():
    assert resolve("period_jobs.year_to_date") is period_jobs.year_to_date
    with pytest.raises(SystemExit):
        resolve("period_jobs")
    with pytest.raises(SystemExit):
        resolve("period_jobs.no_such_job")


def test_main_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerkit-cli-"), "ytd")
    assert main(["period_jobs.year_to_date", data_dir("sf0.001"), "--as-of", "2026-10-15", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["account_sk", "month", "value"]
    assert written.count() == period_jobs.year_to_date(spark, data_dir("sf0.001")).count()
