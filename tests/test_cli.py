"""The command-line runner lists and runs jobs."""

import os
import tempfile

from venuescope.__main__ import job_names, main


def test_cli_lists_every_job():
    names = job_names()
    assert "transit_access" in names and "daily_refresh" in names and len(names) >= 78


def test_cli_writes_a_job_result(spark, sf_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="venuescope-cli-"), "routes")
    assert main(["stage_transit_routes", sf_tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
