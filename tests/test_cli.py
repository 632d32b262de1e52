"""The command-line runner lists the jobs and writes a job's result."""

import os
import tempfile

from shelfwise.__main__ import jobs, main
from tests.conftest import data_dir


def test_jobs_are_listed():
    names = jobs()
    assert {"enrich_catalog", "rating_summary", "fetch_log_stats"} <= set(names)
    assert "train_and_publish_report" not in names


def test_run_writes_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="shelfwise-cli-"), "status")
    main(["status_counts", data_dir("sf0.01"), "--out", out])
    assert spark.read.parquet(out).count() > 0
