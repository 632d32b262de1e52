"""Plan checks: no row-at-a-time Python UDF, no unpartitioned window over a whole
table, and validity filters pushed into the Parquet scan."""

import re

import pytest

from shelfwise.plans import catalog, lines, proxies, ratings, serving
from tests.conftest import data_dir

JOBS = [ratings.rating_summary, ratings.book_rating_stats, ratings.baseline_improvement,
        ratings.split_sizes, catalog.classify_payloads, catalog.flatten_payload_lists,
        catalog.book_tag_bridge, serving.read_saved_lists, serving.saved_list_pages,
        proxies.extract_endpoints, proxies.fetch_log_stats, lines.rating_line_rejects,
        lines.read_ratings_csv]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_udf_and_no_global_window(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not re.search(r"Window \[.*\], \[\], \[", plan)


def test_validity_filter_reaches_the_scan(spark):
    plan = _plan(ratings.rating_summary(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(book_id), IsNotNull(rating)" in scan
    assert "ReadSchema: struct<user_id:bigint,book_id:bigint,rating:int>" in scan
