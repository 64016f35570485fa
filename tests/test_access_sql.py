"""Access-log analytics compared with their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from clickscope.plans import access as A
from clickscope.plans import access_sql as S
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (A.ingest, S.ACCESS_LOG_INGEST),
    (A.url_window_counts, S.URL_WINDOW_COUNTS),
    (A.hot_pages_all_rows, S.HOT_PAGES_ALL_ROWS),
    (A.hot_pages, S.HOT_PAGES),
    (A.late_row_classification, S.LATE_ROW_CLASSIFICATION),
    (A.url_hourly_visitors, S.URL_HOURLY_VISITORS),
    (A.top_client_ips, S.TOP_CLIENT_IPS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    assert_same_rows(job(spark, dataset), duckdb_result(dataset, sql))
