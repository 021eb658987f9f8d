"""Queries compared with their DuckDB reference SQL on the sf0.01 tables."""

import pytest

from snapfeed.plans import feeds, payloads, reports, staged, transactions
from tests.compare import assert_same

TABLES = ["feed_requests", "txn_payloads", "roster_payloads", "txn_staged", "txn_snapshot", "roster_defaults"]

CASES = [
    (reports.daily_revenue_by_country, reports.DAILY_REVENUE_BY_COUNTRY_SQL),
    (reports.category_return_rate, reports.CATEGORY_RETURN_RATE_SQL),
    (reports.payment_method_mix, reports.PAYMENT_METHOD_MIX_SQL),
    (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    (reports.user_spend, reports.USER_SPEND_SQL),
    (reports.buyer_cohort_retention, reports.BUYER_COHORT_RETENTION_SQL),
    (reports.preview, reports.PREVIEW_SQL),
    (reports.row_count, reports.ROW_COUNT_SQL),
    (staged.conform_text, staged.CONFORM_TEXT_SQL),
    (staged.conform_boolean, staged.CONFORM_BOOLEAN_SQL),
    (staged.conform_date, staged.CONFORM_DATE_SQL),
    (staged.conform_numeric, staged.CONFORM_NUMERIC_SQL),
    (staged.length_violations, staged.LENGTH_VIOLATIONS_SQL),
    (staged.key_violations, staged.KEY_VIOLATIONS_SQL),
    (staged.null_key_count, staged.NULL_KEY_COUNT_SQL),
    (feeds.feed_status_mix, feeds.FEED_STATUS_MIX_SQL),
    (feeds.payload_arrival_lag, feeds.PAYLOAD_ARRIVAL_LAG_SQL),
    (feeds.request_outcomes_report, feeds.REQUEST_OUTCOMES_SQL),
    (feeds.retry_candidates, feeds.RETRY_CANDIDATES_SQL),
    (payloads.payload_deliveries_dedup, payloads.PAYLOAD_DELIVERIES_DEDUP_SQL),
    (transactions.transaction_table_setup, transactions.TRANSACTION_TABLE_SETUP_SQL),
    (transactions.transaction_quality_check, transactions.TRANSACTION_QUALITY_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), scale)
    assert_same(query(spark, root), root, TABLES, sql)
