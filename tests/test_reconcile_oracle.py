"""Spark jobs against the independent SQL formulation, on the test tables."""

from __future__ import annotations

import pytest

from paymatch.plans import reconcile_jobs as jobs
from paymatch.plans import reconcile_sql as sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (jobs.clean_ledger, sql.CLEAN_LEDGER_SQL),
    (jobs.clean_statements, sql.CLEAN_STATEMENTS_SQL),
    (jobs.gateway_lookup, sql.GATEWAY_LOOKUP_SQL),
    (jobs.gateway_backfill, sql.GATEWAY_BACKFILL_SQL),
    (jobs.duplicate_rows, sql.DUPLICATE_ROWS_SQL),
    (jobs.resolve_duplicates, sql.RESOLVE_DUPLICATES_SQL),
    (jobs.rejected_null_keys, sql.REJECTED_NULL_KEYS_SQL),
    (jobs.reconcile_statements, sql.OUTCOME_TABLE_SQL),
    (jobs.reconciliation_headline, sql.HEADLINE_SQL),
    (jobs.status_summary, sql.STATUS_SUMMARY_SQL),
    (jobs.cleaning_summary, sql.CLEANING_SUMMARY_SQL),
    (jobs.cascade_reconciliation, sql.CASCADE_SQL),
    (jobs.reconcile_pair, sql.RECONCILE_PAIR_SQL),
    (jobs.amount_tolerance, sql.AMOUNT_TOLERANCE_SQL),
    (jobs.status_classification, sql.STATUS_CLASSIFICATION_SQL),
    (jobs.matched_transactions, sql.MATCHED_TRANSACTIONS_SQL),
    (jobs.statement_orphans, sql.STATEMENT_ORPHANS_SQL),
    (jobs.ledger_residual, sql.LEDGER_RESIDUAL_SQL),
    (jobs.sequential_cascade, sql.SEQUENTIAL_CASCADE_SQL),
    (jobs.partner_report, sql.PARTNER_REPORT_SQL),
    (jobs.category_totals, sql.CATEGORY_TOTALS_SQL),
    (jobs.ledger_coverage, sql.LEDGER_COVERAGE_SQL),
    (jobs.merchant_summary, sql.MERCHANT_SUMMARY_SQL),
    (jobs.merchant_summary_by_source, sql.MERCHANT_SUMMARY_BY_SOURCE_SQL),
    (jobs.consolidate_results, sql.CONSOLIDATE_SQL),
    (jobs.ledger_view, sql.LEDGER_VIEW_SQL),
    (jobs.statement_view, sql.STATEMENT_VIEW_SQL),
    (jobs.statement_non_success, sql.STATEMENT_NON_SUCCESS_SQL),
    (jobs.ledger_non_success, sql.LEDGER_NON_SUCCESS_SQL),
    (jobs.residual_by_status, sql.RESIDUAL_BY_STATUS_SQL),
    (jobs.union_reconciled, sql.UNION_RECONCILED_SQL),
    (jobs.union_exceptions, sql.UNION_EXCEPTIONS_SQL),
    (jobs.union_ledger_mapped, sql.UNION_LEDGER_MAPPED_SQL),
    (jobs.amount_mismatch_detail, sql.AMOUNT_MISMATCH_DETAIL_SQL),
    (jobs.double_claimed_references, sql.DOUBLE_CLAIMED_SQL),
    (jobs.file_outcome_summary, sql.FILE_OUTCOME_SUMMARY_SQL),
    (jobs.daily_reconciliation_trend, sql.DAILY_TREND_SQL),
    (jobs.unmatched_aging, sql.UNMATCHED_AGING_SQL),
    (jobs.merchant_exception_exposure, sql.MERCHANT_EXPOSURE_SQL),
    (jobs.top_unmatched_merchants, sql.TOP_UNMATCHED_SQL),
    (jobs.repeat_payments, sql.REPEAT_PAYMENTS_SQL),
    (jobs.settlement_variance, sql.SETTLEMENT_VARIANCE_SQL),
    (jobs.statement_unmatched, sql.STATEMENT_UNMATCHED_SQL),
    (jobs.composite_key_residual, sql.COMPOSITE_KEY_RESIDUAL_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder_fixture, job, query):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(job(spark, folder), duck_for(folder), query)
