"""Every job with an SQL statement returns the statement's rows, on clean and odd data."""

from __future__ import annotations

import pytest

from ledgerwise.plans import jobs, statements
from tests.conftest import data_dir, duck_for
from tests.rowcompare import compare_with_sql

PAIRS = {
    "clean_cheque_ledger": statements.CLEAN_CHEQUE_LEDGER,
    "classify_bounce_reasons": statements.CLASSIFIED_CHEQUE_LEDGER,
    "flag_customer_fault": statements.FAULT_FLAGGED_CHEQUE_LEDGER,
    "cheque_totals": statements.CHEQUE_TOTALS,
    "cheque_outstanding": statements.CHEQUE_OUTSTANDING,
    "cheque_bounced_open": statements.CHEQUE_BOUNCED_OPEN,
    "cheque_bounced_ever": statements.CHEQUE_BOUNCED_EVER,
    "cheque_legacy_max": statements.CHEQUE_LEGACY_MAX,
    "cheque_features": statements.CHEQUE_FEATURES,
    "first_cheque_bounced": statements.FIRST_CHEQUE_BOUNCED,
    "bounce_reason_breakdown": statements.BOUNCE_REASON_BREAKDOWN,
    "cheque_tracker_ingest": statements.CHEQUE_TRACKER_INGEST,
    "active_credit_customers": statements.ACTIVE_CREDIT_CUSTOMERS,
    "credit_terms": statements.CREDIT_TERMS,
    "clean_credit_ledger": statements.CLEAN_CREDIT_LEDGER,
    "credit_tracker_ingest": statements.CREDIT_TRACKER_INGEST,
    "credit_bounced_open": statements.CREDIT_BOUNCED_OPEN,
    "credit_outstanding": statements.CREDIT_OUTSTANDING,
    "credit_bounced_ever": statements.CREDIT_BOUNCED_EVER,
    "credit_usage": statements.CREDIT_USAGE,
    "credit_features": statements.CREDIT_FEATURES,
    "credit_accounts_ingest": statements.CREDIT_ACCOUNTS_INGEST,
    "customer_directory": statements.CUSTOMER_DIRECTORY,
    "order_item_facts": statements.ORDER_ITEM_FACTS,
    "order_metrics": statements.ORDER_METRICS,
    "customer_profile": statements.CUSTOMER_PROFILE,
    "exclude_test_accounts": statements.EXCLUDE_TEST_ACCOUNTS,
    "customer_spine": statements.CUSTOMER_SPINE,
    "cheque_usage": statements.CHEQUE_USAGE,
    "deliveries_due": statements.DELIVERIES_DUE,
    "assemble_exposure": statements.ASSEMBLE_EXPOSURE,
    "set_cash_credit_limit": statements.SET_CASH_CREDIT_LIMIT,
    "delivery_hold": statements.DELIVERY_HOLD,
    "cheque_eligibility_v0": statements.CHEQUE_ELIGIBILITY_V0,
    "cheque_eligibility_v1": statements.CHEQUE_ELIGIBILITY_V1,
    "cheque_limit": statements.CHEQUE_LIMIT,
    "credit_eligibility": statements.CREDIT_ELIGIBILITY,
    "credit_limit": statements.CREDIT_LIMIT,
    "refresh_limits": statements.REFRESH_LIMITS,
    "delivery_exposure": statements.DELIVERY_EXPOSURE,
    "call_list": statements.CALL_LIST,
    "call_reason_counts": statements.CALL_REASON_COUNTS,
    "delivery_stop_list": statements.DELIVERY_STOP_LIST,
    "support_view": statements.SUPPORT_VIEW,
    "cheque_tracker_rejects": statements.CHEQUE_TRACKER_REJECTS,
    "store_trust_score": statements.STORE_TRUST_SCORE,
    "credit_account_conflicts": statements.CREDIT_ACCOUNT_CONFLICTS,
    "policy_version_snapshots": statements.POLICY_VERSION_SNAPSHOTS,
    "column_mismatch_counts": statements.COLUMN_MISMATCH_COUNTS,
    "run_comparison_review": statements.RUN_COMPARISON_REVIEW,
    "column_mismatch_rows": statements.COLUMN_MISMATCH_ROWS,
    "customer_side_by_side": statements.CUSTOMER_SIDE_BY_SIDE,
    "whitelist_audit": statements.WHITELIST_AUDIT,
    "explain_cheque_changes_v0": statements.EXPLAIN_CHEQUE_CHANGES_V0,
    "explain_cheque_changes_v1": statements.EXPLAIN_CHEQUE_CHANGES_V1,
    "explain_credit_changes": statements.EXPLAIN_CREDIT_CHANGES,
    "change_reason_counts": statements.CHANGE_REASON_COUNTS,
    "losing_cheque_recent_use": statements.LOSING_CHEQUE_RECENT_USE,
    "dual_product_use": statements.DUAL_PRODUCT_USE,
    "impact_details": statements.IMPACT_DETAILS,
    "supply_chain_view": statements.SUPPLY_CHAIN_VIEW,
    "daily_limits_refresh": statements.DAILY_LIMITS_REFRESH,
    "daily_trial_run": statements.DAILY_TRIAL_RUN,
    "snapshot_read": statements.SNAPSHOT_READ,
    "publish_reports": statements.PUBLISH_REPORTS,
    "unlinked_payments": statements.UNLINKED_PAYMENTS,
    "cheque_rule_backtest": statements.CHEQUE_RULE_BACKTEST,
    "streaming_deliveries_due": statements.STREAMING_DELIVERIES_DUE,
    "streaming_call_list": statements.STREAMING_CALL_LIST,
    "streaming_cheque_features": statements.STREAMING_CHEQUE_FEATURES,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_statement(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    compare_with_sql(df, duck_for(folder), PAIRS[name])
