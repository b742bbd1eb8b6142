"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every function reads the inputs it needs from ``root`` (``<root>/<table>.parquet``),
runs the operators and returns a DataFrame. Jobs that publish write under the
session's shared work folder (see :func:`ledgerwise.config.work_root`), in a
sub-folder named after the job and the input folder, so re-running a job replaces
its own outputs and nothing else.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.config import Policy, work_root
from ledgerwise.operators import (
    analytics,
    backtest,
    cheques,
    compare,
    credit,
    customers,
    linkage,
    policy as rules,
    reconcile,
    reports,
    settlement,
)
from ledgerwise.plans import daily, history, ingest, order_sizes, pipeline, review
from ledgerwise.sources.sinks import read_snapshot, write_table
from ledgerwise.sources.tables import Inputs, load_inputs, read_tracker, table_path
from ledgerwise.streaming import jobs as streams

# Run date of the daily batch.
RUN_DATE = date(2017, 11, 27)
# Date the older comparison run is replayed at; also the start of the recent-use window.
EARLIER_RUN_DATE = date(2017, 10, 28)
# Earlier dates whose limits are published for comparison.
PAST_DATES = (date(2017, 6, 30), date(2017, 8, 31))
# The live daily policy: rule thresholds plus the invalid store and the internal buyer
# account that are excluded from every run.
DAILY_POLICY = Policy(excluded_bids=("ST-1000000007",), excluded_buyers=("CU-2000000011",))
# Layout of the streaming jobs' state; a new value starts fresh checkpoints, since a stream
# cannot resume from state written by a different aggregation.
STREAM_STATE_LAYOUT = 4


def _inputs(spark: SparkSession, root: str) -> Inputs:
    return load_inputs(spark, root)


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """Stable output folder of ``job`` for the inputs under ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{tag}"


# ---- cheque tracker -------------------------------------------------------------------

def clean_cheque_ledger(spark: SparkSession, root: str) -> DataFrame:
    return cheques.clean_cheque_ledger(_inputs(spark, root).cheque_ledger)


def classify_bounce_reasons(spark: SparkSession, root: str) -> DataFrame:
    return cheques.classify_bounce_reasons(clean_cheque_ledger(spark, root))


def flag_customer_fault(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.cheque_ledger(_inputs(spark, root))


def cheque_totals(spark: SparkSession, root: str) -> DataFrame:
    return cheques.cheque_totals(flag_customer_fault(spark, root))


def cheque_outstanding(spark: SparkSession, root: str) -> DataFrame:
    return cheques.cheque_outstanding(flag_customer_fault(spark, root))


def cheque_bounced_open(spark: SparkSession, root: str) -> DataFrame:
    return cheques.cheque_bounced_open(flag_customer_fault(spark, root))


def cheque_bounced_ever(spark: SparkSession, root: str) -> DataFrame:
    return cheques.cheque_bounced_ever(flag_customer_fault(spark, root))


def cheque_legacy_max(spark: SparkSession, root: str) -> DataFrame:
    return cheques.cheque_legacy_max(flag_customer_fault(spark, root), DAILY_POLICY.grandfather_cutoff)


def cheque_features(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.cheque_features(_inputs(spark, root), DAILY_POLICY)


def first_cheque_bounced(spark: SparkSession, root: str) -> DataFrame:
    return cheques.first_cheque_bounced(flag_customer_fault(spark, root))


def cheque_tracker_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed cheque-tracker rows with their raw cells and the reason."""
    return cheques.cheque_rejects(_inputs(spark, root).cheque_ledger)


def bounce_reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return cheques.bounce_reason_breakdown(flag_customer_fault(spark, root))


def cheque_tracker_ingest(spark: SparkSession, root: str) -> DataFrame:
    raw = read_tracker(spark, table_path(root, "cheque_ledger"), "cheque_ledger")
    return ingest.ingest_cheque_tracker(spark, raw, job_folder(spark, "cheque_tracker_ingest", root))


# ---- credit ---------------------------------------------------------------------------

def active_credit_customers(spark: SparkSession, root: str) -> DataFrame:
    return credit.active_credit_customers(_inputs(spark, root).credit_accounts)


def credit_terms(spark: SparkSession, root: str) -> DataFrame:
    return credit.credit_terms(_inputs(spark, root).credit_accounts)


def credit_account_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose ACTIVE credit-account rows disagree, with how many term variants."""
    return credit.credit_conflicts(_inputs(spark, root).credit_accounts).select("bid", "variants")


def clean_credit_ledger(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.credit_ledger(_inputs(spark, root), DAILY_POLICY)


def credit_bounced_open(spark: SparkSession, root: str) -> DataFrame:
    return credit.credit_bounced_open(clean_credit_ledger(spark, root))


def credit_outstanding(spark: SparkSession, root: str) -> DataFrame:
    return credit.credit_outstanding(clean_credit_ledger(spark, root))


def credit_bounced_ever(spark: SparkSession, root: str) -> DataFrame:
    return credit.credit_bounced_ever(clean_credit_ledger(spark, root))


def credit_usage(spark: SparkSession, root: str) -> DataFrame:
    return credit.credit_usage(clean_credit_ledger(spark, root))


def credit_features(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.credit_features(_inputs(spark, root), DAILY_POLICY)


def credit_accounts_ingest(spark: SparkSession, root: str) -> DataFrame:
    raw = read_tracker(spark, table_path(root, "credit_accounts"), "credit_accounts")
    return ingest.ingest_credit_accounts(spark, raw, job_folder(spark, "credit_accounts_ingest", root))


def credit_tracker_ingest(spark: SparkSession, root: str) -> DataFrame:
    raw = read_tracker(spark, table_path(root, "credit_ledger"), "credit_ledger")
    return ingest.ingest_credit_tracker(spark, raw, job_folder(spark, "credit_tracker_ingest", root))


# ---- stores and orders ----------------------------------------------------------------

def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.directory(_inputs(spark, root), DAILY_POLICY)


def order_item_facts(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.facts(_inputs(spark, root))


def order_metrics(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.metrics(_inputs(spark, root))


def approx_order_metrics(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return customers.order_metrics(
        i.order_items, i.buyers, i.businesses, i.listings, i.delivery_attempts,
        i.reason_codes, approximate=True,
    )


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.full_profile(_inputs(spark, root), DAILY_POLICY)


def exclude_test_accounts(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.profile(_inputs(spark, root), DAILY_POLICY)


def customer_spine(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.spine(_inputs(spark, root), DAILY_POLICY)


def cheque_usage(spark: SparkSession, root: str) -> DataFrame:
    return customers.cheque_usage(_inputs(spark, root).store_visits, DAILY_POLICY.cheque_customer_min_days)


def deliveries_due(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.deliveries(_inputs(spark, root), RUN_DATE, DAILY_POLICY)


def order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_value_quantiles(exclude_test_accounts(spark, root))


def order_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Order values since the earlier run date, from sketches of all days, which are written first."""
    i, out = _inputs(spark, root), job_folder(spark, "order_size_quantiles", root)
    order_sizes.publish_order_sizes(settlement.order_values(i.order_items, i.buyers, i.businesses), i.businesses, out)
    return order_sizes.order_sizes(spark, out, EARLIER_RUN_DATE, RUN_DATE)


# ---- limit policy ---------------------------------------------------------------------

def assemble_exposure(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.exposure(_inputs(spark, root), DAILY_POLICY)


def set_cash_credit_limit(spark: SparkSession, root: str) -> DataFrame:
    return rules.set_cash_credit_limit(assemble_exposure(spark, root), DAILY_POLICY)


def delivery_hold(spark: SparkSession, root: str) -> DataFrame:
    return rules.delivery_hold(set_cash_credit_limit(spark, root))


def cheque_eligibility_v0(spark: SparkSession, root: str) -> DataFrame:
    return rules.cheque_eligibility_v0(delivery_hold(spark, root), DAILY_POLICY)


def cheque_eligibility_v1(spark: SparkSession, root: str) -> DataFrame:
    return rules.cheque_eligibility_v1(delivery_hold(spark, root), DAILY_POLICY)


def cheque_limit(spark: SparkSession, root: str) -> DataFrame:
    return rules.cheque_limit(cheque_eligibility_v0(spark, root), DAILY_POLICY)


def credit_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return rules.credit_eligibility(cheque_limit(spark, root), DAILY_POLICY)


def credit_limit(spark: SparkSession, root: str) -> DataFrame:
    return rules.credit_limit(credit_eligibility(spark, root), DAILY_POLICY)


def refresh_limits(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.limits(_inputs(spark, root), DAILY_POLICY)


def delivery_exposure(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return rules.delivery_exposure(
        pipeline.limits(i, DAILY_POLICY), pipeline.deliveries(i, RUN_DATE, DAILY_POLICY), DAILY_POLICY
    )


def call_list(spark: SparkSession, root: str) -> DataFrame:
    return rules.call_list(delivery_exposure(spark, root))


def delivery_stop_list(spark: SparkSession, root: str) -> DataFrame:
    return rules.delivery_stop_list(refresh_limits(spark, root))


def call_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return rules.call_reason_counts(call_list(spark, root))


def store_trust_score(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    prof = pipeline.store_profile(i, DAILY_POLICY)
    return analytics.store_trust_score(pipeline.limits(i, DAILY_POLICY, prof), prof)


# ---- reports --------------------------------------------------------------------------

def support_view(spark: SparkSession, root: str) -> DataFrame:
    return reports.support_view(refresh_limits(spark, root), DAILY_POLICY)


def supply_chain_view(spark: SparkSession, root: str) -> DataFrame:
    return reports.supply_chain_view(refresh_limits(spark, root), DAILY_POLICY)


def _publish(spark: SparkSession, root: str, out: str, *dates: date) -> DataFrame:
    """Publish today's limits and, for each date, the reports on them; the last date's counts."""
    i = _inputs(spark, root)
    limits = daily.publish_limits(spark, i, out, RUN_DATE, DAILY_POLICY).drop("as_of")
    for as_of in dates:
        written = daily.publish_reports(spark, limits, pipeline.deliveries(i, as_of, DAILY_POLICY), out, as_of, DAILY_POLICY)
    return written


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, job_folder(spark, "publish_reports", root), RUN_DATE)


def snapshot_read(spark: SparkSession, root: str) -> DataFrame:
    out = f"{job_folder(spark, 'snapshot_read', root)}/{uuid.uuid4().hex}"
    _publish(spark, root, out, RUN_DATE - timedelta(days=1), RUN_DATE)
    return read_snapshot(spark, out, "support_view", RUN_DATE)


def daily_limits_refresh(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "daily_limits_refresh", root)
    return daily.daily_refresh(spark, _inputs(spark, root), out, RUN_DATE, DAILY_POLICY)


def daily_trial_run(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "daily_limits_refresh", root)
    return daily.trial_run(spark, _inputs(spark, root), out, RUN_DATE, DAILY_POLICY)


# ---- comparison of two runs -----------------------------------------------------------

def _pair(spark: SparkSession, root: str) -> review.RunPair:
    work_root(spark)
    return review.policy_version_runs(_inputs(spark, root), EARLIER_RUN_DATE, DAILY_POLICY, checkpoint=True)


def policy_version_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return review.stacked(_pair(spark, root))


def _aligned(spark: SparkSession, root: str) -> DataFrame:
    pair = _pair(spark, root)
    return compare.align_snapshots(pair.old, pair.new)


def column_mismatch_counts(spark: SparkSession, root: str) -> DataFrame:
    return compare.column_mismatch_counts(_aligned(spark, root))


def column_mismatch_rows(spark: SparkSession, root: str) -> DataFrame:
    return compare.column_mismatch_rows(_aligned(spark, root), "takeCheque")


def customer_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    pair = _pair(spark, root)
    bids = compare.changed_decision_bids(compare.align_snapshots(pair.old, pair.new), "takeCredit")
    return compare.customer_side_by_side(pair.old, pair.new, bids)


def whitelist_audit(spark: SparkSession, root: str) -> DataFrame:
    new = pipeline.limits(_inputs(spark, root), DAILY_POLICY.with_rule("v1"))
    return compare.whitelist_audit(new, DAILY_POLICY.whitelist)


def explain_cheque_changes_v0(spark: SparkSession, root: str) -> DataFrame:
    return compare.explain_cheque_changes_v0(review.risk_context(_pair(spark, root)))


def explain_cheque_changes_v1(spark: SparkSession, root: str) -> DataFrame:
    return compare.explain_cheque_changes_v1(review.risk_context(_pair(spark, root)))


def explain_credit_changes(spark: SparkSession, root: str) -> DataFrame:
    return compare.explain_credit_changes(review.risk_context(_pair(spark, root)))


def change_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    ctx = review.risk_context(_pair(spark, root))
    return compare.change_reason_counts(compare.explain_credit_changes_all(ctx))


def losing_cheque_recent_use(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    work_root(spark)
    pair = review.policy_version_runs(i, EARLIER_RUN_DATE, DAILY_POLICY, checkpoint=True)
    return review.impact(pair, i, EARLIER_RUN_DATE, DAILY_POLICY)[0]


def dual_product_use(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    work_root(spark)
    pair = review.policy_version_runs(i, EARLIER_RUN_DATE, DAILY_POLICY, checkpoint=True)
    return review.impact(pair, i, EARLIER_RUN_DATE, DAILY_POLICY)[1]


def impact_details(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    work_root(spark)
    pair = review.policy_version_runs(i, EARLIER_RUN_DATE, DAILY_POLICY, checkpoint=True)
    return review.impact(pair, i, EARLIER_RUN_DATE, DAILY_POLICY)[2]


def run_comparison_review(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "run_comparison_review", root)
    return review.comparison_review(
        spark, _inputs(spark, root), out, EARLIER_RUN_DATE, EARLIER_RUN_DATE, DAILY_POLICY
    )


# ---- published dates and past records ----------------------------------------------------

def _history(spark: SparkSession, root: str, job: str) -> str:
    """A new folder with the limits of today and of the earlier dates."""
    out = f"{job_folder(spark, job, root)}/{uuid.uuid4().hex}"
    history.publish_history(_inputs(spark, root), out, RUN_DATE, PAST_DATES, DAILY_POLICY)
    return out


def limits_dump_by_date(spark: SparkSession, root: str) -> DataFrame:
    return history.limits_dump_by_date(spark, _history(spark, root, "limits_dump_by_date"), PAST_DATES[1], DAILY_POLICY)


def compare_published_dates(spark: SparkSession, root: str) -> DataFrame:
    out = _history(spark, root, "compare_published_dates")
    return history.compare_published_dates(spark, out, PAST_DATES[0], RUN_DATE, f"{out}/comparison", DAILY_POLICY)


def portfolio_risk_by_date(spark: SparkSession, root: str) -> DataFrame:
    return history.portfolio_risk_by_date(spark.read.parquet(f"{_history(spark, root, 'portfolio_risk_by_date')}/limits"))


def cheque_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every store's cheque dates with the rule's decision; writes the totals beside them."""
    i, out = _inputs(spark, root), job_folder(spark, "cheque_rule_backtest", root)
    typed = credit.credit_ledger_typed(i.credit_ledger, DAILY_POLICY.credit_amounts)
    days = backtest.cheque_rule_backtest(pipeline.spine(i, DAILY_POLICY), pipeline.cheque_ledger(i), typed, i.cheque_exceptions, DAILY_POLICY)
    write_table(days, f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    write_table(backtest.backtest_totals(days), f"{out}/totals")
    return days


def cheque_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return backtest.cheque_threshold_sweep(cheque_rule_backtest(spark, root), policy=DAILY_POLICY)


def limits_at_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Past deliveries with the limits then in force; writes the totals per reason beside them."""
    i, out = _inputs(spark, root), _history(spark, root, "limits_at_delivery")
    deliveries = customers.deliveries_until(i.order_items, i.buyers, i.businesses, RUN_DATE, DAILY_POLICY.excluded_buyers)
    write_table(history.limits_at_delivery(deliveries, spark.read.parquet(f"{out}/limits"), RUN_DATE, DAILY_POLICY), f"{out}/audit")
    audited = spark.read.parquet(f"{out}/audit")
    write_table(history.delivery_audit_totals(audited), f"{out}/totals")
    return audited


def unlinked_payments(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return backtest.unlinked_payments(
        i.businesses, pipeline.cheque_ledger(i), pipeline.credit_ledger(i, DAILY_POLICY), pipeline.limits(i, DAILY_POLICY)
    )


def call_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Past call lists with their outcomes; writes the totals per reason beside them."""
    i, out = _inputs(spark, root), job_folder(spark, "call_outcomes", root)
    deliveries, orders = pipeline.past_deliveries(i, RUN_DATE, DAILY_POLICY)
    calls = backtest.calls_per_delivery(i.call_followups, orders)
    write_table(backtest.call_outcomes(pipeline.limits(i, DAILY_POLICY), deliveries, calls, DAILY_POLICY), f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    write_table(backtest.outcome_totals(outcomes), f"{out}/totals")
    return outcomes


# ---- how debts run their course ----------------------------------------------------------

def hold_history(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return settlement.hold_history(i.businesses, pipeline.cheque_ledger(i), RUN_DATE)


def order_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Every order with what payments cover of it; writes the open totals per store beside them."""
    i, out = _inputs(spark, root), job_folder(spark, "order_settlement", root)
    payments = settlement.cleared_payments(pipeline.cheque_ledger(i), credit.credit_ledger_typed(i.credit_ledger, DAILY_POLICY.credit_amounts))
    write_table(settlement.order_settlement(settlement.order_values(i.order_items, i.buyers, i.businesses), payments, RUN_DATE), f"{out}/orders")
    settled = spark.read.parquet(f"{out}/orders")
    write_table(settlement.open_order_totals(settled), f"{out}/stores")
    return settled


def credit_repayment_curve(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return settlement.credit_repayment_curve(credit.credit_durations(i.credit_ledger), credit.credit_terms(i.credit_accounts), RUN_DATE)


# ---- trackers checked against themselves and the visits ----------------------------------

def repeated_payments(spark: SparkSession, root: str) -> DataFrame:
    """Stores with repeated tracker rows; both runs of the limits share one store profile."""
    i = _inputs(spark, root)
    work_root(spark)
    stores = pipeline.store_profile(i, DAILY_POLICY).checkpoint()
    once = i.replace(cheque_ledger=i.cheque_ledger.distinct(), credit_ledger=i.credit_ledger.distinct())
    repeats = reconcile.repeats_per_store(i.cheque_ledger, "businessid", "extra_cheques").join(
        reconcile.repeats_per_store(i.credit_ledger, "cust_id", "extra_credits"), "bid", "full"
    )
    return reconcile.repeated_payments(repeats, pipeline.limits(i, DAILY_POLICY, stores), pipeline.limits(once, DAILY_POLICY, stores))


def unrecorded_cheques(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return reconcile.unrecorded_cheques(i.store_visits, i.cheque_ledger)


# ---- stores that belong together --------------------------------------------------------

def linked_stores(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    work_root(spark)
    return linkage.linked_stores(pipeline.limits(i, DAILY_POLICY), customers.real_buyers(i.buyers))


def payment_store_by_name(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return linkage.payment_store_by_name(i.businesses, cheques.prepare_cheque_ledger(i.cheque_ledger, keep=("store_name",)))


# ---- streaming ------------------------------------------------------------------------

def streaming_deliveries_due(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, f"streaming_deliveries_due/state-{STREAM_STATE_LAYOUT}", root)
    return streams.streaming_deliveries_due(spark, _inputs(spark, root), root, out, RUN_DATE, DAILY_POLICY)


def streaming_call_list(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, f"streaming_call_list/state-{STREAM_STATE_LAYOUT}", root)
    return streams.streaming_call_list(spark, _inputs(spark, root), root, out, RUN_DATE, DAILY_POLICY)


def streaming_cheque_features(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, f"streaming_cheque_features/state-{STREAM_STATE_LAYOUT}", root)
    return streams.streaming_cheque_features(spark, _inputs(spark, root), root, out, DAILY_POLICY)
