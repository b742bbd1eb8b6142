"""Store features and review tables on small made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerwise.operators import cheques, compare, credit, customers, policy
from tests.test_worked_cases import limits, orders, table

CUTOFF = date(2017, 4, 1)
D = Decimal


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


@pytest.fixture(scope="module")
def tracker(spark):
    """Cheques of one store with one of each kind, of another with a single cheque, and one without a store id."""
    row = lambda bid, day, amount, status, reason, again="": {
        "businessid": bid, "cheque_date": day, "amount": amount, "final_status": status, "bounce_reason": reason, "replacement_days": again,
    }
    return cheques.prepare_cheque_ledger(table(
        spark, "cheque_ledger",
        row("S1", "2017-03-31", "1,000", "Cleared", ""), row("S1", "3/30/2017", "5000", "Cleared", "funds insufficient", "4 days"), row("S1", "1-Apr-2017", "7000", "Collected", "", "NA"),
        row("S1", "2017-05-02", "30", "Bounced", "Signature differs", "2"), row("S1", "", "8", "Bounced", "connectivity"), row("S1", "2017-05-03", "9", "bounced", "EXCEEDS"),
        row("S2", "2017-05-01", "-2.5", "Collected", ""), row("", "2017-05-01", "1", "Cleared", ""),
    ))


def test_cheque_features_one_by_one(tracker):
    assert rows(cheques.cheque_totals(tracker)) == {("S1", 5, D(13047), 1.0), ("S2", 1, D("-2.5"), 0.0), ("", 1, D(1), 0.0)}
    assert rows(cheques.cheque_outstanding(tracker)) == {("S1", 1, D(7000)), ("S2", 1, D("-2.5"))}
    assert rows(cheques.cheque_bounced_open(tracker)) == {("S1", 1, D(30))}
    assert rows(cheques.cheque_bounced_ever(tracker)) == {("S1", 3, D(5039))}
    assert rows(cheques.cheque_legacy_max(tracker, CUTOFF)) == {("S1", D(1000))}


def test_bounces_per_reason(tracker):
    assert rows(cheques.bounce_reason_breakdown(tracker)) == {("Signature Mismatch", 1, D(30), 1, 1), ("Connectivity", 1, D(8), 1, 0)}


@pytest.fixture(scope="module")
def collections(spark):
    row = lambda bid, amount, status, ever, days, tries, day="", net="": {
        "cust_id": bid, "cumulative_amount": amount, "confirmed_cleared": status, "ever_bounced": ever, "days_to_repay": days, "collection_attempts": tries, "cheque_collected_date": day, "net_collection_amount": net,
    }
    return table(
        spark, "credit_ledger", row("S1", "100", "Cleared", "Yes", "7 days", "1", "2017-11-01", "60"), row("S1", "1,50", "Bounced", "No", "9", "2 (cash)", "10/28/2017", "5"),
        row("S1", "20", "cleared", "yes", "", "", "2017-11-02", ""), row("S2", "5", "Cleared", "No", "2", "1", "2017-10-29", "4.5"), row("", "7", "Bounced", "Yes", "1", "1", "2017-11-01", "9"),
    )


def test_credit_features_one_by_one(spark, collections):
    ledger = credit.clean_credit_ledger(collections)
    assert rows(credit.credit_bounced_open(ledger)) == {("S1", 1, 150)}
    assert rows(credit.credit_outstanding(ledger)) == {("S1", 2, 170)}
    assert rows(credit.credit_bounced_ever(ledger)) == {("S1", 1, 100)}
    assert rows(credit.credit_usage(ledger)) == {("S1", 3, 270, 16 / 3, 1.0), ("S2", 1, 5, 2.0, 1.0)}
    terms = spark.createDataFrame([("S3", D(9), D(90), "Lender-CASH")], "bid string, creditTransactionLimit decimal(18,2), creditOverallLimit decimal(18,2), creditProduct string")
    features = credit.credit_features(spark.createDataFrame([("S1",), ("S2",), ("S3",), ("S4",)], "bid string"), terms, ledger)
    assert rows(features) == {
        ("S1", None, None, None, 1, 150, 2, 170, 1, 100, 3, 270, 16 / 3, 1.0), ("S2", None, None, None, None, None, None, None, None, None, 1, 5, 2.0, 1.0),
        ("S3", D(9), D(90), "Lender-CASH", *[None] * 10), ("S4", *[None] * 13),
    }


def test_each_line_once_per_attempt(orders):
    found = customers.order_item_facts(**orders)
    assert sorted(map(tuple, found.select("order_item_id", "net_units", "net_value", "reattempt_quantity", "return_quantity", "isfillrate").collect()), key=str) == [
        ("L1", 2, 100.0, 1, 0, False), ("L1", 2, 100.0, 1, 1, None), ("L2", 1, 50.0, 0, 1, False), ("L3", 0, None, None, None, None), ("L5", 0, 0.0, None, None, None),
    ]


def test_profile_ratios(spark):
    stores = table(spark, "businesses", *[{"businessid": b} for b in ("S1", "S2", "S3")])
    directory = customers.customer_directory(stores, table(spark, "cheque_exceptions"), None)
    metrics = spark.createDataFrame([("S1", 3, 200.0, 2, 1, 8, 50.0), ("S2", 1, 0.0, 0, 0, 0, None)], "businessid string, order_dates bigint, order_value double, reattempt_orderitems bigint, return_orderitems bigint, attempted_orderitems bigint, fmcg_sales double")
    found = customers.customer_profile(directory, metrics)
    assert rows(found, "bid", "order_dates", "reattempt_pct", "return_pct") == {("S1", 3, 0.25, 0.125), ("S2", 1, 0.0, 0.0), ("S3", None, None, None)}


def test_days_with_a_cheque(spark):
    visit = lambda store, day, amount: {"store_id": store, "attempt_date": date(2017, 5, day), "cheque": amount and D(amount)}
    visits = table(spark, "store_visits", *[visit("S1", n, 5) for n in (1, 1, 2, 3, 4, 5, 6)], *[visit("S2", n, 5) for n in range(1, 6)], visit("S2", 9, None), visit("S3", 1, None))
    assert rows(customers.cheque_usage(visits, 5)) == {("S1", 6, True), ("S2", 5, False), ("S3", 0, False)}


def test_exposure_fills_what_is_missing(spark, tracker, collections):
    profile = spark.createDataFrame([("S1", None, "NONE", None, None, None), ("S9", "Nine", "WL", 4, 8.0, 0.5)], "bid string, storename string, exceptions string, order_dates bigint, order_value double, reattempt_pct double")
    spine = profile.select("bid")
    no_terms = credit.credit_terms(table(spark, "credit_accounts"))
    active = spark.createDataFrame([("S9", "yes")], "bid string, creditActive string")
    found = policy.assemble_exposure(profile, cheques.cheque_features(spine, tracker, CUTOFF), credit.credit_features(spine, no_terms, credit.clean_credit_ledger(collections)), active)
    wanted = ("bid", "storename", "order_dates", "creditOverallLimit", "creditProduct", "currCreditOutsValue", "currBouncedValue", "creditActive")
    assert rows(found, *wanted) == {("S1", None, 0, D(0), None, 170, D(30), "no"), ("S9", "Nine", 4, D(0), None, 0, D(0), "yes")}


def test_who_is_hit_by_losing_cheques(spark, collections):
    changes = spark.createDataFrame([("S1", "HasCreditNoCheque"), ("S2", "HasCreditNoCheque"), ("S3", "Other")], "bid string, why_reason string")
    since, later = date(2017, 10, 28), date(2017, 10, 29)
    ledger = spark.createDataFrame([("S1", later, D(5)), ("S1", later, D(6)), ("S1", since, D(9)), ("S2", later, D(1)), ("S3", later, D(1)), ("S2", None, D(4))], "bid string, date date, amount decimal(18,2)")
    recent = compare.losing_cheque_recent_use(changes, ledger, since)
    assert rows(recent) == {("S1", 2, D(11)), ("S2", 1, D(1))}
    dual = compare.dual_product_use(recent, credit.credit_ledger_typed(collections), since)
    # the repayment on the first day is too early, and the one without an amount isn't counted
    assert rows(dual) == {("S1", 2, D(11), 1, D(60)), ("S2", 1, D(1), 1, D("4.5"))}
    details = compare.impact_details(limits(spark, {"bid": "S1", "order_dates": 3}, {"bid": "S3"}), dual)
    assert rows(details, "bid", "order_dates", "Amount_count", "net_collection_amount_sum") == {("S1", 3, 2, D(60))}
