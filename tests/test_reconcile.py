"""Edited, repeated and missing tracker rows against plain counts."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwise.operators import reconcile
from ledgerwise.plans import jobs
from ledgerwise.sources.schemas import INPUT_SCHEMAS
from ledgerwise.sources.tables import load_inputs
from tests.conftest import data_dir
from tests.test_worked_cases import table


def cheque(number, status, amount="5", reason="", **more):
    blank = dict.fromkeys(INPUT_SCHEMAS["cheque_ledger"].fieldNames(), "")
    return {**blank, "businessid": "S1", "bank": "B", "cheque_no": number, "final_status": status, "amount": amount, "cheque_date": "2017-05-01", "bounce_reason": reason, **more}


def test_changes_between_two_exports(spark):
    bounced = lambda n, **more: cheque(n, "Bounced", reason="insufficient funds", **more)
    old = [cheque("1", "Collected"), cheque("2", "Cleared"), cheque("2", "Cleared"), bounced("3"), cheque("4", "Cleared", sl_no="9"), bounced("5", amount="Rs. 5"), cheque("", "Cleared")]
    new = [cheque("4", "Cleared", sl_no="1"), bounced("1"), cheque("2", "Cleared"), cheque("6", "Cleared"), bounced("5", amount="5"), cheque("", "Cleared")]
    found = {tuple(r)[2:] for r in reconcile.tracker_changes(table(spark, "cheque_ledger", *old), table(spark, "cheque_ledger", *new)).collect()}
    assert found == {("1", "edited", 1, 1, 0, 1), ("2", "edited", 1, 0, 0, 0), ("3", "removed", 1, 0, 1, 0), ("5", "edited", 1, 1, 0, 1), ("6", "added", 0, 1, 0, 0)}
    assert reconcile.tracker_changes(table(spark, "cheque_ledger", *old), table(spark, "cheque_ledger", *old[::-1])).count() == 0


def test_unrecorded_cheques(spark):
    visit = lambda store, day, amount: {"store_id": store, "attempt_date": date(2017, 5, day), "cheque": None if amount is None else Decimal(amount)}
    visits = table(spark, "store_visits", visit("S1", 1, 5), visit("S1", 1, 5), visit("S1", 2, 5), visit("S1", 3, 5), visit("S1", 3, 0), visit("S1", 3, None), visit("S2", 4, 7), visit("S3", 4, 7))
    ledger = table(spark, "cheque_ledger", cheque("1", "Cleared"), cheque("1", "Cleared"), cheque("2", "Cleared", amount="5.00"), cheque("3", "", "7", businessid="S2"), cheque("4", "", "5", cheque_date="soon"))
    assert {tuple(r) for r in reconcile.unrecorded_cheques(visits, ledger).collect()} == {
        ("S1", Decimal(5), 3, 2, 1, Decimal(5), date(2017, 5, 3)), ("S3", Decimal(7), 1, 0, 1, Decimal(7), date(2017, 5, 4)),
    }


def test_repeats_of_the_tables(spark):
    inputs = load_inputs(spark, data_dir("sf0.01"))
    expected = Counter()
    for ledger, store in ((inputs.cheque_ledger, "businessid"), (inputs.credit_ledger, "cust_id")):
        for row, n in Counter(ledger.collect()).items():
            expected[row[store], store] += n - 1
    found = jobs.repeated_payments(spark, data_dir("sf0.01"))
    rows = found.collect()
    stores = {r["bid"] for r in jobs.customer_spine(spark, data_dir("sf0.01")).collect()}
    assert {r["bid"]: (r["extra_cheques"], r["extra_credits"]) for r in rows} == {b: (expected[b, "businessid"], expected[b, "cust_id"]) for b, _ in +expected if b in stores}
    now = {r["bid"]: r for r in jobs.refresh_limits(spark, data_dir("sf0.01")).collect()}
    assert all(r[c] == now[r["bid"]][c] for r in rows for c in reconcile.DECISIONS)
    assert found.where(F.col("changed") & (F.col("takeCheque") == "yes") & (F.col("takeCheque_once") == "no")).count() == 0
