"""Hand-worked cases for tracker cell cleaning and bounce-reason rules."""

from __future__ import annotations

from decimal import Decimal

from ledgerwise.operators import cheques, credit
from ledgerwise.sources.schemas import INPUT_SCHEMAS


def _cheque_rows(spark, cells):
    """Tracker rows (made up for the test) with the given date, amount, reason and days."""
    names = INPUT_SCHEMAS["cheque_ledger"].fieldNames()
    rows = []
    for i, (d, amount, reason, days) in enumerate(cells):
        row = dict.fromkeys(names, "")
        row.update(sl_no=str(i), cheque_date=d, businessid="ST-1", amount=amount,
                   final_status="Bounced", bounce_reason=reason, replacement_days=days)
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, INPUT_SCHEMAS["cheque_ledger"])


def test_cheque_amounts_dates_and_days(spark):
    raw = _cheque_rows(spark, [
        ("2017-03-05", "1,200", "", "3 days"),
        ("3/5/2017", "1,234.50", "", "2-3 days"),
        ("5-Mar-2017", "-5", "", "NA"),
        ("2017-03-05 14:20:00", " 500 ", "", ""),
        ("", "700", "", "same day"),
        ("2017-03-05", "", "", "7"),
        ("2017-03-05", "Rs. 500", "", ""),
        ("2017-03-05", "500/-", "", ""),
        ("Oct", "900", "", ""),
        (None, None, None, None),
    ])
    rows = cheques.type_cheque_ledger(raw).collect()
    outcome = [r["outcome"] for r in rows]
    assert outcome == ["kept"] * 5 + ["dropped", "rejected", "rejected", "rejected", "dropped"]
    kept = rows[:5]
    assert [r["amount_value"] for r in kept] == [
        Decimal("1200.00"), Decimal("1234.50"), Decimal("-5.00"), Decimal("500.00"), Decimal("700.00")
    ]
    assert [str(r["date"]) for r in kept] == ["2017-03-05"] * 4 + ["None"]
    assert [r["repldays"] for r in kept] == [3, 23, 0, 0, 0]
    assert "amount" in rows[6]["reject_reason"] and "cheque_date" in rows[8]["reject_reason"]
    rejects = cheques.cheque_rejects(raw)
    assert rejects.count() == 3
    assert set(rejects.columns) >= {"cheque_date", "amount", "reject_reason"}


def test_bounce_categories_and_fault(spark):
    cases = [
        ("insufficient amount", "Insufficient Funds", 1),
        ("INSUFFICIENT", "INSUFFICIENT", 0),
        ("Connectivity lost", "Connectivity", 0),
        ("others", "Other Reasons", 0),
        ("Drawer signature differs", "Signature Mismatch", 1),
        ("Amount EXCEEDS limit", "Exceeds Arrangement", 1),
        ("words unclear", "Words_Figures Differ", 0),
        ("blocked, update pending", "Wrong Date", 0),
        ("Account blocked", "Customer Blocked", 1),
        ("Refer to drawer", "Drawer Issue", 1),
        ("", "NA", 0),
        ("  ", "  ", 0),
        ("ಹಣ ಸಾಕಾಗಿಲ್ಲ", "ಹಣ ಸಾಕಾಗಿಲ್ಲ", 0),
    ]
    raw = _cheque_rows(spark, [("2017-01-01", "100", text, "") for text, _, _ in cases])
    got = [(r["bouncereason"], r["custBounce"]) for r in cheques.prepare_cheque_ledger(raw).collect()]
    assert got == [(cat, fault) for _, cat, fault in cases]


def _credit_rows(spark, cells):
    """Credit tracker rows (made up for the test): id, amount, days, attempts."""
    names = INPUT_SCHEMAS["credit_ledger"].fieldNames()
    rows = []
    for cust, amount, days, attempts in cells:
        row = dict.fromkeys(names, "")
        row.update(cust_id=cust, cumulative_amount=amount, days_to_repay=days,
                   collection_attempts=attempts, confirmed_cleared="Cleared", ever_bounced="No")
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, INPUT_SCHEMAS["credit_ledger"])


def test_credit_digits_only(spark):
    raw = _credit_rows(spark, [
        ("ST-1", "12,000", "45+ days", "1 (cash)"),
        ("ST-1", "1,234.50", "NA", ""),
        (" ST-1", "-5", "", "2"),
        ("", "100", "", ""),
        (None, "100", "", ""),
        ("ST-2", "9" * 25, "", ""),
    ])
    rows = credit.clean_credit_ledger(raw).collect()
    assert [(r["bid"], r["amount"], r["repayDays"], r["repayAttempts"]) for r in rows] == [
        ("ST-1", 12000, 45, 1), ("ST-1", 123450, 0, 0), (" ST-1", 5, 0, 2)
    ]
    rejects = credit.credit_rejects(raw).collect()
    assert len(rejects) == 1 and rejects[0]["cust_id"] == "ST-2"


def _accounts(spark, rows):
    names = INPUT_SCHEMAS["credit_accounts"].fieldNames()
    full = [tuple({**dict.fromkeys(names, ""), **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(full, INPUT_SCHEMAS["credit_accounts"])


def test_credit_terms_collapse_repeats_and_set_aside_conflicts(spark):
    acc = _accounts(spark, [
        {"bid": "A1", "businessid": "ST-1", "Status": "ACTIVE", "transactional_limit": "20,000",
         "overall_limit": "60000", "product": "Lender-PDC", "sanction_date": "2017-01-01"},
        {"bid": "A9", "businessid": "ST-1", "Status": "ACTIVE", "transactional_limit": "20000.00",
         "overall_limit": "60,000", "product": "Lender-PDC", "sanction_date": "2017-02-01"},
        {"bid": "A2", "businessid": "ST-1", "Status": "INACTIVE", "transactional_limit": "1",
         "overall_limit": "1", "product": "Lender-CASH"},
        {"bid": "A3", "businessid": "ST-2", "Status": "ACTIVE", "transactional_limit": "10000",
         "overall_limit": "", "product": ""},
        {"bid": "A4", "businessid": "ST-3", "Status": "ACTIVE", "transactional_limit": "10000",
         "overall_limit": "30000", "product": "Lender-CASH"},
        {"bid": "A5", "businessid": "ST-3", "Status": "ACTIVE", "transactional_limit": "20000",
         "overall_limit": "30000", "product": "Lender-CASH"},
        {"bid": "A6", "businessid": "ST-4", "Status": "Active", "transactional_limit": "1",
         "overall_limit": "1", "product": "Lender-CASH"},
        {"bid": "A7", "businessid": "ST-5", "Status": "ACTIVE ", "transactional_limit": "1",
         "overall_limit": "1", "product": "Lender-CASH"},
    ])
    terms = {r["bid"]: r for r in credit.credit_terms(acc).collect()}
    assert set(terms) == {"ST-1", "ST-2"}
    assert terms["ST-1"]["creditTransactionLimit"] == Decimal("20000.00")
    assert terms["ST-1"]["creditOverallLimit"] == Decimal("60000.00")
    assert terms["ST-2"]["creditOverallLimit"] is None and terms["ST-2"]["creditProduct"] is None
    assert [r["bid"] for r in credit.credit_conflicts(acc).collect()] == ["ST-3"]
    active = sorted(r["bid"] for r in credit.active_credit_customers(acc).collect())
    assert active == ["ST-1", "ST-2", "ST-3"]


def test_store_exclusion(spark):
    from ledgerwise.operators.customers import exclude_test_accounts

    profile = spark.createDataFrame(
        [("A", "Test"), ("B", "test"), ("C", " Test"), ("D", None), ("E", "Testing"),
         ("F", "TEST STORE"), ("G", "Good"), ("H", "Testing ")],
        "bid string, storename string",
    )
    kept = {r["bid"] for r in exclude_test_accounts(profile, bids=("G",)).collect()}
    assert kept == {"B", "C", "D", "F", "H"}
    ids = spark.createDataFrame([("B",), ("B",), ("Z",)], "bid string")
    kept = {r["bid"] for r in exclude_test_accounts(profile, bid_table=ids).collect()}
    assert kept == {"C", "D", "F", "G", "H"}


def test_first_cheque_flag_boundaries(spark):
    from datetime import date as d

    # made-up ledger rows: (store, date, fault flag)
    rows = [
        ("tie", d(2017, 1, 1), 0), ("tie", d(2017, 1, 1), 1), ("tie", d(2017, 2, 1), 0),
        ("later", d(2017, 1, 1), 0), ("later", d(2017, 3, 1), 1),
        ("undated", None, 1),
        ("mixed", None, 1), ("mixed", d(2017, 5, 1), 0),
        ("first", d(2016, 12, 31), 1), ("first", None, 0),
    ]
    ledger = spark.createDataFrame(rows, "bid string, date date, custBounce int")
    got = {r["bid"]: r["bouncedFirstCheque"] for r in cheques.first_cheque_bounced(ledger).collect()}
    assert got == {"tie": 1, "later": 0, "undated": 0, "mixed": 0, "first": 1}


def test_deliveries_due_edge_lines(spark):
    from datetime import date, datetime

    from ledgerwise.operators.customers import deliveries_due
    from ledgerwise.sources.schemas import INPUT_SCHEMAS

    day = datetime(2017, 11, 27, 9, 0)
    other_day = datetime(2017, 11, 28, 0, 0)

    def line(i, buyer, qty, cancelled, amount, promise):
        return (f"OI-{i}", i, buyer, "LS-1", qty, cancelled, 0, 0,
                None if amount is None else Decimal(amount), day, promise)

    # made-up order lines and buyers for the test
    items = spark.createDataFrame([
        line(1, "CU-1", 4, 1, "100.00", day),        # 3/4 of 100
        line(2, "CU-1", 0, 0, "50.00", day),         # zero quantity adds nothing
        line(3, "CU-2", 2, 0, None, day),            # no amount adds nothing
        line(4, "CU-3", 1, 0, "10.00", day),         # test buyer
        line(5, "CU-4", 1, 0, "10.00", day),         # buyer with unknown test flag
        line(6, "CU-1", 1, 0, "999.00", other_day),  # promised for the next day
        line(7, "CU-5", 1, 0, "20.00", day),         # excluded buyer
        line(8, "CU-6", 2, 0, "30.00", day),         # second phone of store ST-1
    ], INPUT_SCHEMAS["order_items"])
    buyers = spark.createDataFrame([
        ("CU-1", "ST-1", "555-1", False), ("CU-2", "ST-2", None, False), ("CU-3", "ST-3", "555-3", True),
        ("CU-4", "ST-4", "555-4", None), ("CU-5", "ST-5", "555-5", False), ("CU-6", "ST-1", "555-9", False),
    ], INPUT_SCHEMAS["buyers"])
    businesses = spark.createDataFrame(
        [("ST-1", "One", None, None, None), ("ST-1", "One", None, None, None)], INPUT_SCHEMAS["businesses"]
    )
    got = {(r["bid"], r["storename"], r["phonenumber"]): r["order_value"]
           for r in deliveries_due(items, buyers, businesses, date(2017, 11, 27), ("CU-5",)).collect()}
    assert got == {("ST-1", "One", "555-1"): 75.0, ("ST-1", "One", "555-9"): 30.0, ("ST-2", None, None): None}
