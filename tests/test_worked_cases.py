"""Small tables, made up for the tests, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwise.functions.cells import decimal_text
from ledgerwise.operators import analytics, backtest, cheques, customers
from ledgerwise.operators.policy import LIMIT_COLUMNS
from ledgerwise.sources.schemas import INPUT_SCHEMAS

DAY = date(2017, 5, 1)


def table(spark, name, *rows):
    """Rows of an input table; columns left out are NULL."""
    schema = INPUT_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def limits(spark, *rows):
    """Limits rows that are yes, NONE or 0 where nothing else is said."""
    text = {"bid", "storename", "exceptions", "creditProduct", "creditActive", "deliver", "takeCheque", "takeCredit"}
    base = {c: "NONE" if c == "exceptions" else "yes" if c in text else 0.0 for c in LIMIT_COLUMNS}
    kind = lambda c: "string" if c in text else "double" if c in ("order_value", "reattempt_pct", "avgRepayTime", "creditAvgRepayDays", "creditAvgRepayAttempts") else "bigint" if c.endswith(("Count", "Ever", "dates", "Outstanding")) else "decimal(18,2)"
    loose = spark.createDataFrame([tuple({**base, **row}[c] if c in text else float({**base, **row}[c]) for c in LIMIT_COLUMNS) for row in rows], ", ".join(f"{c} {'string' if c in text else 'double'}" for c in LIMIT_COLUMNS))
    return loose.select(*[F.col(c).cast(kind(c)).alias(c) for c in LIMIT_COLUMNS])


@pytest.fixture(scope="module")
def orders(spark):
    line = lambda n, **more: {"order_item_id": f"L{n}", "order_id": n, "buyer_id": "C1", "listing_id": "P", "quantity": 2, "cancelled_units": 0, "returned_units": 0,
                              "return_requested_quantity": 0, "order_item_amount": Decimal(100), "src_created_time": datetime(2017, 5, n, 9), "updated_promise_time": datetime(2017, 5, 1, 23), **more}
    return {
        "order_items": table(spark, "order_items", line(1), line(2, returned_units=1), line(3, quantity=0), line(4, listing_id="draft"), line(5, cancelled_units=2)),
        "buyers": table(spark, "buyers", {"customerid": "C1", "businessid": "S1", "phonenumber": "9", "istestcustomer": False}),
        "businesses": table(spark, "businesses", {"businessid": "S1", "displayname": "One"}, {"businessid": "S1", "displayname": "One"}),
        "listings": table(spark, "listings", {"listing_id": "P", "sp_id": "a", "pin": "b", "pvid": "c", "distributed": True}, {"listing_id": "draft"}),
        "attempts": table(spark, "delivery_attempts", *[{"attempt_id": n, "orderitem_id": item, "reattempt_quantity": again, "return_quantity": back, "reason_code": code}
                                                        for n, item, again, back, code in [(1, "L1", 1, 0, "late"), (2, "L1", 1, 1, "odd"), (3, "L2", 0, 1, "late"), (4, "L4", 1, 1, "late")]]),
        "reason_codes": table(spark, "reason_codes", {"reason_code": "late", "isfillrate": False}, {"reason_code": "odd"}),
    }


def test_order_metrics_repeated_attempts_and_zero_quantity(orders):
    for approximate in (False, True):
        row = customers.order_metrics(**orders, approximate=approximate).first()
        # L1 counts once per attempt (2 x 100), L2 keeps one of two units (50), L3 has no unit price
        assert row.asDict() == {"businessid": "S1", "order_dates": 2, "order_value": 250.0, "reattempt_orderitems": 2, "return_orderitems": 1, "attempted_orderitems": 2, "fmcg_sales": 250.0}


def test_directory_localities_and_both_lists(spark):
    stores = table(spark, "businesses", {"businessid": "S1"}, {"businessid": "S2"})
    places = table(spark, "addresses", *[{"addressid": str(n), "addressentityid": "S1", "addresstype": kind, "addresslocality": where}
                                         for n, (kind, where) in enumerate([("SHIPPING", "east"), ("SHIPPING", "west"), ("SHIPPING", "east"), ("BILLING", "south")])])
    listed = table(spark, "cheque_exceptions", {"businessid": "S1", "list_name": "WL"}, {"businessid": "S1", "list_name": "BL"})
    found = {(r["bid"], r["addresslocality"], r["exceptions"]) for r in customers.customer_directory(stores, listed, places).collect()}
    assert found == {("S1", "east", "BL"), ("S1", "west", "BL"), ("S2", None, "NONE")}


def cheque(bid, day, amount, fault=0, status="Cleared"):
    return bid, day, Decimal(amount), status, fault, 0


CHEQUES = "bid string, date date, amount decimal(18,2), finalstatus string, custBounce int, repldays bigint"


def test_cheques_on_the_cutoff_and_without_status(spark):
    ledger = spark.createDataFrame([cheque("S1", date(2017, 4, 1), 900), cheque("S1", date(2017, 3, 31), 40), cheque("S1", None, 5, 1, None), cheque("S1", DAY, 7, 1, "Bounced")], CHEQUES)
    row = cheques.cheque_aggregates(ledger, date(2017, 4, 1)).first()
    assert (row["grandpaMax"], row["totalChequesEver"], row["totalChequesValue"]) == (40, 3, 952)
    assert (row["everBouncedCount"], row["currBouncedCount"], row["currOutsCount"]) == (2, 1, 0)


def test_backtest_knows_only_earlier_days(spark):
    days = [date(2017, 5, n) for n in range(1, 6)]
    ledger = spark.createDataFrame([cheque("S1", d, 10, 1) for d in days[:3]] + [cheque("S1", d, 5) for d in days[2:]] + [cheque("S2", DAY, 1), cheque("lost", DAY, 1)], CHEQUES)
    repaid = spark.createDataFrame([("S1", "Yes", days[0]), ("S1", "yes", days[0]), ("S1", "Yes", None), ("S2", "Yes", DAY)], "bid string, ever_bounced string, collected_date date")
    listed = table(spark, "cheque_exceptions", {"businessid": "S1", "list_name": "WL", "added_at": datetime(2017, 5, 4, 0, 0)})
    found = backtest.cheque_rule_backtest(spark.createDataFrame([("S1",), ("S2",)], "bid string"), ledger, repaid, listed)
    rows = {(r["bid"], r["date"].day): (r["cheques"], r["bounced_value"], r["prior_cheque_bounces"], r["prior_credit_bounces"], r["exceptions"], r["takeCheque"]) for r in found.collect()}
    assert rows == {
        ("S1", 1): (1, 10, 0, 0, "NONE", "yes"), ("S1", 2): (1, 10, 1, 1, "NONE", "yes"), ("S1", 3): (2, 10, 2, 1, "NONE", "yes"),
        ("S1", 4): (1, 0, 3, 1, "NONE", "no"), ("S1", 5): (1, 0, 3, 1, "WL", "yes"), ("S2", 1): (1, 0, 0, 0, "NONE", "yes"),
    }
    totals = {r["takeCheque"]: (r["bounced_value"], r["good_value"]) for r in backtest.backtest_totals(found).collect()}
    assert totals == {"yes": (30, 11), "no": (0, 5)}


def test_unlinked_payments_suggest_a_store_only_if_one_fits(spark):
    stores = table(spark, "businesses", *[{"businessid": b} for b in ("S1", "S1", "AB", "ab")])
    ledger = spark.createDataFrame([cheque("S1", DAY, 1), cheque(" s1", DAY, 2, 1, "Bounced"), cheque(" s1", DAY, 2), cheque("Ab", DAY, 3, 1, "Bounced")], CHEQUES)
    credit = spark.createDataFrame([("s1 ", 7, "Bounced"), ("AB", 1, "Bounced")], "bid string, amount bigint, status string")
    found = backtest.unlinked_payments(stores, ledger, credit, limits(spark, {"bid": "S1"}))
    assert {tuple(r) for r in found.collect()} == {
        ("cheque", " s1", 2, Decimal(4), 1, "S1", "yes", True), ("cheque", "Ab", 1, Decimal(3), 1, None, None, False), ("credit", "s1 ", 1, Decimal(7), 1, "S1", "yes", True),
    }


def test_call_outcomes_count_each_call_once(spark, orders):
    call = lambda n, order, hour, day=1: {"followup_id": n, "order_id": order, "called_at": datetime(2017, 5, day, hour), "cd_name": f"caller {n}"}
    made = table(spark, "call_followups", call(1, 1, 8), call(1, 1, 8), call(2, 2, 9), call(3, 2, 9), call(4, 1, 8, day=2), call(5, 77, 8))
    o = orders
    past = customers.past_deliveries(o["order_items"], o["buyers"], o["businesses"], o["attempts"], date(2017, 5, 2))
    calls = backtest.calls_per_delivery(made, customers.delivered_orders(o["order_items"], o["buyers"], date(2017, 5, 2)))
    (row,) = backtest.call_outcomes(limits(spark, {"bid": "S1", "deliver": "no"}), past, calls).collect()
    assert (row["as_of"], row["order_value"], row["delivered_value"], row["reattempted_lines"]) == (DAY, 300.0, 250.0, 2)
    assert (row["calls"], row["cdName"], row["callReason"]) == (3, "caller 3", "Bounced Cheques Outstanding")
    assert customers.past_deliveries(o["order_items"], o["buyers"], o["businesses"], o["attempts"], DAY).count() == 0


def test_trust_score_bands(spark):
    used = {"order_dates": 9, "totalChequesEver": 10}
    rows = limits(spark, {"bid": "good", **used}, {"bid": "new"},
                  {"bid": "poor", **used, "everBouncedCount": 5, "avgRepayTime": 3, "reattempt_pct": 0.125, "totalBouncedOutstanding": 1})
    shares = spark.createDataFrame([("good", 0.0), ("poor", 0.25)], "bid string, return_pct double")
    found = {r["bid"]: (r["trust_score"], r["trust_band"]) for r in analytics.store_trust_score(rows, shares).collect()}
    # poor: half of 10 for reattempts, 10 for returns, 25 for bounces, 6 of 15 days (2), 20 for the open one
    assert found == {"good": (100.0, "high"), "new": (None, "new"), "poor": (38.0, "low")}


def test_exponents_are_no_amounts(spark):
    cells = spark.createDataFrame([("5E3",), (" 1,250.5 ",), (".5",), ("-3.",)], "c string")
    assert [r[0] for r in cells.select(decimal_text(F.col("c"))).collect()] == [None, Decimal("1250.50"), Decimal("0.50"), Decimal(-3)]
