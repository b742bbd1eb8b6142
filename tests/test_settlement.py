"""Holds, settled orders and repayment: small made-up ledgers against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerwise.operators import backtest, credit, settlement
from ledgerwise.plans import jobs, pipeline
from ledgerwise.sources.tables import load_inputs
from tests.conftest import data_dir
from tests.test_worked_cases import limits, table

TODAY = date(2017, 11, 27)
LEDGER = "bid string, date date, amount decimal(18,2), finalstatus string, custBounce int, repldays bigint"


def test_holds_join_where_they_touch(spark):
    day = lambda n, month=5: date(2017, month, n)
    rows = [
        ("S1", day(1), 10, "Cleared", 1, 3), ("S1", day(2), 1, "Cleared", 1, 0), ("S1", day(5), 5, "Cleared", 1, 1),  # the 1st to the 4th, the 5th to the 6th
        ("S1", day(8), 7, "Cleared", 1, 0), ("S1", day(8), 7, "Cleared", 1, 0), ("S1", day(9), 7, "Cleared", 0, 90),
        ("S1", day(20, 11), 2, "Bounced", 1, 1), ("S1", day(26, 11), 3, "Cleared", 1, 10**15), ("S1", day(28, 11), 4, "Bounced", 1, 0), ("S1", None, 4, "Bounced", 1, 0),
        ("S2", day(26, 11), 3, "Cleared", 1, 5), ("lost", day(1), 3, "Bounced", 1, 5), ("S3", day(1), 9, None, 1, None),
    ]
    ledger = spark.createDataFrame([(b, d, Decimal(a), s, c, r) for b, d, a, s, c, r in rows], LEDGER)
    stores = table(spark, "businesses", *[{"businessid": b} for b in ("S1", "S1", "S2", "S3")])
    assert sorted(tuple(r) for r in settlement.hold_history(stores, ledger, TODAY).collect()) == [
        ("S1", day(1), day(6), 6, 3, Decimal(16)), ("S1", day(8), day(8), 1, 2, Decimal(14)), ("S1", day(20, 11), None, 8, 2, Decimal(5)),
        ("S2", day(26, 11), TODAY, 2, 1, Decimal(3)), ("S3", day(1), day(1), 1, 1, Decimal(9)),
    ]


def test_hold_history_equals_a_list_of_days(spark):
    inputs = load_inputs(spark, data_dir("sf0.01"))
    known = {r[0] for r in inputs.businesses.select("businessid").collect()}
    held = defaultdict(set)
    for r in pipeline.cheque_ledger(inputs).collect():
        if r["custBounce"] == 1 and r["date"] and r["date"] <= TODAY and r["bid"] in known:
            last = TODAY if r["finalstatus"] == "Bounced" else min(TODAY, r["date"] + timedelta(days=min(r["repldays"], 9999)))
            held[r["bid"]] |= {r["date"] + timedelta(days=n) for n in range((last - r["date"]).days + 1)}
    starts = {(bid, d) for bid, days in held.items() for d in days if d - timedelta(days=1) not in days}
    found = jobs.hold_history(spark, data_dir("sf0.01")).collect()
    assert {(r["bid"], r["period_start"]) for r in found} == starts and len(found) == len(starts)
    assert sum(r["days"] for r in found) == sum(map(len, held.values()))


def plain_settlement(orders, payments):
    """Pays the orders of each store one payment after another."""
    found = {}
    for bid in {o[0] for o in orders}:
        purse = sorted(([day or date.max, amount] for b, day, amount in payments if b == bid), key=lambda p: p[0])
        for _, order, day, value in sorted((o for o in orders if o[0] == bid), key=lambda o: (o[2], o[1])):
            left, settled_on = value, None
            while left and purse:
                part = min(left, purse[0][1])
                left, purse[0][1], settled_on = left - part, purse[0][1] - part, purse[0][0]
                if not purse[0][1]:
                    purse.pop(0)
            done = settled_on if not left and settled_on != date.max else None
            found[bid, order] = (day, value, value - left, left, done, (TODAY - day).days if left else None)
    return found


def test_oldest_orders_are_settled_first(spark):
    rng = random.Random(6)
    some_day = lambda: date(2017, 5, 1) + timedelta(days=rng.randrange(12))
    orders = [(rng.choice(["big", "big", "B", "C", "D"]), n, some_day(), Decimal(rng.randrange(1, 900)) / 4) for n in range(160)]
    payments = [(rng.choice(["big", "big", "B", "C", "none"]), rng.choice([some_day(), some_day(), None]), Decimal(rng.randrange(1, 1200)) / 4) for _ in range(110)]
    per_day = spark.createDataFrame(payments, "bid string, paid_on date, amount decimal(38,2)").groupBy("bid", "paid_on").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
    found = settlement.order_settlement(spark.createDataFrame(orders, "bid string, order_id long, order_date date, order_value decimal(38,2)"), per_day, TODAY)
    rows, expected = found.collect(), plain_settlement(orders, payments)
    assert len(rows) == len(expected) and {(r[0], r[1]): tuple(r)[2:] for r in rows} == expected
    totals = {r["bid"]: r["open_value"] for r in settlement.open_order_totals(found).collect()}
    assert totals == {b: v for b in "big B C D".split() if (v := sum(o[3] for (bid, _), o in expected.items() if bid == b))}


def test_order_values_and_payments(spark):
    line = lambda n, order, day, amount, **more: {"order_item_id": str(n), "order_id": order, "buyer_id": "C1", "listing_id": "gone", "quantity": 3, "cancelled_units": 1, "returned_units": 0, "return_requested_quantity": 0,
                                                  "order_item_amount": Decimal(amount), "src_created_time": datetime(2017, 5, day, 9), **more}
    lines = table(spark, "order_items", line(1, 1, 3, 10), line(2, 1, 2, 10), line(3, 1, 4, 10, quantity=0), line(4, 2, 1, 0), line(5, 3, 1, 5, buyer_id="C2"), line(6, 4, 1, 5, returned_units=None))
    buyers = table(spark, "buyers", {"customerid": "C1", "businessid": "S1"}, {"customerid": "C2", "businessid": "lost"})
    stores = table(spark, "businesses", {"businessid": "S1"}, {"businessid": "S1"})
    assert [tuple(r) for r in settlement.order_values(lines, buyers, stores).collect()] == [("S1", 1, date(2017, 5, 2), Decimal("13.33"))]
    cheques = spark.createDataFrame([("S1", date(2017, 5, 1), Decimal(n), s, 0, 0) for n, s in [(5, "Cleared"), (-5, "Cleared"), (7, "cleared"), (2, "Cleared")]], LEDGER)
    repaid = spark.createDataFrame([("S1", 4, "Cleared", date(2017, 5, 1)), ("S1", 4, "Cleared", None), ("S1", 9, "Pending", None)], "bid string, amount bigint, status string, collected_date date")
    assert {tuple(r) for r in settlement.cleared_payments(cheques, repaid).collect()} == {("S1", date(2017, 5, 1), Decimal(11)), ("S1", None, Decimal(4))}


def test_repayment_with_open_credit(spark):
    row = lambda store, status, days, day="": {"cust_id": store, "confirmed_cleared": status, "days_to_repay": days, "cheque_collected_date": day}
    ledger = table(
        spark, "credit_ledger", row("S1", "Cleared", "2 days"), row("S1", "Cleared", "2"), row("S1", "Cleared", "5"), row("S1", "Pending", "1", "2017-11-25"), row("S1", "", "", "11/24/2017"), row("S1", "Pending", "", "2017-11-28"),
        row("S1", "Cleared", "NA"), row("S1", "Bounced", "", "soon"), row("S2", "Cleared", "0"), row("S2", "Pending", "", "2017-11-27"), row("", "Cleared", "2"),
    )
    terms = spark.createDataFrame([("S1", "CASH")], "bid string, creditProduct string")
    found = {tuple(r)[:4]: r["repaid_share"] for r in settlement.credit_repayment_curve(credit.credit_durations(ledger), terms, TODAY).collect()}
    # after 2 days 2 of 5 are repaid, after 5 the only one that has run so long
    assert {k: round(v, 9) for k, v in found.items()} == {("CASH", 2, 5, 2): 0.4, ("CASH", 5, 1, 1): 1.0, (None, 0, 2, 1): 0.5}


def test_each_pair_of_thresholds_equals_a_replay(spark):
    rng = random.Random(8)
    rows = [("S", Decimal(rng.randrange(900)), Decimal(rng.randrange(90)), rng.randrange(14), rng.randrange(9), rng.choice(["NONE", "NONE", "NONE", "WL", "BL"])) for _ in range(300)]
    days = spark.createDataFrame([(b, 2, v + w, v, o, c, e) for b, v, w, o, c, e in rows], "bid string, cheques bigint, cheque_value decimal(38,2), bounced_value decimal(38,2), prior_cheque_bounces bigint, prior_credit_bounces bigint, exceptions string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in backtest.cheque_threshold_sweep(days).collect()}
    assert len(found) == 100
    for (own, total), got in found.items():
        refused = [r for r in rows if r[5] == "BL" or r[5] == "NONE" and (r[3] >= own or r[3] + r[4] > total)]
        taken = [r for r in rows if r not in refused]
        assert got == (2 * len(refused), *[sum(r[n] for r in side) for side in (refused, taken) for n in (1, 2)])
    assert {tuple(r)[2:] for r in backtest.cheque_threshold_sweep(days.limit(0)).collect()} == {(0,) * 5}


def test_live_thresholds_equal_the_backtest(spark):
    sweep = jobs.cheque_threshold_sweep(spark, data_dir("sf0.001")).where("cheque_threshold = 3 AND total_threshold = 5").first()
    totals = {r["takeCheque"]: r for r in backtest.backtest_totals(jobs.cheque_rule_backtest(spark, data_dir("sf0.001"))).collect()}
    refused = tuple(totals["no"])[1:] if "no" in totals else (0, 0, 0)
    assert (sweep["refused_cheques"], sweep["refused_bounced_value"], sweep["refused_good_value"]) == refused
    assert (sweep["accepted_bounced_value"], sweep["accepted_good_value"]) == tuple(totals["yes"])[2:]


def test_last_day_of_the_audit_is_the_call_list(spark):
    key = lambda r: (r["bid"], r["storename"], r["phonenumber"], r["callReason"])
    audited = jobs.limits_at_delivery(spark, data_dir("sf0.001")).where(F.col("as_of") == F.lit(jobs.RUN_DATE))
    assert sorted(map(key, audited.where("callReason != 'Call Not Required'").collect()), key=str) == sorted(map(key, jobs.call_list(spark, data_dir("sf0.001")).collect()), key=str)
    assert audited.count() == jobs.deliveries_due(spark, data_dir("sf0.001")).count()
