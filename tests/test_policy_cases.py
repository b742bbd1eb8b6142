"""Hand-worked limit-policy and call-list cases on made-up exposure rows."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerwise.config import Policy
from ledgerwise.operators import policy as rules
from ledgerwise.operators.policy import EXPOSURE_COLUMNS

_TEXT = {"bid", "storename", "exceptions", "creditProduct", "creditActive"}
_DOUBLE = {"order_value", "reattempt_pct", "creditAvgRepayDays", "creditAvgRepayAttempts", "avgRepayTime"}
_MONEY = {
    "creditTransactionLimit", "creditOverallLimit", "totalChequesValue", "currOutsValue",
    "currBouncedValue", "everBouncedValue", "grandpaMax",
}


def _type(c):
    if c in _TEXT:
        return StringType()
    if c in _DOUBLE:
        return DoubleType()
    if c in _MONEY:
        return DecimalType(18, 2)
    return LongType()


EXPOSURE_SCHEMA = StructType([StructField(c, _type(c), True) for c in EXPOSURE_COLUMNS])


def _value(c, v):
    if v is None:
        return None
    t = _type(c)
    if isinstance(t, DecimalType):
        return Decimal(str(v))
    if isinstance(t, DoubleType):
        return float(v)
    return v


def exposure_rows(spark, cases):
    rows = []
    for bid, over in cases:
        base = {c: 0 for c in EXPOSURE_COLUMNS}
        base.update(bid=bid, storename=f"Store {bid}", exceptions="NONE", creditProduct=None,
                    creditActive="no")
        base.update(over)
        rows.append(tuple(_value(c, base[c]) if c not in _TEXT else base[c] for c in EXPOSURE_COLUMNS))
    return spark.createDataFrame(rows, EXPOSURE_SCHEMA)


def _product(name):
    return {"-": None, "PDC": "Lender-PDC", "CASH": "Lender-CASH"}[name]


# case: exceptions, open bounces (cheque, credit), ever bounced (cheque, credit), reattempt,
# order_dates, grandpaMax, product, terms (transaction, overall, outstanding),
# expected deliver, rule v0, rule v1, cheque limit (v0), takeCredit, credit limit
POLICY_CASES = {
    "P1": ("NONE", (0, 0), (0, 0), 0, 4, 0, "-", (0, 0, 0), "yes", "yes", "yes", 10000, "no", 0),
    "P2": ("NONE", (0, 0), (0, 0), 0.25, 5, 0, "-", (0, 0, 0), "yes", "yes", "yes", 30000, "no", 0),
    "P3": ("NONE", (0, 0), (0, 0), 0.26, 1, 30000, "-", (0, 0, 0), "yes", "yes", "no", 10000, "no", 0),
    "P4": ("NONE", (0, 0), (0, 0), 0, 1, 30000.01, "-", (0, 0, 0), "yes", "yes", "yes", 31000, "no", 0),
    "P5": ("NONE", (0, 0), (3, 0), 0, 9, 0, "-", (0, 0, 0), "yes", "no", "yes", 0, "no", 0),
    "P6": ("NONE", (0, 0), (2, 3), 0, 9, 0, "PDC", (20000, 50000, 0), "yes", "yes", "no", 30000, "yes", 20000),
    "P7": ("NONE", (0, 0), (2, 4), 0, 9, 0, "PDC", (20000, 50000, 0), "yes", "no", "no", 0, "no", 0),
    "P8": ("WL", (1, 0), (6, 0), 0, 9, 0, "-", (0, 0, 0), "no", "yes", "yes", 30000, "no", 0),
    "P9": ("WL", (0, 1), (0, 1), 0, 9, 0, "PDC", (20000, 50000, 45000), "no", "yes", "no", 30000, "yes", 5000),
    "P10": ("BL", (0, 0), (0, 0), 0, 9, 90000, "PDC", (20000, 50000, 0), "yes", "no", "no", 0, "no", 0),
    "P11": ("NONE", (0, 0), (0, 0), 0, 9, 0, "CASH", (5000, 50000, 0), "yes", "yes", "no", 30000, "yes", 15000),
    "P12": ("NONE", (0, 0), (0, 0), 0, 9, 0, "PDC", (20000, 50000, 60000), "yes", "yes", "no", 30000, "yes", -10000),
    "P13": ("NONE", (1, 0), (1, 0), 0, 9, 0, "PDC", (20000, 50000, 0), "no", "no", "no", 0, "no", 0),
}


def _policy_exposure(spark):
    cases = []
    for bid, (exc, open_b, ever, reatt, days, grandpa, prod, terms, *_rest) in POLICY_CASES.items():
        cases.append((bid, {
            "exceptions": exc, "currBouncedCount": open_b[0], "currCreditBouncedCount": open_b[1],
            "everBouncedCount": ever[0], "creditEverBouncedCount": ever[1], "reattempt_pct": reatt,
            "order_dates": days, "grandpaMax": grandpa, "creditProduct": _product(prod),
            "creditActive": "no" if prod == "-" else "yes", "creditTransactionLimit": terms[0],
            "creditOverallLimit": terms[1], "currCreditOutsValue": terms[2],
        }))
    return exposure_rows(spark, cases)


def test_limit_policy_cases(spark):
    got = {r["bid"]: r for r in rules.apply_policy(_policy_exposure(spark), Policy()).collect()}
    for bid, case in POLICY_CASES.items():
        deliver, v0, _, cheque_cap, take_credit, credit_cap = case[8], case[9], case[10], case[11], case[12], case[13]
        row = got[bid]
        assert row["deliver"] == deliver, bid
        assert row["takeCheque"] == v0, bid
        assert row["maxChequeAmountToday"] == Decimal(cheque_cap), bid
        assert row["takeCredit"] == take_credit, bid
        assert row["credit_limit_today"] == Decimal(credit_cap), bid


def test_cheque_rule_v1_cases(spark):
    df = rules.cheque_eligibility_v1(rules.delivery_hold(_policy_exposure(spark)))
    got = {r["bid"]: r["takeCheque"] for r in df.collect()}
    assert got == {bid: case[10] for bid, case in POLICY_CASES.items()}


def test_unknown_cheque_rule_is_refused(spark):
    with pytest.raises(ValueError):
        rules.cheque_eligibility(_policy_exposure(spark), Policy(cheque_rule="v9"))


# case: deliver, totalChequesEver, order_dates, creditEverUseCount, active, cheque limit,
# credit limit, order value, expected reason
CALL_CASES = {
    "K1": ("no", 0, 9, 0, "no", 0, 0, 1, "Bounced Cheques Outstanding"),
    "K2": ("yes", 5, 9, 0, "no", 30000, 0, 30000, "Cheque Limit Insufficient"),
    "K3": ("yes", 5, 9, 0, "no", 30000, 0, 29999.99, "Call Not Required"),
    "K4": ("yes", 2, 5, 0, "no", 30000, 0, 30000, "Cheque Limit Insufficient"),
    "K5": ("yes", 1, 1, 0, "no", 10000, 0, 50000, "Call Not Required"),
    "K6": ("yes", 5, 9, 3, "yes", 30000, 10000, 20000, "Credit and Cheque Limits Insufficient"),
    "K7": ("yes", 0, 9, 3, "yes", 30000, 10000, 10000, "Credit Limit Insufficient"),
}


def _call_inputs(spark):
    limit_rows = []
    for bid, (deliver, cheques, days, uses, active, cap, credit_cap, _v, _r) in CALL_CASES.items():
        limit_rows.append((bid, {
            "currBouncedCount": 1 if deliver == "no" else 0, "totalChequesEver": cheques,
            "order_dates": days, "creditEverUseCount": uses, "creditActive": active,
        }))
    limits = rules.apply_policy(exposure_rows(spark, limit_rows), Policy())
    # force the tabulated limits, whatever the rules would give for these made-up rows
    caps = spark.createDataFrame(
        [(bid, Decimal(c[5]), Decimal(c[6])) for bid, c in CALL_CASES.items()],
        "bid string, cap decimal(18,2), credit_cap decimal(18,2)",
    )
    limits = (
        limits.join(caps, "bid")
        .withColumn("maxChequeAmountToday", F.col("cap"))
        .withColumn("credit_limit_today", F.col("credit_cap"))
        .drop("cap", "credit_cap")
    )
    deliveries = spark.createDataFrame(
        [(bid, f"Store {bid}", "555", float(c[7])) for bid, c in CALL_CASES.items()]
        + [("K8", "Unknown store", "556", 99999.0)],
        "bid string, storename string, phonenumber string, order_value double",
    )
    return limits, deliveries


def test_call_reasons(spark):
    limits, deliveries = _call_inputs(spark)
    exposure = rules.delivery_exposure(limits, deliveries, Policy())
    got = {r["bid"]: r["callReason"] for r in rules.call_reason(exposure).collect()}
    expected = {bid: c[8] for bid, c in CALL_CASES.items()}
    expected["K8"] = "Call Not Required"
    assert got == expected
    kept = {r["bid"] for r in rules.call_list(exposure).collect()}
    assert kept == {b for b, r in expected.items() if r != "Call Not Required"}


def test_combined_limit_option(spark):
    limits, deliveries = _call_inputs(spark)
    policy = replace(Policy(), combined_limit="cheque_plus_credit")
    exposure = rules.delivery_exposure(limits, deliveries, policy)
    got = {r["bid"]: r["callReason"] for r in rules.call_reason(exposure).collect()}
    assert got["K6"] == "Credit Limit Insufficient"
