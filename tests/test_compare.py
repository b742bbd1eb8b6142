"""Comparison of two runs: self-comparison law and every explanation cause."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerwise.operators import compare
from ledgerwise.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_compared_with_itself_has_no_changes(spark, scale):
    new = jobs.refresh_limits(spark, data_dir(scale)).cache()
    aligned = compare.align_snapshots(new, new)
    counts = compare.column_mismatch_counts(aligned).collect()
    assert len(counts) == 35 and all(r["mismatches"] == 0 for r in counts)
    ctx = compare.add_risk_context(aligned)
    assert compare.explain_cheque_changes_v0(ctx).count() == 0
    assert compare.explain_cheque_changes_v1(ctx).count() == 0
    assert compare.explain_credit_changes_all(ctx).count() == 0
    new.unpersist()


CTX_SCHEMA = (
    "bid string, takeCheque_x string, takeCheque_y string, takeCredit_x string, takeCredit_y string, "
    "exceptions_x string, exceptions_y string, creditProduct_x string, creditProduct_y string, "
    "currBouncedCount_x bigint, currBouncedCount_y bigint, currCreditBouncedCount_x bigint, "
    "currCreditBouncedCount_y bigint, creditActive string, reattempt_pct double, totalEverBounced bigint"
)


def _ctx(spark, rows):
    """Aligned rows made up for the test: (bid, overrides)."""
    names = [f.split()[0] for f in CTX_SCHEMA.split(", ")]
    base = dict(takeCheque_x="yes", takeCheque_y="no", takeCredit_x="yes", takeCredit_y="no",
                exceptions_x="NONE", exceptions_y="NONE", creditProduct_x="Lender-PDC",
                creditProduct_y="Lender-PDC", currBouncedCount_x=0, currBouncedCount_y=0,
                currCreditBouncedCount_x=0, currCreditBouncedCount_y=0, creditActive="yes",
                reattempt_pct=0.0, totalEverBounced=0)
    data = [tuple({**base, "bid": bid, **over}[n] for n in names) for bid, over in rows]
    return spark.createDataFrame(data, CTX_SCHEMA)


def test_every_cause_is_reached(spark):
    rows = [
        ("bl", {"exceptions_y": "BL"}),
        ("prod", {"creditProduct_y": None}),
        ("chq", {"currBouncedCount_y": 1}),
        ("crd", {"currCreditBouncedCount_y": 2}),
        ("ever6", {"totalEverBounced": 6}),
        ("reatt", {"reattempt_pct": 0.3}),
        ("ever4", {"totalEverBounced": 4}),
        ("ever3", {"totalEverBounced": 3}),
        ("none", {}),
        ("same", {"takeCheque_y": "yes", "takeCredit_y": "yes"}),
        ("back", {"takeCheque_x": "no", "takeCheque_y": "yes", "takeCredit_x": None, "takeCredit_y": "yes"}),
        ("inactive", {"creditActive": "no", "creditProduct_y": None}),
    ]
    ctx = _ctx(spark, rows)
    v0 = {r["bid"]: r["why_reason"] for r in compare.explain_cheque_changes_v0(ctx).collect()}
    assert v0 == {"bl": "changeInBL/WL", "prod": "Unclear", "chq": "BouncedChequeOutstanding",
                  "crd": "BouncedCreditOutstanding", "ever6": "5+BouncesCreditCheque",
                  "reatt": "Unclear", "ever4": "Too Many Cheque Bounces",
                  "ever3": "Too Many Cheque Bounces", "none": "Unclear", "back": "Unclear",
                  "inactive": "Unclear"}
    v1 = {r["bid"]: r["why_reason"] for r in compare.explain_cheque_changes_v1(ctx).collect()}
    assert v1["bl"] == "changeInBL/WL" and v1["none"] == "HasCreditNoCheque"
    inactive = _ctx(spark, [(b, {**o, "creditActive": "no"}) for b, o in rows])
    v1i = {r["bid"]: r["why_reason"] for r in compare.explain_cheque_changes_v1(inactive).collect()}
    assert v1i == {"bl": "changeInBL/WL", "prod": "creditProductChange", "chq": "BouncedChequeOutstanding",
                   "crd": "BouncedCreditOutstanding", "ever6": "5+BouncesCreditCheque",
                   "reatt": "25pctReattempt", "ever4": "RelaxedAllowedBounces", "ever3": "Unclear",
                   "none": "Unclear", "back": "Unclear", "inactive": "creditProductChange"}
    status = {r["bid"]: r["takeChequeStatus"] for r in compare.explain_cheque_changes_v1(ctx).collect()}
    assert status["back"] == "no->yes" and status["none"] == "yes->no" and "same" not in status
    credit_all = {r["bid"]: r["why_reason"] for r in compare.explain_credit_changes_all(ctx).collect()}
    assert credit_all["inactive"] == "Not Activated for Credit" and credit_all["reatt"] == "25pctReattempt"
    assert credit_all["back"] == "Unclear"
    credit = compare.explain_credit_changes(ctx)
    assert "inactive" not in {r["bid"] for r in credit.collect()}
    assert {"takeCredit_x", "takeCredit_y"} <= set(credit.columns)
    counts = compare.change_reason_counts(compare.explain_credit_changes_all(ctx)).collect()
    assert [r["count"] for r in counts] == sorted((r["count"] for r in counts), reverse=True)
    assert sum(r["count"] for r in counts) == len(credit_all)


def test_side_by_side_and_impact_helpers(spark):
    old = spark.createDataFrame([("A", "yes", Decimal(1)), ("B", "no", Decimal(2)), ("C", "no", None)],
                                "bid string, takeCredit string, credit_limit_today decimal(18,2)")
    new = spark.createDataFrame([("A", "no", Decimal(1)), ("B", "no", Decimal(3)), ("D", "yes", None)],
                                "bid string, takeCredit string, credit_limit_today decimal(18,2)")
    aligned = compare.align_snapshots(old, new)
    assert {r["bid"] for r in aligned.collect()} == {"A", "B", "C"}
    chosen = compare.changed_decision_bids(aligned, "takeCredit")
    stacked = compare.customer_side_by_side(old, new, chosen).orderBy("version").collect()
    assert [(r["version"], r["bid"], r["takeCredit"]) for r in stacked] == [("new", "A", "no"), ("old", "A", "yes")]
    rows = compare.column_mismatch_rows(aligned, "credit_limit_today").collect()
    assert [(r["bid"], r["old_value"], r["new_value"]) for r in rows] == [("B", Decimal(2), Decimal(3))]
