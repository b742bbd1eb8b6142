"""Policy switches: decimal credit amounts, floored credit limits, export columns, strict ingest."""

from __future__ import annotations

import tempfile
from dataclasses import replace
from decimal import Decimal

import pytest

from ledgerwise.config import Policy
from ledgerwise.operators import credit
from ledgerwise.operators import policy as rules
from ledgerwise.plans import ingest, jobs, pipeline
from ledgerwise.sources.tables import load_inputs
from tests.test_cells_and_rules import _cheque_rows, _credit_rows
from tests.test_policy_cases import POLICY_CASES, _policy_exposure


def test_decimal_credit_amounts(spark):
    raw = _credit_rows(spark, [("ST-1", "1,234.50", "", ""), ("ST-1", "-5", "", ""),
                               ("ST-1", "Rs. 5", "", ""), ("ST-1", "", "", "")])
    rows = credit.clean_credit_ledger(raw, "decimal").collect()
    assert [r["amount"] for r in rows] == [Decimal("1234.50"), Decimal("-5.00"), Decimal("0.00")]
    assert credit.credit_rejects(raw, "decimal").count() == 1
    with pytest.raises(ValueError):
        credit.clean_credit_ledger(raw, "words")


def test_floored_credit_limit(spark):
    floored = replace(Policy(), floor_credit_limit=True)
    got = {r["bid"]: r["credit_limit_today"] for r in rules.apply_policy(_policy_exposure(spark), floored).collect()}
    assert got["P12"] == Decimal(0)
    assert got["P6"] == Decimal(POLICY_CASES["P6"][13])


def test_strict_ingest_fails_on_malformed_rows(spark):
    good = _cheque_rows(spark, [("2017-01-01", "100", "", "")])
    bad = _cheque_rows(spark, [("2017-01-01", "100", "", ""), ("Oct", "100", "", "")])
    assert ingest.ingest_cheque_tracker(spark, good, tempfile.mkdtemp(), strict=True).count() == 1
    with pytest.raises(ingest.RejectedRowsError):
        ingest.ingest_cheque_tracker(spark, bad, tempfile.mkdtemp(), strict=True)
    assert ingest.ingest_cheque_tracker(spark, bad, tempfile.mkdtemp()).count() == 1


def test_decimal_amounts_flow_through_limits(spark, sf001):
    policy = replace(jobs.DAILY_POLICY, credit_amounts="decimal")
    limits = pipeline.limits(load_inputs(spark, sf001), policy)
    assert limits.count() == jobs.refresh_limits(spark, sf001).count()
    assert dict(limits.dtypes)["creditEverUseValue"] == "decimal(18,2)"
    assert dict(jobs.refresh_limits(spark, sf001).dtypes)["creditEverUseValue"] == "bigint"
