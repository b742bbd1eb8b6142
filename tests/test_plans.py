"""Physical plans: no Python in the row path, one scan per tracker, pushed-down filters."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from ledgerwise.plans import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scans(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("Location:") and f"/{table}.parquet" in line)


def test_limits_plan_is_native_and_scans_each_input_once(spark, sf001):
    plan = _plan(jobs.refresh_limits(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    for table in (
        "businesses", "cheque_exceptions", "buyers", "listings", "order_items",
        "delivery_attempts", "reason_codes", "cheque_ledger", "credit_accounts", "credit_ledger",
    ):
        assert _scans(plan, table) == 1, table
    # limits are per store; shipping localities are not needed
    assert _scans(plan, "addresses") == 0


def test_feature_plans_scan_their_ledger_once(spark, sf001):
    assert _scans(_plan(jobs.cheque_features(spark, sf001)), "cheque_ledger") == 1
    assert _scans(_plan(jobs.credit_features(spark, sf001)), "credit_ledger") == 1


def test_delivery_day_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.deliveries_due(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "updated_promise_time" in line]
    assert pushed, plan


def test_snapshot_read_prunes_to_one_date(spark):
    import tempfile
    from datetime import date

    from ledgerwise.sources.sinks import publish_partition, read_snapshot

    out = tempfile.mkdtemp(prefix="prune-")
    rows = spark.createDataFrame([("A", 1)], "bid string, n int")
    for day in (date(2017, 11, 26), date(2017, 11, 27)):
        publish_partition(rows, f"{out}/support_view", day)
    df = read_snapshot(spark, out, "support_view", date(2017, 11, 27))
    plan = _plan(df)
    assert any(line.startswith("PartitionFilters") and "as_of" in line for line in plan.splitlines())
    assert df.count() == 1
