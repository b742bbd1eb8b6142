"""A mistyped amount of 16 digits inflates its own store's figures and nothing else."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerwise.operators import policy as rules
from ledgerwise.plans import jobs, pipeline
from ledgerwise.sources.tables import load_inputs
from ledgerwise.streaming import jobs as streams
from tests.conftest import data_dir

HUGE = "9999999999999999"
MOST = "9999999999999999.99"
STORE = "ST-1000000003"


@pytest.fixture(scope="module")
def mistyped(spark):
    """The tracker with three such rows, made up for the test, for one store."""
    ledger = load_inputs(spark, data_dir("sf0.001")).cheque_ledger
    row = lambda day, status, reason: ledger.limit(1).withColumns({
        "businessid": F.lit(STORE), "cheque_date": F.lit(day), "amount": F.lit(HUGE), "final_status": F.lit(status), "bounce_reason": F.lit(reason),
    })
    rows = row("2017-09-01", "Bounced", "insufficient funds").union(row("2017-09-02", "Bounced", "insufficient funds")).union(row("2017-01-02", "Cleared", ""))
    return ledger.union(rows)


def test_limits_of_other_stores_stay(spark, mistyped):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    before = {r["bid"]: r for r in pipeline.limits(inputs, jobs.DAILY_POLICY).collect()}
    after = {r["bid"]: r for r in pipeline.limits(inputs.replace(cheque_ledger=mistyped), jobs.DAILY_POLICY).collect()}
    assert {b for b in before if before[b] != after[b]} == {STORE}
    row = after[STORE]
    assert [str(row[c]) for c in ("totalChequesValue", "currBouncedValue", "everBouncedValue", "grandpaMax")] == [MOST, MOST, MOST, f"{HUGE}.00"]
    assert row["deliver"] == "no"


def test_a_huge_legacy_cheque_keeps_its_limit(spark):
    rows = spark.createDataFrame([("S1", "yes", HUGE, 0)], "bid string, takeCheque string, amount string, order_dates bigint")
    rounded_up = rules.cheque_limit(rows.withColumn("grandpaMax", F.col("amount").cast("decimal(18,2)")))
    assert str(rounded_up.first()["maxChequeAmountToday"]) == MOST


def test_stream_equals_batch(spark, mistyped, tmp_path):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    mistyped.write.parquet(str(tmp_path / "in" / "cheque_ledger-1.parquet"))
    streamed = streams.streaming_cheque_features(spark, inputs, str(tmp_path / "in"), str(tmp_path / "out"), jobs.DAILY_POLICY)
    batch = pipeline.cheque_features(inputs.replace(cheque_ledger=mistyped), jobs.DAILY_POLICY)
    assert sorted(streamed.collect()) == sorted(batch.collect())
