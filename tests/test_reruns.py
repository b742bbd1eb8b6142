"""Reruns, empty results, tables stored as folders and bad cells must not harm other results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerwise.plans import jobs
from ledgerwise.plans.pipeline import limits
from ledgerwise.sources.sinks import publish_partition, read_partition
from ledgerwise.sources.tables import MissingColumnsError, load_inputs, read_tracker
from ledgerwise.streaming import jobs as streams

DAY = date(2017, 11, 27)


def test_an_empty_result_replaces_the_date_and_no_other(spark, tmp_path):
    path, rows = str(tmp_path / "report"), spark.createDataFrame([("a", 1)], "bid string, n int")
    publish_partition(rows.limit(0), path, DAY)
    assert read_partition(spark, path, DAY).count() == 0
    publish_partition(rows, path, DAY)
    publish_partition(rows, path, DAY - timedelta(1))
    publish_partition(rows.limit(0), path, DAY)
    assert read_partition(spark, path, DAY).count() == 0
    assert read_partition(spark, path, DAY - timedelta(1)).count() == 1


def test_columns_are_checked_on_every_read(spark, sf001, tmp_path):
    path, ledger = str(tmp_path / "ledger"), spark.read.parquet(f"{sf001}/cheque_ledger.parquet").limit(5)
    ledger.write.parquet(path)
    assert read_tracker(spark, path, "cheque_ledger").count() == 5
    ledger.drop("amount").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingColumnsError):
        read_tracker(spark, path, "cheque_ledger")


def test_streams_read_a_table_stored_as_a_folder_and_keep_dates_apart(spark, sf001, tmp_path):
    inputs, landing = load_inputs(spark, sf001), str(tmp_path / "landing")
    spark.read.parquet(f"{sf001}/order_items.parquet").repartition(3).write.parquet(f"{landing}/order_items.parquet")
    for day in (DAY, DAY - timedelta(1)):
        due = streams.streaming_deliveries_due(spark, inputs, landing, str(tmp_path / "out"), day, jobs.DAILY_POLICY)
        batch = jobs.pipeline.deliveries(inputs, day, jobs.DAILY_POLICY).select(due.columns)
        due, batch = (rows.withColumn("order_value", F.round("order_value", 2)) for rows in (due, batch))
        assert batch.count() > 0
        assert due.exceptAll(batch).count() == batch.exceptAll(due).count() == 0


def test_a_huge_credit_amount_touches_its_own_store_only(spark, sf001):
    inputs = load_inputs(spark, sf001)
    bad = inputs.credit_ledger.where("trim(cust_id) != ''").select("cust_id").first()[0]
    amount = F.when(F.col("cust_id") == bad, "99999999999999999").otherwise(F.col("cumulative_amount"))
    changed = limits(inputs.replace(credit_ledger=inputs.credit_ledger.withColumn("cumulative_amount", amount)), jobs.DAILY_POLICY)
    others = F.col("bid") != bad
    assert changed.where(others).exceptAll(limits(inputs, jobs.DAILY_POLICY).where(others)).count() == 0
