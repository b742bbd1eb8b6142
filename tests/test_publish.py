"""Publishing dated reports: laws of the limits table, reruns and date isolation."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerwise.plans import jobs, pipeline
from ledgerwise.sources.sinks import read_partition
from ledgerwise.sources.tables import MissingColumnsError, load_inputs, read_tracker
from tests.conftest import data_dir

RUN = date(2017, 11, 27)
OTHER = date(2017, 11, 26)


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_limits_laws(spark, scale):
    sf001 = data_dir(scale)
    limits = jobs.refresh_limits(spark, sf001).cache()
    assert limits.count() == limits.select("bid").distinct().count()
    assert limits.where((F.col("exceptions") == "BL") & (
        (F.col("maxChequeAmountToday") != 0) | (F.col("takeCredit") != "no"))).count() == 0
    assert limits.where((F.col("deliver") == "no") != (F.col("totalBouncedOutstanding") > 0)).count() == 0
    assert limits.where((F.col("takeCredit") == "yes") & (F.col("creditActive") != "yes")).count() == 0
    spine = jobs.customer_spine(spark, sf001)
    assert limits.select("bid").subtract(spine).count() == 0
    assert spine.subtract(limits.select("bid")).count() == 0
    calls = jobs.call_list(spark, sf001)
    held = jobs.deliveries_due(spark, sf001).join(limits.where(F.col("deliver") == "no"), "bid", "left_semi")
    keys = ["bid", "storename", "phonenumber"]
    assert held.select(keys).subtract(calls.select(keys)).count() == 0
    assert calls.where((F.col("deliver") == "no") & (F.col("callReason") != "Bounced Cheques Outstanding")).count() == 0
    limits.unpersist()


def test_missing_tracker_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="tracker-")
    source = data_dir("sf0.001")
    for name in os.listdir(source):
        if name != "cheque_ledger.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    path = os.path.join(folder, "cheque_ledger.parquet")
    table = pq.read_table(os.path.join(source, "cheque_ledger.parquet"))
    pq.write_table(table.drop(["amount"]), path)
    with pytest.raises(MissingColumnsError):
        read_tracker(spark, path, "cheque_ledger")
    with pytest.raises(MissingColumnsError):
        jobs.daily_limits_refresh(spark, folder)
    assert not os.path.exists(jobs.job_folder(spark, "daily_limits_refresh", folder))


def test_csv_tracker_export_reads_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "cheque_ledger.parquet"))
    src.select("remarks", "amount", "businessid", "cheque_date", "final_status", "bounce_reason",
               "replacement_days").write.option("header", True).csv(f"{folder}/export")
    df = read_tracker(spark, f"{folder}/export", "cheque_ledger", fmt="csv")
    assert df.columns[:3] == ["sl_no", "cheque_date", "businessid"]
    assert df.where(F.col("sl_no").isNotNull()).count() == 0
    assert df.count() == src.count()


def test_catalog_tables_feed_the_pipeline(spark, small):
    from ledgerwise.sources.tables import Inputs, read_warehouse

    spark.read.parquet(f"{small}/businesses.parquet").createOrReplaceTempView("store_snapshot")
    businesses = read_warehouse(spark, "businesses", table="store_snapshot")
    assert businesses.schema == load_inputs(spark, small).businesses.schema
    inputs = Inputs(spark, small, {"businesses": businesses})
    assert pipeline.spine(inputs, jobs.DAILY_POLICY).count() == jobs.customer_spine(spark, small).count()
    spark.createDataFrame([("x",)], "businessid string").createOrReplaceTempView("thin_snapshot")
    with pytest.raises(MissingColumnsError):
        read_warehouse(spark, "businesses", table="thin_snapshot")


def test_command_line_daily_run(spark, small):
    from ledgerwise.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-")
    main(["daily", "--inputs", small, "--out", out, "--as-of", "2017-11-27",
          "--exclude-store", "ST-1000000007", "--exclude-buyer", "CU-2000000011"])
    assert _rows(read_partition(spark, f"{out}/limits", RUN).drop("as_of")) == _rows(
        jobs.refresh_limits(spark, small))
    main(["ingest", "cheque_ledger", "--path", f"{small}/cheque_ledger.parquet", "--out", out])
    assert spark.read.parquet(f"{out}/cheque_ledger").count() == jobs.clean_cheque_ledger(spark, small).count()


def test_csv_sink_round_trip(spark, small):
    from ledgerwise.sources.sinks import write_table
    from ledgerwise.sources.tables import table_path

    folder = tempfile.mkdtemp(prefix="csv-sink-")
    ledger = read_tracker(spark, table_path(small, "credit_ledger"), "credit_ledger")
    write_table(ledger, f"{folder}/credit_ledger", fmt="csv")
    back = read_tracker(spark, f"{folder}/credit_ledger", "credit_ledger", fmt="csv")

    def cells(df):
        # CSV keeps no difference between an empty cell and a missing one
        return sorted(tuple("" if v is None else v for v in r) for r in df.collect())

    assert cells(back) == cells(ledger)
    # awkward cells made up for the test: quotes, a line break, commas and padding
    odd_rows = spark.createDataFrame(
        [(' ST-1 ', '1,000', 'said "paid"', 'Yes', 'line one\nline two', '1', '', '')],
        ledger.schema,
    )
    write_table(odd_rows, f"{folder}/odd", fmt="csv")
    assert cells(read_tracker(spark, f"{folder}/odd", "credit_ledger", fmt="csv")) == cells(odd_rows)
    write_table(ledger.limit(3), f"{folder}/credit_ledger", fmt="csv")
    assert read_tracker(spark, f"{folder}/credit_ledger", "credit_ledger", fmt="csv").count() == 3
