"""Streaming jobs equal their batch versions after restarts over arriving files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from ledgerwise.plans import jobs, pipeline
from ledgerwise.operators import cheques
from ledgerwise.sources.tables import load_inputs
from ledgerwise.streaming import jobs as streams
from tests.conftest import data_dir
from tests.rowcompare import assert_same_rows


def _split(table_name: str, parts: int):
    """Slices of an input table in file order, as arriving files would carry them."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{table_name}.parquet"))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _arrive(folder: str, table_name: str, part, index: int) -> None:
    pq.write_table(part, os.path.join(folder, f"{table_name}-{index:04d}.parquet"))


def _same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    cols = a.columns
    assert_same_rows([tuple(r) for r in a.select(cols).collect()],
                     [tuple(r) for r in b.select(cols).collect()], cols)


def test_deliveries_and_calls_survive_restarts(spark):
    root = data_dir("sf0.001")
    inputs = load_inputs(spark, root)
    source = tempfile.mkdtemp(prefix="stream-src-")
    out_d = tempfile.mkdtemp(prefix="stream-due-")
    out_c = tempfile.mkdtemp(prefix="stream-calls-")
    parts = _split("order_items", 3)
    _arrive(source, "order_items", parts[0], 0)
    args = (jobs.RUN_DATE, jobs.DAILY_POLICY)
    streams.streaming_deliveries_due(spark, inputs, source, out_d, *args)
    streams.streaming_call_list(spark, inputs, source, out_c, *args)
    for i, part in enumerate(parts[1:], start=1):
        _arrive(source, "order_items", part, i)
    due = streams.streaming_deliveries_due(spark, inputs, source, out_d, *args)
    calls = streams.streaming_call_list(spark, inputs, source, out_c, *args)
    _same(due, jobs.deliveries_due(spark, root))
    _same(calls, jobs.call_list(spark, root))
    again = streams.streaming_deliveries_due(spark, inputs, source, out_d, *args)
    _same(again, due)


def test_cheque_features_stream(spark):
    root = data_dir("sf0.001")
    inputs = load_inputs(spark, root)
    source = tempfile.mkdtemp(prefix="stream-chq-")
    out = tempfile.mkdtemp(prefix="stream-chq-out-")
    parts = _split("cheque_ledger", 2)
    _arrive(source, "cheque_ledger", parts[0], 0)
    streams.streaming_cheque_features(spark, inputs, source, out, jobs.DAILY_POLICY, max_files_per_trigger=1)
    _arrive(source, "cheque_ledger", parts[1], 1)
    got = streams.streaming_cheque_features(spark, inputs, source, out, jobs.DAILY_POLICY)
    _same(got, pipeline.cheque_features(inputs, jobs.DAILY_POLICY))
    rejected = spark.read.parquet(f"{out}/rejects").count()
    assert rejected == cheques.cheque_rejects(inputs.cheque_ledger).count()
