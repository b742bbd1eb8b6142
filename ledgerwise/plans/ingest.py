"""Tracker ingest jobs: validate the hand-kept trackers and write typed tables.

Each job types the tracker once, persists that typed projection (every row tagged
kept, dropped or rejected) and writes the typed table and its side output from it,
so the tracker is read once. Writing replaces the previous tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators import cheques, credit
from ledgerwise.sources.schemas import TRACKER_COLUMNS
from ledgerwise.sources.sinks import write_table
from ledgerwise.sources.tables import require_columns


def _base(out_root: str) -> str:
    return out_root.rstrip("/")


class RejectedRowsError(ValueError):
    """A strict ingest found malformed tracker rows."""


def _fail_if_rejected(rejects_path: str, spark: SparkSession, table: str) -> None:
    n = spark.read.parquet(rejects_path).count()
    if n:
        raise RejectedRowsError(f"{table}: {n} malformed row(s), listed at {rejects_path}")


def ingest_cheque_tracker(
    spark: SparkSession, raw: DataFrame, out_root: str, strict: bool = False
) -> DataFrame:
    """Typed, classified cheque ledger at ``<out>/cheque_ledger``; rejects beside it.

    With ``strict`` the job fails when any row was rejected (after writing the
    rejects, so they can be inspected).
    """
    require_columns(raw, TRACKER_COLUMNS["cheque_ledger"], "cheque_ledger")
    typed = cheques.type_cheque_ledger(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = typed.where(F.col("outcome") == cheques.KEPT).select(
            "date", "bid", F.col("amount_value").alias("amount"), "finalstatus",
            "bouncereason", "repldays",
        )
        ledger = cheques.flag_customer_fault(cheques.classify_bounce_reasons(kept))
        rejects = typed.where(F.col("outcome") == cheques.REJECTED).select(
            *cheques.RAW_COLUMNS, "reject_reason"
        )
        write_table(ledger, f"{_base(out_root)}/cheque_ledger")
        write_table(rejects, f"{_base(out_root)}/cheque_ledger_rejects")
    finally:
        typed.unpersist()
    if strict:
        _fail_if_rejected(f"{_base(out_root)}/cheque_ledger_rejects", spark, "cheque_ledger")
    return spark.read.parquet(f"{_base(out_root)}/cheque_ledger")


def ingest_credit_tracker(
    spark: SparkSession, raw: DataFrame, out_root: str, strict: bool = False, amounts: str = "digits"
) -> DataFrame:
    """Typed credit ledger (with collection date and net amount) and its rejects.

    With ``strict`` the job fails when any row was rejected.
    """
    require_columns(raw, TRACKER_COLUMNS["credit_ledger"], "credit_ledger")
    typed = credit.type_credit_ledger(raw, amounts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = typed.where(F.col("outcome") == credit.KEPT).select(
            "bid", "amount", "status", F.col("ever_bounced_flag").alias("ever_bounced"),
            "repayDays", "repayAttempts", "collected_date",
            F.col("net_amount").alias("net_collection_amount"),
        )
        rejects = typed.where(F.col("outcome") == credit.REJECTED).select(
            *raw.columns, "reject_reason"
        )
        write_table(kept, f"{_base(out_root)}/credit_ledger")
        write_table(rejects, f"{_base(out_root)}/credit_ledger_rejects")
    finally:
        typed.unpersist()
    if strict:
        _fail_if_rejected(f"{_base(out_root)}/credit_ledger_rejects", spark, "credit_ledger")
    return spark.read.parquet(f"{_base(out_root)}/credit_ledger")


def ingest_credit_accounts(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Typed table of active accounts with their terms, and the conflicting stores."""
    require_columns(raw, TRACKER_COLUMNS["credit_accounts"], "credit_accounts")
    accounts = credit.active_credit_customers(raw).join(credit.credit_terms(raw), "bid", "inner")
    write_table(accounts, f"{_base(out_root)}/credit_accounts")
    write_table(credit.credit_conflicts(raw), f"{_base(out_root)}/credit_account_conflicts")
    return spark.read.parquet(f"{_base(out_root)}/credit_accounts")
