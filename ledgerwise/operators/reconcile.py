"""Trackers against themselves and the visits: edits between exports, repeated rows, cheques never written down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.rules import bounce_category, customer_fault
from ledgerwise.operators import cheques

TOTAL = "decimal(38,2)"
DECISIONS = ("takeCheque", "maxChequeAmountToday", "takeCredit", "credit_limit_today")
#: What names a cheque in the tracker.
CHEQUE = ("businessid", "bank", "cheque_no")


def _counted(*tables: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct row with how often each of the tables has it, as ``rows_0``, ``rows_1`` and so on."""
    marked = [t.select(*columns, *[F.lit(int(n == m)).alias(f"rows_{m}") for m in range(len(tables))]) for n, t in enumerate(tables)]
    together = marked[0]
    for other in marked[1:]:
        together = together.union(other)
    return together.groupBy(*columns).agg(*[F.sum(f"rows_{n}").alias(f"rows_{n}") for n in range(len(tables))])


def tracker_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Cheques whose tracker rows differ between two exports, and their open bounces in each.

    The tracker has no key and its serial numbers shift, so equal rows of both exports cancel
    each other out one by one, wherever they stand. What is left is summed up per cheque.
    """
    rows = _counted(older, newer, columns=[c for c in older.columns if c != "sl_no"])
    typed = cheques.type_cheque_ledger(rows, keep=("bank", "cheque_no", "rows_0", "rows_1"))
    open_bounce = (F.col("outcome") == cheques.KEPT) & (F.col("finalstatus") == "Bounced") & (customer_fault(bounce_category(F.col("bouncereason"))) == 1)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    more = F.col("rows_1") - F.col("rows_0")
    summed = typed.groupBy(*CHEQUE).agg(
        total("rows_0").alias("old"), total("rows_1").alias("new"), total(F.when(more < 0, -more)).alias("removed_rows"), total(F.when(more > 0, more)).alias("added_rows"),
        total(F.when(open_bounce, F.col("rows_0"))).alias("open_bounces_old"), total(F.when(open_bounce, F.col("rows_1"))).alias("open_bounces_new"),
    )
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("edited")
    return summed.where("removed_rows + added_rows > 0").select(*CHEQUE, change.alias("change"), "removed_rows", "added_rows", "open_bounces_old", "open_bounces_new")


def repeats_per_store(ledger: DataFrame, store: str, into: str) -> DataFrame:
    """``bid`` and how many rows of the ledger repeat an earlier one in every column."""
    return _counted(ledger, columns=ledger.columns).where("rows_0 > 1").groupBy(F.col(store).alias("bid")).agg(F.sum(F.col("rows_0") - 1).alias(into))


def repeated_payments(repeats: DataFrame, limits: DataFrame, limits_once: DataFrame) -> DataFrame:
    """Stores with repeated payments and their decisions with and without the repeats.

    ``repeats`` has ``bid, extra_cheques, extra_credits``; ``limits_once`` are the limits over
    ledgers without repeats.
    """
    once = limits_once.select("bid", *[F.col(c).alias(f"{c}_once") for c in DECISIONS])
    changed: Column = F.lit(False)
    for c in DECISIONS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"{c}_once"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return repeats.join(limits.select("bid", *DECISIONS), "bid").join(once, "bid").select(
        "bid", count("extra_cheques"), count("extra_credits"), *[name for c in DECISIONS for name in (c, f"{c}_once")], changed.alias("changed")
    )


def unrecorded_cheques(visits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Amounts of which a store handed over more cheques on visits than the raw tracker ``ledger`` has.

    Cheques are matched by store and amount alone, as they may be dated ahead. Rows that are
    equal in every column are copies and count once.
    """
    collected = visits.distinct().where("cheque > 0").groupBy("store_id", F.col("cheque").alias("amount")).agg(F.count("*").alias("collected"), F.max("attempt_date").alias("last_collected"))
    recorded = cheques.clean_cheque_ledger(ledger.distinct()).groupBy(F.col("bid").alias("store_id"), "amount").agg(F.count("*").alias("recorded"))
    missing = F.col("collected") - F.coalesce("recorded", F.lit(0))
    return collected.join(recorded, ["store_id", "amount"], "left").withColumn("missing", missing).where("missing > 0").select(
        "store_id", "amount", "collected", F.coalesce("recorded", F.lit(0)).alias("recorded"), "missing", (F.col("missing") * F.col("amount")).cast(TOTAL).alias("missing_value"), "last_collected"
    )
