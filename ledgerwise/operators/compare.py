"""Comparison of two limits runs and explanation of the decisions that changed.

Both runs are keyed by store, so aligning them is one left join on ``bid`` and
every count below is a single aggregate over the aligned table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import Policy
from ledgerwise.functions.rules import differs
from ledgerwise.operators.cheques import recent_cheque_use
from ledgerwise.operators.credit import recent_credit_collection
from ledgerwise.operators.policy import LIMIT_COLUMNS

KEY = "bid"
COMPARED_COLUMNS = tuple(c for c in LIMIT_COLUMNS if c != KEY)
NORMALIZED_COLUMNS = (
    "bid", "exceptions", "deliver", "takeCheque", "takeCredit", "creditProduct",
    "currBouncedCount", "currCreditBouncedCount",
)
_EXPLAIN_BASE = (
    "exceptions_x", "exceptions_y", "creditProduct_x", "creditProduct_y",
    "currBouncedCount_x", "currBouncedCount_y", "currCreditBouncedCount_x",
    "currCreditBouncedCount_y", "creditActive", "reattempt_pct", "totalEverBounced",
)
NOT_ACTIVATED = "Not Activated for Credit"


def align_snapshots(old: DataFrame, new: DataFrame, key: str = KEY) -> DataFrame:
    """Old (``_x``) and new (``_y``) side by side; stores only in the new run drop out."""
    x = old.select(key, *[F.col(c).alias(f"{c}_x") for c in old.columns if c != key])
    y = new.select(key, *[F.col(c).alias(f"{c}_y") for c in new.columns if c != key])
    return x.join(y, key, "left")


def column_mismatch_counts(aligned: DataFrame, columns=COMPARED_COLUMNS) -> DataFrame:
    """Per compared column, how many stores differ (NULL equals NULL)."""
    counts = aligned.agg(
        *[F.count_if(differs(F.col(f"{c}_x"), F.col(f"{c}_y"))).alias(c) for c in columns]
    )
    return counts.unpivot([], list(columns), "column_name", "mismatches")


def column_mismatch_rows(aligned: DataFrame, column: str, key: str = KEY) -> DataFrame:
    """Key, old value and new value where ``column`` differs."""
    x, y = F.col(f"{column}_x"), F.col(f"{column}_y")
    return aligned.where(differs(x, y)).select(key, x.alias("old_value"), y.alias("new_value"))


def customer_side_by_side(old: DataFrame, new: DataFrame, bids: DataFrame) -> DataFrame:
    """Old and new rows of the chosen stores, stacked with a ``version`` tag."""
    chosen = bids.select(KEY).distinct()
    tagged = [
        df.join(chosen, KEY, "left_semi").select(F.lit(tag).alias("version"), *df.columns)
        for tag, df in (("old", old), ("new", new))
    ]
    return tagged[0].unionByName(tagged[1])


def changed_decision_bids(aligned: DataFrame, column: str) -> DataFrame:
    """Stores present in both runs whose decision ``column`` differs."""
    x, y = F.col(f"{column}_x"), F.col(f"{column}_y")
    return aligned.where(y.isNotNull() & differs(x, y)).select(KEY)


def whitelist_audit(snapshot: DataFrame, whitelist: str = "WL") -> DataFrame:
    """Decisions given to whitelisted stores."""
    return snapshot.where(F.col("exceptions") == whitelist).select(
        "bid", "storename", "deliver", "takeCheque", "maxChequeAmountToday", "takeCredit",
        "credit_limit_today",
    )


def add_risk_context(aligned: DataFrame) -> DataFrame:
    """Adds the new run's creditActive, reattempt_pct and total ever-bounced count under plain names."""
    return aligned.select(
        "*",
        F.col("creditActive_y").alias("creditActive"),
        F.col("reattempt_pct_y").alias("reattempt_pct"),
        (F.col("everBouncedCount_y") + F.col("creditEverBouncedCount_y")).alias("totalEverBounced"),
    )


def normalize_legacy_snapshot(legacy: DataFrame) -> DataFrame:
    """Old report layout mapped back to current names and ``yes``/``no`` spellings.

    ``deliver`` is ``no`` only for ``no - call CD``; ``takeCredit`` is ``no`` only when
    the legacy credit cell is ``0``.
    """
    return legacy.select(
        "bid",
        F.col("note").alias("exceptions"),
        F.when(F.col("deliver").eqNullSafe(F.lit("no - call CD")), F.lit("no"))
        .otherwise(F.lit("yes")).alias("deliver"),
        F.col("takecheck").alias("takeCheque"),
        F.when(F.col("take_credit").eqNullSafe(F.lit("0")), F.lit("no"))
        .otherwise(F.lit("yes")).alias("takeCredit"),
        F.col("credit_product").alias("creditProduct"),
        F.col("bounced_check_outstanding").cast("bigint").alias("currBouncedCount"),
        F.col("pdc_bounced_cheques").cast("bigint").alias("currCreditBouncedCount"),
    )


def _status(column: str) -> Column:
    x, y = F.col(f"{column}_x"), F.col(f"{column}_y")
    return (
        F.when(x.eqNullSafe(y), F.lit("nochange"))
        .when(x == "yes", F.lit("yes->no"))
        .otherwise(F.lit("no->yes"))
    )


def _changed(name: str) -> Column:
    return differs(F.col(f"{name}_x"), F.col(f"{name}_y"))


def _ever() -> Column:
    return F.col("totalEverBounced")


def _active() -> Column:
    return F.col("creditActive") == "yes"


def _explain(ctx: DataFrame, column: str, status: str, causes, extra=()) -> DataFrame:
    why = None
    for cond, label in causes:
        c = F.coalesce(cond, F.lit(False))
        why = F.when(c, F.lit(label)) if why is None else why.when(c, F.lit(label))
    why = why.otherwise(F.lit("Unclear"))
    return (
        ctx.withColumn(status, _status(column))
        .where(F.col(status) != "nochange")
        .select(KEY, status, why.alias("why_reason"), *_EXPLAIN_BASE, *extra)
    )


def _live_cheque_changes(ctx: DataFrame, policy: Policy, extra: tuple[str, ...] = ()) -> DataFrame:
    causes = (
        (_changed("exceptions"), "changeInBL/WL"),
        (_changed("currBouncedCount"), "BouncedChequeOutstanding"),
        (_changed("currCreditBouncedCount"), "BouncedCreditOutstanding"),
        (_ever() > policy.max_total_bounces, "5+BouncesCreditCheque"),
        (_ever() >= policy.max_cheque_bounces, "Too Many Cheque Bounces"),
    )
    return _explain(ctx, "takeCheque", "takeChequeStatus", causes, extra)


def explain_cheque_changes_v0(ctx: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Direction and first matching cause of each changed cheque decision (live rule)."""
    return _live_cheque_changes(ctx, policy)


def explain_cheque_changes_v1(ctx: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Direction and first matching cause of each changed cheque decision (rule v1)."""
    causes = (
        (_changed("exceptions"), "changeInBL/WL"),
        (_active(), "HasCreditNoCheque"),
        (_changed("creditProduct"), "creditProductChange"),
        (_changed("currBouncedCount"), "BouncedChequeOutstanding"),
        (_changed("currCreditBouncedCount"), "BouncedCreditOutstanding"),
        (_ever() > policy.max_total_bounces, "5+BouncesCreditCheque"),
        (F.col("reattempt_pct") > policy.max_reattempt_pct, "25pctReattempt"),
        (_ever().between(policy.max_cheque_bounces + 1, policy.max_total_bounces), "RelaxedAllowedBounces"),
    )
    return _explain(ctx, "takeCheque", "takeChequeStatus", causes)


def explain_credit_changes_all(ctx: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Changed credit decisions with their cause, inactive stores included."""
    causes = (
        (_changed("exceptions"), "changeInBL/WL"),
        (~F.coalesce(_active(), F.lit(False)), NOT_ACTIVATED),
        (_changed("creditProduct"), "creditProductChange"),
        (_changed("currBouncedCount"), "BouncedChequeOutstanding"),
        (_changed("currCreditBouncedCount"), "BouncedCreditOutstanding"),
        (_ever() > policy.max_total_bounces, "5+BouncesCreditCheque"),
        (F.col("reattempt_pct") > policy.max_reattempt_pct, "25pctReattempt"),
    )
    return _explain(ctx, "takeCredit", "takeCreditStatus", causes, ("takeCredit_x", "takeCredit_y"))


def explain_credit_changes(ctx: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Changed credit decisions with their cause, leaving out never-activated stores."""
    return explain_credit_changes_all(ctx, policy).where(F.col("why_reason") != NOT_ACTIVATED)


def change_reason_counts(changes: DataFrame) -> DataFrame:
    """How often each cause explains a change, most frequent first."""
    return (
        changes.groupBy("why_reason")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("why_reason").asc())
    )


def decision_changes(ctx: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """One row per store and changed cheque or credit decision: old value, new value and cause."""
    cheque = _live_cheque_changes(ctx, policy, ("takeCheque_x", "takeCheque_y"))
    rows = [
        changes.select(
            KEY, F.lit(name).alias("decision"), F.col(f"{name}_x").alias("old_value"),
            F.col(f"{name}_y").alias("new_value"), "why_reason",
        )
        for name, changes in (("takeCheque", cheque), ("takeCredit", explain_credit_changes(ctx, policy)))
    ]
    return rows[0].union(rows[1])


def stores_with_reason(changes: DataFrame, reason: str) -> DataFrame:
    return changes.where(F.col("why_reason") == reason).select(KEY).distinct()


def losing_cheque_recent_use(
    changes_v1: DataFrame, cheque_ledger: DataFrame, since: date
) -> DataFrame:
    """Stores losing cheques because they hold credit, with their recent cheque use."""
    return recent_cheque_use(cheque_ledger, stores_with_reason(changes_v1, "HasCreditNoCheque"), since)


def dual_product_use(recent: DataFrame, credit_typed: DataFrame, since: date) -> DataFrame:
    """Recent cheque users with the credit they repaid in the same window (NULL if none)."""
    credit = recent_credit_collection(credit_typed, recent, since)
    return recent.join(credit, KEY, "left").select(
        KEY, "Amount_count", "Amount_sum", "net_collection_amount_count",
        "net_collection_amount_sum",
    )


def impact_details(limits: DataFrame, dual_use: DataFrame) -> DataFrame:
    """Full limits rows of the affected stores with their recent cheque and credit use."""
    return limits.select(*LIMIT_COLUMNS).join(dual_use, KEY, "inner")
