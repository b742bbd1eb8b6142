"""Credit accounts and the credit collection tracker.

Account terms are read once per store; repeated identical ACTIVE rows collapse and
stores whose ACTIVE rows disagree are set aside as conflicts instead of multiplying
rows downstream. Ledger features come from one conditional aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import MONEY
from ledgerwise.functions.cells import (
    CREDIT_DATE_FORMATS,
    blank_to_empty,
    decimal_text,
    digits_number,
    digits_overflow,
    fit_money,
    parse_date_text,
)

ACTIVE = "ACTIVE"
KEPT, DROPPED, REJECTED = "kept", "dropped", "rejected"

# The thirteen credit features, in output order.
CREDIT_FEATURES = (
    "creditTransactionLimit", "creditOverallLimit", "creditProduct",
    "currCreditBouncedCount", "currCreditBouncedValue", "currCreditOutsCount",
    "currCreditOutsValue", "creditEverBouncedCount", "creditEverBouncedValue",
    "creditEverUseCount", "creditEverUseValue", "creditAvgRepayDays",
    "creditAvgRepayAttempts",
)

LEDGER_COLUMNS = ("bid", "amount", "status", "ever_bounced", "repayDays", "repayAttempts")
_DIGIT_CELLS = (
    ("cumulative_amount", "amount"),
    ("days_to_repay", "repayDays"),
    ("collection_attempts", "repayAttempts"),
)


def _active_rows(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("Status") == ACTIVE)


def active_credit_customers(accounts: DataFrame) -> DataFrame:
    """Stores with an ACTIVE account (exact spelling), keyed by businessid.

    Built from the same per-store account summary as :func:`credit_terms`, so a plan
    using both shares one scan and one shuffle of the account tracker.
    """
    return _term_variants(accounts).select("bid", F.lit("yes").alias("creditActive"))


def _parsed_terms(rows: DataFrame) -> DataFrame:
    product = F.col("product")
    terms = F.struct(
        decimal_text(F.col("transactional_limit")).alias("creditTransactionLimit"),
        decimal_text(F.col("overall_limit")).alias("creditOverallLimit"),
        F.when(blank_to_empty(product) == "", F.lit(None).cast("string"))
        .otherwise(product)
        .alias("creditProduct"),
    )
    return rows.select(F.col("businessid").alias("bid"), terms.alias("terms"))


def _term_variants(accounts: DataFrame) -> DataFrame:
    # min and max of the parsed terms agree exactly when all ACTIVE rows agree
    return (
        _parsed_terms(_active_rows(accounts))
        .groupBy("bid")
        .agg(
            F.min("terms").alias("lo"),
            F.max("terms").alias("hi"),
            F.count(F.lit(1)).alias("active_rows"),
        )
    )


def credit_terms(accounts: DataFrame) -> DataFrame:
    """Transaction limit, overall limit and product of each consistent ACTIVE account."""
    v = _term_variants(accounts)
    return v.where(F.col("lo").eqNullSafe(F.col("hi"))).select(
        "bid", "lo.creditTransactionLimit", "lo.creditOverallLimit", "lo.creditProduct"
    )


def account_summary(accounts: DataFrame) -> DataFrame:
    """One row per store with an ACTIVE account: ``creditActive`` and its terms.

    Terms are NULL for a store whose ACTIVE rows disagree. Active flag and terms come
    from one aggregate, so the account tracker is read once.
    """
    v = _term_variants(accounts)
    consistent = F.col("lo").eqNullSafe(F.col("hi"))
    return v.select(
        "bid",
        F.lit("yes").alias("creditActive"),
        *[
            F.when(consistent, F.col(f"lo.{c}")).alias(c)
            for c in ("creditTransactionLimit", "creditOverallLimit", "creditProduct")
        ],
    )


def credit_conflicts(accounts: DataFrame) -> DataFrame:
    """Stores whose ACTIVE rows disagree on limits or product.

    ``variants`` counts the distinct (limits, product) terms among the store's ACTIVE
    rows; ``terms_a`` and ``terms_b`` show the smallest and largest of them.
    """
    terms = _parsed_terms(_active_rows(accounts))
    counted = terms.groupBy("bid").agg(
        F.count_distinct("terms").alias("variants"),
        F.min("terms").alias("lo"),
        F.max("terms").alias("hi"),
    )
    return counted.where(F.col("variants") > 1).select(
        "bid",
        "variants",
        F.to_json("lo").alias("terms_a"),
        F.to_json("hi").alias("terms_b"),
    )


def type_credit_ledger(raw: DataFrame, amounts: str = "digits") -> DataFrame:
    """Every tracker row typed, with an ``outcome`` and a ``reject_reason``.

    Blank store ids are dropped; a digit run too long for a bigint rejects the row.
    With ``amounts='decimal'`` the cumulative amount is read as a signed decimal
    instead of as its digits (a non-number amount then rejects the row).
    """
    if amounts not in ("digits", "decimal"):
        raise ValueError(f"unknown amount reading {amounts!r}")
    cust = blank_to_empty(F.col("cust_id"))
    checks = [(src, digits_overflow(F.col(src)), f"{src} digits overflow bigint") for src, _ in _DIGIT_CELLS]
    if amounts == "decimal":
        amount_text = blank_to_empty(F.col("cumulative_amount"))
        bad_amount = (F.trim(amount_text) != "") & decimal_text(F.col("cumulative_amount")).isNull()
        checks[0] = ("cumulative_amount", bad_amount, "cumulative_amount is not a number")
    overflow = [F.when(cond, F.lit(text)) for _, cond, text in checks]
    any_overflow = F.lit(False)
    for _, cond, _ in checks:
        any_overflow = any_overflow | cond
    outcome = (
        F.when(cust == "", F.lit(DROPPED))
        .when(any_overflow, F.lit(REJECTED))
        .otherwise(F.lit(KEPT))
    )
    return raw.select(
        *raw.columns,
        F.col("cust_id").alias("bid"),
        *[
            (F.coalesce(decimal_text(F.col(src)), F.lit(0).cast(MONEY))
             if amounts == "decimal" and dst == "amount" else digits_number(F.col(src))).alias(dst)
            for src, dst in _DIGIT_CELLS
        ],
        F.col("confirmed_cleared").alias("status"),
        F.col("ever_bounced").alias("ever_bounced_flag"),
        parse_date_text(F.col("cheque_collected_date"), CREDIT_DATE_FORMATS).alias(
            "collected_date"
        ),
        decimal_text(F.col("net_collection_amount")).alias("net_amount"),
        outcome.alias("outcome"),
        F.when(outcome == REJECTED, F.concat_ws("; ", *overflow)).alias("reject_reason"),
    )


def clean_credit_ledger(raw: DataFrame, amounts: str = "digits") -> DataFrame:
    """Typed credit rows: bid, amount, status, ever_bounced, repayDays, repayAttempts."""
    typed = type_credit_ledger(raw, amounts)
    return typed.where(F.col("outcome") == KEPT).select(
        "bid", "amount", "status", F.col("ever_bounced_flag").alias("ever_bounced"),
        "repayDays", "repayAttempts",
    )


def credit_ledger_typed(raw: DataFrame, amounts: str = "digits") -> DataFrame:
    """Kept rows with the collection date and net collected amount as well."""
    typed = type_credit_ledger(raw, amounts)
    return typed.where(F.col("outcome") == KEPT).select(
        "bid", "amount", "status", F.col("ever_bounced_flag").alias("ever_bounced"),
        "repayDays", "repayAttempts", "collected_date",
        F.col("net_amount").alias("net_collection_amount"),
    )


def credit_durations(raw: DataFrame) -> DataFrame:
    """Kept rows with what tells how long they ran; ``has_days``: the tracker gives a number of days."""
    return type_credit_ledger(raw).where(F.col("outcome") == KEPT).select(
        "bid", "status", "repayDays", "collected_date", blank_to_empty(F.col("days_to_repay")).rlike("[0-9]").alias("has_days")
    )


def credit_rejects(raw: DataFrame, amounts: str = "digits") -> DataFrame:
    """Rejected tracker rows with their raw cells and the reason."""
    typed = type_credit_ledger(raw, amounts)
    return typed.where(F.col("outcome") == REJECTED).select(*raw.columns, "reject_reason")


def _bounced() -> Column:
    return F.col("status") == "Bounced"


def _outstanding() -> Column:
    return ~F.col("status").eqNullSafe(F.lit("Cleared"))


def _ever() -> Column:
    return F.col("ever_bounced") == "Yes"


def _total(amount: Column) -> Column:
    """Sum of amounts. One beyond a bigint stays at the largest, so that a mistyped cell never
    makes a store look free of debt."""
    return F.coalesce(F.try_sum(amount), F.when(F.count(amount) > 0, F.lit(2**63 - 1)))


def _count_sum(cond: Column | None, count_name: str, sum_name: str) -> list[Column]:
    if cond is None:
        return [F.count(F.lit(1)).alias(count_name), _total(F.col("amount")).alias(sum_name)]
    return [
        F.count_if(cond).alias(count_name),
        _total(F.when(cond, F.col("amount"))).alias(sum_name),
    ]


def credit_bounced_open(ledger: DataFrame) -> DataFrame:
    """Per store: repayments currently bounced."""
    return ledger.where(_bounced()).groupBy("bid").agg(
        *_count_sum(None, "currCreditBouncedCount", "currCreditBouncedValue")
    )


def credit_outstanding(ledger: DataFrame) -> DataFrame:
    """Per store: repayments not exactly ``Cleared`` (blank and bounced included)."""
    return ledger.where(_outstanding()).groupBy("bid").agg(
        *_count_sum(None, "currCreditOutsCount", "currCreditOutsValue")
    )


def credit_bounced_ever(ledger: DataFrame) -> DataFrame:
    """Per store: repayments that ever bounced (``Yes`` exactly)."""
    return ledger.where(_ever()).groupBy("bid").agg(
        *_count_sum(None, "creditEverBouncedCount", "creditEverBouncedValue")
    )


def credit_usage(ledger: DataFrame) -> DataFrame:
    """Per store: uses, value, mean days to repay and mean collection attempts."""
    return ledger.groupBy("bid").agg(
        *_count_sum(None, "creditEverUseCount", "creditEverUseValue"),
        F.avg("repayDays").alias("creditAvgRepayDays"),
        F.avg("repayAttempts").alias("creditAvgRepayAttempts"),
    )


def credit_aggregates(ledger: DataFrame) -> DataFrame:
    """All ledger-based credit features per store in one pass.

    A feature whose filter matches no row of the store is NULL, as in the separate
    per-feature tables joined by store.
    """

    def nz_count(cond: Column, name: str) -> Column:
        n = F.count_if(cond)
        return F.when(n > 0, n).alias(name)

    return ledger.groupBy("bid").agg(
        nz_count(_bounced(), "currCreditBouncedCount"),
        _total(F.when(_bounced(), F.col("amount"))).alias("currCreditBouncedValue"),
        nz_count(_outstanding(), "currCreditOutsCount"),
        _total(F.when(_outstanding(), F.col("amount"))).alias("currCreditOutsValue"),
        nz_count(_ever(), "creditEverBouncedCount"),
        _total(F.when(_ever(), F.col("amount"))).alias("creditEverBouncedValue"),
        F.count(F.lit(1)).alias("creditEverUseCount"),
        _total(F.col("amount")).alias("creditEverUseValue"),
        F.avg("repayDays").alias("creditAvgRepayDays"),
        F.avg("repayAttempts").alias("creditAvgRepayAttempts"),
    )


def credit_features(spine: DataFrame, terms: DataFrame, ledger: DataFrame) -> DataFrame:
    """The thirteen credit features for every spine store; absent values stay NULL.

    Stores without an active account keep their ledger history.
    """
    return (
        spine.select("bid")
        .join(terms, "bid", "left")
        .join(credit_aggregates(ledger), "bid", "left")
        .select("bid", *CREDIT_FEATURES)
    )


def recent_credit_collection(typed: DataFrame, stores: DataFrame, since: date) -> DataFrame:
    """Count and sum of net collected amounts after ``since``, for the given stores."""
    return (
        typed.where(F.col("collected_date") > F.lit(since))
        .join(stores.select("bid").distinct(), "bid", "left_semi")
        .groupBy("bid")
        .agg(
            F.count("net_collection_amount").alias("net_collection_amount_count"),
            fit_money(F.sum("net_collection_amount")).alias("net_collection_amount_sum"),
        )
    )
