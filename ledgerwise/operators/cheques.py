"""Cheque tracker: cleaning, bounce classification and per-store cheque features.

The tracker is hand kept, so typing happens once (:func:`type_cheque_ledger`) and
every row ends in exactly one outcome: kept, dropped (blank amount) or rejected
(unreadable date or amount). All per-store features come from a single conditional
aggregate, so the ledger is scanned once and the hot store's rows are combined
map-side before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import MONEY
from ledgerwise.functions.cells import (
    blank_to_empty,
    decimal_text,
    digits_number,
    fit_money,
    money_text,
    parse_date_text,
)
from ledgerwise.functions.rules import bounce_category, customer_fault

KEPT, DROPPED, REJECTED = "kept", "dropped", "rejected"

CLEAN_COLUMNS = ("date", "bid", "amount", "finalstatus", "bouncereason", "repldays")
RAW_COLUMNS = (
    "cheque_date", "businessid", "amount", "final_status", "bounce_reason", "replacement_days",
)

# The ten cheque features, in output order.
CHEQUE_FEATURES = (
    "totalChequesEver", "totalChequesValue", "avgRepayTime", "currOutsCount",
    "currOutsValue", "currBouncedCount", "currBouncedValue", "everBouncedCount",
    "everBouncedValue", "grandpaMax",
)


def type_cheque_ledger(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every tracker row with its typed columns, an ``outcome`` and a ``reject_reason``.

    ``keep`` names further columns of ``raw`` to carry along.

    Blank amounts are dropped first; then a non-number amount or a non-blank date in
    no known format rejects the row.
    """
    date_text = blank_to_empty(F.col("cheque_date"))
    parsed_date = parse_date_text(F.col("cheque_date"))
    amount_blank = money_text(F.col("amount")) == ""
    amount = decimal_text(F.col("amount"))
    bad_amount = ~amount_blank & amount.isNull()
    bad_date = (date_text != "") & parsed_date.isNull()
    reason = F.concat_ws(
        "; ",
        F.when(bad_amount, F.lit("amount is not a number")),
        F.when(bad_date, F.lit("cheque_date in no known format")),
    )
    outcome = (
        F.when(amount_blank, F.lit(DROPPED))
        .when(bad_amount | bad_date, F.lit(REJECTED))
        .otherwise(F.lit(KEPT))
    )
    return raw.select(
        *[F.col(c) for c in (*RAW_COLUMNS, *keep)],
        parsed_date.alias("date"),
        F.col("businessid").alias("bid"),
        amount.alias("amount_value"),
        F.col("final_status").alias("finalstatus"),
        blank_to_empty(F.col("bounce_reason")).alias("bouncereason"),
        digits_number(F.col("replacement_days")).alias("repldays"),
        outcome.alias("outcome"),
        F.when(outcome == REJECTED, reason).alias("reject_reason"),
    )


def _kept(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return typed.where(F.col("outcome") == KEPT).select(
        "date", "bid", F.col("amount_value").alias("amount"), "finalstatus",
        "bouncereason", "repldays", *keep,
    )


def clean_cheque_ledger(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed cheque rows: date, bid, amount, finalstatus, bouncereason (raw), repldays and ``keep``."""
    return _kept(type_cheque_ledger(raw, keep), keep)


def cheque_rejects(raw: DataFrame) -> DataFrame:
    """Rejected tracker rows with their raw cells and the reason."""
    typed = type_cheque_ledger(raw)
    return typed.where(F.col("outcome") == REJECTED).select(*RAW_COLUMNS, "reject_reason")


def classify_bounce_reasons(ledger: DataFrame) -> DataFrame:
    """Replace free-text bounce reasons by their category (blank gives ``NA``)."""
    return ledger.withColumn("bouncereason", bounce_category(F.col("bouncereason")))


def flag_customer_fault(ledger: DataFrame) -> DataFrame:
    """Add ``custBounce``: 1 for categories blamed on the customer, whatever the status."""
    return ledger.withColumn("custBounce", customer_fault(F.col("bouncereason")))


def prepare_cheque_ledger(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean, classify and flag in one projection."""
    return flag_customer_fault(classify_bounce_reasons(clean_cheque_ledger(raw, keep)))


def _money_sum(c: Column) -> Column:
    return fit_money(F.sum(c))


def _fault() -> Column:
    return F.col("custBounce") == 1


def _collected() -> Column:
    return F.col("finalstatus") == "Collected"


def _open_bounce() -> Column:
    return (F.col("finalstatus") == "Bounced") & _fault()


def _legacy(cutoff: date) -> Column:
    return (F.col("custBounce") == 0) & (F.col("date") < F.lit(cutoff))


def cheque_totals(ledger: DataFrame) -> DataFrame:
    """Per store: dated cheques, total value and mean replacement days."""
    return ledger.groupBy("bid").agg(
        F.count("date").alias("totalChequesEver"),
        _money_sum(F.col("amount")).alias("totalChequesValue"),
        F.avg("repldays").alias("avgRepayTime"),
    )


def cheque_outstanding(ledger: DataFrame) -> DataFrame:
    """Per store: cheques collected but not yet cleared."""
    return ledger.where(_collected()).groupBy("bid").agg(
        F.count(F.lit(1)).alias("currOutsCount"),
        _money_sum(F.col("amount")).alias("currOutsValue"),
    )


def cheque_bounced_open(ledger: DataFrame) -> DataFrame:
    """Per store: bounced cheques blamed on the customer that are still open."""
    return ledger.where(_open_bounce()).groupBy("bid").agg(
        F.count(F.lit(1)).alias("currBouncedCount"),
        _money_sum(F.col("amount")).alias("currBouncedValue"),
    )


def cheque_bounced_ever(ledger: DataFrame) -> DataFrame:
    """Per store: every customer-fault bounce, whatever the current status."""
    return ledger.where(_fault()).groupBy("bid").agg(
        F.count(F.lit(1)).alias("everBouncedCount"),
        _money_sum(F.col("amount")).alias("everBouncedValue"),
    )


def cheque_legacy_max(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Per store: largest cheque without customer fault dated before ``cutoff``."""
    return ledger.where(_legacy(cutoff)).groupBy("bid").agg(
        F.max("amount").cast(MONEY).alias("grandpaMax")
    )


def cheque_aggregates(ledger: DataFrame, cutoff: date) -> DataFrame:
    """All ten cheque features per ledger store in one pass (NULL where undefined)."""
    amount = F.col("amount")
    return ledger.groupBy("bid").agg(
        F.count("date").alias("totalChequesEver"),
        _money_sum(amount).alias("totalChequesValue"),
        F.avg("repldays").alias("avgRepayTime"),
        F.count_if(_collected()).alias("currOutsCount"),
        _money_sum(F.when(_collected(), amount)).alias("currOutsValue"),
        F.count_if(_open_bounce()).alias("currBouncedCount"),
        _money_sum(F.when(_open_bounce(), amount)).alias("currBouncedValue"),
        F.count_if(_fault()).alias("everBouncedCount"),
        _money_sum(F.when(_fault(), amount)).alias("everBouncedValue"),
        F.max(F.when(_legacy(cutoff), amount)).cast(MONEY).alias("grandpaMax"),
    )


def zero_fill_cheque_features(df: DataFrame) -> DataFrame:
    """Missing cheque features become 0 of their own type."""
    fills = {
        "totalChequesEver": "bigint", "totalChequesValue": MONEY, "avgRepayTime": "double",
        "currOutsCount": "bigint", "currOutsValue": MONEY, "currBouncedCount": "bigint",
        "currBouncedValue": MONEY, "everBouncedCount": "bigint",
        "everBouncedValue": MONEY, "grandpaMax": MONEY,
    }
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t) for c, t in fills.items()}
    )


def cheque_features(spine: DataFrame, ledger: DataFrame, cutoff: date) -> DataFrame:
    """The ten cheque features for every spine store; 0 when the store has no cheques.

    Ledger ids not on the spine (padded, lower case, blank or unknown) drop out.
    """
    features = spine.select("bid").join(cheque_aggregates(ledger, cutoff), "bid", "left")
    return zero_fill_cheque_features(features).select("bid", *CHEQUE_FEATURES)


def first_cheque_bounced(ledger: DataFrame) -> DataFrame:
    """Per store: 1 if a cheque on its earliest cheque date bounced through its fault.

    The smallest (date, -custBounce) pair is found by one partial aggregate, so a
    store with a huge ledger never has its rows gathered into one task.
    """
    first = F.min(
        F.when(
            F.col("date").isNotNull(),
            F.struct(F.col("date").alias("d"), (-F.col("custBounce")).alias("neg")),
        )
    )
    return ledger.groupBy("bid").agg(first.alias("first")).select(
        "bid",
        F.coalesce(-F.col("first.neg"), F.lit(0)).cast("int").alias("bouncedFirstCheque"),
    )


def bounce_reason_breakdown(ledger: DataFrame) -> DataFrame:
    """Bounced cheques per category: count, value, distinct stores and fault flag."""
    return (
        ledger.where(F.col("finalstatus") == "Bounced")
        .groupBy("bouncereason")
        .agg(
            F.count(F.lit(1)).alias("cheques"),
            _money_sum(F.col("amount")).alias("cheque_value"),
            F.count_distinct("bid").alias("stores"),
            F.max("custBounce").cast("int").alias("custBounce"),
        )
    )


def recent_cheque_use(ledger: DataFrame, stores: DataFrame, since: date) -> DataFrame:
    """Count and sum of cheques dated strictly after ``since`` for the given stores."""
    return (
        ledger.where(F.col("date") > F.lit(since))
        .join(stores.select("bid").distinct(), "bid", "left_semi")
        .groupBy("bid")
        .agg(
            F.count(F.lit(1)).alias("Amount_count"),
            _money_sum(F.col("amount")).alias("Amount_sum"),
        )
    )
