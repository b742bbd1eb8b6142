"""Limit policy: delivery hold, cheque and credit acceptance and limits, call list.

Every rule is an ordered ``when`` chain over the one-row-per-store exposure table,
so the whole policy is a single projection after the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerwise.config import MONEY, Policy
from ledgerwise.functions.cells import fit_money
from ledgerwise.operators.cheques import CHEQUE_FEATURES, zero_fill_cheque_features
from ledgerwise.operators.credit import CREDIT_FEATURES

PROFILE_FIELDS = ("bid", "storename", "exceptions", "order_dates", "order_value", "reattempt_pct")
EXPOSURE_COLUMNS = PROFILE_FIELDS + CREDIT_FEATURES + CHEQUE_FEATURES + ("creditActive",)
LIMIT_COLUMNS = EXPOSURE_COLUMNS + (
    "totalBouncedOutstanding", "deliver", "takeCheque", "maxChequeAmountToday",
    "takeCredit", "credit_limit_today",
)
DELIVERY_COLUMNS = ("bid", "storename", "phonenumber", "order_value")
EXPOSURE_FROM_LIMITS = (
    "deliver", "takeCheque", "maxChequeAmountToday", "takeCredit", "credit_limit_today",
    "currBouncedCount", "currBouncedValue", "currCreditBouncedCount",
    "currCreditBouncedValue", "creditActive", "creditProduct", "creditEverUseCount",
    "totalChequesEver", "exceptions", "order_dates",
)
CALL_FLAGS = ("usesCheques", "usesCredit", "chequeExceeded", "creditExceeded", "bothExceeded")
CALL_COLUMNS = DELIVERY_COLUMNS + EXPOSURE_FROM_LIMITS + (
    "callRequired", "callReason", "cdName", "calledTimestamp", "custResponse",
)

NO_CALL = "Call Not Required"

# zero-fill types of the ledger-based credit features, in output order
_CREDIT_FILLS = {
    "currCreditBouncedCount": "bigint", "currCreditBouncedValue": "bigint",
    "currCreditOutsCount": "bigint", "currCreditOutsValue": "bigint",
    "creditEverBouncedCount": "bigint", "creditEverBouncedValue": "bigint",
    "creditEverUseCount": "bigint", "creditEverUseValue": "bigint",
    "creditAvgRepayDays": "double", "creditAvgRepayAttempts": "double",
}


_CREDIT_VALUES = (
    "currCreditBouncedValue", "currCreditOutsValue", "creditEverBouncedValue", "creditEverUseValue",
)


def _yes() -> Column:
    return F.lit("yes")


def _no() -> Column:
    return F.lit("no")


def _zero(name: str, dtype: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast(dtype)).cast(dtype).alias(name)


def assemble_exposure(
    profile: DataFrame,
    cheque: DataFrame,
    credit: DataFrame,
    active: DataFrame | None = None,
) -> DataFrame:
    """One row per profile store with cheque and credit features and the active flag.

    ``cheque`` and ``credit`` are per-store feature tables (stores missing from them
    get zeros). The active flag comes from ``active`` or, when it is not given, from
    a ``creditActive`` column of ``credit``. Every NULL number becomes 0; store name
    and product stay NULL.
    """
    base = profile.select(*PROFILE_FIELDS).distinct()
    if active is None:
        credit_cols = [*CREDIT_FEATURES, F.col("creditActive").alias("active_flag")]
    else:
        credit_cols = list(CREDIT_FEATURES)
    joined = base.join(credit.select("bid", *credit_cols), "bid", "left").join(
        cheque.select("bid", *CHEQUE_FEATURES), "bid", "left"
    )
    if active is not None:
        joined = joined.join(
            active.select("bid", F.col("creditActive").alias("active_flag")), "bid", "left"
        )
    joined = zero_fill_cheque_features(joined)
    fills = dict(_CREDIT_FILLS)
    for name in _CREDIT_VALUES:
        # credit amounts read as decimals keep their cents
        if isinstance(joined.schema[name].dataType, DecimalType):
            fills[name] = MONEY
    return joined.select(
        "bid",
        "storename",
        "exceptions",
        _zero("order_dates", "bigint"),
        _zero("order_value", "double"),
        _zero("reattempt_pct", "double"),
        _zero("creditTransactionLimit", MONEY),
        _zero("creditOverallLimit", MONEY),
        "creditProduct",
        *[_zero(c, t) for c, t in fills.items()],
        *CHEQUE_FEATURES,
        F.when(F.col("active_flag") == "yes", _yes()).otherwise(_no()).alias("creditActive"),
    )


def set_cash_credit_limit(df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The cash product gets its fixed transaction limit (set, not capped)."""
    return df.withColumn(
        "creditTransactionLimit",
        F.when(
            F.col("creditProduct") == policy.cash_product,
            F.lit(policy.cash_transaction_limit).cast(MONEY),
        ).otherwise(F.col("creditTransactionLimit")),
    )


def delivery_hold(df: DataFrame) -> DataFrame:
    """Any open cheque or credit bounce stops delivery; a whitelist never lifts it."""
    total = (F.col("currBouncedCount") + F.col("currCreditBouncedCount")).cast("bigint")
    return df.withColumn("totalBouncedOutstanding", total).withColumn(
        "deliver", F.when(F.col("totalBouncedOutstanding") > 0, _no()).otherwise(_yes())
    )


def _ever() -> Column:
    return F.col("everBouncedCount") + F.col("creditEverBouncedCount")


def _active() -> Column:
    return F.col("creditActive") == "yes"


def _held() -> Column:
    return F.col("deliver") == "no"


def cheque_eligibility_v0(df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Live cheque rule: whitelist first, then blacklist, hold and bounce history."""
    p = policy
    rule = (
        F.when(F.col("exceptions") == p.whitelist, _yes())
        .when(F.col("exceptions") == p.blacklist, _no())
        .when(_held(), _no())
        .when(_ever() > p.max_total_bounces, _no())
        .when(F.col("everBouncedCount") >= p.max_cheque_bounces, _no())
        .otherwise(_yes())
    )
    return df.withColumn("takeCheque", rule)


def cheque_eligibility_v1(df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Alternative cheque rule: no cheques alongside active credit or frequent reattempts."""
    p = policy
    rule = (
        F.when((F.col("exceptions") == p.whitelist) & ~_active(), _yes())
        .when(F.col("exceptions") == p.blacklist, _no())
        .when(_held(), _no())
        .when(_ever() > p.max_total_bounces, _no())
        .when(_active(), _no())
        .when(F.col("reattempt_pct") > p.max_reattempt_pct, _no())
        .otherwise(_yes())
    )
    return df.withColumn("takeCheque", rule)


def cheque_eligibility(df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The cheque rule named by ``policy.cheque_rule``."""
    if policy.cheque_rule == "v0":
        return cheque_eligibility_v0(df, policy)
    if policy.cheque_rule == "v1":
        return cheque_eligibility_v1(df, policy)
    raise ValueError(f"unknown cheque rule {policy.cheque_rule!r}")


def cheque_limit(df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Largest cheque accepted today: 0, a grandfathered legacy amount, or a tier."""
    p = policy
    step = p.cheque_limit_step
    rounded = fit_money(F.ceil(F.col("grandpaMax") / F.lit(step)) * F.lit(step))
    limit = (
        F.when(F.col("takeCheque") == "no", F.lit(0).cast(MONEY))
        .when(F.col("grandpaMax") > F.lit(p.grandfather_threshold), rounded)
        .when(F.col("order_dates") > p.regular_order_dates, F.lit(p.regular_cheque_limit).cast(MONEY))
        .otherwise(F.lit(p.base_cheque_limit).cast(MONEY))
    )
    return df.withColumn("maxChequeAmountToday", limit)


def credit_eligibility(df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Credit only for active accounts; whitelist first, then hold, blacklist, bounces."""
    p = policy
    rule = (
        F.when(~_active(), _no())
        .when(F.col("exceptions") == p.whitelist, _yes())
        .when(_held(), _no())
        .when(F.col("exceptions") == p.blacklist, _no())
        .when(_ever() > p.max_total_bounces, _no())
        .otherwise(_yes())
    )
    return df.withColumn("takeCredit", rule)


def credit_limit(df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Unused overall limit capped by the transaction limit.

    It is negative when outstanding credit exceeds the overall limit, unless the
    policy floors it at zero. A limit too far below zero for a money amount is NULL.
    """
    wide = "decimal(38,2)"
    unused = F.col("creditOverallLimit").cast(wide) - F.col("currCreditOutsValue").cast(wide)
    capped = F.least(unused, F.col("creditTransactionLimit"))
    if policy.floor_credit_limit:
        capped = F.greatest(capped, F.lit(0).cast(MONEY))
    limit = F.when(F.col("takeCredit") == "no", F.lit(0).cast(MONEY)).otherwise(capped)
    return df.withColumn("credit_limit_today", limit.try_cast(MONEY))


def apply_policy(exposure: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Every rule in order on an assembled exposure table."""
    return (
        exposure.transform(set_cash_credit_limit, policy)
        .transform(delivery_hold)
        .transform(cheque_eligibility, policy)
        .transform(cheque_limit, policy)
        .transform(credit_eligibility, policy)
        .transform(credit_limit, policy)
        .select(*LIMIT_COLUMNS)
    )


def refresh_limits(
    profile: DataFrame,
    active: DataFrame,
    cheque: DataFrame,
    credit: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """The daily limits table: one row per store with features and all decisions."""
    return apply_policy(assemble_exposure(profile, cheque, credit, active), policy)


def delivery_exposure(
    limits: DataFrame, deliveries: DataFrame, policy: Policy = Policy(), keep: tuple[str, ...] = (), on: tuple[str, ...] = ("bid",)
) -> DataFrame:
    """Today's deliveries with the store's limits and which limits the value reaches.

    A delivery without a limits row keeps NULL limits and all flags false. ``keep`` names
    further columns of ``deliveries`` to carry along; ``on`` says which columns, ``bid`` among
    them, lead to the limits row.
    """
    p = policy
    lim = limits.select(*on, *[c for c in EXPOSURE_FROM_LIMITS])
    joined = deliveries.select(*DELIVERY_COLUMNS, *keep).join(lim, [*on], "left")
    value = F.col("order_value")
    if p.combined_limit == "credit_twice":
        combined = F.lit(2) * F.col("credit_limit_today")
    elif p.combined_limit == "cheque_plus_credit":
        combined = F.col("maxChequeAmountToday") + F.col("credit_limit_today")
    else:
        raise ValueError(f"unknown combined limit {p.combined_limit!r}")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    cheques = F.col("totalChequesEver")
    return joined.select(
        *DELIVERY_COLUMNS,
        *keep,
        *EXPOSURE_FROM_LIMITS,
        flag(
            (cheques >= p.cheque_user_min_cheques)
            | ((cheques > p.occasional_cheque_min)
               & (F.col("order_dates") <= p.occasional_cheque_max_order_dates))
        ).alias("usesCheques"),
        flag(_active() & (F.col("creditEverUseCount") >= p.credit_user_min_uses)).alias("usesCredit"),
        flag(value >= F.col("maxChequeAmountToday")).alias("chequeExceeded"),
        flag(value >= F.col("credit_limit_today")).alias("creditExceeded"),
        flag(value >= combined).alias("bothExceeded"),
    )


def call_reason(exposure: DataFrame) -> DataFrame:
    """First applicable call reason for every delivery (``Call Not Required`` if none)."""
    c = F.col
    reason = (
        F.when(c("deliver") == "no", F.lit("Bounced Cheques Outstanding"))
        .when(c("usesCheques") & c("usesCredit") & c("bothExceeded"),
              F.lit("Credit and Cheque Limits Insufficient"))
        .when(c("usesCheques") & c("chequeExceeded"), F.lit("Cheque Limit Insufficient"))
        .when(c("usesCredit") & c("creditExceeded"), F.lit("Credit Limit Insufficient"))
        .otherwise(F.lit(NO_CALL))
    )
    return exposure.withColumn("callReason", reason)


def call_list(exposure: DataFrame) -> DataFrame:
    """Deliveries that need a call before dispatch, with blank follow-up columns."""
    return (
        call_reason(exposure)
        .where(F.col("callReason") != NO_CALL)
        .select(
            *DELIVERY_COLUMNS,
            *EXPOSURE_FROM_LIMITS,
            F.lit("yes").alias("callRequired"),
            "callReason",
            F.lit("").alias("cdName"),
            F.lit("").alias("calledTimestamp"),
            F.lit("").alias("custResponse"),
        )
    )


def delivery_stop_list(limits: DataFrame) -> DataFrame:
    """Stores on delivery hold with their open cheque and credit bounces."""
    return limits.where(F.col("deliver") == "no").select(
        "bid", "storename", "exceptions", "currBouncedCount", "currBouncedValue",
        "currCreditBouncedCount", "currCreditBouncedValue", "totalBouncedOutstanding",
    )


def call_reason_counts(calls: DataFrame) -> DataFrame:
    """Call workload per reason: calls, distinct stores and order value."""
    return calls.groupBy("callReason").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("bid").alias("stores"),
        F.sum("order_value").alias("order_value"),
    )
