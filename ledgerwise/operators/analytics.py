"""Analyses over the profile and limits tables: quantiles and a store trust score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of approximate percentiles: rank error stays below 1/ACCURACY of the group.
PERCENTILE_ACCURACY = 10000


def order_value_quantiles(profile: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of store order value per business type.

    Each store counts once; the percentiles are values of the group itself.
    """
    stores = (
        profile.where(F.col("order_value").isNotNull())
        .select("bid", "businesstype", "order_value")
        .distinct()
    )
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (
        stores.groupBy("businesstype")
        .agg(F.count(F.lit(1)).alias("stores"), q.alias("q"))
        .select(
            "businesstype",
            "stores",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# Risk signals of the trust score: the value from which each counts in full, and its points of 100.
TRUST_SIGNALS = {
    "reattempt_signal": (0.25, 10),
    "return_signal": (0.25, 10),
    "cheque_bounce_signal": (0.25, 25),
    "credit_bounce_signal": (0.25, 20),
    "cheque_replacement_signal": (15, 5),
    "credit_repay_signal": (30, 10),
    "open_bounce_signal": (1, 20),
}


def store_trust_score(limits: DataFrame, profile: DataFrame) -> DataFrame:
    """A 0-100 trust score per store from delivery, repayment and bounce behaviour.

    The signals are the reattempted and returned shares of attempted lines, the share of cheques
    and of credit uses that bounced, the days to replace a bounced cheque and to repay credit,
    and any open bounce. Each grows evenly to 1 at its value in ``TRUST_SIGNALS`` and costs its
    points. ``trust_band`` is ``high`` (>= 80), ``medium`` (>= 50) or ``low``; a store
    without orders, cheques or credit use has no score and is ``new``.
    """
    returns = profile.select("bid", "return_pct").distinct()
    per = lambda total, count: F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))
    measured = {
        "reattempt_signal": F.col("reattempt_pct"),
        "return_signal": F.col("return_pct"),
        "cheque_bounce_signal": per("everBouncedCount", "totalChequesEver"),
        "credit_bounce_signal": per("creditEverBouncedCount", "creditEverUseCount"),
        # the average covers all cheques, those that never bounced with 0 days
        "cheque_replacement_signal": F.col("avgRepayTime") * per("totalChequesEver", "everBouncedCount"),
        "credit_repay_signal": F.col("creditAvgRepayDays"),
        "open_bounce_signal": (F.col("totalBouncedOutstanding") > 0).cast("double"),
    }
    scaled = [
        F.greatest(F.least(F.coalesce(value / F.lit(float(TRUST_SIGNALS[name][0])), F.lit(0.0)), F.lit(1.0)), F.lit(0.0)).alias(name)
        for name, value in measured.items()
    ]
    history = F.col("order_dates") + F.col("totalChequesEver") + F.col("creditEverUseCount") > 0
    signals = limits.join(returns, "bid", "left").select("bid", "storename", *scaled, history.alias("history"))
    score = F.lit(100.0)
    for name, (_, points) in TRUST_SIGNALS.items():
        score = score - F.col(name) * F.lit(float(points))
    scored = signals.withColumn("trust_score", F.when(F.col("history"), F.round(score, 2)))
    band = (
        F.when(~F.col("history"), "new").when(F.col("trust_score") >= 80, "high")
        .when(F.col("trust_score") >= 50, "medium").otherwise("low")
    )
    return scored.withColumn("trust_band", band).drop("history")
