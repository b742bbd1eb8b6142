"""What past records say about the rules: the cheque rule replayed, calls and their outcomes,
payments under unknown store ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.config import Policy
from ledgerwise.operators import policy as rules

TOTAL = "decimal(38,2)"
DELIVERY = ("as_of", "bid", "storename", "phonenumber")


def cheque_rule_backtest(
    spine: DataFrame, cheques: DataFrame, credit: DataFrame, exceptions: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """The live cheque rule at every store's cheque dates, from what was known that morning.

    ``cheques`` are fault-flagged ledger rows, ``credit`` typed collection rows with their date.
    Both ledgers are summed per store and day first; the bounces before a day are then a running
    total over the store's days. Delivery holds are left out, as the ledgers keep no past status.
    """
    fault, amount = F.col("custBounce") == 1, F.col("amount")
    zero = F.lit(0).cast(TOTAL)
    given = cheques.where("date IS NOT NULL").groupBy("bid", "date").agg(
        F.count("*").alias("cheques"), F.sum(amount).cast(TOTAL).alias("cheque_value"),
        F.count_if(fault).alias("bounced"), F.coalesce(F.sum(F.when(fault, amount)).cast(TOTAL), zero).alias("bounced_value"),
        F.lit(0).cast("bigint").alias("credit_bounced"),
    )
    repaid = credit.where((F.col("ever_bounced") == "Yes") & F.col("collected_date").isNotNull()).groupBy(
        "bid", F.col("collected_date").alias("date")
    ).agg(F.count("*").alias("credit_bounced"))
    days = given.unionByName(repaid, allowMissingColumns=True)
    earlier = Window.partitionBy("bid").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    known = days.withColumn("day", F.unix_date("date")).select(
        "*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"prior_{c}") for c in ("bounced", "credit_bounced")]
    ).where("cheques IS NOT NULL").join(spine, "bid", "left_semi")
    listed = exceptions.groupBy(F.col("businessid").alias("bid")).agg(
        *[F.to_date(F.min(F.when(F.col("list_name") == name, F.col("added_at")))).alias(side) for side, name in (("black", policy.blacklist), ("white", policy.whitelist))]
    )
    status = F.when(F.col("black") < F.col("date"), policy.blacklist).when(F.col("white") < F.col("date"), policy.whitelist).otherwise("NONE")
    bounces = F.col("prior_bounced")
    refused = (F.col("exceptions") == policy.blacklist) | (bounces >= policy.max_cheque_bounces) | (bounces + F.col("prior_credit_bounced") > policy.max_total_bounces)
    take = F.when(F.col("exceptions") == policy.whitelist, "yes").when(refused, "no").otherwise("yes")
    return known.join(listed, "bid", "left").withColumn("exceptions", status).select(
        "bid", "date", "cheques", "cheque_value", "bounced", "bounced_value", bounces.alias("prior_cheque_bounces"),
        F.col("prior_credit_bounced").alias("prior_credit_bounces"), "exceptions", take.alias("takeCheque"),
    )


def backtest_totals(days: DataFrame) -> DataFrame:
    """Bounced and good cheque value that the rule accepts and refuses."""
    return days.groupBy("takeCheque").agg(
        F.sum("cheques").alias("cheques"), F.sum("bounced_value").alias("bounced_value"),
        F.sum(F.col("cheque_value") - F.col("bounced_value")).alias("good_value"),
    )


def cheque_threshold_sweep(days: DataFrame, most: int = 10, policy: Policy = Policy()) -> DataFrame:
    """What the cheque rule would accept and refuse of the replayed ``days`` under other bounce thresholds.

    One row per ``cheque_threshold`` and ``total_threshold`` from 1 to ``most``. The days are
    summed up once by their bounces before, counted as ``most`` + 1 beyond that, which leaves a
    table of a few cells. Each cell then adds to all pairs of thresholds that accept it.
    """
    values = ("cheques", "bounced_value", "good_value")
    top = lambda bounces: F.least(bounces, F.lit(most + 1)).cast("int")
    listed = F.when(F.col("exceptions").isin(policy.whitelist, policy.blacklist), F.col("exceptions"))
    own, both = F.col("prior_cheque_bounces"), F.col("prior_cheque_bounces") + F.col("prior_credit_bounces")
    cells = days.withColumn("good_value", F.col("cheque_value") - F.col("bounced_value")).groupBy(listed.alias("listed"), top(own).alias("own"), top(both).alias("both")).agg(
        *[F.sum(c).alias(c) for c in values]
    )
    every = F.explode(F.sequence(F.lit(1), F.lit(most)))
    pairs = cells.withColumn("cheque_threshold", every).withColumn("total_threshold", every)
    bounced_out = (F.col("own") >= F.col("cheque_threshold")) | (F.col("both") > F.col("total_threshold"))
    refused = F.when(F.col("listed") == policy.whitelist, False).when(F.col("listed") == policy.blacklist, True).otherwise(bounced_out)
    # thresholds appear even if there are no days at all
    grid = days.sparkSession.range(1).select(every.alias("cheque_threshold")).withColumn("total_threshold", every)
    total = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    return grid.join(pairs, ["cheque_threshold", "total_threshold"], "left").groupBy("cheque_threshold", "total_threshold").agg(
        total("cheques", refused).cast("bigint").alias("refused_cheques"),
        *[total(f"{kind}_value", when).cast(TOTAL).alias(f"{side}_{kind}_value") for side, when in (("refused", refused), ("accepted", ~refused)) for kind in ("bounced", "good")],
    )


def _loose(store_id: str) -> Column:
    """A store id without outer spaces and in lower case (A to Z only)."""
    return F.translate(F.trim(F.col(store_id)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unlinked_payments(businesses: DataFrame, cheques: DataFrame, credit: DataFrame, limits: DataFrame) -> DataFrame:
    """Payments per ledger and store id that no store has, with the store probably meant.

    A store is suggested if it alone has the id up to outer spaces and case. ``missed_hold`` marks
    open bounces whose store still gets deliveries.
    """
    def summed(ledger: DataFrame, name: str, open_bounce: Column) -> DataFrame:
        return ledger.groupBy("bid").agg(
            F.count("*").alias("payments"), F.sum(F.col("amount").cast("decimal(28,2)")).alias("amount"), F.count_if(open_bounce).alias("open_bounces")
        ).select(F.lit(name).alias("ledger"), "*")

    paid = summed(cheques, "cheque", (F.col("finalstatus") == "Bounced") & (F.col("custBounce") == 1)).union(
        summed(credit, "credit", F.col("status") == "Bounced")
    )
    stores = businesses.select("businessid").distinct()
    unknown = paid.join(stores.withColumnRenamed("businessid", "bid"), "bid", "left_anti")
    meant = stores.groupBy(_loose("businessid").alias("loose")).agg(F.count("*").alias("n"), F.min("businessid").alias("suggested_bid")).where("n = 1").drop("n")
    decided = limits.select(F.col("bid").alias("suggested_bid"), "deliver")
    return unknown.withColumn("loose", _loose("bid")).join(meant, "loose", "left").join(decided, "suggested_bid", "left").select(
        "ledger", "bid", "payments", "amount", "open_bounces", "suggested_bid", "deliver",
        F.coalesce((F.col("open_bounces") > 0) & (F.col("deliver") == "yes"), F.lit(False)).alias("missed_hold"),
    )


def calls_per_delivery(followups: DataFrame, orders: DataFrame) -> DataFrame:
    """Calls about each store's deliveries of a day, and the latest of them.

    ``orders`` says which orders are delivered: ``as_of, order_id, bid, phonenumber``.
    """
    called = followups.dropDuplicates(["followup_id"]).groupBy("order_id", F.to_date("called_at").alias("as_of")).agg(
        F.count("*").alias("calls"), F.max(F.struct("called_at", "followup_id", "cd_name", "cust_response")).alias("latest")
    )
    return orders.distinct().join(called, ["order_id", "as_of"]).groupBy("as_of", "bid", "phonenumber").agg(
        F.sum("calls").alias("calls"), F.max("latest").alias("latest")
    )


def call_outcomes(limits: DataFrame, deliveries: DataFrame, calls: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The call lists of past dates with the calls recorded and how the deliveries went.

    ``deliveries`` are :func:`~ledgerwise.operators.customers.past_deliveries`, ``calls`` are
    :func:`calls_per_delivery`. The limits are today's: the trackers keep no past status.
    """
    exposure = rules.delivery_exposure(limits, deliveries, policy, keep=("as_of", "delivered_value", "reattempted_lines"))
    due = rules.call_reason(exposure).where(F.col("callReason") != rules.NO_CALL)
    made = calls.select(F.col("as_of").alias("day"), F.col("bid").alias("store"), F.col("phonenumber").alias("phone"), "calls", "latest")
    same = (F.col("as_of") == F.col("day")) & F.col("bid").eqNullSafe(F.col("store")) & F.col("phonenumber").eqNullSafe(F.col("phone"))
    return due.join(made, same, "left").select(
        *DELIVERY, "order_value", "callReason", F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
        F.col("latest.cd_name").alias("cdName"), F.col("latest.called_at").alias("calledTimestamp"),
        F.col("latest.cust_response").alias("custResponse"), "delivered_value", "reattempted_lines",
    )


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Promised and delivered value per call reason, for deliveries that were called about or not."""
    return outcomes.groupBy("callReason", (F.col("calls") > 0).alias("called")).agg(
        F.count("*").alias("deliveries"), F.sum("order_value").alias("promised_value"), F.sum("delivered_value").alias("delivered_value")
    )
