"""How debts run their course: periods with open bounces, orders settled by payments, credit repaid.

Sums per store and day come first everywhere, so that even the largest store has a few hundred
rows left when its history is put in order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators.customers import net_line_value

TOTAL = "decimal(38,2)"


def hold_history(businesses: DataFrame, cheques: DataFrame, as_of: date) -> DataFrame:
    """Periods in which each store had an open bounced cheque, up to ``as_of``.

    ``cheques`` are fault-flagged ledger rows. A bounce is open from its date until it is
    replaced, or to ``as_of`` if it still is. Bounces that overlap or follow each other form one
    period, which has no end while any of them is unpaid.
    """
    today = F.lit(as_of)
    unpaid = F.col("finalstatus").eqNullSafe(F.lit("Bounced"))
    left = F.date_diff(today, F.col("date"))
    last = F.when(unpaid, today).otherwise(F.date_add("date", F.least(F.coalesce("repldays", F.lit(0)), left).cast("int")))
    days = cheques.where((F.col("custBounce") == 1) & (F.col("date") <= today)).groupBy("bid", "date").agg(
        F.max(last).alias("last"), F.max(unpaid).alias("unpaid"), F.count("*").alias("bounces"), F.sum("amount").alias("value")
    ).join(businesses.select(F.col("businessid").alias("bid")), "bid", "left_semi")
    by_date = Window.partitionBy("bid").orderBy("date")
    reached = F.max("last").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("date") > F.date_add(F.col("reached"), 1), F.lit(True))
    periods = days.withColumn("reached", reached).withColumn("period", F.count_if(starts).over(by_date))
    return periods.groupBy("bid", "period").agg(
        F.min("date").alias("period_start"), F.max("last").alias("until"), F.max("unpaid").alias("unpaid"), F.sum("bounces").alias("bounces"), F.sum("value").cast(TOTAL).alias("bounced_value")
    ).select(
        "bid", "period_start", F.when(~F.col("unpaid"), F.col("until")).alias("period_end"),
        (F.date_diff("until", "period_start") + 1).cast("bigint").alias("days"), "bounces", "bounced_value",
    )


def _running(amount: str, *by: str, upto: tuple[str, ...]) -> tuple:
    """The total of ``amount`` before and after each row, in the order of ``upto``."""
    order = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_last() for c in upto]).rowsBetween(Window.unboundedPreceding, 0)
    after = F.sum(amount).over(order).cast(TOTAL)
    return (after - F.col(amount)).cast(TOTAL), after


def order_values(order_items: DataFrame, buyers: DataFrame, businesses: DataFrame) -> DataFrame:
    """``bid, order_id, order_date, order_value`` of all orders above 0 from buyers of known stores."""
    orders = order_items.groupBy("buyer_id", "order_id").agg(F.to_date(F.min("src_created_time")).alias("order_date"), F.sum(net_line_value()).alias("value"))
    store = buyers.select(F.col("customerid").alias("buyer_id"), F.col("businessid").alias("bid")).join(businesses.select(F.col("businessid").alias("bid")), "bid", "left_semi")
    return orders.join(store, "buyer_id").groupBy("bid", "order_id").agg(
        F.min("order_date").alias("order_date"), F.round(F.sum("value"), 2).cast(TOTAL).alias("order_value")
    ).where("order_value > 0")


def cleared_payments(cheques: DataFrame, credit: DataFrame) -> DataFrame:
    """``bid, paid_on, amount`` of the cleared payments in both typed ledgers, summed per day."""
    cleared = lambda ledger, status, day: ledger.where((F.col(status) == "Cleared") & (F.col("amount") > 0)).select("bid", F.col(day).alias("paid_on"), F.col("amount").cast("decimal(28,2)").alias("amount"))
    return cleared(cheques, "finalstatus", "date").union(cleared(credit, "status", "collected_date")).groupBy("bid", "paid_on").agg(F.sum("amount").cast(TOTAL).alias("amount"))


def order_settlement(orders: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Each order with the part that its store's payments cover, the oldest orders first.

    Orders and payments are two scales of running totals per store: an order is complete on the
    day on which the payments' total reaches its own. The totals are formed per day first. Days
    of orders and days of payments are then matched where they overlap, and only inside a day
    are single orders put in line, so a large store's orders are never all in one task.
    """
    before, after = _running("value", "bid", upto=("order_date",))
    received = payments.groupBy("bid").agg(F.sum("amount").cast(TOTAL).alias("received"))
    days = orders.groupBy("bid", "order_date").agg(F.sum("order_value").cast(TOTAL).alias("value")).select(
        "bid", "order_date", before.alias("day_from"), after.alias("day_to")
    ).join(received, "bid", "left")
    before, after = _running("amount", "bid", upto=("paid_on",))
    paid = payments.select("bid", "paid_on", before.alias("paid_from"), after.alias("paid_to"))
    overlap = (F.col("paid_from") < F.col("day_to")) & (F.col("paid_to") > F.col("day_from"))
    covering = days.join(paid, "bid").where(overlap).select("bid", "order_date", "paid_on", "paid_from", "paid_to")
    inside, upto = _running("order_value", "bid", "order_date", upto=("order_id",))
    lined_up = orders.select("*", inside.alias("inside"), upto.alias("upto")).join(days, ["bid", "order_date"])
    lined_up = lined_up.withColumn("end", (F.col("day_from") + F.col("upto")).cast(TOTAL))
    settled = F.greatest(F.least(F.coalesce("received", F.lit(0)) - F.col("day_from") - F.col("inside"), F.col("order_value")), F.lit(0)).cast(TOTAL)
    lined_up = lined_up.withColumn("settled_value", settled).withColumn("open_value", (F.col("order_value") - F.col("settled_value")).cast(TOTAL))
    o, c = lined_up.alias("o"), covering.alias("c")
    completes = (F.col("o.bid") == F.col("c.bid")) & (F.col("o.order_date") == F.col("c.order_date")) & (F.col("c.paid_from") < F.col("o.end")) & (F.col("c.paid_to") >= F.col("o.end"))
    age = F.when(F.col("open_value") > 0, F.date_diff(F.lit(as_of), F.col("o.order_date"))).cast("bigint")
    return o.join(c, completes, "left").select("o.bid", "order_id", "o.order_date", "order_value", "settled_value", "open_value", F.col("paid_on").alias("settled_on"), age.alias("age_days"))


def open_order_totals(settled: DataFrame) -> DataFrame:
    """Open value and oldest open order date per store that has open orders."""
    return settled.where("open_value > 0").groupBy("bid").agg(F.sum("open_value").cast(TOTAL).alias("open_value"), F.min("order_date").alias("oldest_open_order"))


def credit_repayment_curve(credit: DataFrame, terms: DataFrame, as_of: date) -> DataFrame:
    """Share of credit repaid within so many days, per credit product, by the Kaplan-Meier estimate.

    ``credit`` are typed collection rows with ``has_days``, which tells a repayment after 0 days
    from one without a number. Credit still open counts among the rest for the days it has run.
    """
    cleared = F.col("status").eqNullSafe(F.lit("Cleared"))
    ran = F.when(cleared, F.when(F.col("has_days"), F.col("repayDays"))).otherwise(F.date_diff(F.lit(as_of), F.col("collected_date")).cast("bigint"))
    per_store = credit.select("bid", ran.alias("days"), cleared.alias("repaid")).where("days >= 0").groupBy("bid", "days").agg(F.count("*").alias("rows"), F.count_if("repaid").alias("repaid"))
    per_day = per_store.join(terms.select("bid", "creditProduct"), "bid", "left").groupBy("creditProduct", "days").agg(F.sum("rows").alias("rows"), F.sum("repaid").alias("repaid"))
    by_days = Window.partitionBy("creditProduct").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("rows").over(by_days.rowsBetween(0, Window.unboundedFollowing))).where("repaid > 0")
    still_open = F.product(1 - F.col("repaid") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("creditProduct", "days", "at_risk", "repaid", (1 - still_open).alias("repaid_share"))
