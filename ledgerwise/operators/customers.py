"""Store directory, order activity, store profile and today's deliveries.

Order metrics avoid the line-by-attempt fan-out: attempts are first reduced to one
row per order line, lines are then reduced to one row per (buyer, order day) before
the buyer lookup, so the heaviest buyer shrinks to a few hundred rows ahead of any
join on the buyer key.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIRECTORY_COLUMNS = (
    "bid", "storename", "exceptions", "onboard_date", "businesstype", "businesssubtype",
    "addresslocality",
)
METRIC_COLUMNS = (
    "businessid", "order_dates", "order_value", "reattempt_orderitems",
    "return_orderitems", "attempted_orderitems", "fmcg_sales",
)
SHIPPING = "SHIPPING"


def exception_status(exceptions: DataFrame, blacklist: str = "BL", whitelist: str = "WL") -> DataFrame:
    """Per listed store: ``BL`` if blacklisted at all, else ``WL``."""
    return (
        exceptions.groupBy(F.col("businessid").alias("bid"))
        .agg(
            F.max(F.col("list_name") == blacklist).alias("is_bl"),
            F.max(F.col("list_name") == whitelist).alias("is_wl"),
        )
        .where(F.col("is_bl") | F.col("is_wl"))
        .select(
            "bid",
            F.when(F.col("is_bl"), F.lit(blacklist)).otherwise(F.lit(whitelist)).alias("listed"),
        )
    )


def customer_directory(
    businesses: DataFrame,
    exceptions: DataFrame,
    addresses: DataFrame | None,
    blacklist: str = "BL",
    whitelist: str = "WL",
) -> DataFrame:
    """One row per store and distinct shipping locality (NULL when it has none).

    Repeated business rows are copies and collapse; a store listed as ``BL`` at all is
    ``BL``, else ``WL`` if whitelisted, else ``NONE``. Without ``addresses`` the result
    is one row per store with a NULL locality, for store-level uses.
    """
    stores = businesses.select(
        F.col("businessid").alias("bid"),
        F.col("displayname").alias("storename"),
        F.to_date("onboarddatenew").alias("onboard_date"),
        "businesstype",
        "businesssubtype",
    ).distinct()
    status = exception_status(exceptions, blacklist, whitelist)
    if addresses is None:
        located = stores.withColumn("addresslocality", F.lit(None).cast("string"))
    else:
        shipping = (
            addresses.where(F.col("addresstype") == SHIPPING)
            .select(F.col("addressentityid").alias("bid"), "addresslocality")
            .distinct()
        )
        located = stores.join(shipping, "bid", "left")
    # each side is already unique on its key, so the joined rows are distinct as built
    return (
        located.join(status, "bid", "left")
        .withColumn("exceptions", F.coalesce(F.col("listed"), F.lit("NONE")))
        .select(*DIRECTORY_COLUMNS)
    )


def _net_units() -> Column:
    return (
        F.col("quantity") - F.col("cancelled_units") - F.col("returned_units")
        - F.col("return_requested_quantity")
    )


def _per_unit_value(units: Column) -> Column:
    """units x line amount / quantity as a double; NULL for zero quantity or NULL input."""
    return F.try_divide((units * F.col("order_item_amount")).cast("double"), F.col("quantity"))


def net_line_value() -> Column:
    """Value of an order line after cancellations and returns."""
    return _per_unit_value(_net_units())


def qualifying_lines(
    order_items: DataFrame, buyers: DataFrame, businesses: DataFrame, listings: DataFrame
) -> DataFrame:
    """Order lines of known buyers of known stores on complete catalog listings."""
    known = businesses.select("businessid").distinct()
    buyer = buyers.select(F.col("customerid").alias("buyer_id"), "businessid").join(
        known, "businessid", "left_semi"
    )
    catalog = listings.where(
        F.col("sp_id").isNotNull() & F.col("pin").isNotNull() & F.col("pvid").isNotNull()
    ).select("listing_id", "distributed")
    net = _net_units()
    return (
        order_items.select(
            "order_item_id", "buyer_id", "listing_id",
            F.to_date("src_created_time").alias("order_date"),
            net.alias("net_units"),
            _per_unit_value(net).alias("net_value"),
        )
        .join(buyer, "buyer_id")
        .join(catalog, "listing_id")
    )


def _attempts_with_reasons(attempts: DataFrame, reason_codes: DataFrame) -> DataFrame:
    codes = reason_codes.select("reason_code", "isfillrate")
    return attempts.select(
        "orderitem_id", "reattempt_quantity", "return_quantity", "reason_code"
    ).join(codes, "reason_code", "left")


def order_item_facts(
    order_items: DataFrame,
    buyers: DataFrame,
    businesses: DataFrame,
    listings: DataFrame,
    attempts: DataFrame,
    reason_codes: DataFrame,
) -> DataFrame:
    """Each qualifying line once per delivery-attempt row (once when it has none)."""
    lines = qualifying_lines(order_items, buyers, businesses, listings)
    att = _attempts_with_reasons(attempts, reason_codes)
    return lines.join(att, lines["order_item_id"] == att["orderitem_id"], "left").select(
        "order_item_id", "businessid", "order_date", "net_units", "net_value",
        "distributed", "orderitem_id", "reattempt_quantity", "return_quantity", "isfillrate",
    )


def attempts_per_line(attempts: DataFrame, reason_codes: DataFrame) -> DataFrame:
    """Per attempted order line: attempt rows, reattempt rows and non-fill-rate returns."""
    return (
        _attempts_with_reasons(attempts, reason_codes)
        .groupBy("orderitem_id")
        .agg(
            F.count(F.lit(1)).alias("attempt_rows"),
            F.count_if(F.col("reattempt_quantity") > 0).alias("reattempt_rows"),
            F.count_if((F.col("return_quantity") > 0) & (F.col("isfillrate") == F.lit(False))).alias(
                "return_rows"
            ),
        )
    )


def order_metrics(
    order_items: DataFrame,
    buyers: DataFrame,
    businesses: DataFrame,
    listings: DataFrame,
    attempts: DataFrame,
    reason_codes: DataFrame,
    approximate: bool = False,
    known_only: bool = True,
) -> DataFrame:
    """Per store: active order days, net value, reattempted, returned and attempted lines,
    and net value of distributed goods.

    Same numbers as aggregating :func:`order_item_facts` (a line with k attempt rows
    counts k times in the values), computed without materialising that fan-out: the
    catalog is looked up line by line, and lines are combined per buyer and day before
    the buyer lookup, so a hot buyer reaches that join as few rows. With
    ``approximate`` the active order days come from a HyperLogLog sketch instead of an
    exact distinct count. ``known_only=False`` keeps
    buyers of stores missing from ``businesses`` (for callers that join the result to
    the store directory, which drops them anyway) and saves a scan of ``businesses``.
    """
    known = businesses.select("businessid").distinct()
    catalog = listings.where(
        F.col("sp_id").isNotNull() & F.col("pin").isNotNull() & F.col("pvid").isNotNull()
    ).select("listing_id", "distributed")
    net = _net_units()
    per_line = attempts_per_line(attempts, reason_codes)
    lines = order_items.select(
        "order_item_id", "buyer_id", "listing_id",
        F.to_date("src_created_time").alias("order_date"),
        net.alias("net_units"),
        _per_unit_value(net).alias("net_value"),
    ).join(per_line, F.col("order_item_id") == F.col("orderitem_id"), "left")
    weight = F.coalesce(F.col("attempt_rows"), F.lit(1))
    value = F.col("net_value") * weight
    by_buyer_day = lines.join(catalog, "listing_id").groupBy("buyer_id", "order_date").agg(
        F.max(F.col("net_units") > 0).alias("active"),
        F.sum(value).alias("value"),
        F.sum(F.when(F.col("distributed") == F.lit(True), value)).alias("fmcg"),
        F.sum("reattempt_rows").alias("reattempts"),
        F.sum("return_rows").alias("returns"),
        F.count("attempt_rows").alias("attempted"),
    )
    buyer = buyers.select(F.col("customerid").alias("buyer_id"), "businessid")
    if known_only:
        buyer = buyer.join(known, "businessid", "left_semi")
    active_day = F.when(F.col("active"), F.col("order_date"))
    if approximate:
        days = F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date(active_day)))
    else:
        days = F.count_distinct(active_day)
    return (
        by_buyer_day.join(buyer, "buyer_id")
        .groupBy("businessid")
        .agg(
            days.cast("bigint").alias("order_dates"),
            F.sum("value").alias("order_value"),
            F.coalesce(F.sum("reattempts"), F.lit(0)).cast("bigint").alias("reattempt_orderitems"),
            F.coalesce(F.sum("returns"), F.lit(0)).cast("bigint").alias("return_orderitems"),
            F.sum("attempted").cast("bigint").alias("attempted_orderitems"),
            F.sum("fmcg").alias("fmcg_sales"),
        )
    )


def order_metrics_from_facts(facts: DataFrame) -> DataFrame:
    """Order metrics aggregated straight from :func:`order_item_facts` rows."""
    return facts.groupBy("businessid").agg(
        F.count_distinct(F.when(F.col("net_units") > 0, F.col("order_date"))).alias("order_dates"),
        F.sum("net_value").alias("order_value"),
        F.count_if(F.col("reattempt_quantity") > 0).alias("reattempt_orderitems"),
        F.count_if((F.col("return_quantity") > 0) & (F.col("isfillrate") == F.lit(False))).alias(
            "return_orderitems"
        ),
        F.count_distinct("orderitem_id").alias("attempted_orderitems"),
        F.sum(F.when(F.col("distributed") == F.lit(True), F.col("net_value"))).alias("fmcg_sales"),
    )


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
    )


def customer_profile(directory: DataFrame, metrics: DataFrame) -> DataFrame:
    """Directory rows with order metrics and the reattempt, return and distributed shares."""
    m = metrics.withColumnRenamed("businessid", "bid")
    return directory.join(m, "bid", "left").select(
        *DIRECTORY_COLUMNS,
        "order_dates",
        "order_value",
        _ratio("reattempt_orderitems", "attempted_orderitems").alias("reattempt_pct"),
        _ratio("return_orderitems", "attempted_orderitems").alias("return_pct"),
        _ratio("fmcg_sales", "order_value").alias("fmcg_share"),
    )


def exclude_test_accounts(
    profile: DataFrame,
    names: tuple[str, ...] = ("Test", "Testing"),
    bids: tuple[str, ...] = (),
    bid_table: DataFrame | None = None,
) -> DataFrame:
    """Drop stores named exactly like a test store and listed invalid ids; NULL names stay.

    Short id lists come as ``bids``; a long list kept as a table (column ``bid``) is
    removed with an anti join instead.
    """
    drop = F.lit(False)
    if names:
        drop = drop | F.coalesce(F.col("storename").isin(*names), F.lit(False))
    if bids:
        drop = drop | F.col("bid").isin(*bids)
    kept = profile.where(~drop)
    if bid_table is not None:
        kept = kept.join(bid_table.select("bid").distinct(), "bid", "left_anti")
    return kept


def customer_spine(profile: DataFrame) -> DataFrame:
    """Distinct store ids that every feature table attaches to."""
    return profile.select("bid").distinct()


def cheque_usage(store_visits: DataFrame, min_days: int = 5) -> DataFrame:
    """Distinct days on which each store handed over a cheque; regular user above ``min_days``."""
    return (
        store_visits.groupBy("store_id")
        .agg(
            F.count_distinct(
                F.when(F.col("cheque").isNotNull(), F.col("attempt_date"))
            ).alias("cheque_usage")
        )
        .withColumn("cheque_customer", F.col("cheque_usage") > min_days)
    )


def promised_on(order_items: DataFrame, as_of: date) -> DataFrame:
    """Lines promised for delivery on ``as_of`` (a range the Parquet scan can prune on)."""
    start = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    end = F.lit((as_of + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    t = F.col("updated_promise_time")
    return order_items.where((t >= start) & (t < end))


def value_per_buyer(
    lines: DataFrame, excluded_buyers: tuple[str, ...] = (), by: tuple[str, ...] = ("buyer_id",), **more: Column
) -> DataFrame:
    """Value of the lines after cancellations per buyer, and the aggregates in ``more``."""
    if excluded_buyers:
        lines = lines.where(~F.col("buyer_id").isin(*excluded_buyers))
    value = _per_unit_value(F.col("quantity") - F.col("cancelled_units"))
    return lines.groupBy(*by).agg(F.sum(value).alias("order_value"), *[c.alias(name) for name, c in more.items()])


def real_buyers(buyers: DataFrame) -> DataFrame:
    """Store and phone of each real, non-test buyer."""
    return buyers.where(F.col("istestcustomer") == F.lit(False)).select(
        F.col("customerid").alias("buyer_id"), F.col("businessid").alias("bid"), "phonenumber"
    )


def buyer_stores(buyers: DataFrame, businesses: DataFrame) -> DataFrame:
    """:func:`real_buyers` with the store's name."""
    names = businesses.select(
        F.col("businessid").alias("bid"), F.col("displayname").alias("storename")
    ).distinct()
    return real_buyers(buyers).join(names, "bid", "left")


def value_per_store(per_buyer: DataFrame, buyers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Sums per buyer added up per (store, store name, phone)."""
    return (
        per_buyer.join(buyer_stores(buyers, businesses), "buyer_id")
        .groupBy("bid", "storename", "phonenumber")
        .agg(F.sum("order_value").alias("order_value"))
    )


def deliveries_due(
    order_items: DataFrame,
    buyers: DataFrame,
    businesses: DataFrame,
    as_of: date,
    excluded_buyers: tuple[str, ...] = (),
) -> DataFrame:
    """Value promised for ``as_of`` per (store, store name, phone); returns not subtracted.

    The day's lines are summed per buyer before the buyer lookup (a buyer belongs to
    one store and phone), so a buyer holding most of the day's lines never skews the
    join; the per-buyer sums are then added up per store and phone.
    """
    per_buyer = value_per_buyer(promised_on(order_items, as_of), excluded_buyers)
    return value_per_store(per_buyer, buyers, businesses)


def _promised_before(order_items: DataFrame, before: date) -> DataFrame:
    """Lines promised for a date before ``before``, with that date as ``as_of``."""
    time = F.col("updated_promise_time")
    return order_items.where(time < F.lit(before.isoformat()).cast("timestamp_ntz")).withColumn("as_of", F.to_date(time))


def deliveries_until(order_items: DataFrame, buyers: DataFrame, businesses: DataFrame, last: date, excluded_buyers: tuple[str, ...] = ()) -> DataFrame:
    """:func:`deliveries_due` for every promised date up to ``last`` at once, with the date as ``as_of``."""
    per_buyer = value_per_buyer(_promised_before(order_items, last + timedelta(days=1)), excluded_buyers, ("as_of", "buyer_id"))
    return per_buyer.join(buyer_stores(buyers, businesses), "buyer_id").groupBy("as_of", "bid", "storename", "phonenumber").agg(F.sum("order_value").alias("order_value"))


def delivered_orders(order_items: DataFrame, buyers: DataFrame, before: date, excluded_buyers: tuple[str, ...] = ()) -> DataFrame:
    """``as_of, order_id, bid, phonenumber`` of the orders in :func:`past_deliveries`."""
    lines = _promised_before(order_items, before).where(~F.col("buyer_id").isin(*excluded_buyers))
    return lines.select("as_of", "order_id", "buyer_id").distinct().join(real_buyers(buyers), "buyer_id").select("as_of", "order_id", "bid", "phonenumber").distinct()


def past_deliveries(
    order_items: DataFrame,
    buyers: DataFrame,
    businesses: DataFrame,
    attempts: DataFrame,
    before: date,
    excluded_buyers: tuple[str, ...] = (),
) -> DataFrame:
    """:func:`deliveries_due` for every promised date before ``before`` at once, and how it went.

    Adds ``as_of``, ``delivered_value`` (net of cancellations and returns; NULL if no line has
    one) and ``reattempted_lines``.
    """
    again = attempts.where(F.col("reattempt_quantity") > 0).select(F.col("orderitem_id").alias("order_item_id"), F.lit(1).alias("again")).distinct()
    lines = _promised_before(order_items, before).join(again, "order_item_id", "left")
    per_buyer = value_per_buyer(
        lines, excluded_buyers, ("as_of", "buyer_id"),
        delivered_value=F.sum(_per_unit_value(_net_units())), reattempted_lines=F.count("again"),
    )
    return per_buyer.join(buyer_stores(buyers, businesses), "buyer_id").groupBy("as_of", "bid", "storename", "phonenumber").agg(
        *[F.sum(c).alias(c) for c in ("order_value", "delivered_value", "reattempted_lines")]
    )
