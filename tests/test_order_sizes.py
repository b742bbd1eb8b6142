"""Quantiles from daily sketches against exact ranks."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import date

from pyspark.sql import functions as F

from ledgerwise.plans import order_sizes
from tests.test_worked_cases import table


def test_quantiles_over_a_range_of_days(spark, tmp_path):
    rng = random.Random(9)
    days = [date(2017, 5, n) for n in range(1, 11)]
    rows = [(rng.choice(["S1", "S1", "S2", "lost"]), day, round(rng.lognormvariate(6, 1), 2)) for day in days for _ in range(3000)]
    orders = spark.createDataFrame(rows, "bid string, order_date date, order_value double")
    stores = table(spark, "businesses", {"businessid": "S1", "businesstype": "shop"}, {"businessid": "S1", "businesstype": "shop"}, {"businessid": "S2"})
    path = f"{tmp_path}/sketches"
    order_sizes.publish_order_sizes(orders, stores, path)
    order_sizes.publish_order_sizes(orders.where(F.col("order_date") == F.lit(days[4])), stores, path)  # a date again
    found = order_sizes.order_sizes(spark, path, days[2], days[6])
    for row in found.collect():
        values = sorted(v for bid, day, v in rows if days[2] <= day <= days[6] and (bid == "S1") == (row["businesstype"] == "shop"))
        assert row["orders"] == len(values)
        for share, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert bisect_left(values, value) / len(values) - 0.01 <= share <= bisect_right(values, value) / len(values) + 0.01
    assert found.count() == 2 and order_sizes.order_sizes(spark, path, date(2016, 1, 1), date(2016, 2, 1)).count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan
