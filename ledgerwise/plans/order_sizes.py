"""Quantiles of order values over any range of days, from a small sketch kept for each day.

A year of orders is read once, day by day. Afterwards a question about some weeks reads only
the sketches of those days, a few kilobytes for each business type, and merges them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of a sketch. At 400 a quantile's rank is wrong by less than 1% of the orders, merged or not.
SKETCH_SIZE = 400


def publish_order_sizes(orders: DataFrame, businesses: DataFrame, path: str) -> None:
    """Write a sketch of the order values per order date and business type under ``path``.

    ``orders`` has ``bid, order_date, order_value``. Only dates among them are replaced.
    """
    kind = businesses.groupBy(F.col("businessid").alias("bid")).agg(F.min("businesstype").alias("businesstype"))
    sketch = F.kll_sketch_agg_double(F.col("order_value").cast("double"), SKETCH_SIZE)
    daily = orders.join(kind, "bid", "left").groupBy("order_date", "businesstype").agg(sketch.alias("sketch"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(path)


def order_sizes(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    """Number of orders and approximate median, 90th and 99th percentile of their value per business type,
    from ``first`` to ``last``."""
    days = spark.read.parquet(path).where(F.col("order_date").between(F.lit(first), F.lit(last)))
    merged = days.groupBy("businesstype").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quantile = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    return merged.select(
        "businesstype", F.kll_sketch_get_n_double("sketch").alias("orders"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99")
    )
