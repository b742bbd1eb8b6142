"""Writing tables and dated report partitions, and reading them back.

Reports are Parquet tables partitioned by ``as_of``. Publishing a date overwrites exactly
that date's folder, also when the new result has no rows, and never touches other dates.
A failed write raises.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create ``path`` if missing, else replace it.

    CSV output carries a header, escapes quotes by doubling them as spreadsheets do, and
    keeps cells exactly as they are (Spark's CSV writer would otherwise trim padding,
    which changes ids that are matched as written).
    """
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w = (
            w.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    w.format(fmt).save(path)


def publish_partition(df: DataFrame, path: str, as_of: date) -> None:
    """Write ``df`` as the ``as_of`` partition of the table at ``path``, replacing only it."""
    df.drop("as_of").write.mode("overwrite").parquet(f"{path.rstrip('/')}/as_of={as_of.isoformat()}")


def read_partition(spark: SparkSession, path: str, as_of: date) -> DataFrame:
    """One date of a published table; partition pruning reads only that folder."""
    return spark.read.parquet(path).where(F.col("as_of") == F.lit(as_of))


def read_snapshot(
    spark: SparkSession,
    root: str,
    report: str,
    as_of: date,
    schema: StructType | None = None,
) -> DataFrame:
    """Load report ``report`` as published for ``as_of`` under ``root``.

    A date that was never published gives zero rows. When the report was never
    published at all, ``schema`` (if given) shapes the empty result.
    """
    path = f"{root.rstrip('/')}/{report}"
    try:
        return read_partition(spark, path, as_of)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        if schema is None:
            raise
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("as_of", F.lit(as_of)).limit(0)
