"""Change-log sink and reader shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwise.sources.schemas import INPUT_SCHEMAS

BATCH = "batch_id"


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of input ``name`` arriving in ``folder``.

    ``file_glob`` says which entries of the folder belong to the table (by default
    ``<name>.parquet`` plus any ``<name>-*.parquet``). Each may be one file or, as Spark
    writes large tables, a folder of part files.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/" + (file_glob or f"{name}{{.parquet,-*.parquet}}"))


def changelog_writer(path: str):
    """foreachBatch function writing each batch's rows as partition ``batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop (restarts resume from ``checkpoint``)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def latest(
    spark: SparkSession, path: str, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Latest row per key of a change log (empty when nothing was written yet)."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    pick = F.max_by(F.struct(*values), F.col(BATCH)).alias("row")
    return log.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"row.{v}").alias(v) for v in values]).select(
        *schema.fieldNames()
    )
