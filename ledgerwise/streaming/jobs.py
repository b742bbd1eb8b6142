"""Streaming jobs: deliveries due, call list and cheque features kept current."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.config import MONEY, Policy
from ledgerwise.functions.cells import fit_money
from ledgerwise.operators import cheques, customers
from ledgerwise.plans import pipeline
from ledgerwise.sources.sinks import write_table
from ledgerwise.sources.tables import Inputs
from ledgerwise.streaming.changelog import changelog_writer, latest, run_available, stream_table

def streaming_deliveries_due(
    spark: SparkSession,
    inputs: Inputs,
    source: str,
    out: str,
    as_of: date,
    policy: Policy = Policy(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Promised value per (store, name, phone) for ``as_of`` as order lines arrive.

    Lines count by promise date, never by arrival, so late lines are kept. The state holds one
    running sum per buyer of the day, so a busy buyer's lines are added up where they are read;
    stores and phones are looked up afterwards. Every date has its own state under ``out``.
    """
    out = f"{out}/as_of={as_of.isoformat()}"
    lines = stream_table(spark, source, "order_items", max_files_per_trigger=max_files_per_trigger)
    running = customers.value_per_buyer(customers.promised_on(lines, as_of), policy.excluded_buyers)
    log = f"{out}/changelog"
    run_available(
        running.writeStream.outputMode("update").foreachBatch(changelog_writer(log)),
        f"{out}/checkpoint",
    )
    per_buyer = latest(spark, log, ("buyer_id",), running.schema)
    return customers.value_per_store(per_buyer, inputs.buyers, inputs.businesses)


def _limits_of_the_day(spark: SparkSession, inputs: Inputs, path: str, policy: Policy) -> DataFrame:
    """The limits at ``path``, computed and written if there are none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    write_table(pipeline.limits(inputs, policy), path)
    return spark.read.parquet(path)


def streaming_call_list(
    spark: SparkSession,
    inputs: Inputs,
    source: str,
    out: str,
    as_of: date,
    policy: Policy = Policy(),
    max_files_per_trigger: int | None = None,
    limits: DataFrame | None = None,
) -> DataFrame:
    """Call list raised as the day's order lines arrive, against fixed daily limits.

    ``limits`` is the day's limits table, typically the published snapshot of the
    daily run; without it the limits are computed from ``inputs`` once a date and written
    under ``out``, where later runs for the date find them.
    """
    if limits is None:
        limits = _limits_of_the_day(spark, inputs, f"{out}/as_of={as_of.isoformat()}/limits", policy)
    due = streaming_deliveries_due(spark, inputs, source, out, as_of, policy, max_files_per_trigger)
    return pipeline.calls(limits, due, policy)


def streaming_cheque_features(
    spark: SparkSession,
    inputs: Inputs,
    source: str,
    out: str,
    policy: Policy = Policy(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The ten cheque features per spine store, maintained as tracker rows arrive.

    Malformed rows go to ``<out>/rejects`` through an exactly-once file sink; kept
    rows feed per-store running counts, sums and maxima in the state store.
    """
    raw = stream_table(spark, source, "cheque_ledger", max_files_per_trigger=max_files_per_trigger)
    typed = cheques.type_cheque_ledger(raw)
    rejects = typed.where(F.col("outcome") == cheques.REJECTED).select(
        *cheques.RAW_COLUMNS, "reject_reason"
    )
    run_available(
        rejects.writeStream.format("parquet").option("path", f"{out}/rejects").outputMode("append"),
        f"{out}/rejects_checkpoint",
    )
    kept = typed.where(F.col("outcome") == cheques.KEPT).select(
        "date", "bid", F.col("amount_value").alias("amount"), "finalstatus", "bouncereason", "repldays"
    )
    ledger = cheques.flag_customer_fault(cheques.classify_bounce_reasons(kept))
    fault = F.col("custBounce") == 1
    collected = F.col("finalstatus") == "Collected"
    open_bounce = (F.col("finalstatus") == "Bounced") & fault
    legacy = (F.col("custBounce") == 0) & (F.col("date") < F.lit(policy.grandfather_cutoff))
    amount = F.col("amount")
    running = ledger.groupBy("bid").agg(
        F.count("date").alias("totalChequesEver"),
        F.sum(amount).alias("value"),
        F.sum(F.col("repldays").cast("double")).alias("repl_sum"),
        F.count("repldays").alias("repl_rows"),
        F.count_if(collected).alias("currOutsCount"),
        F.sum(F.when(collected, amount)).alias("outs_value"),
        F.count_if(open_bounce).alias("currBouncedCount"),
        F.sum(F.when(open_bounce, amount)).alias("bounced_value"),
        F.count_if(fault).alias("everBouncedCount"),
        F.sum(F.when(fault, amount)).alias("ever_value"),
        F.max(F.when(legacy, amount)).alias("legacy_max"),
    )
    log = f"{out}/changelog"
    run_available(
        running.writeStream.outputMode("update").foreachBatch(changelog_writer(log)),
        f"{out}/checkpoint",
    )
    current = latest(spark, log, ("bid",), running.schema)
    features = current.select(
        "bid",
        "totalChequesEver",
        fit_money(F.col("value")).alias("totalChequesValue"),
        F.try_divide("repl_sum", "repl_rows").alias("avgRepayTime"),
        "currOutsCount",
        fit_money(F.col("outs_value")).alias("currOutsValue"),
        "currBouncedCount",
        fit_money(F.col("bounced_value")).alias("currBouncedValue"),
        "everBouncedCount",
        fit_money(F.col("ever_value")).alias("everBouncedValue"),
        F.col("legacy_max").cast(MONEY).alias("grandpaMax"),
    )
    spine = pipeline.spine(inputs, policy)
    joined = spine.join(features, "bid", "left")
    return cheques.zero_fill_cheque_features(joined).select("bid", *cheques.CHEQUE_FEATURES)
