"""Policy thresholds and session helpers shared by every job."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Policy:
    """Every threshold of the limit policy, the call list and the cheque rules.

    Defaults are the live daily policy. ``cheque_rule`` picks the cheque-acceptance
    rule (``v0`` live, ``v1`` alternative). ``combined_limit`` picks how the combined
    cheque-and-credit test is formed: ``credit_twice`` compares the order value with
    twice the credit limit (the live behaviour), ``cheque_plus_credit`` with the sum
    of both limits.
    """

    cheque_rule: str = "v0"
    whitelist: str = "WL"
    blacklist: str = "BL"
    # cheque and credit bounces together above this stop cheques and credit
    max_total_bounces: int = 5
    # cheque bounces at or above this stop cheques (rule v0)
    max_cheque_bounces: int = 3
    # reattempted share of attempted lines above this stops cheques (rule v1)
    max_reattempt_pct: float = 0.25
    base_cheque_limit: int = 10000
    regular_cheque_limit: int = 30000
    # more active order days than this earn the regular cheque limit
    regular_order_dates: int = 4
    # a legacy cheque above this keeps its own (rounded up) limit
    grandfather_threshold: int = 30000
    cheque_limit_step: int = 1000
    grandfather_cutoff: date = date(2017, 4, 1)
    cash_product: str = "Lender-CASH"
    cash_transaction_limit: int = 15000
    test_store_names: tuple[str, ...] = ("Test", "Testing")
    excluded_bids: tuple[str, ...] = ()
    excluded_buyers: tuple[str, ...] = ()
    # call list: who counts as a cheque or credit user
    cheque_user_min_cheques: int = 5
    occasional_cheque_min: int = 1
    occasional_cheque_max_order_dates: int = 5
    credit_user_min_uses: int = 3
    combined_limit: str = "credit_twice"
    # a store that handed over cheques on more distinct days than this is a cheque customer
    cheque_customer_min_days: int = 5
    penalty_placeholder: str = "NoPenaltyData"
    # credit tracker amounts: ``digits`` reads every digit as one whole number (so
    # ``1,234.50`` is 123450, the live behaviour); ``decimal`` reads a signed decimal
    credit_amounts: str = "digits"
    # a credit limit below zero (outstanding above the overall limit) becomes 0 when set
    floor_credit_limit: bool = False
    # supply-chain export "outstanding bounced" columns: ``collected`` carries the
    # collected-not-cleared cheques (the live export), ``bounced`` the open bounces
    export_bounced: str = "collected"

    def with_rule(self, rule: str) -> "Policy":
        return replace(self, cheque_rule=rule)


def ensure_checkpoints(spark: SparkSession, root: str) -> None:
    """Let lineage cuts go to ``root`` if the session names no checkpoint folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{root.rstrip('/')}/checkpoints")


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and lineage cuts.

    Uses ``ledgerwise.output.root`` when set, else a folder under the session's
    ``spark.checkpoint.dir``. Only a session in local mode without either gets a fresh
    local folder, which later calls find in ``ledgerwise.output.root``.
    """
    conf = spark.conf
    root = conf.get("ledgerwise.output.root", None)
    if not root:
        named = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if named:
            root = named.rstrip("/") + "/ledgerwise"
        elif spark.sparkContext.master.split("[")[0] == "local":
            root = tempfile.mkdtemp(prefix="ledgerwise-")
            conf.set("ledgerwise.output.root", root)
        else:
            raise RuntimeError("set spark.checkpoint.dir (or ledgerwise.output.root) to a shared folder")
    ensure_checkpoints(spark, root)
    return root.rstrip("/")
