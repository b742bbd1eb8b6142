"""Declared schemas of every input.

Warehouse snapshots are typed. The three hand-kept trackers are all strings: every
cell is text and the cleaning operators type them explicitly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, B = StringType(), LongType(), BooleanType()
TS, D, M = TimestampNTZType(), DateType(), DecimalType(18, 2)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


def _strings(*names) -> StructType:
    return _schema(*[(n, S) for n in names])


INPUT_SCHEMAS: dict[str, StructType] = {
    "businesses": _schema(
        ("businessid", S), ("displayname", S), ("onboarddatenew", TS),
        ("businesstype", S), ("businesssubtype", S),
    ),
    "addresses": _schema(
        ("addressid", S), ("addressentityid", S), ("addresstype", S), ("addresslocality", S),
    ),
    "cheque_exceptions": _schema(
        ("businessid", S), ("list_name", S), ("added_at", TS), ("note", S),
    ),
    "buyers": _schema(
        ("customerid", S), ("businessid", S), ("phonenumber", S), ("istestcustomer", B),
    ),
    "listings": _schema(
        ("listing_id", S), ("sp_id", S), ("pin", S), ("pvid", S),
        ("category_name", S), ("distributed", B), ("title", S),
    ),
    "order_items": _schema(
        ("order_item_id", S), ("order_id", L), ("buyer_id", S), ("listing_id", S),
        ("quantity", L), ("cancelled_units", L), ("returned_units", L),
        ("return_requested_quantity", L), ("order_item_amount", M),
        ("src_created_time", TS), ("updated_promise_time", TS),
    ),
    "delivery_attempts": _schema(
        ("attempt_id", L), ("orderitem_id", S), ("attempt_time", TS),
        ("reattempt_quantity", L), ("return_quantity", L), ("reason_code", S),
    ),
    "reason_codes": _schema(("reason_code", S), ("reason_text", S), ("isfillrate", B)),
    "call_followups": _schema(
        ("followup_id", L), ("order_id", L), ("called_at", TS), ("cd_name", S), ("cust_response", S),
    ),
    "store_visits": _schema(("store_id", S), ("attempt_date", D), ("cheque", M)),
    "cheque_ledger": _strings(
        "sl_no", "cheque_date", "businessid", "store_name", "amount", "cheque_no",
        "bank", "final_status", "bounce_reason", "replacement_days", "remarks",
    ),
    "credit_accounts": _strings(
        "bid", "businessid", "Status", "transactional_limit", "overall_limit",
        "product", "sanction_date",
    ),
    "credit_ledger": _strings(
        "cust_id", "cumulative_amount", "confirmed_cleared", "ever_bounced",
        "days_to_repay", "collection_attempts", "cheque_collected_date",
        "net_collection_amount",
    ),
}

# Tracker columns a job cannot run without; other tracker columns are optional.
TRACKER_COLUMNS: dict[str, tuple[str, ...]] = {
    "cheque_ledger": (
        "cheque_date", "businessid", "amount", "final_status", "bounce_reason",
        "replacement_days",
    ),
    "credit_accounts": (
        "businessid", "Status", "transactional_limit", "overall_limit", "product",
    ),
    "credit_ledger": tuple(INPUT_SCHEMAS["credit_ledger"].fieldNames()),
}

TRACKERS = tuple(TRACKER_COLUMNS)
