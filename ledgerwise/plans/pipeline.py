"""Wiring of the operators into the limits pipeline.

The profile (the order-history side) is the expensive part; it is built once per
run and every feature table joins it on ``bid``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import Policy
from ledgerwise.functions.cells import CREDIT_DATE_FORMATS, parse_date_text
from ledgerwise.operators import cheques, credit, customers, policy as rules
from ledgerwise.sources.tables import Inputs


def directory(inputs: Inputs, policy: Policy = Policy(), with_locality: bool = True) -> DataFrame:
    return customers.customer_directory(
        inputs.businesses, inputs.cheque_exceptions,
        inputs.addresses if with_locality else None,
        policy.blacklist, policy.whitelist,
    )


def metrics(inputs: Inputs, known_only: bool = True) -> DataFrame:
    """Order metrics; ``known_only=False`` skips the known-store filter for callers that
    join the result to the store directory anyway."""
    return customers.order_metrics(
        inputs.order_items, inputs.buyers, inputs.businesses, inputs.listings,
        inputs.delivery_attempts, inputs.reason_codes, known_only=known_only,
    )


def facts(inputs: Inputs) -> DataFrame:
    return customers.order_item_facts(
        inputs.order_items, inputs.buyers, inputs.businesses, inputs.listings,
        inputs.delivery_attempts, inputs.reason_codes,
    )


def full_profile(
    inputs: Inputs,
    policy: Policy = Policy(),
    order_metrics: DataFrame | None = None,
    with_locality: bool = True,
) -> DataFrame:
    """Directory joined with order metrics, before test stores are removed.

    ``order_metrics`` lets several runs over the same order history share one
    computation of the metrics (the expensive part). ``with_locality=False`` gives
    one row per store (NULL locality), which is all the store-level limits need.
    """
    m = order_metrics if order_metrics is not None else metrics(inputs, known_only=False)
    return customers.customer_profile(directory(inputs, policy, with_locality), m)


def profile(
    inputs: Inputs,
    policy: Policy = Policy(),
    order_metrics: DataFrame | None = None,
    with_locality: bool = True,
) -> DataFrame:
    """Store profile without test stores and excluded ids."""
    return customers.exclude_test_accounts(
        full_profile(inputs, policy, order_metrics, with_locality),
        policy.test_store_names,
        policy.excluded_bids,
    )


def store_profile(
    inputs: Inputs, policy: Policy = Policy(), order_metrics: DataFrame | None = None
) -> DataFrame:
    """One profile row per store (no shipping localities), as the limits use it."""
    return profile(inputs, policy, order_metrics, with_locality=False)


def spine(inputs: Inputs, policy: Policy = Policy()) -> DataFrame:
    return customers.customer_spine(profile(inputs, policy))


def cheque_ledger(inputs: Inputs) -> DataFrame:
    """Cleaned, classified and fault-flagged cheque rows."""
    return cheques.prepare_cheque_ledger(inputs.cheque_ledger)


def credit_ledger(inputs: Inputs, policy: Policy = Policy()) -> DataFrame:
    return credit.clean_credit_ledger(inputs.credit_ledger, policy.credit_amounts)


def cheque_features(inputs: Inputs, policy: Policy = Policy()) -> DataFrame:
    return cheques.cheque_features(
        spine(inputs, policy), cheque_ledger(inputs), policy.grandfather_cutoff
    )


def credit_features(inputs: Inputs, policy: Policy = Policy()) -> DataFrame:
    return credit.credit_features(
        spine(inputs, policy), credit.credit_terms(inputs.credit_accounts), credit_ledger(inputs, policy)
    )


def exposure(inputs: Inputs, policy: Policy = Policy(), store_level: DataFrame | None = None) -> DataFrame:
    """Assembled exposure table: one row per store, zero-filled.

    ``store_level`` is a ready store profile (see :func:`store_profile`)."""
    prof = store_level if store_level is not None else store_profile(inputs, policy)
    cheque = cheques.cheque_aggregates(cheque_ledger(inputs), policy.grandfather_cutoff)
    credit_side = credit.account_summary(inputs.credit_accounts).join(
        credit.credit_aggregates(credit_ledger(inputs, policy)), "bid", "full"
    )
    return rules.assemble_exposure(prof, cheque, credit_side)


def limits(inputs: Inputs, policy: Policy = Policy(), store_level: DataFrame | None = None) -> DataFrame:
    """The daily limits table (36 columns, one row per store)."""
    return rules.apply_policy(exposure(inputs, policy, store_level), policy)


def deliveries(inputs: Inputs, as_of: date, policy: Policy = Policy()) -> DataFrame:
    return customers.deliveries_due(
        inputs.order_items, inputs.buyers, inputs.businesses, as_of, policy.excluded_buyers
    )


def past_deliveries(inputs: Inputs, before: date, policy: Policy = Policy()) -> tuple[DataFrame, DataFrame]:
    """Deliveries of every date before ``before``, and the orders in each."""
    i = inputs
    days = customers.past_deliveries(i.order_items, i.buyers, i.businesses, i.delivery_attempts, before, policy.excluded_buyers)
    return days, customers.delivered_orders(i.order_items, i.buyers, before, policy.excluded_buyers)


def calls(limits_df: DataFrame, deliveries_df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    return rules.call_list(rules.delivery_exposure(limits_df, deliveries_df, policy))


def inputs_as_known_on(inputs: Inputs, known_on: date) -> Inputs:
    """The inputs as they stood before ``known_on``, for replaying an earlier run.

    List entries added on or after the date, cheque rows dated on or after it (or
    undated) and credit rows collected on or after it (or undated) are left out;
    warehouse snapshots are taken whole.
    """
    day = F.lit(known_on)
    return inputs.replace(
        cheque_exceptions=inputs.cheque_exceptions.where(F.to_date("added_at") < day),
        cheque_ledger=inputs.cheque_ledger.where(parse_date_text(F.col("cheque_date")) < day),
        credit_ledger=inputs.credit_ledger.where(
            parse_date_text(F.col("cheque_collected_date"), CREDIT_DATE_FORMATS) < day
        ),
    )
