"""Graph analysis of internal transfers between the bank's own accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import VERY_HIGH_RISK_CODES
from tallyhouse.operators.extracts import get_latest_records
from tallyhouse.operators.graph import connected_components, reach
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.facts import is_completed


def build_transfer_edges(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``src`` and ``dst`` edges for completed payments from known accounts to the bank's IBANs.

    A shared or reissued IBAN resolves to the lowest account ID it was ever assigned to.
    """
    completed = payments.filter(is_completed())
    payment_pairs = (
        completed.selectExpr("account_id AS src", "counterparty_account AS iban")
        .dropna()
        .distinct()
    )
    iban_lookup = accounts.groupBy("iban").agg(F.min("account_id").alias("dst"))
    known_accounts = accounts.selectExpr("account_id AS src").distinct()
    internal_transfers = lookup_join(
        payment_pairs, iban_lookup, ["iban"], row_id="src", how="inner"
    )
    return lookup_join(
        internal_transfers,
        known_accounts,
        ["src"],
        row_id="iban",
        how="inner",
        sample_from=payment_pairs,
    ).select("src", "dst")


def group_linked_accounts(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each ``account_id`` with the ID and size of its connected component in the transfer graph."""
    return connected_components(
        accounts.select("account_id").distinct(),
        "account_id",
        build_transfer_edges(payments, accounts),
    )


def find_reachable_from_high_risk(
    payments: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the accounts reachable by transfers from very high risk customers, with the minimum hop count."""
    is_high_risk = F.col("risk_category").isin(*VERY_HIGH_RISK_CODES)
    high_risk_customers = (
        get_latest_records(customers, "customer_id")
        .filter(is_high_risk)
        .select("customer_id")
    )
    account_owners = get_latest_records(accounts, "account_id").select(
        "account_id", "customer_id"
    )
    origins = lookup_join(
        account_owners,
        high_risk_customers,
        ["customer_id"],
        row_id="account_id",
        how="left_semi",
    )
    reachable = reach(
        origins.selectExpr("account_id AS node"),
        build_transfer_edges(payments, accounts),
    )
    return reachable.selectExpr(
        "node AS account_id", "hops", "origin AS origin_account_id"
    )
