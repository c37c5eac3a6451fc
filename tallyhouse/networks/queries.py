"""Entry points that run each network analysis on a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.networks import identity, transfers
from tallyhouse.sources import Sources


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer records that share a tax number or a name and address."""
    return identity.resolve_identities(Sources(spark, source_dir)["crm_customers"])


def linked_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts connected directly or transitively by internal transfers."""
    return transfers.group_linked_accounts(
        *Sources(spark, source_dir).read("payments", "bank_accounts")
    )


def high_risk_payment_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all accounts reachable through transfers from the accounts of very high risk customers."""
    tables = Sources(spark, source_dir).read(
        "payments", "bank_accounts", "crm_customers"
    )
    return transfers.find_reachable_from_high_risk(*tables)
