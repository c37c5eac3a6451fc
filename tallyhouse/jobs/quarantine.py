"""Quarantine completed payments that fail data quality or referential integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import is_open_on
from tallyhouse.operators.extracts import get_latest_records
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.calendar import CALENDAR_END, CALENDAR_START
from tallyhouse.plans.facts import is_completed
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.releases import Draft, Release
from tallyhouse.sinks.run_log import SUCCESS, LogEntry
from tallyhouse.sources import Sources

PROCESS_NAME = "payment_validation"
ACCEPTED = "accepted_payments"
QUARANTINED = "quarantined_payments"


def with_rejection_reason(
    payments_df: DataFrame, accounts_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Deduplicate completed payments and add the first matching rejection ``reason`` (null for valid rows).

    Account checks use the latest record for each account; a customer may appear in any extract.
    """
    completed_df = payments_df.filter(is_completed()).distinct()
    latest_accounts_df = get_latest_records(accounts_df, "account_id").select(
        "account_id", "opening_date", "closing_date", F.lit(True).alias("account_known")
    )
    customer_ids_df = (
        customers_df.select("customer_id")
        .distinct()
        .withColumn("customer_known", F.lit(True))
    )
    with_account_df = lookup_join(
        completed_df, latest_accounts_df, ["account_id"], row_id="payment_id"
    )
    joined_df = lookup_join(
        with_account_df,
        customer_ids_df,
        ["customer_id"],
        row_id="payment_id",
        sample_from=completed_df,
    )

    transaction_date = F.col("transaction_date")
    reason = (
        F.when(
            transaction_date.isNull()
            | ~transaction_date.between(CALENDAR_START, CALENDAR_END),
            "BAD_DATE",
        )
        .when(F.col("amount").isNull(), "NO_AMOUNT")
        .when(F.col("account_known").isNull(), "UNKNOWN_ACCOUNT")
        .when(~is_open_on(transaction_date), "ACCOUNT_NOT_OPEN")
        .when(F.col("customer_known").isNull(), "UNKNOWN_CUSTOMER")
    )
    return joined_df.select(*payments_df.columns, reason.alias("reason"))


def validate_payments(sources: Sources, warehouse: Warehouse) -> Release:
    """Publish the ``ACCEPTED`` and ``QUARANTINED`` tables and log their row counts."""
    with warehouse.run_log.recording_failure(PROCESS_NAME), Draft(
        warehouse.store(PROCESS_NAME).latest()
    ) as draft:
        checked_df = with_rejection_reason(
            sources["payments"], sources["bank_accounts"], sources["crm_customers"]
        )
        accepted_count, quarantined_count = draft.write_split(
            checked_df, ACCEPTED, QUARANTINED
        )
        release = draft.publish()
        warehouse.run_log.record(
            LogEntry(PROCESS_NAME, SUCCESS, accepted_count, "Accepted payments"),
            LogEntry(PROCESS_NAME, SUCCESS, quarantined_count, "Quarantined payments"),
        )
    return release
