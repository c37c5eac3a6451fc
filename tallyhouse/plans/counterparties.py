"""A lookup table that assigns sequential IDs to the counterparty accounts found in payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_upper
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.plans.facts import get_booked_payments


def build_counterparty_lookup(payments: DataFrame) -> DataFrame:
    """Build one row per account number, ignoring spaces and ASCII case, with IDs assigned in byte order.

    The counterparty name is re-entered for every payment, so the lookup uses the most frequent
    spelling, breaking ties by ascending byte order.
    """
    account_number = ascii_upper(F.replace("counterparty_account", F.lit(" ")))
    name_counts = (
        get_booked_payments(payments.filter(F.trim("counterparty_account") != ""))
        .groupBy(account_number.alias("account_number"), "counterparty_name")
        .agg(
            F.count("*").alias("uses"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )

    name = F.col("counterparty_name")
    most_frequent = F.min(F.when(name.isNotNull(), F.struct(-F.col("uses"), name)))
    counterparties = name_counts.groupBy("account_number").agg(
        most_frequent["counterparty_name"].alias("counterparty_name"),
        F.count(name).alias("name_count"),
        F.sum("uses").alias("payment_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    with_ids = add_row_numbers(counterparties, ["account_number"], "counterparty_id")
    return with_ids.select("counterparty_id", *counterparties.columns)
