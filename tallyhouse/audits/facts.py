"""Data quality checks for loaded, skipped and duplicated fact rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import is_open_on
from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import MONEY_TOTAL, total
from tallyhouse.operators.extracts import deduplicate_extracts
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordering import with_running_totals_and_lags
from tallyhouse.plans.facts import ACCOUNT_SNAPSHOT_KEY, is_booked, is_completed

DUPLICATE_PAYMENT_WINDOW_SECONDS = 600


def reconcile_payments(payments: DataFrame) -> DataFrame:
    """Reconcile each day's source rows into duplicate, not completed, undated and loaded counts.

    ``near_misses`` counts payments excluded only because of case or leading/trailing spaces in their status.
    """
    is_near_miss = F.col("status").rlike(r"(?i)\A *COMPLETED *\z")
    distinct_payments = payments.groupBy(
        "payment_id",
        "transaction_date",
        "amount",
        is_completed().eqNullSafe(True).alias("completed"),
        (~is_completed() & is_near_miss).alias("near_miss"),
    ).agg(F.count("*").alias("copies"))

    completed = F.col("completed")
    undated = F.col("transaction_date").isNull()
    loaded = completed & ~undated
    return distinct_payments.groupBy("transaction_date").agg(
        F.sum("copies").alias("source_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(~completed).alias("not_completed"),
        F.count_if("near_miss").alias("near_misses"),
        F.count_if(completed & undated).alias("undated"),
        F.count_if(loaded).alias("loaded_rows"),
        total("amount", where=loaded).alias("loaded_amount"),
        total("amount", where=~loaded).alias("skipped_amount"),
    )


def find_duplicate_payments(
    payments: DataFrame, within_seconds: int = DUPLICATE_PAYMENT_WINDOW_SECONDS
) -> DataFrame:
    """Return payments posted shortly after another with the same account, payee, amount and business date."""
    match_cols = ["account_id", "counterparty_account", "amount", "transaction_date"]
    order_cols = ["posted_at", "payment_id"]
    booked = (
        payments.filter(is_booked())
        .dropna(subset=match_cols)
        .select(*match_cols, *order_cols)
    )
    lag_cols = {"previous_payment_id": "payment_id", "previously_posted": "posted_at"}

    gap_seconds = (F.col("posted_at") - F.col("previously_posted")).cast(
        "decimal(20,6)"
    )
    return (
        with_running_totals_and_lags(booked, match_cols, order_cols, previous=lag_cols)
        .filter(gap_seconds <= within_seconds)
        .select(
            "payment_id",
            "previous_payment_id",
            "account_id",
            "amount",
            (gap_seconds * 1_000_000).cast("bigint").alias("gap_microseconds"),
        )
    )


def check_calendar_coverage(
    facts: Mapping[str, DataFrame], calendar: DataFrame
) -> DataFrame:
    """Count the rows that an inner join to the calendar would drop, per fact table and date key column.

    The minimum and maximum keys show the date range that the calendar needs to cover.
    """
    date_keys = union_all(
        fact.unpivot(
            [],
            [column for column in fact.columns if column.endswith("date_id")],
            "date_column",
            "key",
        ).select(F.lit(name).alias("fact"), "*")
        for name, fact in facts.items()
    )
    key_counts = date_keys.groupBy("fact", "date_column", "key").agg(
        F.count("*").alias("rows")
    )

    key, row_count = F.col("key"), F.col("rows")
    is_unmatched = key.isNotNull() & F.col("date_id").isNull()
    return (
        key_counts.join(calendar, key == F.col("date_id"), "left")
        .groupBy("fact", "date_column")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(key.isNull(), row_count).otherwise(0)).alias("null_rows"),
            F.sum(F.when(is_unmatched, row_count).otherwise(0)).alias(
                "off_calendar_rows"
            ),
            F.min(key).alias("first_date_id"),
            F.max(key).alias("last_date_id"),
        )
    )


def find_balance_fan_out(
    accounts: DataFrame, loans: DataFrame, deposits: DataFrame
) -> DataFrame:
    """Return accounts duplicated by join fan-out in the balance fact, with the overstated amount.

    The fan-out is derived from loan and deposit counts, without joining the two tables.
    """
    products = union_all(
        table.select(
            *ACCOUNT_SNAPSHOT_KEY,
            F.col(key).alias("product_id"),
            F.lit(table is loans).alias("is_loan"),
        )
        for table, key in ((loans, "loan_id"), (deposits, "deposit_id"))
    )

    def at_least_one(count_col: str) -> Column:
        return F.greatest(F.col(count_col), F.lit(1))

    fan_out = (
        products.distinct()
        .groupBy(*ACCOUNT_SNAPSHOT_KEY)
        .agg(
            F.count_if("is_loan").alias("loan_count"),
            F.count_if(~F.col("is_loan")).alias("deposit_count"),
        )
        .withColumn(
            "fact_rows", at_least_one("loan_count") * at_least_one("deposit_count")
        )
        .filter(F.col("fact_rows") > 1)
    )
    open_accounts = deduplicate_extracts(
        accounts.filter(is_open_on(F.col("extract_date"))), "account_id"
    )
    return open_accounts.join(fan_out, [*ACCOUNT_SNAPSHOT_KEY]).select(
        date_key("extract_date").alias("date_id"),
        "account_id",
        "loan_count",
        "deposit_count",
        "fact_rows",
        (F.col("current_balance") * (F.col("fact_rows") - 1))
        .cast(MONEY_TOTAL)
        .alias("overstated_balance"),
    )
