"""Reports on account extracts. Inputs are raw source rows and may contain duplicates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import is_open_on, is_overdrawn
from tallyhouse.functions.dates import date_key, to_month_key
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators.extracts import (
    get_extract,
    deduplicate_extracts,
    with_extract_calendar,
)
from tallyhouse.plans.facts import is_completed


def find_dormant_accounts(
    accounts: DataFrame, payments: DataFrame, day: date, inactivity_days: int = 60
) -> DataFrame:
    """Return accounts open on ``day`` that are older than ``inactivity_days`` and made no payments in that period."""
    cutoff = day - timedelta(days=inactivity_days)
    is_candidate = F.col("closing_date").isNull() & (F.col("opening_date") < cutoff)
    candidates = (
        get_extract(accounts, day).filter(is_candidate).dropDuplicates(["account_id"])
    )
    last_payments = (
        payments.filter(is_completed() & (F.col("transaction_date") <= day))
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_payment_date"))
    )
    last_payment_date = F.col("last_payment_date")
    return (
        candidates.join(last_payments, "account_id", "left")
        .filter(last_payment_date.isNull() | (last_payment_date < cutoff))
        .select(
            "account_id",
            "customer_id",
            "currency_id",
            "current_balance",
            last_payment_date,
        )
    )


def balance_rollup(accounts: DataFrame) -> DataFrame:
    """Aggregate deduplicated open account balances by snapshot date, currency and branch, with bank-wide totals."""
    open_accounts = deduplicate_extracts(
        accounts.filter(is_open_on(F.col("extract_date"))), "account_id"
    )
    bank_wide_keys = ["extract_date", "currency_id"]
    branch_keys = [*bank_wide_keys, "branch_id"]
    balance = F.col("current_balance")
    return (
        open_accounts.groupingSets([branch_keys, bank_wide_keys], *branch_keys)
        .agg(
            (F.grouping("branch_id") == 1).alias("is_total"),
            F.count("*").alias("account_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total(balance, where=balance > 0).alias("credit_balance"),
            total(balance, where=balance < 0).alias("debit_balance"),
        )
        .select(
            date_key("extract_date").alias("date_id"),
            "currency_id",
            "is_total",
            "branch_id",
            "account_count",
            "customer_count",
            "credit_balance",
            "debit_balance",
        )
    )


def monthly_average_balances(accounts: DataFrame) -> DataFrame:
    """Compute the average daily balance per account and month, forward-filling snapshots to the next extract.

    Each snapshot is weighted by the days it covers in each month, which avoids exploding to one row per day.
    """
    valid_snapshots = deduplicate_extracts(
        accounts.dropna(subset=["current_balance", "opening_date"]), "account_id"
    )
    snapshot_end_date = F.coalesce(F.date_sub("next_extract_date", 1), "extract_date")
    balance_intervals = (
        with_extract_calendar(valid_snapshots, accounts)
        .withColumn("first_day", F.greatest("extract_date", "opening_date"))
        .withColumn("last_day", F.least(snapshot_end_date, "closing_date"))
        .filter(F.col("first_day") <= F.col("last_day"))
    )

    months = F.sequence(
        F.trunc("first_day", "month"), "last_day", F.expr("INTERVAL 1 MONTH")
    )
    overlap_days = (
        F.datediff(
            F.least("last_day", F.last_day("month")), F.greatest("first_day", "month")
        )
        + 1
    )
    return (
        balance_intervals.withColumn("month", F.explode(months))
        .withColumn("days", overlap_days)
        .groupBy("account_id", to_month_key("month").alias("month_id"))
        .agg(
            F.sum("days").cast("int").alias("day_count"),
            total(F.col("current_balance") * F.col("days")).alias("balance_day_sum"),
        )
        .withColumn(
            "average_balance", safe_divide(F.col("balance_day_sum"), F.col("day_count"))
        )
    )


def overdraft_spells(accounts: DataFrame, account_types: DataFrame) -> DataFrame:
    """Return one row per run of consecutive extracts in which an account was overdrawn."""
    has_opened = F.col("opening_date") <= F.col("extract_date")
    overdrawn_accounts = deduplicate_extracts(
        accounts.filter(has_opened & is_overdrawn(account_types)), "account_id"
    )
    # Gaps and islands: the extract number minus the row number is constant within a consecutive run.
    island_id = F.col("extract_nr") - F.row_number().over(
        Window.partitionBy("account_id").orderBy("extract_date")
    )
    return (
        with_extract_calendar(overdrawn_accounts, accounts)
        .withColumn("spell", island_id)
        .groupBy("account_id", "spell")
        .agg(
            F.min("extract_date").alias("first_date"),
            F.max("extract_date").alias("last_date"),
            F.count("*").cast("int").alias("snapshot_count"),
            F.min("current_balance").alias("lowest_balance"),
            F.bool_or(F.col("next_extract_date").isNull()).alias("ongoing"),
        )
        .drop("spell")
    )
