"""A data mart that aggregates payment, balance and loan facts by month, branch and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key_to_date, date_key_to_month_key
from tallyhouse.functions.money import total
from tallyhouse.operators.as_of import join_as_of, build_contiguous_versions

_GROUP_KEYS = ("month_id", "branch_id", "currency_id")


def compute_monthly_totals(
    payments: DataFrame, balances: DataFrame, loans: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate the facts by month. ``balances`` and ``loans`` must each hold one snapshot per month.

    A payment's currency comes from its account as of the payment date. The facts are unioned rather than
    joined to avoid fan-out, and an account repeated in the balance fact is counted once.
    """
    payments_with_date = payments.withColumn("day", date_key_to_date("date_id"))
    currencies = build_contiguous_versions(accounts, "account_id", "currency_id")
    payments_with_currency = join_as_of(
        payments_with_date, currencies, "account_id", "day", row_id="payment_id"
    )

    group_columns = [
        date_key_to_month_key("date_id").alias("month_id"),
        "branch_id",
        "currency_id",
    ]
    return (
        payments_with_currency.select(
            *group_columns, F.lit(True).alias("is_payment"), "amount", "commission"
        )
        .unionByName(
            balances.select(*group_columns, "account_id", "current_balance").distinct(),
            allowMissingColumns=True,
        )
        .unionByName(
            loans.select(
                *group_columns, F.lit(True).alias("is_loan"), "principal_past_due"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("is_payment").alias("payment_count"),
            total("amount").alias("payment_amount"),
            total("commission").alias("commission"),
            F.count("account_id").alias("account_count"),
            total("current_balance").alias("balance"),
            F.count("is_loan").alias("loan_count"),
            total("principal_past_due").alias("principal_past_due"),
        )
    )


def with_month_end_names(
    totals: DataFrame, branches: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Add ``branch_name`` and ``currency_code`` as of the last day of each row's month."""
    enriched = totals.withColumn(
        "month_end", F.last_day(date_key_to_date(F.col("month_id") * 100 + 1))
    )
    for history, key, attribute in (
        (branches, "branch_id", "branch_name"),
        (currencies, "currency_id", "currency_code"),
    ):
        enriched = join_as_of(
            enriched,
            build_contiguous_versions(history, key, attribute),
            key,
            "month_end",
            row_id="month_id",
        )
    return enriched.drop("month_end")
