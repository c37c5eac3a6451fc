"""Reports over the stored star schema. They list only the requested date partitions and need no deduplication."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    date_key_to_date,
    date_key_to_month_key,
    to_date_id,
)
from tallyhouse.operators.as_of import build_contiguous_versions
from tallyhouse.operators.scd2 import VALID_FROM, VALID_UNTIL
from tallyhouse.plans import dimensions, facts
from tallyhouse.reports import loans, payments
from tallyhouse.sinks.warehouse import Fact, Warehouse


@dataclass(frozen=True)
class StarSchema:
    """A view of the fact tables from ``first_day`` through ``last_day``, with the columns that reports expect."""

    warehouse: Warehouse
    first_day: date = date.min
    last_day: date = date.max

    def fact(self, fact: Fact) -> DataFrame:
        """Read the fact table's partitions within the date range."""
        table = self.warehouse.fact(fact)
        start_id = to_date_id(self.first_day)
        end_id = to_date_id(self.last_day)
        return table.read(
            date_id for date_id in table.days() if start_id <= date_id <= end_id
        )

    def payments(self) -> DataFrame:
        """Return the payments with derived ``transaction_date`` and ``month_id`` columns."""
        date_columns = {
            "transaction_date": date_key_to_date("date_id"),
            "month_id": date_key_to_month_key("date_id"),
        }
        return self.fact(facts.PAYMENTS).withColumns(date_columns)

    def loan_snapshots(self) -> DataFrame:
        """Return snapshots of the loans that have an account, with date keys converted back to dates."""
        date_keys = {
            "extract_date": "date_id",
            "opening_date": "initial_date_id",
            "next_payment_date": "next_payment_date_id",
        }
        loans_df = self.fact(facts.LOANS).withColumns(
            {name: date_key_to_date(key) for name, key in date_keys.items()}
        )
        return loans_df.withColumnRenamed("initial_loan_amount", "loan_amount").drop(
            *date_keys.values()
        )


def point_in_time(star: StarSchema) -> DataFrame:
    """Join each payment to the stored customer, address, account and bank versions as of its transaction date."""
    release = star.warehouse.dimensions.latest()

    def select_versions(history_df: DataFrame, *columns: str) -> DataFrame:
        return history_df.selectExpr(*columns, VALID_FROM, VALID_UNTIL)

    addresses_df = release.read(dimensions.ADDRESS.name).filter("source_type = 'CUST'")
    bank_columns = (
        "bank_id AS counterprty_bnk_id",
        "bank_name",
        "country_id AS bank_country_id",
    )
    joined_df = payments.join_as_of_transaction_date(
        star.payments().withColumn("source_id", F.col("customer_id")),
        customer_id=select_versions(
            release.read(dimensions.CUSTOMER.name), "customer_id", "risk_category_id"
        ),
        source_id=select_versions(addresses_df, "source_id", "city AS customer_city"),
        account_id=build_contiguous_versions(
            release.read(dimensions.ACCOUNT.name), "account_id", "currency_id"
        ),
        counterprty_bnk_id=select_versions(
            release.read(dimensions.BANK.name), *bank_columns
        ),
    )
    dimension_columns = (
        "risk_category_id",
        "customer_city",
        "currency_id",
        "bank_name",
        "bank_country_id",
    )
    return joined_df.select("payment_id", "date_id", "amount", *dimension_columns)


STORED_REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "payments_point_in_time": point_in_time,
    "payment_cube": lambda star: payments.build_payment_cube(star.payments()),
    "loan_arrears_by_officer": lambda star: loans.arrears_by_officer(
        star.loan_snapshots()
    ),
    "loan_vintages": lambda star: loans.vintage_analysis(star.loan_snapshots()),
    "loan_repayment_flows": lambda star: loans.repayment_flows(star.loan_snapshots()),
    "loan_roll_rates": lambda star: loans.roll_rates(star.loan_snapshots()),
}
"""Each report matches the query of the same name, except that roll rates exclude loans without an account."""
