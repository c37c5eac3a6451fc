"""Entry points that build each report from a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.derived_tables import refresh_customer_sketches
from tallyhouse.plans.facts import join_loans_to_accounts
from tallyhouse.reports import accounts, customers, estimates, loans, payments
from tallyhouse.sinks import Warehouse
from tallyhouse.sources import Sources

REPORT_DAY = date(2025, 4, 1)


def payments_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payment with customer, account and bank attributes as of its transaction date."""
    tables = Sources(spark, source_dir).read(
        "payments", "crm_customers", "bank_accounts", "partner_banks"
    )
    return payments.point_in_time(*tables)


def payment_corridors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly payment flows by customer country and counterparty bank country."""
    tables = Sources(spark, source_dir).read(
        "payments", "crm_customers", "partner_banks", "reference_codes"
    )
    return payments.monthly_corridor_flows(*tables)


def payment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate payments, customers and commission by month, channel and type, with all subtotals."""
    return payments.cube(Sources(spark, source_dir)["payments"])


def branch_daily_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily, rolling seven-day and month-to-date payment totals per branch."""
    return payments.branch_daily_totals(Sources(spark, source_dir)["payments"])


def account_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's payments as numbered statement lines with running totals."""
    return payments.statement_lines(Sources(spark, source_dir)["payments"])


def top_customers_by_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten customers by commission per branch and month."""
    return payments.top_commission_payers(Sources(spark, source_dir)["payments"])


def dormant_accounts(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return open accounts that have made no payments for 60 days as of ``day``."""
    return accounts.find_dormant_accounts(
        *Sources(spark, source_dir).read("bank_accounts", "payments"), day
    )


def branch_balance_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate balances by snapshot date, currency and branch, with bank-wide totals."""
    return accounts.balance_rollup(Sources(spark, source_dir)["bank_accounts"])


def average_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the average daily balance per account and month from irregularly spaced snapshots."""
    return accounts.monthly_average_balances(
        Sources(spark, source_dir)["bank_accounts"]
    )


def overdraft_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per run of consecutive snapshots in which an account was overdrawn."""
    return accounts.overdraft_spells(
        *Sources(spark, source_dir).read("bank_accounts", "account_types")
    )


def customer_address_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine the customer and address histories into one timeline per customer."""
    return customers.address_timeline(Sources(spark, source_dir)["crm_customers"])


def customers_as_of(
    spark: SparkSession, source_dir: str, day: date = date(2025, 1, 20)
) -> DataFrame:
    """Return a point-in-time view of all customers as of ``day``."""
    tables = Sources(spark, source_dir).read(
        "crm_customers", "employees", "bank_departments", "reference_codes"
    )
    return customers.get_customers_as_of(*tables, day)


def customer_overview(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Summarize each customer's accounts, loans and payments as of ``day``."""
    tables = Sources(spark, source_dir).read(
        "crm_customers", "bank_accounts", "loans", "payments"
    )
    return customers.build_customer_overview(*tables, day)


def risk_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer transitions between risk categories across consecutive extracts."""
    return customers.risk_migration(Sources(spark, source_dir)["crm_customers"])


def _read_loan_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_loans_to_accounts(
        *Sources(spark, source_dir).read("loans", "bank_accounts")
    )


def loan_arrears_by_officer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the portfolio at risk per loan officer and snapshot date."""
    return loans.arrears_by_officer(_read_loan_snapshots(spark, source_dir))


def loan_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate repayments and arrears by loan vintage (account opening quarter)."""
    return loans.vintage_analysis(_read_loan_snapshots(spark, source_dir))


def loan_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute loan roll rates between arrears bands across consecutive snapshots."""
    return loans.roll_rates(Sources(spark, source_dir)["loans"])


def loan_repayment_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return principal and interest collected per period, branch and currency."""
    return loans.repayment_flows(_read_loan_snapshots(spark, source_dir))


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct paying customers per branch and month from stored daily sketches."""
    sketches = refresh_customer_sketches(
        Sources(spark, source_dir)["payments"], Warehouse.throwaway(spark)
    )
    return estimates.monthly_active_customers(sketches)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payment amounts per channel and payment type."""
    return estimates.amount_percentiles(Sources(spark, source_dir)["payments"])


def approx_frequent_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate which counterparty accounts receive at least 0.5% of all payments."""
    return estimates.frequent_counterparties(Sources(spark, source_dir)["payments"])
