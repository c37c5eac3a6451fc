"""Fact table definitions and the transformations that build them.

The snapshot builders accept any number of extracts and include ``extract_date`` in their join keys,
so nightly jobs, backfills and streaming jobs can all share them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import has_category, is_open_on, is_overdrawn
from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.extracts import (
    build_extract_calendar,
    extract_days,
    get_latest_extract,
    deduplicate_extracts,
)
from tallyhouse.operators.skew import (
    HotKeys,
    fan_out_join,
    fits_broadcast,
    lookup_join,
    deduplicate_if_skewed,
)
from tallyhouse.sinks.warehouse import Fact
from tallyhouse.sources.schemas import AMOUNT, BIGINT, INT, TEXT, build_schema

ACCOUNT_SNAPSHOT_KEY = ("account_id", "extract_date")
LOAN_ACCOUNT_COLUMNS = (
    *ACCOUNT_SNAPSHOT_KEY,
    "branch_id",
    "currency_id",
    "interest_type_id",
    "opening_date",
)

PAYMENTS = Fact(
    "fact_payments",
    build_schema(
        payment_id=BIGINT,
        date_id=INT,
        customer_id=BIGINT,
        account_id=BIGINT,
        branch_id=BIGINT,
        channel_id=BIGINT,
        country_id=BIGINT,
        pmnt_type_id=BIGINT,
        counterprty_bnk_id=BIGINT,
        counterprty_name=TEXT,
        counterprty_accnt=TEXT,
        amount=AMOUNT,
        commission=AMOUNT,
    ),
)

ACCOUNT_BALANCES = Fact(
    "fact_account_balance",
    build_schema(
        date_id=INT,
        account_id=BIGINT,
        currency_id=BIGINT,
        customer_id=BIGINT,
        branch_id=BIGINT,
        current_balance=AMOUNT,
        interest_accrued=AMOUNT,
        status=TEXT,
    ),
)

LOANS = Fact(
    "fact_loans",
    build_schema(
        loan_id=BIGINT,
        date_id=INT,
        initial_date_id=INT,
        next_payment_date_id=INT,
        loan_officer_id=BIGINT,
        account_id=BIGINT,
        branch_id=BIGINT,
        currency_id=BIGINT,
        customer_id=BIGINT,
        interest_id=BIGINT,
        initial_loan_amount=AMOUNT,
        principal_paid=AMOUNT,
        interest_paid=AMOUNT,
        principal_past_due=AMOUNT,
        interest_past_due=AMOUNT,
    ),
)

CountryRule = Callable[[DataFrame, DataFrame], DataFrame]
"""A function that enriches payments with the counterparty bank's ``country_id`` from bank extracts."""


def is_completed() -> Column:
    """Check whether a payment is completed. The comparison is case- and whitespace-sensitive."""
    return F.col("status") == "COMPLETED"


def is_booked() -> Column:
    """Check whether a payment is completed and has a transaction date."""
    return is_completed() & F.col("transaction_date").isNotNull()


def posting_lag_days() -> Column:
    """Return the number of days from a payment's transaction date to its posting date."""
    return F.datediff(F.col("posted_at").cast("date"), "transaction_date")


def get_booked_payments(payments: DataFrame) -> DataFrame:
    """Return the deduplicated payments that qualify for the fact table, keeping the source schema."""
    # The date is redundant in the key, but lets a caller's date filter be pushed down to the scan.
    return payments.filter(is_booked()).dropDuplicates(
        ["payment_id", "transaction_date"]
    )


def by_latest_banks(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """A :data:`CountryRule` that uses the latest bank extract for all payments."""
    countries = (
        get_latest_extract(banks)
        .selectExpr("bank_id AS counterparty_bank_id", "country_id")
        .distinct()
    )
    return lookup_join(
        payments, countries, ["counterparty_bank_id"], row_id="payment_id"
    )


def by_banks_of_the_time(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """A :data:`CountryRule` that uses the latest bank extract as of each transaction date, if there is one."""
    extract_dates = extract_days(banks)
    effective_dates = F.sequence(
        "extract_date", F.coalesce(F.date_sub("next_extract_date", 1), "extract_date")
    )
    # One row per calendar day from the first extract to the last. Later dates use the last extract.
    calendar = build_extract_calendar(banks.sparkSession, extract_dates).select(
        "extract_date", F.explode(effective_dates).alias("_day")
    )
    last_extract_date = F.lit(max(extract_dates, default=None))
    with_extract_date = payments.join(
        calendar,
        F.least("transaction_date", last_extract_date) == F.col("_day"),
        "left",
    )

    join_keys = ["counterparty_bank_id", "extract_date"]
    countries = (
        banks.withColumnRenamed("bank_id", join_keys[0])
        .select(*join_keys, "country_id")
        .distinct()
    )
    return lookup_join(
        with_extract_date, countries, join_keys, row_id="payment_id"
    ).drop("extract_date", "_day")


def build_payment_facts(
    payments: DataFrame,
    banks: DataFrame,
    *extra_columns: str,
    countries: CountryRule = by_latest_banks,
) -> DataFrame:
    """Build one fact row per booked payment, with its counterparty's country."""
    # With string columns, distinct() uses a hash aggregate where dropDuplicates() would use a sort aggregate.
    booked = payments.filter(is_booked()).drop("status", "posted_at").distinct()
    return _select_payment_fact_columns(countries(booked, banks), *extra_columns)


def build_range_partitioned_payment_facts(
    payments: DataFrame, banks: DataFrame, countries: CountryRule
) -> DataFrame:
    """Like :func:`build_payment_facts` for many days, deduplicating and partitioning by date in one shuffle."""
    booked = deduplicate_if_skewed(
        payments.filter(is_booked()).drop("status", "posted_at"), ["payment_id"]
    )
    return (
        _select_payment_fact_columns(countries(booked, banks))
        .repartitionByRange("date_id", "payment_id")
        .distinct()
    )


def _select_payment_fact_columns(payments: DataFrame, *extra_columns: str) -> DataFrame:
    return payments.select(
        "payment_id",
        date_key("transaction_date").alias("date_id"),
        "customer_id",
        "account_id",
        "branch_id",
        "channel_id",
        "country_id",
        F.col("payment_type_id").alias("pmnt_type_id"),
        F.col("counterparty_bank_id").alias("counterprty_bnk_id"),
        F.col("counterparty_name").alias("counterprty_name"),
        F.col("counterparty_account").alias("counterprty_accnt"),
        "amount",
        "commission",
        *extra_columns,
    )


def join_loans_to_accounts(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate loans and inner join them to their account details from the same extract date."""
    account_details = accounts.select(*LOAN_ACCOUNT_COLUMNS)
    return lookup_join(
        deduplicate_extracts(loans, "loan_id"),
        deduplicate_extracts(account_details, "account_id"),
        ACCOUNT_SNAPSHOT_KEY,
        row_id="loan_id",
        how="inner",
    )


def build_loan_facts(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one fact row per extract and loan with a matching account, even if closed or not yet open."""
    return join_loans_to_accounts(loans, accounts).select(
        "loan_id",
        date_key("extract_date").alias("date_id"),
        date_key("opening_date").alias("initial_date_id"),
        date_key("next_payment_date").alias("next_payment_date_id"),
        "loan_officer_id",
        "account_id",
        "branch_id",
        "currency_id",
        "customer_id",
        F.col("interest_type_id").alias("interest_id"),
        F.col("loan_amount").alias("initial_loan_amount"),
        "principal_paid",
        "interest_paid",
        "principal_past_due",
        "interest_past_due",
    )


def build_balance_facts(
    accounts: DataFrame, loans: DataFrame, deposits: DataFrame, account_types: DataFrame
) -> DataFrame:
    """Build balance facts for the accounts open on each extract date, with accrued interest and status.

    An account fans out to one row per combination of its loans and deposits, so m loans and n deposits
    repeat its balance m * n times. Deposit interest takes precedence over loan interest, and any
    closing date, even a future one, marks the account CLOSED.
    """
    open_accounts = deduplicate_extracts(
        accounts.filter(is_open_on(F.col("extract_date"))), "account_id"
    )
    loans = deduplicate_extracts(
        loans.select("loan_id", *ACCOUNT_SNAPSHOT_KEY, "interest_past_due"), "loan_id"
    )
    deposits = deduplicate_extracts(deposits, "deposit_id")

    no_hot_keys = HotKeys(ACCOUNT_SNAPSHOT_KEY)
    loan_hot_keys = _find_hot_accounts(loans, "loan_id")
    deposit_hot_keys = _find_hot_accounts(deposits, "deposit_id")
    with_loans = fan_out_join(open_accounts, loans, no_hot_keys, loan_hot_keys)
    joined = fan_out_join(with_loans, deposits, loan_hot_keys, deposit_hot_keys)

    is_interest_bearing = has_category(account_types, "DEPOSIT", "LOAN")
    interest = F.when(
        is_interest_bearing, F.coalesce("interest_accrued", "interest_past_due")
    )
    status = (
        F.when(F.col("closing_date").isNotNull(), "CLOSED")
        .when(is_overdrawn(account_types), "OVERDRAWN")
        .otherwise("ACTIVE")
    )
    return joined.select(
        date_key("extract_date").alias("date_id"),
        "account_id",
        "currency_id",
        "customer_id",
        "branch_id",
        "current_balance",
        coalesce_zero(interest).alias("interest_accrued"),
        status.alias("status"),
    )


def _find_hot_accounts(products: DataFrame, row_id: str) -> HotKeys:
    """Find hot account keys in loans or deposits. Skip detection if the table can be broadcast."""
    if fits_broadcast(products):
        return HotKeys(ACCOUNT_SNAPSHOT_KEY)
    return HotKeys.find(
        products.dropna(subset=ACCOUNT_SNAPSHOT_KEY), ACCOUNT_SNAPSHOT_KEY, row_id
    )
