"""Reports on customer extracts. Inputs are raw source rows and may contain duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import is_open_on
from tallyhouse.functions.codes import risk_category_id
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators.as_of import build_versions
from tallyhouse.operators.extracts import (
    get_extract,
    get_latest_records,
    deduplicate_extracts,
    count_transitions,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.dimensions import ADDRESS_COLUMNS, code_list, customer_attributes
from tallyhouse.plans.facts import get_booked_payments, join_loans_to_accounts


def address_timeline(customers: DataFrame) -> DataFrame:
    """Return one row per validity interval in which a customer's attributes and address were unchanged.

    The customer and address histories come from the same source rows, so versioning all their
    columns together gives the intersection of their intervals without a join.
    """
    versions = build_versions(
        customers, "customer_id", *customer_attributes(), *map(F.expr, ADDRESS_COLUMNS)
    )
    return versions.select(
        "customer_id",
        "valid_from",
        "valid_until",
        "surname",
        "risk_category_id",
        "city",
        "street",
        "apt",
    )


def get_customers_as_of(
    customers: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    reference_codes: DataFrame,
    day: date,
) -> DataFrame:
    """Return each customer's latest record on or before ``day``, with their country and manager as of that date."""

    def get_latest_as_of(extracts: DataFrame, key: str) -> DataFrame:
        return get_latest_records(extracts.filter(F.col("extract_date") <= day), key)

    countries = get_latest_as_of(code_list(reference_codes, "COUNTRY"), "code_id")
    lookups = {
        "country_id": countries.selectExpr(
            "code_id AS country_id", "code_name AS country_name"
        ),
        "relationship_manager_id": get_latest_as_of(
            employees, "employee_id"
        ).selectExpr(
            "employee_id AS relationship_manager_id",
            "last_name AS manager_surname",
            "department_id",
        ),
        "department_id": get_latest_as_of(departments, "department_id").selectExpr(
            "department_id", "department_name AS manager_department"
        ),
    }
    enriched_customers = get_latest_as_of(customers, "customer_id")
    for join_key, lookup in lookups.items():
        enriched_customers = lookup_join(
            enriched_customers, lookup, [join_key], row_id="customer_id"
        )
    return enriched_customers.selectExpr(
        "customer_id",
        "first_name AS name",
        "last_name AS surname",
        "city",
        "country_name",
        "manager_surname",
        "manager_department",
    )


def build_customer_overview(
    customers: DataFrame,
    accounts: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    day: date,
) -> DataFrame:
    """Summarize each customer's accounts, loans and payments as of ``day``.

    Each fact is aggregated to one row per customer before joining to avoid fan-out.
    """
    accounts = get_extract(accounts, day)
    account_metrics = (
        deduplicate_extracts(accounts.filter(is_open_on(F.lit(day))), "account_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("account_count"),
            total("current_balance").alias("total_balance"),
        )
    )
    loan_metrics = (
        join_loans_to_accounts(get_extract(loans, day), accounts)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("loan_count"),
            total("principal_past_due").alias("principal_past_due"),
        )
    )
    payment_metrics = (
        get_booked_payments(payments.filter(F.col("transaction_date") <= day))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("payment_count"),
            total("amount").alias("payment_amount"),
            F.max("transaction_date").alias("last_payment_date"),
        )
    )
    overview = get_extract(customers, day).select("customer_id").distinct()
    for metrics in (account_metrics, loan_metrics, payment_metrics):
        overview = overview.join(metrics, "customer_id", "left")
    return overview.fillna(0)


def risk_migration(customers: DataFrame) -> DataFrame:
    """Compute risk category transition counts and shares for customers present in two consecutive extracts."""
    transitions = count_transitions(
        customers, "customer_id", risk_category_id(F.col("risk_category"))
    )
    from_state_total = F.sum("key_count").over(
        Window.partitionBy("from_date", "from_state")
    )
    return transitions.filter(F.col("to_state").isNotNull()).select(
        "from_date",
        "to_date",
        F.col("from_state").alias("from_risk_id"),
        F.col("to_state").alias("to_risk_id"),
        F.col("key_count").alias("customer_count"),
        safe_divide(F.col("key_count"), from_state_total).alias("migration_share"),
    )
