"""Entry points that run each audit against a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.audits import dimensions, extracts, facts, runs
from tallyhouse.functions.dates import date_key
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.calendar import build_calendar
from tallyhouse.plans.dimensions import ACCOUNT, ADDRESS, CUSTOMER
from tallyhouse.plans.facts import (
    ACCOUNT_BALANCES,
    LOANS,
    PAYMENTS,
    build_balance_facts,
    get_booked_payments,
    build_loan_facts,
)
from tallyhouse.sources import Sources


def extract_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate, new and dropped keys in each extract of the large tables."""
    sources = Sources(spark, source_dir)
    table_names = ("crm_customers", "bank_accounts", "loans", "deposits")
    return extracts.summarize_key_changes({name: sources[name] for name in table_names})


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, distinct values and empty or padded strings in every column of the large tables."""
    sources = Sources(spark, source_dir)
    table_names = ("payments", "crm_customers", "bank_accounts")
    return extracts.profile_columns({name: sources[name] for name in table_names})


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count source foreign key values that have no matching dimension member."""
    return extracts.count_orphan_references(Sources(spark, source_dir))


def scd2_detect_changes(
    spark: SparkSession, source_dir: str, day: date = date(2025, 2, 1)
) -> DataFrame:
    """Classify each address staged on ``day`` as new, changed or unchanged, and list the changed columns."""
    return dimensions.preview_dimension_changes(
        ADDRESS.stage(Sources(spark, source_dir)), ADDRESS.rule, day
    )


def scd2_interval_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts whose SCD2 history has inverted, overlapping or redundant versions."""
    return dimensions.find_interval_violations(
        ACCOUNT.history(Sources(spark, source_dir)), ACCOUNT.rule
    )


def dimension_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which columns drive new versions in the three large dimensions, and how many changes are cosmetic."""
    sources = Sources(spark, source_dir)
    return union_all(
        dimensions.compute_column_churn(dim.history(sources), dim.rule).select(
            F.lit(dim.name).alias("dimension"), "*"
        )
        for dim in (ADDRESS, CUSTOMER, ACCOUNT)
    )


def code_id_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many customers get the wrong type or risk label from the ranked lookups."""
    return dimensions.find_code_id_mismatches(
        Sources(spark, source_dir)["crm_customers"]
    )


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each day's source payments into loaded and skipped rows."""
    return facts.reconcile_payments(Sources(spark, source_dir)["payments"])


def double_booked_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payments loaded into the fact table twice under different payment ids."""
    return facts.find_duplicate_payments(Sources(spark, source_dir)["payments"])


def balance_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts duplicated in the balance fact because they have multiple loans or deposits."""
    sources = Sources(spark, source_dir)
    return facts.find_balance_fan_out(
        sources["bank_accounts"], sources["loans"], sources["deposits"]
    )


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count fact rows whose date key is missing from the calendar dimension."""
    sources = Sources(spark, source_dir)
    staged = {
        PAYMENTS.name: get_booked_payments(sources["payments"]).select(
            date_key("transaction_date").alias("date_id")
        ),
        LOANS.name: build_loan_facts(*sources.read("loans", "bank_accounts")),
        ACCOUNT_BALANCES.name: build_balance_facts(
            *sources.read("bank_accounts", "loans", "deposits", "account_types")
        ),
    }
    return facts.check_calendar_coverage(staged, build_calendar(spark))


def run_log_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per job and run date, whether it finished once, finished repeatedly, never finished or never ran."""
    return runs.summarize_nightly_runs(Sources(spark, source_dir)["etl_log"])
