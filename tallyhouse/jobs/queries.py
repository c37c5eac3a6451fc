"""Entry points that run each batch job against a source directory in a single call.

Each call runs its job in a new warehouse under the session's checkpoint directory and returns the
job's output. To persist a warehouse across runs, call the jobs directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import EmptyDayError, InvalidDatesError
from tallyhouse.functions.dates import to_date_id
from tallyhouse.functions.money import total
from tallyhouse.jobs import (
    backfill,
    catch_up,
    derived_tables,
    drills,
    erasure,
    inferred_members,
    quarantine,
    summaries,
)
from tallyhouse.jobs import dimensions as dimension_load
from tallyhouse.jobs.facts import BALANCE_LOAD, LOAN_LOAD, PAYMENT_LOAD, DailyLoad
from tallyhouse.jobs.nightly import run_nightly
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.plans import alternative_dimensions as alternatives
from tallyhouse.plans import dimensions
from tallyhouse.plans.dimensions import Dimension
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.releases import Release
from tallyhouse.sinks.scratch import Scratch
from tallyhouse.sources import Sources

BUSINESS_DAY = date(2025, 1, 15)
DAY_WITHOUT_DATA = date(2019, 1, 1)


def _split_backfill_and_latest(days: Sequence[date]) -> list[Sequence[date]]:
    """Split an initial load into one backfill batch of earlier days and an incremental batch for the latest day."""
    return [days[:-1], days[-1:]] if len(days) > 1 else [days]


def _load_all_extracts(
    spark: SparkSession, source_dir: str, *tables: Dimension
) -> Release:
    sources = Sources(spark, source_dir)
    store = Warehouse.throwaway(spark).dimensions
    for days in _split_backfill_and_latest(
        dimension_load.get_pending_days(sources, store, tables)
    ):
        dimension_load.merge_extracts(sources, store, days, tables)
    return store.latest()


def _load_and_read_history(
    spark: SparkSession, source_dir: str, dimension: Dimension, *side_tables: Dimension
) -> DataFrame:
    return _load_all_extracts(spark, source_dir, dimension, *side_tables).read(
        dimension.name
    )


def _load_and_get_sizes(
    spark: SparkSession, source_dir: str, tables: Sequence[Dimension]
) -> DataFrame:
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.throwaway(spark)
    for days in _split_backfill_and_latest(
        dimension_load.get_pending_days(sources, warehouse.dimensions, tables)
    ):
        dimension_load.load_dimensions(sources, warehouse, days, tables)
    return summaries.compute_dimension_sizes(warehouse.dimensions.latest())


def _load_and_read_day(sources: Sources, load: DailyLoad, day: date) -> DataFrame:
    warehouse = Warehouse.throwaway(sources.spark)
    load.run(sources, warehouse, day)
    return warehouse.fact(load.fact).read([to_date_id(day)])


def nightly_warehouse_load(
    spark: SparkSession, source_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Run the dimension job and the three fact jobs for one day, and return the run log."""
    warehouse = run_nightly(
        spark, day, source_dir, Warehouse.throwaway(spark).root, expect_extracts=True
    )
    return warehouse.run_log.read().select(
        "process_name", "status", "records_processed", "error_message", "details"
    )


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the calendar and all fourteen SCD2 dimensions from every extract, and return their sizes."""
    return _load_and_get_sizes(spark, source_dir, dimensions.ALL_DIMENSIONS)


def load_dimensions_repaired(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like :func:`load_dimensions`, but with non-overlapping versions and lookup IDs that match the customer rows."""
    return _load_and_get_sizes(spark, source_dir, alternatives.REPAIRED_DIMENSIONS)


def dimension_load_rollback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt a strict address and customer load per day, and return the status and row counts after each attempt."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.throwaway(spark)
    tables = (dimensions.CUSTOMER, dimensions.ADDRESS)
    attempts = []
    for day in sources.extract_days(["crm_customers"]):
        try:
            dimension_load.load_dimensions(
                sources, warehouse, [day], tables, strict=True, skip_missed=True
            )
            status, bad_rows = "LOADED", 0
        except InvalidDatesError as error:
            status, bad_rows = "FAILED", error.bad_rows
        release = warehouse.dimensions.latest()
        attempts.append(
            (
                day,
                status,
                bad_rows,
                *(release.row_count(table.name) for table in tables),
            )
        )
    schema = "load_date date, status string, bad_rows bigint, customer_versions bigint, address_versions bigint"
    return create_local_df(spark, attempts, schema)


def dimension_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate restarting an interrupted load, and return the version counts per load date."""
    tables = (dimensions.ADDRESS, dimensions.CUSTOMER, dimensions.ACCOUNT)
    release = drills.simulate_dimension_restart(
        Sources(spark, source_dir), Warehouse.throwaway(spark), tables
    )
    return summaries.count_versions_per_load(release, tables)


def dimension_load_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full customer rows that the latest extract expired (UPDATE) and added (INSERT)."""
    release = _load_all_extracts(spark, source_dir, dimensions.CUSTOMER)
    return dimension_load.get_release_changes(release, dimensions.CUSTOMER)


def load_fact_account_balance(
    spark: SparkSession, source_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Snapshot every account open on ``day``, with accrued interest and status."""
    return _load_and_read_day(Sources(spark, source_dir), BALANCE_LOAD, day)


def load_fact_loans(
    spark: SparkSession, source_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Snapshot every loan with a matching account on ``day``, and return the rows without ``loan_id``."""
    return _load_and_read_day(Sources(spark, source_dir), LOAN_LOAD, day).drop(
        "loan_id"
    )


def load_fact_payments(
    spark: SparkSession, source_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Load the day's completed payments, looking up each counterparty bank's country in that day's extract."""
    sources = Sources(spark, source_dir)
    return _load_and_read_day(
        sources.using(partner_banks=sources.on_days([day])["partner_banks"]),
        PAYMENT_LOAD,
        day,
    )


def load_failure_audit(
    spark: SparkSession, source_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Simulate an empty day and a write failure for the fact jobs, and return their log entries and errors."""
    return drills.simulate_fact_failures(
        Sources(spark, source_dir), Warehouse.throwaway(spark), DAY_WITHOUT_DATA, day
    )


def backfill_fact_account_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the balance fact table for every extract day."""
    return backfill.backfill_balances(
        Sources(spark, source_dir), Warehouse.throwaway(spark)
    ).read()


def backfill_fact_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the loan fact table, including loan IDs, for every extract day."""
    return backfill.backfill_loans(
        Sources(spark, source_dir), Warehouse.throwaway(spark)
    ).read()


def backfill_fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the payment fact table for every day."""
    return backfill.backfill_payments(
        Sources(spark, source_dir), Warehouse.throwaway(spark)
    ).read()


def resume_missed_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the source's run log, load the snapshot days missing from it, and return their totals."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.throwaway(spark)
    warehouse.run_log.append(sources["etl_log"])
    catch_up.resume_snapshots(sources, warehouse)
    snapshots_df = union_all(
        warehouse.fact(load.fact)
        .read()
        .select(
            F.lit(load.process_name).alias("process_name"),
            "date_id",
            F.col(amount_col).alias("amount"),
        )
        for load, amount_col in (
            (BALANCE_LOAD, "current_balance"),
            (LOAN_LOAD, "initial_loan_amount"),
        )
    )
    return snapshots_df.groupBy("process_name", "date_id").agg(
        F.count("*").alias("row_count"), total("amount").alias("total_amount")
    )


def warehouse_catch_up(
    spark: SparkSession, source_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Backfill through ``day``, run the next two nightly loads, catch up on later days, and return control totals."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.throwaway(spark)
    catch_up.load_pending_days(sources, warehouse, through=day)
    for day_offset in (1, 2):
        # With no open accounts, the balance load logs FAILED but the other loads still complete.
        with suppress(EmptyDayError):
            run_nightly(
                spark, day + timedelta(days=day_offset), source_dir, warehouse.root
            )
    catch_up.load_pending_days(sources, warehouse)
    return summaries.compute_daily_control_totals(warehouse)


def inferred_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the warehouse, then add and return placeholder members for early-arriving facts."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.throwaway(spark)
    backfill.run_concurrent_backfills(
        sources, warehouse, dimensions.ALL_DIMENSIONS, backfill.FACT_BACKFILLS
    )
    return inferred_members.read_placeholders(inferred_members.infer_members(warehouse))


def erase_departed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customers, addresses and payments, then erase departed customers' PII.

    Returns PII value counts for all customers before and after the erasure.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.throwaway(spark)
    backfill.run_concurrent_backfills(
        sources,
        warehouse,
        (dimensions.CUSTOMER, dimensions.ADDRESS),
        [backfill.backfill_payments],
    )
    scratch = Scratch(spark, "erasure-audit")
    before_df = scratch.keep(erasure.summarize_pii_values(warehouse))
    departed_df = scratch.keep(
        erasure.find_departed_customers(sources["crm_customers"])
    )
    erasure.erase_customers(warehouse, departed_df)
    return summaries.summarize_erasure(
        before_df, departed_df, erasure.summarize_pii_values(warehouse)
    )


def payment_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate completed payments, and return the quarantined rows with their rejection reasons."""
    release = quarantine.validate_payments(
        Sources(spark, source_dir), Warehouse.throwaway(spark)
    )
    quarantined_df = release.read(quarantine.QUARANTINED)
    return quarantined_df.select(
        "payment_id",
        "transaction_date",
        "account_id",
        "customer_id",
        "amount",
        "reason",
    )


def loan_lifecycle_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every loan extract, and return one row per loan with its milestones and latest state."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.throwaway(spark)
    for days in _split_backfill_and_latest(sources.extract_days(["loans"])):
        derived_tables.upsert_loan_lifecycles(sources.on_days(days)["loans"], warehouse)
    return warehouse.table(derived_tables.LOAN_LIFECYCLES)


def dim_counterparty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the payee account lookup table with surrogate keys."""
    return derived_tables.refresh_counterparties(
        Sources(spark, source_dir)["payments"], Warehouse.throwaway(spark)
    )


def dim_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the combined address history for customers, branches and employees."""
    return _load_and_read_history(spark, source_dir, dimensions.ADDRESS)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer history. Rows with an unparseable KYC date are also written to a side table."""
    return _load_and_read_history(
        spark, source_dir, dimensions.CUSTOMER, dimensions.UNREADABLE_KYC_DATES
    )


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the account history. A version expires on the account's closing date."""
    return _load_and_read_history(spark, source_dir, dimensions.ACCOUNT)


def dim_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the employee history. A version expires on the termination date known when it was created."""
    return _load_and_read_history(spark, source_dir, dimensions.EMPLOYEES)


def dim_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the branch history. Versions of inactive branches are valid for one day."""
    return _load_and_read_history(spark, source_dir, dimensions.BRANCH)


def dim_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the department history. Versions of inactive departments are valid for one day."""
    return _load_and_read_history(spark, source_dir, dimensions.DEPARTMENTS)


def dim_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the history of customer types in use."""
    return _load_and_read_history(spark, source_dir, dimensions.CUSTOMER_TYPE)


def dim_risk_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the history of risk categories in use."""
    return _load_and_read_history(spark, source_dir, dimensions.RISK_CATEGORY)


def dim_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the partner bank history."""
    return _load_and_read_history(spark, source_dir, dimensions.BANK)


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the country name history."""
    return _load_and_read_history(spark, source_dir, dimensions.COUNTRY)


def dim_pmnt_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the payment channel history."""
    return _load_and_read_history(spark, source_dir, dimensions.PAYMENT_CHANNEL)


def dim_pmnt_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the payment type history."""
    return _load_and_read_history(spark, source_dir, dimensions.PAYMENT_TYPE)


def dim_interest_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the interest type history."""
    return _load_and_read_history(spark, source_dir, dimensions.INTEREST_TYPE)


def dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the currency history."""
    return _load_and_read_history(spark, source_dir, dimensions.CURRENCY)


def scd2_stable_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an account history that inserts a closed account once instead of on every load."""
    return _load_and_read_history(spark, source_dir, alternatives.STABLE_ACCOUNTS)


def scd2_stable_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an employee history in which termination alone expires a version and a rehire starts a new one."""
    return _load_and_read_history(spark, source_dir, alternatives.STABLE_EMPLOYEES)


def scd2_close_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a customer address history that also expires the versions of deleted customers."""
    return _load_and_read_history(
        spark, source_dir, alternatives.DELETION_AWARE_ADDRESSES
    )


def scd2_incremental_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a customer address history using only rows whose ``last_update`` indicates a change."""
    return _load_and_read_history(spark, source_dir, alternatives.INCREMENTAL_ADDRESSES)


def scd2_merge_unchecked_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a customer history keyed by tax number, which may be null or non-unique."""
    return _load_and_read_history(
        spark, source_dir, alternatives.CUSTOMERS_BY_TAX_NUMBER
    )


def scd2_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every address version with its gapless surrogate key and the key of its previous version."""
    return _load_and_read_history(
        spark, source_dir, alternatives.KEYED_ADDRESSES
    ).select(
        "address_key",
        "source_id",
        "source_type",
        "valid_from",
        "valid_until",
        "version_nr",
        "previous_key",
        "is_current",
    )
