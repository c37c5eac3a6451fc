"""Catch-up jobs for missed nightly loads and late-arriving payments."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import LoadError
from tallyhouse.functions.dates import to_date_id
from tallyhouse.functions.money import MONEY_TOTAL, total
from tallyhouse.jobs import backfill
from tallyhouse.jobs.dimensions import load_dimensions, get_pending_days
from tallyhouse.jobs.facts import BALANCE_LOAD, LOAN_LOAD, PAYMENT_LOAD, DailyLoad
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.skew import distinct_semi_join
from tallyhouse.plans import facts
from tallyhouse.plans.dimensions import ALL_DIMENSIONS, Dimension
from tallyhouse.session import run_concurrently
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.run_log import SUCCESS, LogEntry
from tallyhouse.sinks.scratch import Scratch
from tallyhouse.sources.tables import EXTRACTED_TABLES, Sources

PAYMENT_MERGE = "fact_payments_late_merge"

_ROW_COUNT_SEPARATOR = " | "


@dataclass(frozen=True)
class LoadAttempt:
    """The outcome of loading one missed day."""

    process_name: str
    day: date
    rows: int = 0
    error: LoadError | None = None


def load_pending_days(
    sources: Sources,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = ALL_DIMENSIONS,
    through: date = date.max,
) -> None:
    """Load all source days up to ``through`` that are missing from the warehouse, in one pass per table.

    Handles both the initial load and recovery after an outage. Pending days are derived only from the
    stored tables: extracts after the dimensions' high-water mark, and days for which a fact table has
    no rows. The result matches that of nightly runs, and days already loaded are left unchanged.
    """
    extract_days = {
        day for _, day in sources.deliveries(EXTRACTED_TABLES, last=through)
    }

    def find_unloaded_days(load: DailyLoad, days: Iterable[date]) -> list[date]:
        sources.require_columns(load.reads)
        row_counts = warehouse.fact(load.fact).row_counts(map(to_date_id, days))
        return sorted(day for day in days if to_date_id(day) not in row_counts)

    def catch_up_dimensions() -> None:
        days = [
            day
            for day in get_pending_days(sources, warehouse.dimensions, dimensions)
            if day <= through
        ]
        load_dimensions(sources, warehouse, days, dimensions)

    def catch_up_snapshots(load: DailyLoad, backfill_fn: Callable) -> None:
        if days := find_unloaded_days(load, extract_days):
            backfill_fn(sources, warehouse, days)

    def catch_up_payments() -> None:
        booked_payments = sources["payments"].filter(
            facts.is_booked() & (F.col("transaction_date") <= through)
        )
        if days := find_unloaded_days(
            PAYMENT_LOAD, _collect_business_days(booked_payments)
        ):
            backfill.backfill_payments(
                sources, warehouse, days, facts.by_banks_of_the_time
            )

    balance_job = partial(catch_up_snapshots, BALANCE_LOAD, backfill.backfill_balances)
    loan_job = partial(catch_up_snapshots, LOAN_LOAD, backfill.backfill_loans)
    run_concurrently(
        sources.spark, [catch_up_dimensions, catch_up_payments, balance_job, loan_job]
    )


def _collect_business_days(payments: DataFrame) -> list[date]:
    return [day for (day,) in payments.select("transaction_date").distinct().collect()]


def find_missed_days(
    run_log: DataFrame, load: DailyLoad, days: Sequence[date]
) -> list[date]:
    """Return the ``days`` that have no SUCCESS entry for this load in the run log.

    The load date appears only in ``details``. If that text includes a row count, only its prefix is matched.
    """
    prefix_template, separator, _ = load.success_details.partition(_ROW_COUNT_SEPARATOR)
    load_without_count = replace(load, success_details=prefix_template)
    expected_details = {day: load_without_count.success(day, 0).details for day in days}

    details = F.col("details")
    if separator:
        details = F.left(
            details, F.lit(max(map(len, expected_details.values()), default=0))
        )
    successes = run_log.filter(
        (F.col("process_name") == load.process_name) & (F.col("status") == SUCCESS)
    )
    matches = (
        successes.filter(details.isin(list(expected_details.values())))
        .select(details)
        .distinct()
    )
    logged_details = {text for (text,) in matches.collect()}
    return [day for day in days if expected_details[day] not in logged_details]


def resume_snapshots(sources: Sources, warehouse: Warehouse) -> list[LoadAttempt]:
    """Load balance and loan snapshots for days that have an extract but no SUCCESS entry in the run log.

    A failed day is logged and reported in the result, and does not stop the remaining days.
    """
    days = sources.extract_days(["bank_accounts"])
    run_log = warehouse.run_log.read()

    def try_load_day(load: DailyLoad, day: date) -> LoadAttempt:
        try:
            return LoadAttempt(
                load.process_name, day, rows=load.run(sources, warehouse, day)
            )
        except LoadError as error:
            return LoadAttempt(load.process_name, day, error=error)

    def load_missed_days(load: DailyLoad) -> list[LoadAttempt]:
        return [
            try_load_day(load, day) for day in find_missed_days(run_log, load, days)
        ]

    balance_attempts, loan_attempts = run_concurrently(
        sources.spark,
        [partial(load_missed_days, BALANCE_LOAD), partial(load_missed_days, LOAN_LOAD)],
    )
    return balance_attempts + loan_attempts


def merge_missing_payments(
    sources: Sources,
    warehouse: Warehouse,
    countries: facts.CountryRule = facts.by_latest_banks,
) -> DataFrame:
    """Append completed payments whose IDs are missing from the fact table, without rewriting existing files.

    Returns one row per affected ``date_id`` with ``rows_added``, ``amount_added`` and
    ``max_days_late``, the maximum lag between transaction date and posting date.
    """
    table = warehouse.fact(facts.PAYMENTS)
    payments = sources["payments"].filter(facts.is_booked())
    daily_stats = []
    with warehouse.run_log.recording_failure(PAYMENT_MERGE), Scratch(
        sources.spark, "merge"
    ) as scratch:
        # Anti-join on IDs only, then read full rows just for the missing IDs, filtered to their dates.
        source_ids = payments.groupBy("payment_id").agg(
            F.min("transaction_date").alias("transaction_date")
        )
        missing_ids, missing_count = scratch.keep_counted(
            source_ids.join(table.read(), "payment_id", "left_anti")
        )
        if missing_count:
            candidates = payments.filter(
                F.col("transaction_date").isin(_collect_business_days(missing_ids))
            )
            late_payments = distinct_semi_join(candidates, missing_ids).withColumn(
                "delay", facts.posting_lag_days()
            )
            new_facts = scratch.keep(
                facts.build_payment_facts(
                    late_payments,
                    sources["partner_banks"],
                    "delay",
                    countries=countries,
                )
            )
            daily_stats = (
                new_facts.groupBy("date_id")
                .agg(F.count("*"), total("amount"), F.max("delay"))
                .collect()
            )
            table.append(new_facts)
        warehouse.run_log.record(
            LogEntry(
                PAYMENT_MERGE,
                SUCCESS,
                missing_count,
                f"Added {missing_count} payments to {len(daily_stats)} days",
            )
        )
    schema = (
        f"date_id int, rows_added bigint, amount_added {MONEY_TOTAL}, max_days_late int"
    )
    return create_local_df(sources.spark, daily_stats, schema)
