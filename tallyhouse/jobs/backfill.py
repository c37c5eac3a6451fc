"""Backfill fact tables in a single pass, for the given ``days`` or all days in the source.

Existing daily partitions are overwritten unless an extract they depend on has been purged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from tallyhouse.errors import ExtractUnavailableError
from tallyhouse.functions.dates import from_date_id, to_date_id
from tallyhouse.jobs.dimensions import load_dimensions, get_pending_days
from tallyhouse.jobs.facts import (
    BALANCE_LOAD,
    LOAN_LOAD,
    PAYMENT_LOAD,
    stage_balances,
    stage_loans,
)
from tallyhouse.plans import facts
from tallyhouse.plans.dimensions import Dimension
from tallyhouse.session import run_concurrently
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.day_table import DayPartitionedTable, WriteResult
from tallyhouse.sinks.run_log import SUCCESS, LogEntry
from tallyhouse.sources import Sources

PAYMENT_BACKFILL = "fact_payments_backfill"


def backfill_balances(
    sources: Sources, warehouse: Warehouse, days: Sequence[date] | None = None
) -> DayPartitionedTable:
    """Backfill balances for each extract day, writing the same log entries as the daily load.

    A day with no open accounts, or a previously loaded day with a missing extract, is logged as FAILED
    and its partition is left unchanged. The remaining days are still loaded.
    """
    table = warehouse.fact(facts.ACCOUNT_BALANCES)
    with warehouse.run_log.recording_failure(BALANCE_LOAD.process_name):
        days = sources.extract_days(["bank_accounts"]) if days is None else days
        errors_by_day = BALANCE_LOAD.sign_for(sources, warehouse, days)
        staged = stage_balances(
            sources.on_days([day for day in days if day not in errors_by_day])
        )
        row_counts = _count_rows_by_day(table, table.replace_days(staged))
        entries = (
            (
                BALANCE_LOAD.success(day, row_counts[day])
                if day in row_counts
                else BALANCE_LOAD.failure(
                    day,
                    0,
                    str(
                        errors_by_day.get(
                            day, BALANCE_LOAD.empty_day_error.format(day=day)
                        )
                    ),
                )
            )
            for day in days
        )
        warehouse.run_log.record(*entries)
    return table


def backfill_loans(
    sources: Sources, warehouse: Warehouse, days: Sequence[date] | None = None
) -> DayPartitionedTable:
    """Backfill loans for each extract day, logging as the daily load does. Days with no input keep existing rows."""
    table = warehouse.fact(facts.LOANS)
    with warehouse.run_log.recording_failure(LOAN_LOAD.process_name):
        days = sources.extract_days(["loans"]) if days is None else days
        row_counts = _count_rows_by_day(
            table, table.replace_days(stage_loans(sources.on_days(days)))
        )
        warehouse.run_log.record(
            *(LOAN_LOAD.success(day, row_counts.get(day, 0)) for day in days)
        )
    return table


def backfill_payments(
    sources: Sources,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    countries: facts.CountryRule = facts.by_latest_banks,
) -> DayPartitionedTable:
    """Backfill payments and log each day, using the latest known bank countries by default.

    An existing partition is cleared if the source has payments for that day but none is still completed.
    It is left unchanged if the source no longer has any rows for that day.
    """
    table, payments = warehouse.fact(facts.PAYMENTS), sources["payments"]
    if days is not None:
        payments = payments.filter(F.col("transaction_date").isin(list(days)))
    with warehouse.run_log.recording_failure(PAYMENT_BACKFILL):
        if (
            table.days()
            and sources["partner_banks"].isEmpty()
            and table.read().dropna(subset="country_id").head()
        ):
            raise ExtractUnavailableError(
                "Cannot repeat the payment backfill: all extracts of partner_banks are gone"
            )
        payment_facts = facts.build_range_partitioned_payment_facts(
            payments, sources["partner_banks"], countries
        )
        row_counts = _count_rows_by_day(
            table, table.replace_days(payment_facts, in_ranges=True)
        )
        PAYMENT_LOAD.sign_for(sources, warehouse, list(row_counts))
        if unchanged_days := set(map(from_date_id, table.days())) - row_counts.keys():
            for day in unchanged_days & {
                day
                for (day,) in payments.select("transaction_date").distinct().collect()
            }:
                table.clear_day(to_date_id(day))
                row_counts[day] = 0
        entries = (
            LogEntry(PAYMENT_BACKFILL, SUCCESS, row_counts[day], f"Backfilled {day}")
            for day in sorted(row_counts)
        )
        warehouse.run_log.record(*entries)
    return table


FACT_BACKFILLS = (backfill_payments, backfill_balances, backfill_loans)


def run_concurrent_backfills(
    sources: Sources,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension],
    backfills: Sequence[Callable[[Sources, Warehouse], DayPartitionedTable]],
) -> None:
    """Load all pending extracts into the dimensions concurrently with the given backfills."""
    days = get_pending_days(sources, warehouse.dimensions, dimensions)
    jobs = [partial(load_dimensions, days=days, dimensions=dimensions), *backfills]
    run_concurrently(sources.spark, (partial(job, sources, warehouse) for job in jobs))


def _count_rows_by_day(
    table: DayPartitionedTable, write_result: WriteResult
) -> dict[date, int]:
    return {
        from_date_id(date_id): count
        for date_id, count in table.row_counts(write_result.date_ids).items()
    }
