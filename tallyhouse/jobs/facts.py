"""Daily loads for the account balance, loan and payment fact tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import (
    EmptyDayError,
    ExtractUnavailableError,
    LoadError,
    format_root_cause,
)
from tallyhouse.functions.dates import to_date_id
from tallyhouse.operators.frames import cached
from tallyhouse.plans import facts
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.receipts import ExtractsUsed
from tallyhouse.sinks.run_log import FAILED, SUCCESS, LogEntry
from tallyhouse.sinks.warehouse import Fact, Warehouse
from tallyhouse.sources import Sources


@dataclass(frozen=True)
class DailyLoad:
    """Stage, count and write one daily partition of a fact table, and log the outcome.

    Message templates can use ``day``, ``eve`` (the previous day) and ``rows``. ``supplements`` returns the
    enrichment extracts for the given days. Without those, rows still load but have incomplete attributes.
    """

    process_name: str
    fact: Fact
    reads: tuple[str, ...]
    stage: Callable[[Sources, date], DataFrame]
    error_prefix: str
    supplements: Callable[[Sources, Sequence[date]], ExtractsUsed] = (
        lambda sources, days: {}
    )
    success_details: str | None = None
    failure_details: str | None = None
    empty_day_error: str | None = None
    clears_empty_day: bool = False
    logs_day_only: bool = False
    logs_rows_on_failure: bool = True

    def run(
        self, sources: Sources, warehouse: Warehouse, day: date, *, append: bool = False
    ) -> int:
        """Write only the partition for ``day``, log SUCCESS and return the staged row count.

        The partition is overwritten, making reruns idempotent, unless ``append`` is set. If nothing was
        staged, existing rows are kept unless ``clears_empty_day`` is set. A rerun is rejected if an
        enrichment extract used by the earlier load is missing. On any error, even while logging success,
        the table keeps its previous rows, FAILED is logged and :class:`LoadError` is raised.
        """
        table = warehouse.fact(self.fact)
        date_id = to_date_id(day)
        row_count = 0
        try:
            checks = [
                partial(sources.require_columns, self.reads),
                partial(self.sign_for, sources, warehouse, [day]),
            ]
            _, extract_errors = run_concurrently(sources.spark, checks)
            with cached(self.stage(sources.on_days([day]), day)) as staged_df:
                row_count = staged_df.count()
                if row_count == 0 and self.empty_day_error:
                    raise EmptyDayError(
                        _format_template(self.empty_day_error, day, row_count)
                    )
                if row_count and extract_errors:
                    raise extract_errors[day]
                with table.restored_on_error(date_id):
                    table.write_day(date_id, staged_df, row_count, append=append)
                    if row_count == 0 and self.clears_empty_day and not append:
                        table.clear_day(date_id)
                    warehouse.run_log.record(self.success(day, row_count))
        except Exception as error:
            load_error = (
                error
                if isinstance(error, EmptyDayError)
                else LoadError(f"{self.error_prefix}: {format_root_cause(error)}")
            )
            try:
                warehouse.run_log.record(
                    self.failure(day, row_count, format_root_cause(error))
                )
            except Exception as log_error:
                load_error.add_note(
                    f"The failure could not be logged: {format_root_cause(log_error)}"
                )
            if load_error is error:
                raise
            raise load_error from error
        return row_count

    def sign_for(
        self, sources: Sources, warehouse: Warehouse, days: Sequence[date]
    ) -> dict[date, ExtractUnavailableError]:
        """Record the enrichment extracts for ``days`` and return an error for each loaded day now missing one."""
        receipts = warehouse.receipts(self.fact)
        available = self.supplements(sources, days)
        missing = receipts.missing_from(available)
        stored_counts = (
            warehouse.fact(self.fact).row_counts(map(to_date_id, missing))
            if missing
            else {}
        )
        receipts.record(available)
        return {
            day: ExtractUnavailableError(
                f"Cannot repeat {day}: its extract of {' and '.join(tables)} is gone"
            )
            for day, tables in missing.items()
            if to_date_id(day) in stored_counts
        }

    def success(self, day: date, row_count: int) -> LogEntry:
        """Build the log entry for a successful load."""
        details = _format_template(self.success_details, day, row_count)
        return LogEntry(
            self.process_name, SUCCESS, row_count, details, day_only=self.logs_day_only
        )

    def failure(self, day: date, row_count: int, error_message: str) -> LogEntry:
        """Build the log entry for a failed load."""
        details = _format_template(self.failure_details, day, row_count)
        logged_count = row_count if self.logs_rows_on_failure else 0
        return LogEntry(
            self.process_name,
            FAILED,
            logged_count,
            details,
            error_message,
            self.logs_day_only,
        )


def _format_template(template: str | None, day: date, row_count: int) -> str | None:
    return template and template.format(
        day=day, eve=day - timedelta(days=1), rows=row_count
    )


def stage_balances(extracts: Sources) -> DataFrame:
    """Build the balance fact rows for every extract in ``extracts``."""
    return facts.build_balance_facts(
        extracts["bank_accounts"],
        extracts["loans"],
        extracts["deposits"],
        extracts["account_types"],
    )


def stage_loans(extracts: Sources) -> DataFrame:
    """Build the loan fact rows for every extract in ``extracts``."""
    return facts.build_loan_facts(extracts["loans"], extracts["bank_accounts"])


def _stage_payments(extracts: Sources, day: date) -> DataFrame:
    banks_df = extracts.on_all_days()["partner_banks"].filter(
        F.col("extract_date") <= day
    )
    return facts.build_payment_facts(
        extracts["payments"].filter(F.col("transaction_date") == day), banks_df
    )


def _resolve_product_extracts(sources: Sources, days: Sequence[date]) -> ExtractsUsed:
    available = sources.on_days(days).deliveries(["loans", "deposits"])
    return {
        day: {
            table: day for table in ("loans", "deposits") if (table, day) in available
        }
        for day in days
    }


def _resolve_bank_extracts_as_of(
    sources: Sources, days: Sequence[date]
) -> ExtractsUsed:
    available = sorted(sources.on_all_days().deliveries(["partner_banks"]))
    return {
        day: {
            table: extract_date
            for table, extract_date in available
            if extract_date <= day
        }
        for day in days
    }


# Run log monitoring matches on the process names and messages below.
BALANCE_LOAD = DailyLoad(
    process_name="fact_account_balance_daily_load",
    fact=facts.ACCOUNT_BALANCES,
    reads=("bank_accounts", "loans", "deposits", "account_types"),
    stage=lambda extracts, day: stage_balances(extracts),
    error_prefix="Account balance load failed",
    supplements=_resolve_product_extracts,
    success_details="Loaded account balances for {day} | Accounts: {rows}",
    failure_details="Failed loading account balances for {day}",
    empty_day_error="No account balance data found for date: {day}",
    logs_day_only=True,
)
LOAN_LOAD = DailyLoad(
    process_name="fact_loans_daily_load",
    fact=facts.LOANS,
    reads=("loans", "bank_accounts"),
    stage=lambda extracts, day: stage_loans(extracts),
    error_prefix="Loan fact load failed",
    success_details="Loaded loan facts for {eve}",
    failure_details="Failed loading loan facts for {eve}",
)
PAYMENT_LOAD = DailyLoad(
    process_name="fact_payments_daily_load",
    fact=facts.PAYMENTS,
    reads=("payments", "partner_banks"),
    stage=_stage_payments,
    error_prefix="Payment fact load failed",
    supplements=_resolve_bank_extracts_as_of,
    logs_rows_on_failure=False,
)
"""Looks up countries in the latest bank extract as of the load date, so it needs no same-day extract."""

PAYMENT_RELOAD = replace(PAYMENT_LOAD, clears_empty_day=True)
"""For manual corrections: clears the day's partition if no qualifying payments remain."""

DAILY_LOADS = (BALANCE_LOAD, LOAN_LOAD, PAYMENT_LOAD)
