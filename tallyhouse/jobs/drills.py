"""Fault injection and recovery drills. Run against an empty warehouse to validate new storage or a new cluster."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import LoadError
from tallyhouse.jobs.dimensions import (
    load_dimensions,
    build_log_entries,
    get_pending_days,
    write_dimension,
)
from tallyhouse.jobs.facts import DAILY_LOADS, DailyLoad
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.scd2 import LoadDays
from tallyhouse.plans.dimensions import Dimension
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.day_table import DayPartitionedTable
from tallyhouse.sinks.releases import Draft, Release
from tallyhouse.sinks.run_log import START, SUCCESS, LogEntry, RunLog
from tallyhouse.sinks.warehouse import Fact, Warehouse
from tallyhouse.sources import Sources

_INJECTED_ERROR_MESSAGE = "Write failure planted by a drill"


class _UnwritableTable(DayPartitionedTable):
    def write_day(
        self, date_id: int, df: DataFrame, row_count: int, *, append: bool = False
    ) -> None:
        """Inject a task failure into the write. Empty input has no tasks to fail, so raise on the driver."""
        if not row_count:
            raise OSError(_INJECTED_ERROR_MESSAGE)
        super().write_day(
            date_id,
            df.filter(F.raise_error(_INJECTED_ERROR_MESSAGE).cast("boolean")),
            row_count,
            append=append,
        )


class _WarehouseWithUnwritableFacts(Warehouse):
    def fact(self, fact: Fact) -> DayPartitionedTable:
        return _UnwritableTable(self.spark, super().fact(fact).path, fact.schema)


class _FailingRunLog(RunLog):
    def record(self, *entries: LogEntry, once_as: str | None = None) -> None:
        if any(entry.status == SUCCESS for entry in entries):
            raise OSError(_INJECTED_ERROR_MESSAGE)
        super().record(*entries, once_as=once_as)


class WarehouseWithFailingLog(Warehouse):
    """A warehouse whose run log fails on every attempt to write a SUCCESS entry."""

    @property
    def run_log(self) -> RunLog:
        return _FailingRunLog(self.spark, super().run_log.path)


def simulate_fact_failures(
    sources: Sources, warehouse: Warehouse, empty_day: date, day: date
) -> DataFrame:
    """Run the three fact loads for ``empty_day``, then for ``day`` with injected write failures.

    Returns one row per ``attempt`` with its log entry and, in ``raised``, the prefix of any error message.
    """

    def try_load_day(load: DailyLoad, target: Warehouse, load_day: date) -> str | None:
        try:
            load.run(sources, target, load_day)
        except LoadError as error:
            return str(error).partition(":")[0]
        return None

    failing_warehouse = _WarehouseWithUnwritableFacts(warehouse.spark, warehouse.root)
    attempts = []
    for run_number, (target, load_day) in enumerate(
        [(warehouse, empty_day), (failing_warehouse, day)], 1
    ):
        error_messages = run_concurrently(
            sources.spark,
            (partial(try_load_day, load, target, load_day) for load in DAILY_LOADS),
        )
        for load, message in zip(DAILY_LOADS, error_messages, strict=True):
            attempts.append((len(attempts) + 1, load.process_name, run_number, message))

    process_run_number = F.row_number().over(
        Window.partitionBy("process_name").orderBy("created_at")
    )
    return (
        create_local_df(
            sources.spark,
            attempts,
            "attempt int, process_name string, run int, raised string",
        )
        .join(
            warehouse.run_log.read().withColumn("run", process_run_number),
            ["process_name", "run"],
            "left",
        )
        .select("attempt", "status", "records_processed", "details", "raised")
    )


def simulate_dimension_restart(
    sources: Sources, warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> Release:
    """Load all extracts, simulating a crash after the latest day's first table, then restart and rerun that day.

    The returned release should match that of an uninterrupted load.
    """
    days = get_pending_days(sources, warehouse.dimensions, dimensions)
    earlier_days, restart_days = days[:-1], days[-1:]
    baseline_release = load_dimensions(sources, warehouse, earlier_days, dimensions)

    # Simulate a killed process: a START entry, one table's files, and no cleanup.
    warehouse.run_log.record(*build_log_entries(restart_days, START))
    write_dimension(
        Draft(baseline_release),
        dimensions[0],
        sources,
        LoadDays(restart_days, max(earlier_days, default=None)),
    )
    if warehouse.dimensions.latest() != baseline_release:
        raise RuntimeError("Readers can see an unfinished dimension load")

    load_dimensions(sources, warehouse, restart_days, dimensions)
    return load_dimensions(sources, warehouse, restart_days, dimensions)
