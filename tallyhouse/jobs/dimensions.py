"""Dimension load: merge extracts into the dimension history tables and publish them atomically."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.errors import (
    ExtractUnavailableError,
    LoadError,
    OutOfOrderLoadError,
    InvalidDatesError,
    format_root_cause,
)
from tallyhouse.operators.frames import cached
from tallyhouse.operators.scd2 import LoadDays, compute_version_changes
from tallyhouse.plans.dimensions import ALL_DIMENSIONS, Dimension, unreadable_kyc_dates
from tallyhouse.plans.placeholders import expire_placeholders
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.releases import Draft, Release, ReleaseStore
from tallyhouse.sinks.run_log import END, FAILED, START, LogEntry
from tallyhouse.sinks.scratch import scratch_scope
from tallyhouse.sinks.warehouse import Warehouse, placeholder_table_name
from tallyhouse.sources import Sources

PROCESS_NAME = "ETL LOAD"

# Templates for the run log's details column, keyed by load status.
_LOG_DETAIL_TEMPLATES = {
    START: "Started load for {day}",
    END: "Ended load for {day}",
    FAILED: "Failed load for {day}",
}


@dataclass(frozen=True)
class _LoadPlan:
    """The latest release, the base release, and the ``(table, day)`` extracts to merge into the base."""

    latest: Release
    base: Release
    extracts: set[tuple[str, date]]

    @property
    def days(self) -> list[date]:
        return sorted({day for _, day in self.extracts})


def load_dimensions(
    sources: Sources,
    warehouse: Warehouse,
    days: Sequence[date],
    dimensions: Sequence[Dimension] = ALL_DIMENSIONS,
    *,
    strict: bool = False,
    skip_missed: bool = False,
) -> Release:
    """Load the warehouse's dimensions as in :func:`merge_extracts`, logging START and END entries.

    Extracts between the high-water mark and ``days`` are included, since they cannot be loaded
    out of order later. Set ``skip_missed`` to skip them instead.

    A failed load logs FAILED instead of END, leaves all dimensions unchanged and raises :class:`LoadError`.
    With ``strict``, an unparseable KYC date fails the load instead of just being reported.
    """
    warehouse.run_log.record(*build_log_entries(days, START))
    try:
        sources.require_columns(_get_source_tables(dimensions))
        plan = _plan_load(sources, warehouse.dimensions, days, dimensions, skip_missed)
        missed_days = [
            day
            for day in plan.days
            if day not in {*days, *get_release_load_days(plan.latest)}
        ]
        warehouse.run_log.record(*build_log_entries(missed_days, START))
        days = sorted([*missed_days, *days])
        if strict and (
            invalid_count := unreadable_kyc_dates(sources.on_days(days)).count()
        ):
            raise InvalidDatesError(invalid_count)
        release = _execute_plan(plan, sources, dimensions)
    except Exception as error:
        warehouse.run_log.record(
            *build_log_entries(days, FAILED, format_root_cause(error))
        )
        if isinstance(error, LoadError):
            raise
        raise LoadError(f"Dimension load failed: {format_root_cause(error)}") from error
    warehouse.run_log.record(*build_log_entries(days, END))
    return release


def build_log_entries(
    days: Sequence[date], status: str, error_message: str | None = None
) -> list[LogEntry]:
    """Build one dimension load log entry per day. The message defaults to the status if there is no error."""
    return [
        LogEntry(
            PROCESS_NAME,
            status,
            0,
            _LOG_DETAIL_TEMPLATES[status].format(day=day),
            error_message or status,
            day_only=True,
        )
        for day in days
    ]


def merge_extracts(
    sources: Sources,
    store: ReleaseStore,
    days: Sequence[date],
    dimensions: Sequence[Dimension],
) -> Release:
    """Merge only the extracts for ``days`` into the stored dimensions and publish them atomically.

    Multiple days are processed in one pass, with the same result as loading them sequentially. Days with
    no extracts are skipped and do not advance the high-water mark. The latest day can be reloaded, starting
    from the history as it was before that load. The reload is a no-op if all of its extracts have been
    purged, and is rejected if only some have. Earlier days are rejected.
    """
    return _execute_plan(
        _plan_load(sources, store, days, dimensions, skip_missed=True),
        sources,
        dimensions,
    )


def write_dimension(
    draft: Draft, dimension: Dimension, sources: Sources, load: LoadDays
) -> None:
    """Restage the load's extracts, merge them with the dimension's live versions, and expire its placeholders."""
    with scratch_scope():
        staged = dimension.stage(sources.on_days(load.days))
        merged = dimension.rule.merge(
            draft.base.read_live(dimension.name), staged, load
        )
        draft.write(dimension.name, merged, dimension.rule.is_settled())
    if (table_name := placeholder_table_name(dimension.name)) in draft.follows.tables:
        draft.write(
            table_name,
            expire_placeholders(
                draft.follows.read(table_name),
                draft.read(dimension.name),
                *dimension.rule.key,
            ),
        )


def get_release_changes(
    release: Release, dimension: Dimension, since: int | None = None
) -> DataFrame:
    """Return the full-row inserts, updates and deletes that sync a replica of the dimension to this release.

    The replica is assumed to be at release number ``since``, which defaults to the previous release.
    Folders shared by both releases are not read. Apply the result with :func:`apply_changes`.
    """
    previous_release = release.store.release(
        release.number - 1 if since is None else since
    )
    old_folders = previous_release.folders(dimension.name).keys()
    new_folders = release.folders(dimension.name).keys()
    before, after = (
        release.read_folders(dimension.name, folders)
        for folders in (old_folders - new_folders, new_folders - old_folders)
    )
    return compute_version_changes(before, after, dimension.rule.key)


def get_release_load_days(release: Release) -> list[date]:
    """Return the days added by the load that produced this release, in ascending order."""
    return [date.fromisoformat(day) for day in release.notes.get("days", [])]


def get_pending_days(
    sources: Sources, store: ReleaseStore, dimensions: Sequence[Dimension]
) -> list[date]:
    """Return the extract days after the dimensions' high-water mark (the last loaded day)."""
    loaded_days = get_release_load_days(store.latest())
    return [
        day
        for day in sources.extract_days(_get_source_tables(dimensions))
        if not loaded_days or day > loaded_days[-1]
    ]


def _get_source_tables(dimensions: Sequence[Dimension]) -> set[str]:
    return {table for dimension in dimensions for table in dimension.reads}


def _get_rule_names(dimensions: Sequence[Dimension]) -> dict[str, str]:
    return {dimension.name: type(dimension.rule).__name__ for dimension in dimensions}


def _plan_load(
    sources: Sources,
    store: ReleaseStore,
    days: Sequence[date],
    dimensions: Sequence[Dimension],
    skip_missed: bool,
) -> _LoadPlan:
    latest = store.latest()
    tables = _get_source_tables(dimensions)
    if latest.tables and latest.notes["rules"] != _get_rule_names(dimensions):
        raise LoadError(
            f"{store.root} is kept with other tables or rules: {latest.notes['rules']}"
        )
    loaded_days = get_release_load_days(latest)
    if not loaded_days or not days:
        return _LoadPlan(latest, latest, sources.on_days(days).deliveries(tables))
    high_water_mark = loaded_days[-1]
    if max(days) < high_water_mark or any(
        day < high_water_mark and day not in loaded_days for day in days
    ):
        raise OutOfOrderLoadError(
            f"Cannot load {min(days)}: the history has already reached {high_water_mark}"
        )

    available_extracts = sources.deliveries(
        tables,
        loaded_days[0] if min(days) <= high_water_mark else high_water_mark,
        max(days),
    )
    target_day = max(
        (day for _, day in available_extracts if day in days), default=high_water_mark
    )
    new_extracts = {
        (table, day)
        for table, day in available_extracts
        if high_water_mark < day <= target_day and (day in days or not skip_missed)
    }
    reload_extracts = {
        (table, day) for table, day in available_extracts if day in loaded_days
    }
    if min(days) > high_water_mark or not reload_extracts:
        return _LoadPlan(latest, latest, new_extracts)

    # Reloading a day reruns the entire load it belonged to. If a table's extract has been purged,
    # the rerun would roll back that table's changes instead.
    loaded_extracts = {
        (table, date.fromisoformat(day))
        for table, day in latest.notes.get("extracts", [])
    }
    if loaded_extracts - reload_extracts or set(loaded_days) - {
        day for _, day in reload_extracts
    }:
        missing_details = "".join(
            f"; {table} of {day}"
            for table, day in sorted(loaded_extracts - reload_extracts)
        )
        raise ExtractUnavailableError(
            f"Cannot repeat {high_water_mark}: extracts that were loaded with it are gone{missing_details}"
        )
    return _LoadPlan(latest, latest.base(), reload_extracts | new_extracts)


def _execute_plan(
    plan: _LoadPlan, sources: Sources, dimensions: Sequence[Dimension]
) -> Release:
    if plan.latest.tables and not plan.extracts:
        return plan.latest
    previous_day = max(get_release_load_days(plan.base), default=None)

    def get_load_days(dimension: Dimension) -> LoadDays:
        """Return only days with extracts for this dimension, so missing extracts are not treated as deletions."""
        return LoadDays(
            sorted({day for table, day in plan.extracts if table in dimension.reads}),
            previous_day,
        )

    with Draft(plan.latest, plan.base) as draft, ExitStack() as cache_stack:
        for summary, dimension in {
            dim.summary: dim for dim in dimensions if dim.summary
        }.items():
            if sum(dim.summary is summary for dim in dimensions) > 1:
                cache_stack.enter_context(
                    cached(summary(sources.on_days(get_load_days(dimension).days)))
                )
        write_jobs = (
            partial(write_dimension, draft, dim, sources, get_load_days(dim))
            for dim in dimensions
        )
        run_concurrently(sources.spark, write_jobs)
        return draft.publish(
            days=[day.isoformat() for day in plan.days],
            extracts=[[table, day.isoformat()] for table, day in sorted(plan.extracts)],
            rules=_get_rule_names(dimensions),
        )
