"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` to ``valid_until``.

Both bounds are inclusive, and a version is open only if it ends on ``OPEN_END_DATE``. Staged rows have
the dimension's columns, with the extract date as ``valid_from``. Comparisons are null-safe, and strings
must match exactly.

A strategy merges any number of extracts in one shuffle, with the same result as loading them one day
at a time. It orders each key's live version and staged rows by date, so a window partition
holds about one row per day of the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import OPEN_END_DATE
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import deduplicate_if_skewed

VALID_FROM = "valid_from"
VALID_UNTIL = "valid_until"


@dataclass(frozen=True)
class LoadDays:
    """The extract dates of one load, in ascending order, and the last date loaded before them."""

    days: Sequence[date] = ()
    previous: date | None = None


class MergeStrategy(Protocol):
    """Strategy for merging staged rows into a table."""

    def merge(
        self, live: DataFrame | None, staged: DataFrame, load: LoadDays
    ) -> DataFrame:
        """Return the rows that replace ``live``, the stored rows that may still change."""

    def is_settled(self) -> Column:
        """Return a predicate for merged rows that are final, so later loads don't need to read them."""


def is_open() -> Column:
    """Return a predicate for open versions. A future end date other than ``OPEN_END_DATE`` is not open."""
    return F.col(VALID_UNTIL) == OPEN_END_DATE


def valid_until_from_end_date(end_date: Column | str) -> Column:
    """Derive the staged ``valid_until`` from an end date, defaulting to ``OPEN_END_DATE`` if null."""
    return F.coalesce(end_date, F.lit(OPEN_END_DATE))


@dataclass(frozen=True)
class Scd2:
    """Standard SCD2 merge: a tracked change closes the open version the day before and opens a new one.

    Keys missing from an extract stay open. All staged columns are tracked except the key, the validity
    dates and the ``untracked`` columns, which keep the value they had when the version began.

    Duplicate staged rows count once. A null key, conflicting rows for one key and day, or a row older
    than its key's live version fails the action that evaluates the merge. Set ``has_copies=False`` to
    skip the upfront deduplication when the staged rows are known to be unique.
    """

    key: tuple[str, ...]
    untracked: tuple[str, ...] = ()
    has_copies: bool = True

    def merge(
        self, live: DataFrame | None, staged: DataFrame, load: LoadDays = LoadDays()
    ) -> DataFrame:
        timeline = self._timeline(live, staged)
        return self._end_superseded(timeline.filter("_changed").drop("_changed"))

    def is_settled(self) -> Column:
        return ~is_open()

    def tracked(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` in which a change starts a new version."""
        ignored = {*self.key, *self.untracked, VALID_FROM, VALID_UNTIL}
        return [column for column in df.columns if column not in ignored]

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(VALID_FROM)

    def _timeline(self, live: DataFrame | None, staged: DataFrame) -> DataFrame:
        """Validate and deduplicate live and staged rows; ``_changed`` flags a key's first row and each change."""
        if self.has_copies:
            staged = deduplicate_if_skewed(staged, self.key)
        passthrough_cols = [
            column
            for column in (*self.untracked, VALID_UNTIL)
            if column in staged.columns
        ]
        if VALID_UNTIL not in staged.columns:
            staged = staged.withColumn(VALID_UNTIL, F.lit(OPEN_END_DATE))

        compared = self._line_up(live, staged).withColumns(
            {
                "_changed": self._differs_from_previous(self.tracked(staged)),
                "_carries_other": self._differs_from_previous(passthrough_cols),
                "_previous_day": F.lag(VALID_FROM).over(self._in_order()),
            }
        )
        day = F.col(VALID_FROM)
        previous_day = F.col("_previous_day")
        has_conflict = (previous_day == day) & (
            F.col("_changed") | F.col("_carries_other")
        )
        is_first_occurrence = (
            F.when(self._has_null_key(), self._fail("Null business key: "))
            .when(has_conflict, self._fail("Conflicting rows for one business key: "))
            .when(
                F.col("_is_stored") & (previous_day < day),
                self._fail("A staged row predates the stored version "),
            )
            .otherwise(~previous_day.eqNullSafe(day))
        )
        return compared.filter(is_first_occurrence).drop(
            "_is_stored", "_carries_other", "_previous_day"
        )

    def _line_up(self, live: DataFrame | None, staged: DataFrame) -> DataFrame:
        stored = None if live is None else live.selectExpr("*", "true AS _is_stored")
        return union_all([staged.selectExpr("*", "false AS _is_stored"), stored])

    def _differs_from_previous(self, columns: list[str]) -> Column:
        if not columns:
            return F.lit(False)
        values = F.struct(*columns)
        return ~values.eqNullSafe(F.lag(values).over(self._in_order()))

    def _has_null_key(self) -> Column:
        return F.expr(" OR ".join(f"{column} IS NULL" for column in self.key))

    def _fail(self, message: str) -> Column:
        row_json = F.to_json(
            F.struct(*self.key, VALID_FROM), {"ignoreNullFields": "false"}
        )
        return F.raise_error(F.concat(F.lit(message), row_json))

    def _end_superseded(self, versions: DataFrame) -> DataFrame:
        day_before_next = F.date_sub(F.lead(VALID_FROM).over(self._in_order()), 1)
        return versions.withColumn(
            VALID_UNTIL, F.coalesce(F.when(is_open(), day_before_next), VALID_UNTIL)
        )

    def _fold_runs(self, df: DataFrame) -> DataFrame:
        """Collapse each row flagged ``_starts`` and the unchanged rows that follow it into one version.

        ``valid_from`` and the untracked columns come from the first row, and ``valid_until`` from the last.
        """
        window = self._in_order()
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        first_row_values = {
            column: F.last(F.when(F.col("_starts"), F.struct(column)), True).over(
                running_window
            )[column]
            for column in (VALID_FROM, *self.untracked)
        }
        is_last = F.lead("_starts", default=True).over(window)
        flagged = df.withColumns(first_row_values | {"_is_last": is_last})
        return flagged.filter("_is_last").drop("_starts", "_is_last")


class EndDatedScd2(Scd2):
    """Like :class:`Scd2`, but a new version keeps its staged ``valid_until``.

    Only open versions are compared or closed. As a result, an end date alone doesn't close a version,
    and a key with no open version gets a new version on every load, even one that ends before it starts.
    :class:`StableScd2` avoids both limitations.
    """

    def merge(
        self, live: DataFrame | None, staged: DataFrame, load: LoadDays = LoadDays()
    ) -> DataFrame:
        preceding_window = self._in_order().rowsBetween(Window.unboundedPreceding, -1)
        # The last preceding row that was staged as open, or that changed, determines whether a version is open.
        has_open_version = F.last(
            F.when(is_open() | F.col("_changed"), is_open()), True
        ).over(preceding_window)
        versions = (
            self._timeline(live, staged)
            .withColumn("_starts", F.col("_changed") | ~has_open_version)
            .filter("_starts")
        )
        return self._end_superseded(versions.drop("_changed", "_starts"))


class StableScd2(Scd2):
    """SCD2 merge that compares each staged row with the key's latest version, whether open or closed.

    While that version is in effect, a change closes it and starts another, and an unchanged row updates
    its end to the staged ``valid_until``. Once it has expired, a version is added only for a change or
    a reactivation. An end date alone therefore closes a version, and a closed entity is stored once.
    """

    def merge(
        self, live: DataFrame | None, staged: DataFrame, load: LoadDays = LoadDays()
    ) -> DataFrame:
        window = self._in_order()
        previous_expired = F.col("_had_ended")
        is_reactivated = previous_expired & (F.col(VALID_UNTIL) > F.col(VALID_FROM))
        day_before_next = F.date_sub(F.lead(VALID_FROM).over(window), 1)
        effective = (
            self._timeline(live, staged)
            .withColumn(
                "_had_ended", F.lag(VALID_UNTIL).over(window) < F.col(VALID_FROM)
            )
            .withColumn("_starts", F.col("_changed") | is_reactivated)
            .filter(F.col("_starts") | ~previous_expired)
            .withColumn(VALID_UNTIL, F.least(VALID_UNTIL, day_before_next))
        )
        return self._fold_runs(effective).drop("_changed", "_had_ended")

    def is_settled(self) -> Column:
        return F.lead(VALID_FROM).over(self._in_order()).isNotNull()


def detect_changes(current: DataFrame, staged: DataFrame, strategy: Scd2) -> DataFrame:
    """Preview one day's merge against ``current``, which has one row per key.

    Returns each staged key, its ``change_kind`` (NEW, CHANGED or UNCHANGED) and, if it changed, the
    comma-separated ``changed_columns``.
    """
    tracked_cols = strategy.tracked(staged)
    stored = current.select(*strategy.key, F.struct(*tracked_cols).alias("_stored"))
    compared = (
        staged.select(*strategy.key, *tracked_cols)
        .dropDuplicates(strategy.key)
        .join(stored, [*strategy.key], "left")
    )

    is_new = F.col("_stored").isNull()
    changed_names = (
        F.when(~F.col(name).eqNullSafe(F.col("_stored")[name]), name)
        for name in tracked_cols
    )
    changed_columns = F.when(
        ~is_new, F.nullif(F.concat_ws(",", *changed_names), F.lit(""))
    )
    change_kind = (
        F.when(is_new, "NEW")
        .when(F.col("changed_columns").isNull(), "UNCHANGED")
        .otherwise("CHANGED")
    )
    return compared.withColumn("changed_columns", changed_columns).select(
        *strategy.key, change_kind.alias("change_kind"), "changed_columns"
    )


def compute_version_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``action`` and full row of each version that differs in any column, matched on key and ``valid_from``.

    INSERT and UPDATE rows hold the values from ``after``, and DELETE rows the values from ``before``.
    """
    join_keys = [*key, VALID_FROM]
    row_struct = F.struct(*after.columns)
    old, new = F.col("_old"), F.col("_new")
    action = (
        F.when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    )
    return (
        before.select(*join_keys, row_struct.alias("_old"))
        .join(after.select(*join_keys, row_struct.alias("_new")), join_keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(action.alias("action"), F.coalesce(new, old).alias("_version"))
        .select("action", "_version.*")
    )


def apply_changes(
    history: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the output of :func:`compute_version_changes` to a history. This operation is idempotent."""
    unchanged = history.join(changes, [*key, VALID_FROM], "left_anti").select(
        history.columns
    )
    return unchanged.unionByName(
        changes.filter(F.col("action") != "DELETE").drop("action")
    )


def diff_history(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the versions whose validity period differs between two snapshots of a history.

    The result has the key, ``valid_from``, the ``action`` (INSERT, UPDATE or DELETE) that turns ``before``
    into ``after``, and the version's ``old_valid_until`` and ``new_valid_until``.
    """
    join_keys = [*key, VALID_FROM]
    old_end = F.col("old_valid_until")
    new_end = F.col("new_valid_until")
    action = (
        F.when(old_end.isNull(), "INSERT")
        .when(new_end.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return (
        before.select(*join_keys, F.col(VALID_UNTIL).alias("old_valid_until"))
        .join(
            after.select(*join_keys, F.col(VALID_UNTIL).alias("new_valid_until")),
            join_keys,
            "full",
        )
        .filter(~old_end.eqNullSafe(new_end))
        .select(*join_keys, action.alias("action"), old_end, new_end)
    )
