"""History rules for sources that replay or delete rows, flag their edits, or have no reliable key."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import OPEN_END_DATE
from tallyhouse.operators.extracts import build_extract_calendar
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.scd2 import (
    VALID_FROM,
    VALID_UNTIL,
    LoadDays,
    Scd2,
    valid_until_from_end_date,
    is_open,
)
from tallyhouse.operators.skew import (
    distinct_semi_join,
    lookup_join,
    deduplicate_if_skewed,
)
from tallyhouse.sinks.scratch import Scratch


class ReplayTolerantScd2(Scd2):
    """Ignores a staged row that is no newer than its key's open version.

    With extracts arriving oldest first, such a row has been merged before. So an extract may come in
    parts, and any part may come again.
    """

    def _line_up(self, live: DataFrame | None, staged: DataFrame) -> DataFrame:
        is_stored = F.col("_is_stored")
        day = F.col(VALID_FROM)
        open_since = F.max(F.when(is_stored, day)).over(Window.partitionBy(*self.key))
        counts = is_stored | F.coalesce(day > open_since, F.lit(True))
        return (
            super()
            ._line_up(live, staged)
            .withColumn("_counts", counts)
            .filter("_counts")
            .drop("_counts")
        )


class DeletionAwareScd2(Scd2):
    """Also ends the open version of a key that an extract lacks.

    ``end_reason`` says whether a version was CHANGED or DELETED. A key that returns gets a new
    version even with its old values, which leaves a gap.
    """

    def merge(
        self, live: DataFrame | None, staged: DataFrame, load: LoadDays
    ) -> DataFrame:
        in_order = self._in_order()
        calendar = build_extract_calendar(staged.sparkSession, load.days)
        timeline = self._timeline(
            None if live is None else live.drop("end_reason"), staged
        )
        columns = [column for column in timeline.columns if column != "_changed"]

        # A row is due again in the next extract; a stored version, in the first one of this load.
        is_stored = F.col("extract_date").isNull()
        due = F.when(is_stored, F.lit(min(load.days, default=None))).otherwise(
            F.col("next_extract_date")
        )
        end_reason = F.when(
            ~F.lead(VALID_FROM).over(in_order).eqNullSafe(due), "DELETED"
        ).when(F.lead("_changed").over(in_order), "CHANGED")
        sightings = timeline.join(
            calendar, F.col(VALID_FROM) == F.col("extract_date"), "left"
        ).withColumns(
            {
                "end_reason": end_reason,
                VALID_UNTIL: valid_until_from_end_date(F.date_sub(due, 1)),
            }
        )

        follows_an_end = F.lag("end_reason").over(in_order).isNotNull()
        marked = sightings.withColumn("_starts", F.col("_changed") | follows_an_end)
        return self._fold_runs(marked).select(*columns, "end_reason")


@dataclass(frozen=True)
class IncrementalScd2(Scd2):
    """Trusts the source's edit date, the staged column ``edited_on``.

    A known key's row is compared only if that date is null, or is on or after the previous
    extract day. An edit that does not move the date goes unseen until a later one does.
    """

    edited_on: str = field(kw_only=True)

    def merge(
        self, live: DataFrame | None, staged: DataFrame, load: LoadDays
    ) -> DataFrame:
        marks = list(zip(load.days, [load.previous, *load.days], strict=False))
        mark_of_day = create_local_df(
            staged.sparkSession, marks, f"{VALID_FROM} date, _mark date"
        )
        marked = staged.join(F.broadcast(mark_of_day), VALID_FROM)
        is_edited = F.coalesce(F.col(self.edited_on) >= F.col("_mark"), F.lit(True))

        arrivals = staged.groupBy(*self.key).agg(F.min(VALID_FROM).alias(VALID_FROM))
        if live is not None:
            # Once stored, the few new keys are known to be few, and unedited rows need no shuffle.
            arrivals = Scratch(staged.sparkSession, "arrivals").keep(
                arrivals.join(live, [*self.key], "left_anti")
            )
        unedited_arrivals = distinct_semi_join(marked.filter(~is_edited), arrivals)

        captured = deduplicate_if_skewed(
            marked.filter(is_edited), self.key
        ).unionByName(unedited_arrivals)
        plain = Scd2(self.key, self.untracked, has_copies=False)
        return plain.merge(live, captured.select(staged.drop(self.edited_on).columns))


class UncheckedKeyScd2(Scd2):
    """For a natural key that may be null or shared, such as a tax number.

    An open version ends if any staged row with its key differs from it. Then every staged row whose
    key has no open version left is inserted. So a key may have several open versions, and a null
    key, which matches nothing, is inserted on every load. The first ``untracked`` column must tell
    the rows of one key apart.

    Versions are compared with one summary per key, never with each staged row of that key.
    """

    def merge(
        self, live: DataFrame | None, staged: DataFrame, load: LoadDays = LoadDays()
    ) -> DataFrame:
        key, day = [*self.key], "_day"
        staged = staged.withColumn(VALID_UNTIL, F.lit(OPEN_END_DATE))
        values = F.struct(*self.tracked(staged))
        delivered = staged.withColumn(day, F.unix_date(VALID_FROM))
        # The open versions act as one more extract, on a day before all others.
        stored = None if live is None else live.withColumn(day, F.lit(-(2**31)))

        sightings = (
            union_all([delivered, stored])
            .dropna(subset=key)
            .select(*key, day, values.alias("_values"))
        )
        candidates = union_all([delivered.distinct(), stored])
        judged = lookup_join(
            candidates, self._outlook(sightings), [*key, day], row_id=self.untracked[0]
        )
        survives_next_day = values == F.col("_next_values")
        ended = F.when(survives_next_day, F.col("_next_break")).otherwise(
            F.col("_next_day")
        )
        return (
            judged.filter(~F.col("_already_open").eqNullSafe(True))
            .withColumn(
                VALID_UNTIL, valid_until_from_end_date(F.date_from_unix_date(ended - 1))
            )
            .select(staged.columns)
        )

    def is_settled(self) -> Column:
        return ~is_open() | self._has_null_key()

    def _outlook(self, sightings: DataFrame) -> DataFrame:
        """Per key and day: whether its rows are already open, and when versions of it will end.

        After any day, a key's open versions hold exactly the values staged that day. A version
        therefore lasts for as long as all rows of its key agree with it.
        """
        key = [*self.key]
        same_values = Window.partitionBy(*key, "_values").orderBy("_day")
        days = (
            sightings.distinct()
            .withColumn("_last_seen", F.lag("_day").over(same_values))
            .groupBy(*key, "_day")
            .agg(
                F.when(F.count("*") == 1, F.max("_values")).alias("_agreed"),
                F.max("_last_seen").alias("_last_seen"),
            )
        )

        backwards = Window.partitionBy(*key).orderBy(F.desc("_day"))
        agreed = F.col("_agreed")
        neighbours = days.withColumns(
            {
                "_already_open": agreed.isNotNull()
                & (F.col("_last_seen") == F.lead("_day").over(backwards)),
                "_continues": agreed == F.lead(agreed).over(backwards),
                "_next_day": F.lag("_day").over(backwards),
                "_next_values": F.lag(agreed).over(backwards),
            }
        )
        break_day = F.when(~F.col("_continues").eqNullSafe(True), F.col("_day"))
        next_break = F.min(break_day).over(
            backwards.rowsBetween(Window.unboundedPreceding, -2)
        )
        return neighbours.select(
            *key,
            "_day",
            "_already_open",
            "_next_day",
            "_next_values",
            next_break.alias("_next_break"),
        )


@dataclass(frozen=True)
class SurrogateKeyScd2(Scd2):
    """Numbers versions without gaps, by ``valid_from`` and then ``key_order``, in column ``surrogate``.

    A load continues from the highest stored number and never renumbers. Also adds ``version_nr``,
    ``previous_key`` and ``is_current``.
    """

    surrogate: str = field(kw_only=True)
    key_order: tuple[str, ...] = field(kw_only=True)

    def merge(
        self, live: DataFrame | None, staged: DataFrame, load: LoadDays
    ) -> DataFrame:
        added_columns = [self.surrogate, "version_nr", "previous_key", "is_current"]
        versions = super().merge(
            None if live is None else live.drop(*added_columns), staged, load
        )
        new_versions = versions.filter(F.col(VALID_FROM).isin(list(load.days)))

        # The highest number belongs to a newest version, which is open and so is live.
        highest = None if live is None else live.agg(F.max(self.surrogate)).first()[0]
        numbered = add_row_numbers(
            new_versions,
            [VALID_FROM, *self.key_order],
            self.surrogate,
            (highest or 0) + 1,
        )
        unlinked = numbered.withColumns(
            {
                "version_nr": F.lit(1),
                "previous_key": F.lit(None).cast("bigint"),
                "is_current": is_open(),
            }
        )

        in_order = self._in_order()
        linked = union_all([unlinked, live]).withColumns(
            {
                "version_nr": F.first("version_nr").over(in_order)
                + F.row_number().over(in_order)
                - 1,
                "previous_key": F.coalesce(
                    F.lag(self.surrogate).over(in_order), "previous_key"
                ),
            }
        )
        return self._end_superseded(linked).withColumn("is_current", is_open())
