"""Infer dimension members for early-arriving facts, so that dimension joins do not drop those rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key_to_date
from tallyhouse.jobs.facts import DAILY_LOADS
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.scd2 import VALID_FROM, VALID_UNTIL, valid_until_from_end_date
from tallyhouse.plans.dimensions import Dimension
from tallyhouse.plans.placeholders import (
    DIMENSION_BY_FOREIGN_KEY,
    get_first_arrival_dates,
    count_key_references,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.releases import Draft, Release
from tallyhouse.sinks.run_log import SUCCESS, LogEntry
from tallyhouse.sinks.scratch import Scratch
from tallyhouse.sinks.warehouse import Warehouse, placeholder_table_name

PROCESS_NAME = "inferred_dimension_members"

_MEMBER_KEY = ["dimension", "member_id"]


def infer_members(warehouse: Warehouse) -> Release:
    """Add a placeholder with null attributes for each key that a fact references before its first real version.

    The placeholder is valid from the first reference until the day before that version. A later load that
    contains the key expires it. Real versions and facts are not rewritten, and nothing is published if the
    stored placeholders are up to date.
    """
    release = warehouse.dimensions.latest()
    with warehouse.run_log.recording_failure(PROCESS_NAME), Scratch(
        warehouse.spark, "early-keys"
    ) as scratch:
        inferred_df, count = scratch.keep_counted(
            _find_early_arriving_keys(warehouse, release)
        )
        stored_df = read_placeholders(release)
        if (
            stored_df is None
            or stored_df.count() != count
            or not inferred_df.exceptAll(stored_df).isEmpty()
        ):
            with Draft.amending(release) as draft:
                writes = (
                    partial(_write, draft, dimension, inferred_df)
                    for dimension in DIMENSION_BY_FOREIGN_KEY.values()
                )
                run_concurrently(warehouse.spark, writes)
                release = draft.publish(**release.notes)
        warehouse.run_log.record(
            LogEntry(PROCESS_NAME, SUCCESS, count, f"{count} members are inferred")
        )
    return release


def read_placeholders(release: Release) -> DataFrame | None:
    """Return all placeholders with their early-arriving ``fact_rows`` counts, or None if inference never ran."""
    placeholder_dfs = [
        _select_member_keys(
            release.read(placeholder_table_name(dimension.name)), dimension
        )
        for dimension in DIMENSION_BY_FOREIGN_KEY.values()
        if placeholder_table_name(dimension.name) in release.tables
    ]
    return union_all(placeholder_dfs) if placeholder_dfs else None


def _find_early_arriving_keys(warehouse: Warehouse, release: Release) -> DataFrame:
    # Pre-aggregate by key and day so that hot keys do not skew the join.
    references_df = union_all(
        count_key_references(warehouse.fact(load.fact).read()) for load in DAILY_LOADS
    )
    arrivals_df = union_all(
        _select_member_keys(
            get_first_arrival_dates(release.read(dimension.name), *dimension.rule.key),
            dimension,
        )
        for dimension in DIMENSION_BY_FOREIGN_KEY.values()
    )
    fact_date = date_key_to_date("date_id")
    arrival_date = F.col("delivered")
    return (
        references_df.join(arrivals_df, _MEMBER_KEY, "left")
        .filter(arrival_date.isNull() | (fact_date < arrival_date))
        .groupBy(_MEMBER_KEY)
        .agg(
            F.min(fact_date).alias(VALID_FROM),
            valid_until_from_end_date(F.date_sub(F.min(arrival_date), 1)).alias(
                VALID_UNTIL
            ),
            F.sum("fact_rows").alias("fact_rows"),
        )
    )


def _select_member_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
    members_df = df.withColumnRenamed(*dimension.rule.key, "member_id")
    return members_df.select(F.lit(dimension.name).alias("dimension"), "*")


def _write(draft: Draft, dimension: Dimension, needed: DataFrame) -> None:
    members_df = needed.filter(F.col("dimension") == dimension.name).drop("dimension")
    draft.write(
        placeholder_table_name(dimension.name),
        members_df.withColumnRenamed("member_id", *dimension.rule.key),
    )
