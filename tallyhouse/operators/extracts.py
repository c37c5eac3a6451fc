"""Operators for tables that hold one full snapshot of their source per ``extract_date``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.operators.skew import deduplicate_if_skewed


def deduplicate_extracts(extracts: DataFrame, key: str) -> DataFrame:
    """Keep one row per key and extract. Duplicates are dropped both before and after the shuffle."""
    return extracts.dropDuplicates([key, "extract_date"])


def get_extract(extracts: DataFrame, day: date) -> DataFrame:
    """Return the rows extracted on ``day``."""
    return extracts.filter(F.col("extract_date") == day)


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the rows of the table's most recent extract."""
    return extracts.filter(
        F.col("extract_date") == extracts.agg(F.max("extract_date")).scalar()
    )


def get_latest_records(extracts: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record for each key by ``extract_date``, including keys missing from later extracts.

    Spark applies the rank limit before the shuffle, so each task shuffles one row per key.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(F.desc("extract_date"))
    ranked = extracts.withColumn("_age", F.row_number().over(latest_first_window))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def extract_days(*tables: DataFrame) -> list[date]:
    """Collect the distinct extract dates across the tables in ascending order, one value per load day."""
    days = (
        union_all(table.select("extract_date") for table in tables).dropna().distinct()
    )
    return sorted(day for (day,) in days.collect())


def build_extract_calendar(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    """Build a calendar of ``extract_date``, ``extract_nr`` and ``next_extract_date`` from ascending ``days``.

    The result has a broadcast hint because it holds at most one row per calendar day.
    """
    rows = [
        (day, extract_nr, days[extract_nr] if extract_nr < len(days) else None)
        for extract_nr, day in enumerate(days, 1)
    ]
    schema = "extract_date date, extract_nr int, next_extract_date date"
    return F.broadcast(create_local_df(spark, rows, schema))


def with_extract_calendar(df: DataFrame, extracts: DataFrame) -> DataFrame:
    """Add ``extract_nr`` and ``next_extract_date`` to a DataFrame derived from ``extracts``."""
    return df.join(
        build_extract_calendar(df.sparkSession, extract_days(extracts)), "extract_date"
    )


def count_transitions(extracts: DataFrame, key: str, state: Column) -> DataFrame:
    """Count keys per state transition between consecutive extracts.

    Returns ``from_date``, ``to_date``, ``from_state``, ``to_state`` and ``key_count``. ``state``
    must never be null: a null ``to_state`` means that the key is missing from the next extract.
    """
    states = deduplicate_if_skewed(
        extracts.select(key, "extract_date", state.alias("from_state")), [key]
    )
    window = Window.partitionBy(key).orderBy("extract_date")
    transitions = states.withColumns(
        {
            "seen_again": F.lead("extract_date").over(window),
            "state_then": F.lead("from_state").over(window),
        }
    )
    is_last_in_extract = ~F.col("seen_again").eqNullSafe(F.col("extract_date"))
    in_next_extract = F.col("seen_again") == F.col("next_extract_date")
    return (
        with_extract_calendar(transitions, extracts)
        .filter(is_last_in_extract & F.col("next_extract_date").isNotNull())
        .groupBy(
            F.col("extract_date").alias("from_date"),
            F.col("next_extract_date").alias("to_date"),
            "from_state",
            F.when(in_next_extract, F.col("state_then")).alias("to_state"),
        )
        .agg(F.count("*").alias("key_count"))
    )
