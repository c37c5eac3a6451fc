"""Row numbers, running totals and lags without sorting a whole group in one task.

Spark evaluates each window partition in a single task. These operators range-partition large groups
by their sort order, process each range independently, and then apply offsets from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sinks.scratch import Scratch


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers as ``output_col``, ascending by ``order_by``, which must be unique."""
    spark = df.sparkSession
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = _materialize_range_partitions(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )

    # Collect one row per shuffle partition. The generated IDs are consecutive within a partition.
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=first)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(
            partition_stats, starts, strict=False
        )
    ]
    return (
        indexed.join(
            F.broadcast(create_local_df(spark, offsets, "_range int, _shift bigint")),
            "_range",
        )
        .withColumn(output_col, F.col("_place") + F.col("_shift"))
        .drop("_range", "_place", "_shift")
    )


def with_running_totals_and_lags(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lags per key, ascending by ``order_by``, whose last column must be the row ID.

    ``totals`` maps output columns to non-null values, summed from the key's first row through the
    current one. ``previous`` maps output columns to the columns to lag by one row, giving null on
    the first row. Rows with the same ID are duplicates and are counted once. Non-skewed keys use
    one shuffle and a regular window; only hot keys are range-partitioned.
    """
    totals, previous = totals or {}, previous or {}
    columns = [*df.columns, *totals, *previous]
    hot_keys = HotKeys.find(df, keys)
    hot_rows, regular_rows = hot_keys.split(df) if hot_keys else (None, df)

    previous_id = F.lag(order_by[-1]).over(Window.partitionBy(*keys).orderBy(*order_by))
    deduplicated = regular_rows.withColumn(
        "_is_copy", previous_id.eqNullSafe(F.col(order_by[-1]))
    ).filter("NOT _is_copy")
    regular_result = _apply_windows(deduplicated, keys, order_by, totals, previous)
    if hot_rows is None:
        return regular_result.select(columns)
    hot_result = _apply_windows_by_range(
        hot_rows.distinct(), keys, order_by, totals, previous
    )
    return regular_result.select(columns).unionByName(hot_result.select(columns))


def _materialize_range_partitions(df: DataFrame) -> DataFrame:
    """Materialize each row's partition ID as ``_range``, since range bounds are resampled on every action."""
    scratch = Scratch(df.sparkSession, "ranges")
    return scratch.keep(df.withColumn("_range", F.spark_partition_id()))


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
        | {name: F.lag(column).over(window) for name, column in previous.items()}
        | {"_is_first": F.row_number().over(window) == 1}
    )


def _apply_windows_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, str],
) -> DataFrame:
    partitioned = _materialize_range_partitions(
        df.repartitionByRange(*keys, *order_by)
    ).withColumn("_key", F.struct(*keys))
    range_keys = ["_key", "_range"]

    range_aggregates = partitioned.groupBy(range_keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            F.max_by(column, F.struct(*order_by)).alias(name)
            for name, column in previous.items()
        ),
    )
    range_window = Window.partitionBy("_key").orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_struct = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in totals
        ),
        *(F.lag(name).over(range_window).alias(name) for name in previous),
    )
    carry_by_range = range_aggregates.select(*range_keys, carry_struct.alias("_carry"))

    carry = F.col("_carry")
    return (
        _apply_windows(partitioned, range_keys, order_by, totals, previous)
        .join(carry_by_range, range_keys)
        .withColumns(
            {name: F.col(name) + carry[name] for name in totals}
            | {
                name: F.when(F.col("_is_first"), carry[name]).otherwise(F.col(name))
                for name in previous
            }
        )
    )
