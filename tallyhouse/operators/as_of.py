"""Point-in-time (as-of) joins against SCD2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.scd2 import (
    VALID_FROM,
    VALID_UNTIL,
    Scd2,
    valid_until_from_end_date,
)
from tallyhouse.operators.skew import lookup_join


def build_versions(extracts: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Build SCD2 history for the given columns, with one version per change rather than per extract."""
    staged = extracts.select(key, *columns, F.col("extract_date").alias(VALID_FROM))
    return Scd2((key,)).merge(None, staged)


def build_contiguous_versions(
    history: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Select columns from a stored history and recompute ``valid_until`` to remove gaps and overlaps."""
    day_before_next = F.date_sub(
        F.lead(VALID_FROM).over(Window.partitionBy(key).orderBy(VALID_FROM)), 1
    )
    return history.select(
        key,
        *columns,
        VALID_FROM,
        valid_until_from_end_date(day_before_next).alias(VALID_UNTIL),
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    *,
    row_id: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the version of its key that is valid on the row's ``day``.

    The row count is preserved as long as a key's versions don't overlap. This is an
    equi-join on the key; see :func:`lookup_join` for ``row_id`` and ``sample_from``.
    """
    is_effective = F.col(day).between(F.col(VALID_FROM), F.col(VALID_UNTIL))
    joined = lookup_join(
        df,
        versions,
        [key],
        row_id=row_id,
        condition=is_effective,
        sample_from=sample_from,
    )
    return joined.drop(VALID_FROM, VALID_UNTIL)
