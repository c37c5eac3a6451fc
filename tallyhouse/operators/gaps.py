"""Gap filling for sparse daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(df: DataFrame, key: str, day: str, span: DataFrame) -> DataFrame:
    """Return one row per key for every date between the minimum and maximum ``day`` in ``span``.

    ``df`` must have at most one row per key and day, all within that range. Added rows are null in the
    other columns. Each row is exploded into the dates up to the next row, which avoids a cross join of
    keys and dates.
    """
    first_day = span.agg(F.min(day)).scalar()
    last_day = span.agg(F.max(day)).scalar()
    window = Window.partitionBy(key).orderBy(day)
    start = F.when(F.row_number().over(window) == 1, first_day).otherwise(F.col(day))
    stop = F.coalesce(F.date_sub(F.lead(day).over(window), 1), last_day)
    filled = df.withColumn("_days", F.sequence(start, stop)).withColumn(
        "_day", F.explode("_days")
    )

    is_original_row = F.col("_day") == F.col(day)
    measures = [column for column in df.columns if column not in (key, day)]
    return filled.select(
        key,
        F.col("_day").alias(day),
        *(
            F.when(is_original_row, F.col(measure)).alias(measure)
            for measure in measures
        ),
    )
