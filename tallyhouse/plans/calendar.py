"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

_LONG_NAME_WIDTH = len("September")


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start`` to ``end``, inclusive.

    Sunday is day 1 of the week, and full month and day names are right-padded with spaces to a fixed width.
    """
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
    day = F.col("date")
    return days.select(
        date_key(day).alias("date_id"),
        day,
        F.year(day).alias("year"),
        F.month(day).alias("monnr"),
        F.date_format(day, "MMM").alias("monnmshort"),
        F.rpad(F.date_format(day, "MMMM"), _LONG_NAME_WIDTH, " ").alias("monnmlng"),
        F.dayofweek(day).alias("dayofwknr"),
        F.date_format(day, "EEE").alias("dayofwkshrt"),
        F.rpad(F.date_format(day, "EEEE"), _LONG_NAME_WIDTH, " ").alias("dayofwklng"),
        F.quarter(day).alias("quarternr"),
        F.date_format(day, "QQQ").alias("quartertxt"),
        (day == F.last_day(day)).cast("int").alias("iseom"),
    )
