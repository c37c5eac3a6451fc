"""Forecast each branch's daily payment count from a linear trend and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.plans.facts import get_booked_payments

_DAYS_PER_WEEK = 7
_EPSILON = 1e-9


def forecast_payment_counts(
    payments: DataFrame, first_day: date, last_day: date, days_ahead: int = 14
) -> DataFrame:
    """Forecast daily counts per branch after ``last_day`` by least squares, with weekday intercepts and one slope.

    All branches are fitted over the same date range, so the solution is a weighted sum of daily counts
    with precomputed weights. This takes a single aggregation, with no need to zero-fill missing days.
    """
    num_days = (last_day - first_day).days + 1
    if num_days <= _DAYS_PER_WEEK:
        raise ValueError(
            "A slope can be told from the weekday levels only with more than a week of days"
        )
    days_by_weekday = [
        range(offset, num_days, _DAYS_PER_WEEK) for offset in range(_DAYS_PER_WEEK)
    ]
    mean_day_indices = [sum(days) / len(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (i - mean_day_indices[i % _DAYS_PER_WEEK]) ** 2 for i in range(num_days)
    )

    day_index = F.datediff("day", F.lit(first_day))
    weekday = F.pmod(day_index, F.lit(_DAYS_PER_WEEK))
    centred_day = day_index - F.lit(mean_day_indices)[weekday]

    in_scope = F.col("branch_id").isNotNull() & F.col("transaction_date").between(
        first_day, last_day
    )
    coefficients = (
        get_booked_payments(payments.filter(in_scope))
        .withColumnRenamed("transaction_date", "day")
        .groupBy("branch_id")
        .agg(
            F.array(
                *(
                    F.count_if(weekday == i) / len(days)
                    for i, days in enumerate(days_by_weekday)
                )
            ).alias("means"),
            (F.sum(centred_day) / sum_of_squares).alias("slope"),
        )
    )

    forecast_dates = F.sequence(
        F.lit(last_day + timedelta(days=1)),
        F.lit(last_day + timedelta(days=days_ahead)),
    )
    prediction = F.col("means")[weekday] + F.col("slope") * centred_day
    return coefficients.withColumn("day", F.explode(forecast_dates)).select(
        "branch_id",
        date_key("day").alias("date_id"),
        F.when(F.abs(prediction) <= _EPSILON, 0.0)
        .otherwise(prediction)
        .alias("forecast"),
    )
