"""Nightly job outcomes derived from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.gaps import fill_missing_days
from tallyhouse.sinks.run_log import END, FAILED, SUCCESS


def summarize_nightly_runs(run_log: DataFrame) -> DataFrame:
    """Classify each job as OK, REPEATED, UNFINISHED or MISSING for every day in the log's date range."""
    dated_log = run_log.withColumn("run_date", F.col("execution_date").cast("date"))
    is_finished = F.col("status").isin(SUCCESS, END)
    daily_counts = (
        dated_log.distinct()
        .groupBy("process_name", "run_date")
        .agg(
            F.count_if(is_finished).alias("finished_count"),
            F.count_if(F.col("status") == FAILED).alias("failed_count"),
            F.sum(F.when(is_finished, F.col("records_processed"))).alias("records"),
        )
    )

    finished_count = F.col("finished_count")
    outcome = (
        F.when(finished_count.isNull(), "MISSING")
        .when(finished_count == 0, "UNFINISHED")
        .when(finished_count == 1, "OK")
        .otherwise("REPEATED")
    )
    return (
        fill_missing_days(daily_counts, "process_name", "run_date", span=dated_log)
        .withColumn("outcome", outcome)
        .fillna(0)
    )
