"""An accumulating snapshot: one row per loan, with its milestones and its latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all


def apply_loan_extracts(lifecycles: DataFrame | None, loans: DataFrame) -> DataFrame:
    """Upsert loan lifecycles from any number of extracts.

    Every aggregate is a minimum or a maximum, so the merge is idempotent and independent of extract order.
    """
    extract_date = F.col("extract_date")
    updates = loans.select(
        "loan_id",
        "account_id",
        extract_date.alias("first_seen"),
        extract_date.alias("last_seen"),
        F.when(F.col("principal_past_due") > 0, extract_date).alias("first_past_due"),
        F.when(F.col("principal_paid") >= F.col("loan_amount"), extract_date).alias(
            "first_repaid"
        ),
        F.col("principal_past_due").alias("worst_past_due"),
        "principal_paid",
    )
    return (
        union_all([updates, lifecycles])
        .groupBy("loan_id")
        .agg(
            F.max_by("account_id", "last_seen").alias("account_id"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("first_past_due").alias("first_past_due"),
            F.min("first_repaid").alias("first_repaid"),
            F.max("worst_past_due").alias("worst_past_due"),
            F.max_by("principal_paid", "last_seen").alias("principal_paid"),
        )
    )
