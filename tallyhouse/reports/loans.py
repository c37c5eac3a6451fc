"""Reports on loan ``snapshots``: one row per loan and extract date, enriched with account attributes.

Snapshots come from the sources via ``join_loans_to_accounts``, or from the stored fact table via ``StarSchema``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import coalesce_zero, safe_divide, total
from tallyhouse.operators.extracts import count_transitions


def arrears_by_officer(snapshots: DataFrame) -> DataFrame:
    """Aggregate outstanding principal and arrears by snapshot date, loan officer and currency."""
    outstanding_principal = coalesce_zero("loan_amount") - coalesce_zero(
        "principal_paid"
    )
    in_arrears = (F.col("principal_past_due") > 0) | (F.col("interest_past_due") > 0)
    return (
        snapshots.groupBy(
            date_key("extract_date").alias("date_id"), "loan_officer_id", "currency_id"
        )
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if(in_arrears).alias("arrears_count"),
            total(outstanding_principal).alias("outstanding"),
            total(outstanding_principal, where=in_arrears).alias("at_risk"),
            total(
                coalesce_zero("principal_past_due") + coalesce_zero("interest_past_due")
            ).alias("past_due"),
        )
        .withColumn(
            "at_risk_share", safe_divide(F.col("at_risk"), F.col("outstanding"))
        )
    )


def vintage_analysis(snapshots: DataFrame) -> DataFrame:
    """Aggregate repayments and arrears by snapshot date, vintage (account opening quarter) and currency."""
    return (
        snapshots.filter(F.col("opening_date") <= F.col("extract_date"))
        .groupBy(
            date_key("extract_date").alias("date_id"),
            F.year("opening_date").alias("vintage_year"),
            F.quarter("opening_date").alias("vintage_quarter"),
            "currency_id",
        )
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if(F.col("principal_past_due") > 0).alias("arrears_count"),
            total("loan_amount").alias("initial_amount"),
            total("principal_paid").alias("principal_paid"),
            total("principal_past_due").alias("principal_past_due"),
        )
        .withColumn(
            "repaid_share",
            safe_divide(F.col("principal_paid"), F.col("initial_amount")),
        )
    )


def arrears_band() -> Column:
    """Bucket a loan by how many days its oldest unpaid instalment is past due on the extract date."""
    days_overdue = F.datediff("extract_date", "next_payment_date")
    return (
        F.when(coalesce_zero("principal_past_due") <= 0, "CURRENT")
        .when(days_overdue.isNull(), "UNDATED")
        .when(days_overdue <= 30, "UP_TO_30")
        .when(days_overdue <= 60, "UP_TO_60")
        .when(days_overdue <= 90, "UP_TO_90")
        .otherwise("OVER_90")
    )


def roll_rates(loans: DataFrame) -> DataFrame:
    """Compute transition counts and roll rates between arrears bands across consecutive extracts.

    Loans missing from the next extract are reported as GONE. The input may contain duplicates.
    """
    from_state_total = F.sum("key_count").over(
        Window.partitionBy("from_date", "from_state")
    )
    return count_transitions(loans, "loan_id", arrears_band()).select(
        "from_date",
        "to_date",
        F.col("from_state").alias("from_band"),
        F.coalesce("to_state", F.lit("GONE")).alias("to_band"),
        F.col("key_count").alias("loan_count"),
        safe_divide(F.col("key_count"), from_state_total).alias("roll_rate"),
    )


def repayment_flows(snapshots: DataFrame) -> DataFrame:
    """Compute principal and interest collected between snapshots as deltas of the cumulative amounts paid."""
    loan_window = Window.partitionBy("loan_id").orderBy("extract_date")
    deltas = snapshots.withColumns(
        {
            "principal": F.col("principal_paid")
            - F.lag("principal_paid").over(loan_window),
            "interest": F.col("interest_paid")
            - F.lag("interest_paid").over(loan_window),
            "has_earlier": F.row_number().over(loan_window) > 1,
        }
    )
    return (
        deltas.filter("has_earlier")
        .groupBy(date_key("extract_date").alias("date_id"), "branch_id", "currency_id")
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if(F.col("principal") > 0).alias("paying_count"),
            total("principal").alias("principal_collected"),
            total("interest").alias("interest_collected"),
        )
    )
