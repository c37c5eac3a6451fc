"""Predict which current loans will go into arrears within a month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import VERY_HIGH_RISK_CODES
from tallyhouse.functions.money import coalesce_zero, safe_divide
from tallyhouse.models.month_ahead import MonthAheadModel
from tallyhouse.operators.extracts import deduplicate_extracts
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources import Sources


def is_behind() -> Column:
    """Return whether any principal is past due. Never null."""
    return coalesce_zero("principal_past_due") > 0


def loan_features(sources: Sources, days: Sequence[date]) -> DataFrame:
    """Build borrower risk, loan size, age and repayment features for loans not in arrears on ``days``."""
    extracts = sources.on_days(days)
    loans = enriched = deduplicate_extracts(
        extracts["loans"].filter(~is_behind()), "loan_id"
    )
    for table, join_key, column in (
        ("crm_customers", "customer_id", "risk_category"),
        ("bank_accounts", "account_id", "opening_date"),
    ):
        lookup = extracts[table].select(join_key, "extract_date", column).distinct()
        enriched = lookup_join(
            enriched,
            lookup,
            [join_key, "extract_date"],
            row_id="loan_id",
            sample_from=loans,
        )

    risk = F.col("risk_category")
    repaid_ratio = safe_divide(F.col("principal_paid"), F.col("loan_amount"))
    years_open = F.abs(F.datediff("extract_date", "opening_date")) / 365
    return enriched.select(
        "loan_id",
        "extract_date",
        (risk == "LOW").alias("low_risk"),
        (risk == "MEDIUM").alias("medium_risk"),
        (risk == "HIGH").alias("high_risk"),
        risk.isin(*VERY_HIGH_RISK_CODES).alias("very_high_risk"),
        F.when(repaid_ratio > 0, F.least(repaid_ratio, F.lit(1.0))).alias(
            "repaid_share"
        ),
        F.col("next_payment_date").isNull().alias("nothing_due"),
        F.log1p(F.abs("loan_amount")).alias("size"),
        (1 / (1 + years_open)).alias("newness"),
    )


LOAN_ARREARS = MonthAheadModel(
    "loan_arrears_model", "loans", "loan_id", "fell_behind", is_behind, loan_features
)
