"""Entry points that run each model on a source directory. Artifacts are written under the checkpoint directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.anomalies import compute_anomaly_scores
from tallyhouse.models.arrears import LOAN_ARREARS
from tallyhouse.models.closure import ACCOUNT_CLOSURE
from tallyhouse.models.forecast import forecast_payment_counts
from tallyhouse.models.month_ahead import SCORES
from tallyhouse.models.segments import segment_customers
from tallyhouse.sinks import Warehouse
from tallyhouse.sources import Sources

SCORING_DAY = date(2025, 3, 1)


def loan_arrears_model(
    spark: SparkSession, source_dir: str, day: date = SCORING_DAY
) -> DataFrame:
    """Return each current loan's probability of going into arrears within a month, and the actual outcome."""
    return LOAN_ARREARS.run(
        Sources(spark, source_dir), Warehouse.throwaway(spark), day
    ).read(SCORES)


def account_closure_model(
    spark: SparkSession, source_dir: str, day: date = SCORING_DAY
) -> DataFrame:
    """Return each open account's probability of getting a closing date within a month, and the actual outcome."""
    return ACCOUNT_CLOSURE.run(
        Sources(spark, source_dir), Warehouse.throwaway(spark), day
    ).read(SCORES)


def customer_segments(
    spark: SparkSession, source_dir: str, day: date = date(2025, 4, 1)
) -> DataFrame:
    """Cluster customers into five segments by payment frequency, payment size and account balances."""
    return segment_customers(
        Sources(spark, source_dir), Warehouse.throwaway(spark), day
    )


def payment_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Forecast each branch's daily payment count for the 14 days after ``last_day``."""
    return forecast_payment_counts(
        Sources(spark, source_dir)["payments"], first_day, last_day
    )


def payment_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score how anomalous each completed payment is for its customer, and report the main reason."""
    return compute_anomaly_scores(
        *Sources(spark, source_dir).read("payments", "crm_customers", "partner_banks")
    )
