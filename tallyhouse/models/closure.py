"""Predict which open accounts will be assigned a closing date within a month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.month_ahead import MonthAheadModel
from tallyhouse.operators.extracts import extract_days, deduplicate_extracts
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.facts import ACCOUNT_SNAPSHOT_KEY, is_completed
from tallyhouse.sinks.scratch import Scratch
from tallyhouse.sources import Sources

ACTIVITY_DAYS = 28
SMALL_BALANCE = 100


def has_closing_date() -> Column:
    """Return whether the account has a closing date, including a future one."""
    return F.col("closing_date").isNotNull()


def aggregate_recent_payments(payments: DataFrame, days: Sequence[date]) -> DataFrame:
    """Count each account's completed payments posted in the ``ACTIVITY_DAYS`` before each of ``days``."""
    date_pairs = [
        (day - timedelta(days=lag), day)
        for day in days
        for lag in range(1, ACTIVITY_DAYS + 1)
    ]
    lookback_calendar = create_local_df(
        payments.sparkSession, date_pairs, "posted_on date, extract_date date"
    )
    posted_dates = [posted for posted, _ in date_pairs] or [date.min]
    start, end = (
        F.lit(day).cast("timestamp_ntz")
        for day in (min(posted_dates), max(posted_dates) + timedelta(days=1))
    )
    return (
        payments.filter(
            is_completed() & (F.col("posted_at") >= start) & (F.col("posted_at") < end)
        )
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id", F.col("posted_at").cast("date").alias("posted_on"))
        .agg(F.count_distinct("payment_id").alias("payments"))
        .join(F.broadcast(lookback_calendar), "posted_on")
        .groupBy(*ACCOUNT_SNAPSHOT_KEY)
        .agg(F.sum("payments").alias("payments"))
    )


def account_features(sources: Sources, days: Sequence[date]) -> DataFrame:
    """Build account type, balance and recent activity features for accounts with no closing date on ``days``."""
    accounts = deduplicate_extracts(
        sources.on_days(days)["bank_accounts"].filter(~has_closing_date()), "account_id"
    )
    recent_payments = Scratch(sources.spark, "activity").keep(
        aggregate_recent_payments(sources["payments"], days)
    )
    with_activity = accounts.join(recent_payments, [*ACCOUNT_SNAPSHOT_KEY], "left")
    enriched = lookup_join(
        with_activity,
        sources["account_types"],
        ["account_type_id"],
        row_id="account_id",
        sample_from=accounts,
    )

    # If the lookback window has no payment data at all, missing payments don't imply an idle account.
    dates_with_data = extract_days(recent_payments)
    is_idle = F.col("payments").isNull() & F.col("extract_date").isin(dates_with_data)
    category = F.col("type_category")
    return enriched.select(
        *ACCOUNT_SNAPSHOT_KEY,
        *(
            (category == name).alias(f"is_{name.lower()}")
            for name in ("CURRENT", "CARD", "DEPOSIT", "LOAN")
        ),
        (
            SMALL_BALANCE / (SMALL_BALANCE + F.abs("current_balance").cast("double"))
        ).alias("emptiness"),
        F.log1p("payments").alias("activity"),
        F.col("payments").isNotNull().alias("is_active"),
        is_idle.alias("is_idle"),
        (is_idle & category.isin("CURRENT", "CARD")).alias("is_idle_payment_account"),
    )


ACCOUNT_CLOSURE = MonthAheadModel(
    "account_closure_model",
    "bank_accounts",
    "account_id",
    "closed",
    has_closing_date,
    account_features,
)
