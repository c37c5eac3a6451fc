"""Approximate payment statistics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_month_key
from tallyhouse.functions.money import MONEY
from tallyhouse.plans.facts import get_booked_payments

CUSTOMER_SKETCH_BITS = 14
"""2**14 HyperLogLog registers: at most 16 kB, with a standard error of 0.8%."""

AMOUNT_SKETCH_SIZE = 8_192
"""The KLL parameter k; rank error is below 0.04% with 99% confidence."""

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_PARTITIONS_PER_MERGE = 256


def daily_customer_sketches(payments: DataFrame) -> DataFrame:
    """Return the exact payment count and a HyperLogLog sketch of customers per ``transaction_date`` and branch."""
    return (
        get_booked_payments(payments.dropna(subset=["customer_id", "branch_id"]))
        .groupBy("transaction_date", "branch_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customers"),
        )
    )


def monthly_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct paying customers per month and branch. Bank-wide totals have a null ``branch_id``."""
    return (
        sketches.withColumn("month_id", to_month_key("transaction_date"))
        .groupingSets(
            [["month_id", "branch_id"], ["month_id"]], "month_id", "branch_id"
        )
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )


def amount_percentiles(
    payments: DataFrame, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per channel and payment type, returning observed values without interpolation.

    The sketch stores integer cents because doubles would lose precision on the largest amounts.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    sketches = (
        get_booked_payments(payments.dropna(subset=["amount"]))
        .groupBy(
            "channel_id", F.col("payment_type_id").alias("pmnt_type_id"), _merge_group()
        )
        .agg(
            F.count("*").alias("payments"),
            F.kll_sketch_agg_bigint(cents, AMOUNT_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("channel_id", "pmnt_type_id")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.kll_merge_agg_bigint("sketch", AMOUNT_SKETCH_SIZE).alias("sketch"),
        )
    )
    percentile_columns = {
        name: (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)) * Decimal("0.01")
        ).cast(MONEY)
        for name, rank in percentiles.items()
    }
    return sketches.withColumns(percentile_columns).drop("sketch")


def frequent_counterparties(
    payments: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all counterparty accounts that receive at least ``min_share`` of payments.

    Accounts with a share below ``min_share - tolerance`` are never returned. The count error is at
    most ``tolerance / 2`` as a share of ``total_payments``, which is exact.
    """
    # A frequent-items sketch that tracks m items has a count error below 3.5 / m of its input size.
    max_items_tracked = F.lit(ceil(3.5 / (tolerance / 2)))
    top_k = F.lit(ceil(1 / (min_share - tolerance)))
    payments_with_counterparty = get_booked_payments(
        payments.filter(F.col("counterparty_account") != "")
    )

    partial_sketches = payments_with_counterparty.groupBy(_merge_group()).agg(
        F.count("*").alias("payments"),
        F.call_function(
            "approx_top_k_accumulate", F.col("counterparty_account"), max_items_tracked
        ).alias("sketch"),
    )
    # Without a grouping key, a task with no input rows would emit an empty sketch, which Spark cannot merge.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("payments").alias("total_payments"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_counterparties = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return merged_sketch.select(
        top_counterparties.alias("counterparty_account", "payment_count"),
        "total_payments",
    ).filter(
        F.col("payment_count") >= (min_share - tolerance / 2) * F.col("total_payments")
    )


def _merge_group() -> Column:
    """Return the grouping key for a two-stage sketch merge, which keeps the final task small with many partitions."""
    return F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
