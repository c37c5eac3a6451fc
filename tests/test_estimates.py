"""Compare sketch-based reports with exact results, using inputs large enough to force approximation."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.derived_tables import refresh_customer_sketches
from tallyhouse.plans.sql import BOOKED_PAYMENTS, month_id
from tallyhouse.reports import estimates, queries
from tests.support import rows, run_sql

PAYMENT_COUNT = 300_000


@pytest.fixture(params=["sample", "odd"])
def source_dir(request, data_dir, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_dir}/sf0.01"


@pytest.fixture
def many_payments(cluster_like_spark):
    """Generate payments where row n has customer n and n cents, with counterparties at the report's thresholds."""
    counterparty_expr = "CASE WHEN id < 1500 THEN 'in' WHEN id < 2699 THEN 'out' WHEN id < 102699 THEN 'hot' ELSE string(id) END"
    return cluster_like_spark.range(PAYMENT_COUNT).selectExpr(
        "id AS payment_id",
        "id AS customer_id",
        "CAST(id * 0.01 AS decimal(18,2)) AS amount",
        "date_add(DATE '2025-01-01', pmod(hash(id), 31)) AS transaction_date",
        f"{counterparty_expr} AS counterparty_account",
        "'COMPLETED' AS status",
        *(
            f"1L AS {column}"
            for column in ("branch_id", "channel_id", "payment_type_id")
        ),
    )


def test_active_customers(spark, source_dir):
    _, exact_rows = run_sql(
        f"""SELECT {month_id("transaction_date")} AS month, branch_id, count(*), count(DISTINCT customer_id)
        FROM {BOOKED_PAYMENTS} WHERE customer_id IS NOT NULL AND branch_id IS NOT NULL GROUP BY month, ROLLUP (branch_id)""",
        source_dir,
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert rows(queries.approx_active_customers(spark, source_dir)) == expected


def test_customer_sketches_have_bounded_size_and_support_daily_refresh(
    many_payments, warehouse
):
    refresh_customer_sketches(many_payments, warehouse)
    sketches_df = refresh_customer_sketches(
        many_payments.filter(F.col("transaction_date") == date(2025, 1, 9)), warehouse
    )
    assert sketches_df.agg(F.max(F.length("customers"))).first()[0] < 17_000
    expected = [
        (202501, branch, PAYMENT_COUNT, pytest.approx(PAYMENT_COUNT, rel=0.03))
        for branch in (None, 1)
    ]
    assert rows(estimates.monthly_active_customers(sketches_df)) == expected


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, source_dir):
    _, groups = run_sql(
        f"""SELECT channel_id, payment_type_id, list(amount ORDER BY amount)
        FROM {BOOKED_PAYMENTS} WHERE amount IS NOT NULL GROUP BY ALL""",
        source_dir,
    )
    actual = rows(queries.approx_amount_quantiles(spark, source_dir))
    for (*group_key, amounts), estimate in zip(groups, actual, strict=True):
        size = len(amounts)
        assert estimate[:3] == (*group_key, size)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert value in {
                amount
                for rank, amount in enumerate(amounts, 1)
                if abs(rank - quantile * size) <= size / 1000 + 1
            }


def test_percentiles_of_large_group(many_payments):
    (percentiles,) = rows(
        estimates.amount_percentiles(many_payments), "p50", "p90", "p99"
    )
    for value, expected in zip(percentiles, (1500, 2700, 2970), strict=True):
        assert abs(value - expected) <= Decimal(PAYMENT_COUNT) / 1000 / 100


def test_frequent_counterparties(spark, source_dir):
    statement = f"SELECT counterparty_account, count(*) FROM {BOOKED_PAYMENTS} WHERE counterparty_account != '' GROUP BY 1"
    exact_counts = dict(run_sql(statement, source_dir)[1])
    total = sum(exact_counts.values())
    actual = rows(queries.approx_frequent_counterparties(spark, source_dir))
    assert {
        account for account, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in actual}
    for account, count, total_payments in actual:
        assert (
            total_payments == total
            and exact_counts[account] >= 0.004 * total
            and abs(count - exact_counts[account]) <= total / 1000
        )


def test_frequent_counterparties_at_frequency_thresholds(many_payments):
    assert rows(estimates.frequent_counterparties(many_payments)) == [
        ("hot", pytest.approx(100_000, abs=150), PAYMENT_COUNT),
        ("in", pytest.approx(1500, abs=150), PAYMENT_COUNT),
    ]
    assert (
        rows(estimates.frequent_counterparties(many_payments.filter("payment_id < 0")))
        == []
    )
