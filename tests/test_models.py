"""Tests for the models, using holdout accuracy and NumPy reference computations."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tallyhouse.models import segments
from tallyhouse.models.anomalies import compute_anomaly_scores
from tallyhouse.models.arrears import LOAN_ARREARS
from tallyhouse.models.closure import ACCOUNT_CLOSURE
from tallyhouse.models.forecast import forecast_payment_counts
from tallyhouse.models.month_ahead import SCORES, pair_month_ahead_dates
from tallyhouse.sources import Sources
from tests.support import rows, run_sql

JAN_1, FEB_1, MAR_1, APR_1 = (date(2025, month, 1) for month in (1, 2, 3, 4))

# Each query returns the key to score, a baseline score the model must outperform, and the actual label.
HOLDOUT_SQL = {
    LOAN_ARREARS: """
        SELECT DISTINCT l.loan_id,
            coalesce(MAP {'VERY_HIGH': 3, 'VERYHIGH': 3, 'HIGH': 2, 'MEDIUM': 1}[risk_category], 0),
            CASE WHEN later.principal_past_due > 0 THEN 1 WHEN later.loan_id IS NOT NULL THEN 0 END
        FROM loans l LEFT JOIN crm_customers USING (customer_id, extract_date)
        LEFT JOIN loans later ON later.loan_id = l.loan_id AND later.extract_date = '2025-04-01'
        WHERE l.extract_date = '2025-03-01' AND coalesce(l.principal_past_due, 0) <= 0""",
    ACCOUNT_CLOSURE: """
        SELECT DISTINCT a.account_id, (
                SELECT -count(DISTINCT payment_id) FROM payments p
                WHERE p.account_id = a.account_id AND status = 'COMPLETED' AND strftime(posted_at, '%Y%m') = '202502'),
            CASE WHEN later.closing_date IS NOT NULL THEN 1 WHEN later.account_id IS NOT NULL THEN 0 END
        FROM bank_accounts a
        LEFT JOIN bank_accounts later ON later.account_id = a.account_id AND later.extract_date = '2025-04-01'
        WHERE a.extract_date = '2025-03-01' AND a.closing_date IS NULL""",
}
parametrize_models = pytest.mark.parametrize(
    "model", HOLDOUT_SQL, ids=lambda model: model.name
)


def area_under_curve(scored_rows):
    positives, negatives = (
        np.sort([score for _, score, label in scored_rows if label == target])
        for target in (1, 0)
    )
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(positives) / len(negatives)


def test_pairs_dates_one_month_apart():
    days = [JAN_1, date(2025, 1, 15), date(2025, 1, 16), FEB_1, MAR_1]
    assert pair_month_ahead_dates(days) == {JAN_1: FEB_1, FEB_1: MAR_1}
    assert pair_month_ahead_dates([MAR_1, date(2025, 3, 31), APR_1]) == {MAR_1: APR_1}


@parametrize_models
def test_holdout_auc_exceeds_baseline(spark, data_dir, warehouse, model):
    source_dir = f"{data_dir}/sf0.1"
    release = model.run(Sources(spark, source_dir), warehouse, MAR_1)
    scored_rows, (_, baseline_rows) = rows(release.read(SCORES)), run_sql(
        HOLDOUT_SQL[model], source_dir
    )

    assert [(key, label) for key, _, label in scored_rows] == [
        (key, label) for key, _, label in baseline_rows
    ]
    assert area_under_curve(scored_rows) > area_under_curve(baseline_rows)
    assert release.notes["quality"]["auc"] == pytest.approx(
        area_under_curve(scored_rows), abs=0.005
    )
    assert LogisticRegressionModel.load(release.notes["model"]).numFeatures == len(
        release.notes["features"]
    )


@parametrize_models
def test_future_data_does_not_leak_into_scores(spark, odd_dir, warehouse, model):
    sources = Sources(spark, odd_dir)
    as_of_sources = sources.using(
        payments=sources["payments"].filter(F.col("posted_at").cast("date") < MAR_1),
        **{
            name: sources[name].filter(F.col("extract_date") <= MAR_1)
            for name in ("loans", "bank_accounts", "crm_customers")
        },
    )
    full_data_scores, as_of_scores = (
        dict(rows(model.run(src, warehouse, MAR_1).read(SCORES), model.key, "score"))
        for src in (sources, as_of_sources)
    )
    assert sorted(as_of_scores) == [
        key for key, _, _ in run_sql(HOLDOUT_SQL[model], odd_dir)[1]
    ]
    assert full_data_scores == pytest.approx(as_of_scores, abs=1e-9)
    assert all(0 < score < 1 for score in as_of_scores.values())


def test_scores_default_to_one_half_without_training_data(make_sources, warehouse):
    release = LOAN_ARREARS.run(
        make_sources(loans=[{"loan_id": 1, "extract_date": MAR_1}]), warehouse, MAR_1
    )
    assert rows(release.read(SCORES)) == [(1, 0.5, None)]
    assert release.notes["quality"] == {"positives": 0, "negatives": 0, "auc": None}


def test_segments_are_compact_and_centroids_are_stored(spark, data_dir, warehouse):
    source_dir = f"{data_dir}/sf0.01"
    result = np.array(
        rows(segments.segment_customers(Sources(spark, source_dir), warehouse, APR_1))
    )
    _, expected_features = run_sql(
        """SELECT customer_id, ln(1 + count(payment_id)), ln(1 + coalesce(avg(abs(amount)), 0)), ln(1 + coalesce((
            SELECT sum(current_balance) FROM (SELECT DISTINCT * FROM bank_accounts) a
            WHERE a.customer_id = c.customer_id AND current_balance > 0 AND extract_date = '2025-04-01'), 0))
        FROM (SELECT DISTINCT customer_id FROM crm_customers WHERE extract_date = '2025-04-01') c
        LEFT JOIN (SELECT DISTINCT * FROM payments WHERE status = 'COMPLETED') USING (customer_id)
        GROUP BY customer_id""",
        source_dir,
    )
    assert result[:, :4] == pytest.approx(np.array(expected_features))

    points = result[:, 1:4] / result[:, 1:4].std(axis=0)
    labels = result[:, 4].astype(int)
    clusters = [points[labels == segment] for segment in range(5)]
    nearest = np.argmin(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters],
        axis=0,
    )
    assert (nearest == labels).mean() >= 0.97

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    for axis in range(3):
        assert compute_inertia(clusters) <= compute_inertia(
            np.array_split(points[np.argsort(points[:, axis], kind="stable")], 5)
        )
    assert warehouse.store(segments.STORE).latest().read(segments.CENTRES).count() == 15


def test_customers_with_identical_features_share_a_segment(make_sources, warehouse):
    sources = make_sources(
        crm_customers=[{"customer_id": i, "extract_date": APR_1} for i in (1, 1, 2)]
    )
    assert rows(segments.segment_customers(sources, warehouse, APR_1)) == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
    ]
    assert rows(segments.segment_customers(sources, warehouse, MAR_1)) == []


def test_forecast_matches_numpy_least_squares_fit(make_sources):
    rng, num_days = Random(6), 24
    counts = [rng.randrange(3) * (1 + offset // 4) for offset in range(num_days)]
    days = [
        JAN_1 + timedelta(days=offset)
        for offset, count in enumerate(counts)
        for _ in range(count)
    ]
    payments = [
        {
            "payment_id": i,
            "branch_id": 1,
            "status": "COMPLETED",
            "transaction_date": day,
        }
        for i, day in enumerate([*days, APR_1, None])
    ]
    design_matrix = np.array(
        [[*np.eye(7)[offset % 7], offset] for offset in range(num_days + 9)]
    )
    expected = (
        design_matrix[num_days:] @ np.linalg.lstsq(design_matrix[:num_days], counts)[0]
    )

    payments_df = make_sources(payments=payments * 2)["payments"]
    forecast_df = forecast_payment_counts(
        payments_df, JAN_1, JAN_1 + timedelta(days=num_days - 1), days_ahead=9
    )
    assert [value for _, _, value in rows(forecast_df)] == pytest.approx(expected)


def test_injected_anomalies_score_highest_with_expected_reason(make_sources):
    rng = Random(7)
    # Synthetic baseline: each customer has their own channel, bank, two payees and typical amount.
    payments = [
        {
            "payment_id": customer_id * 100 + payment_index,
            "customer_id": customer_id,
            "status": "COMPLETED",
            "channel_id": customer_id,
            "counterparty_bank_id": customer_id,
            "counterparty_account": f"{customer_id}-{payment_index if customer_id == 5 else rng.randrange(2)}",
            "amount": Decimal(rng.randrange(50, 100) * (1 + customer_id)),
        }
        for customer_id in range(6)
        for payment_index in range(60)
    ]
    anomalies = {
        "AMOUNT": {"amount": 90_000},
        "CHANNEL": {"channel_id": 0},
        "PAYEE": {"counterparty_account": "0-0"},
        "COUNTRY": {"counterparty_bank_id": 0},
    }
    for customer_id, overrides in enumerate(anomalies.values()):
        payments[customer_id * 60] |= overrides
    banks = [{"bank_id": i, "country_id": i, "extract_date": JAN_1} for i in range(6)]

    sources = make_sources(payments=payments, partner_banks=banks)
    scores_df = compute_anomaly_scores(
        *sources.read("payments", "crm_customers", "partner_banks")
    )
    top_scores_df = scores_df.orderBy(F.desc("score")).limit(len(anomalies))
    assert rows(top_scores_df, "payment_id", "main_reason") == [
        (i * 100, reason) for i, reason in enumerate(anomalies)
    ]


def test_every_completed_payment_gets_one_finite_score(cluster_like_spark, odd_dir):
    scores_df = compute_anomaly_scores(
        *Sources(cluster_like_spark, odd_dir).read(
            "payments", "crm_customers", "partner_banks"
        )
    )
    scored_rows = rows(scores_df, "payment_id", "score")
    _, completed_ids = run_sql(
        "SELECT DISTINCT payment_id FROM payments WHERE status = 'COMPLETED'", odd_dir
    )
    assert [row[:1] for row in scored_rows] == completed_ids
    assert all(0 <= score < np.inf for _, score in scored_rows)
