"""Tests for audits and reports on datasets small enough to verify by hand. All personal data is fictional."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyhouse.audits import queries as audits
from tallyhouse.reports import queries as reports
from tests.support import rows

JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


def make_payment(payment_id, day, **overrides):
    defaults = {"status": "COMPLETED", "posted_at": datetime(2025, 3, 1)}
    return defaults | {"payment_id": payment_id, "transaction_date": day} | overrides


def test_dimension_churn_identifies_single_column_and_cosmetic_changes(
    spark, make_sources
):
    snapshots = [(JAN, "Ada", "Moss"), (FEB, "ADA ", "Moss"), (MARCH, "Eve", None)]
    customers = [
        {"customer_id": 1, "extract_date": day, "first_name": first, "last_name": last}
        for day, first, last in snapshots
    ]
    assert rows(
        audits.dimension_churn(spark, make_sources(crm_customers=customers).root)
    ) == [
        ("dim_customer", FEB, "name", 1, 1, 1),
        ("dim_customer", MARCH, "name", 1, 0, 0),
        ("dim_customer", MARCH, "surname", 1, 0, 0),
    ]


def test_calendar_coverage_counts_out_of_range_date_keys(spark, make_sources):
    days = [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2030, 12, 31),
        date(2031, 1, 1),
        None,
    ]
    sources = make_sources(
        payments=[make_payment(payment_id, day) for payment_id, day in enumerate(days)]
        * 2,
        bank_accounts=[
            {"account_id": 1, "opening_date": date(2015, 6, 1), "extract_date": JAN}
        ],
        loans=[{"loan_id": 1, "account_id": 1, "extract_date": JAN}],
    )
    assert rows(audits.calendar_coverage(spark, sources.root)) == [
        ("fact_account_balance", "date_id", 1, 0, 0, 20250101, 20250101),
        ("fact_loans", "date_id", 1, 0, 0, 20250101, 20250101),
        ("fact_loans", "initial_date_id", 1, 0, 1, 20150601, 20150601),
        ("fact_loans", "next_payment_date_id", 1, 1, 0, None, None),
        ("fact_payments", "date_id", 4, 0, 2, 20191231, 20310101),
    ]


def test_payment_joins_to_customer_as_of_transaction_date(spark, make_sources):
    snapshots = [(JAN, "LOW", "Upton"), (FEB, "HIGH", "Downham")]
    days = [date(2024, 12, 31), date(2025, 1, 31), FEB]
    sources = make_sources(
        crm_customers=[
            {"customer_id": 1, "extract_date": day, "risk_category": risk, "city": city}
            for day, risk, city in snapshots
        ],
        payments=[
            make_payment(payment_id, day, customer_id=1)
            for payment_id, day in enumerate(days)
        ],
    )
    actual = rows(
        reports.payments_point_in_time(spark, sources.root),
        "payment_id",
        "risk_category_id",
        "customer_city",
    )
    assert actual == [(0, None, None), (1, 1, "Upton"), (2, 3, "Downham")]


def test_payment_cube_counts_distinct_customers_per_subtotal(spark, make_sources):
    payment_values = [(JAN, 1, 10), (FEB, 1, 20), (FEB, 2, None), (FEB, None, 5)]
    payments = [
        make_payment(payment_id, day, customer_id=customer_id, amount=amount)
        for payment_id, (day, customer_id, amount) in enumerate(payment_values)
    ]
    monthly_totals_df = reports.payment_cube(
        spark, make_sources(payments=payments * 2).root
    ).filter("total_level IN (3, 7)")
    actual = rows(
        monthly_totals_df, "month_id", "payment_count", "customer_count", "amount"
    )
    assert actual == [(None, 4, 2, 35), (202501, 1, 1, 10), (202502, 3, 2, 25)]


def test_loan_reports_compute_roll_rates_repayments_and_arrears(spark, make_sources):
    def make_loan(loan_id, day, paid, past_due):
        amounts = {
            "loan_amount": 100,
            "principal_paid": paid,
            "principal_past_due": past_due,
        }
        return amounts | {
            "loan_id": loan_id,
            "account_id": 1,
            "next_payment_date": JAN,
            "extract_date": day,
        }

    sources = make_sources(
        bank_accounts=[{"account_id": 1, "extract_date": day} for day in (JAN, FEB)],
        loans=[
            *(make_loan(loan_id, JAN, 10, None) for loan_id in (1, 2, 3)),
            make_loan(1, FEB, 40, 0),
            make_loan(2, FEB, 10, 30),
        ],
    )
    assert rows(
        reports.loan_roll_rates(spark, sources.root),
        "from_band",
        "to_band",
        "roll_rate",
    ) == [
        ("CURRENT", band, pytest.approx(1 / 3))
        for band in ("CURRENT", "GONE", "UP_TO_60")
    ]
    assert rows(reports.loan_repayment_flows(spark, sources.root)) == [
        (20250201, None, None, 2, 1, 30, 0)
    ]
    arrears_rows = rows(
        reports.loan_arrears_by_officer(spark, sources.root),
        "date_id",
        "outstanding",
        "at_risk_share",
    )
    assert arrears_rows == [(20250101, 270, 0.0), (20250201, 150, 0.6)]
