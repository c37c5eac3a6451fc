"""Derived tables maintained alongside the star schema: counterparties, loan lifecycles and customer sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.counterparties import build_counterparty_lookup
from tallyhouse.plans.loan_lifecycle import apply_loan_extracts
from tallyhouse.reports.estimates import daily_customer_sketches
from tallyhouse.sinks import Warehouse

COUNTERPARTIES = "dim_counterparty"
LOAN_LIFECYCLES = "loan_lifecycle"
CUSTOMER_SKETCHES = "daily_customer_sketches"


def refresh_counterparties(payments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the counterparty lookup from all payments and return the persisted table."""
    return warehouse.update(
        COUNTERPARTIES, lambda existing: build_counterparty_lookup(payments)
    )


def upsert_loan_lifecycles(loans: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert one or more loan extracts into the lifecycle table and return the persisted table."""
    return warehouse.update(
        LOAN_LIFECYCLES, lambda existing: apply_loan_extracts(existing, loans)
    )


def refresh_customer_sketches(payments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recompute the sketches for the days in ``payments``, preserve other days, and return the full table."""

    def upsert_sketches(existing: DataFrame | None) -> DataFrame:
        days = payments.select("transaction_date").distinct()
        unchanged_sketches = (
            None
            if existing is None
            else existing.join(days, "transaction_date", "left_anti")
        )
        return union_all([daily_customer_sketches(payments), unchanged_sketches])

    return warehouse.update(CUSTOMER_SKETCHES, upsert_sketches)
