"""Tests for the fact builders, using hand-computed results, and for the jobs that write the fact tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import EmptyDayError, LoadError
from tallyhouse.jobs import backfill, catch_up, derived_tables, quarantine, queries
from tallyhouse.jobs.drills import WarehouseWithFailingLog
from tallyhouse.jobs.facts import (
    BALANCE_LOAD,
    DAILY_LOADS,
    LOAN_LOAD,
    PAYMENT_LOAD,
    PAYMENT_RELOAD,
    stage_balances,
    stage_loans,
)
from tallyhouse.plans import facts
from tallyhouse.sinks.day_table import DayPartitionedTable
from tallyhouse.sinks.run_log import RunLog
from tests.support import get_file_mtimes, rows

EVE = date(2025, 1, 14)
DAY = date(2025, 1, 15)
NEXT = date(2025, 1, 16)
CURRENT, LOAN, DEPOSIT, UNKNOWN = 1, 2, 3, 99
ACCOUNT_TYPES = [
    {"account_type_id": type_id, "type_category": name}
    for type_id, name in enumerate(("CURRENT", "LOAN", "DEPOSIT"), 1)
]


def make_account(account_id, account_type_id=CURRENT, balance=10, **overrides):
    defaults = {
        "opening_date": date(2024, 1, 1),
        "extract_date": DAY,
        "current_balance": balance,
    }
    return (
        defaults
        | {"account_id": account_id, "account_type_id": account_type_id}
        | overrides
    )


def make_loan(loan_id, account_id, **overrides):
    return {
        "loan_id": loan_id,
        "account_id": account_id,
        "extract_date": DAY,
    } | overrides


def make_payment(payment_id, **overrides):
    defaults = {
        "transaction_date": DAY,
        "status": "COMPLETED",
        "posted_at": datetime(2025, 1, 15),
        "amount": 5,
    }
    return defaults | {"payment_id": payment_id} | overrides


def read_run_log(warehouse, *columns):
    return [row[1:] for row in rows(warehouse.run_log.read(), "created_at", *columns)]


@pytest.fixture
def sources(make_sources):
    return make_sources(
        bank_accounts=[make_account(1, extract_date=day) for day in (DAY, NEXT)],
        loans=[
            make_loan(loan_id, 1, extract_date=day)
            for loan_id in (1, 2)
            for day in (DAY, NEXT)
        ],
        payments=[
            make_payment(1),
            make_payment(1),
            make_payment(2),
            make_payment(3, transaction_date=NEXT),
        ],
    )


def test_balance_interest_and_status(make_sources):
    accounts = [
        make_account(1),
        make_account(1),
        make_account(2, CURRENT, -5),
        make_account(3, LOAN, -500),
        make_account(4, LOAN, -500),
        make_account(5, DEPOSIT),
        make_account(6, CURRENT, -5, closing_date=DAY),
        make_account(7, closing_date=date(2026, 1, 1)),
        make_account(8, closing_date=EVE),
        make_account(9, opening_date=NEXT),
        make_account(10, None, -5),
        make_account(11, LOAN, -500),
        make_account(12, UNKNOWN, -5),
        make_account(13, opening_date=None),
    ]
    past_due = [(3, 7), (4, 7), (11, 1), (11, 2)]
    accrued = [(1, 9), (4, 3), (5, None), (11, None), (11, 4)]
    sources = make_sources(
        bank_accounts=accounts,
        account_types=ACCOUNT_TYPES,
        loans=[
            make_loan(i, account_id, interest_past_due=amount)
            for i, (account_id, amount) in enumerate(past_due)
        ]
        * 2,
        deposits=[
            {
                "deposit_id": i,
                "account_id": account_id,
                "interest_accrued": amount,
                "extract_date": DAY,
            }
            for i, (account_id, amount) in enumerate(accrued)
        ],
    )
    assert rows(
        stage_balances(sources), "account_id", "interest_accrued", "status"
    ) == [
        (1, 0, "ACTIVE"),
        (2, 0, "OVERDRAWN"),
        (3, 7, "ACTIVE"),
        (4, 3, "ACTIVE"),
        (5, 0, "ACTIVE"),
        (6, 0, "CLOSED"),
        (7, 0, "CLOSED"),
        (10, 0, "ACTIVE"),
        *((11, interest, "ACTIVE") for interest in (1, 2, 4, 4)),
        (12, 0, "OVERDRAWN"),
    ]


def test_null_account_type_is_overdrawn_only_if_no_loan_type_exists(make_sources):
    sources = make_sources(
        bank_accounts=[make_account(1, None, -5)], account_types=ACCOUNT_TYPES[:1]
    )
    assert rows(stage_balances(sources), "status") == [("OVERDRAWN",)]


def test_loans_require_same_day_account_and_keep_own_customer_id(make_sources):
    sources = make_sources(
        bank_accounts=[
            make_account(1, customer_id=10, opening_date=NEXT),
            make_account(2, extract_date=EVE),
        ],
        loans=[
            make_loan(1, 1, customer_id=20),
            make_loan(2, 1, next_payment_date=EVE),
            make_loan(3, 2),
            make_loan(4, None),
        ],
    )
    assert rows(
        stage_loans(sources),
        "loan_id",
        "customer_id",
        "initial_date_id",
        "next_payment_date_id",
    ) == [
        (1, 20, 20250116, None),
        (2, None, 20250116, 20250114),
    ]


def test_payments_look_up_country_in_same_day_bank_extract(make_sources, warehouse):
    banks = [(7, 1, DAY), (7, 1, DAY), (7, 2, NEXT), (8, 3, EVE)]
    sources = make_sources(
        payments=[
            *(
                make_payment(i, counterparty_bank_id=bank)
                for i, bank in enumerate((7, 8, None))
            ),
            *(
                make_payment(i, status=status)
                for i, status in enumerate(("completed", "COMPLETED ", None), 3)
            ),
        ],
        partner_banks=[
            {"bank_id": bank, "country_id": country, "extract_date": day}
            for bank, country, day in banks
        ],
    )
    assert PAYMENT_LOAD.run(sources, warehouse, DAY) == 3
    assert rows(warehouse.fact(facts.PAYMENTS).read(), "payment_id", "country_id") == [
        (0, 1),
        (1, None),
        (2, None),
    ]


def test_payment_load_falls_back_to_previous_bank_extract(
    spark, make_sources, warehouse
):
    banks = [
        {"bank_id": 7, "country_id": country, "extract_date": day}
        for country, day in ((1, EVE), (2, NEXT))
    ]
    sources = make_sources(
        payments=[make_payment(1, counterparty_bank_id=7)], partner_banks=banks
    )
    PAYMENT_LOAD.run(sources, warehouse, DAY)
    assert rows(warehouse.fact(facts.PAYMENTS).read(), "country_id") == [(1,)]
    assert rows(queries.load_fact_payments(spark, sources.root), "country_id") == [
        (None,)
    ]


@pytest.mark.parametrize(
    ("load", "process_name", "details"),
    [
        (
            BALANCE_LOAD,
            "fact_account_balance_daily_load",
            "Loaded account balances for 2025-01-15 | Accounts: 2",
        ),
        (LOAN_LOAD, "fact_loans_daily_load", "Loaded loan facts for 2025-01-14"),
        (PAYMENT_LOAD, "fact_payments_daily_load", None),
    ],
)
def test_rerun_overwrites_only_target_partition(
    sources, warehouse, load, process_name, details
):
    table = warehouse.fact(load.fact)
    load.run(sources, warehouse, NEXT)
    other_partition_mtimes = get_file_mtimes(f"{table.path}/date_id=20250116")
    for _ in range(2):
        load.run(sources, warehouse, DAY)

    assert table.read([20250115]).count() == 2
    assert get_file_mtimes(f"{table.path}/date_id=20250116") == other_partition_mtimes
    entries = read_run_log(
        warehouse,
        "process_name",
        "status",
        "records_processed",
        "details",
        "error_message",
    )
    assert entries[1:] == [(process_name, "SUCCESS", 2, details, None)] * 2


def test_append_preserves_existing_partition_rows(sources, warehouse):
    for _ in range(2):
        LOAN_LOAD.run(sources, warehouse, DAY, append=True)
    assert warehouse.fact(facts.LOANS).read().count() == 4


def test_empty_reload_clears_payments_but_fails_for_balances(
    sources, make_sources, warehouse
):
    for load in (PAYMENT_LOAD, BALANCE_LOAD):
        load.run(sources, warehouse, DAY)
    assert PAYMENT_RELOAD.run(make_sources(), warehouse, DAY) == 0
    with pytest.raises(
        EmptyDayError, match="^No account balance data found for date: 2025-01-15$"
    ):
        BALANCE_LOAD.run(make_sources(), warehouse, DAY)

    assert warehouse.fact(facts.PAYMENTS).read().count() == 0
    assert warehouse.fact(facts.ACCOUNT_BALANCES).read().count() == 2
    assert read_run_log(warehouse, "status", "records_processed")[2:] == [
        ("SUCCESS", 0),
        ("FAILED", 0),
    ]


@pytest.mark.parametrize(
    ("load", "prefix", "records", "details"),
    [
        (
            BALANCE_LOAD,
            "Account balance load failed",
            2,
            "Failed loading account balances for 2025-01-15",
        ),
        (
            LOAN_LOAD,
            "Loan fact load failed",
            2,
            "Failed loading loan facts for 2025-01-14",
        ),
        (PAYMENT_LOAD, "Payment fact load failed", 0, None),
    ],
)
def test_write_task_failure_leaves_table_unchanged(
    spark, sources, warehouse, monkeypatch, load, prefix, records, details
):
    load.run(sources, warehouse, DAY)
    table = warehouse.fact(load.fact)
    mtimes_before = get_file_mtimes(table.path)
    original_write_day = DayPartitionedTable.write_day
    staged_dfs = []

    def failing_write_day(self, date_id, df, row_count, *, append):
        staged_dfs.append(df)
        original_write_day(
            self,
            date_id,
            df.filter(F.raise_error("disk full").cast("boolean")),
            row_count,
            append=append,
        )

    monkeypatch.setattr(DayPartitionedTable, "write_day", failing_write_day)
    with pytest.raises(LoadError, match=f"^{prefix}: .*disk full"):
        load.run(sources, warehouse, DAY)

    assert get_file_mtimes(table.path) == mtimes_before
    assert (
        not list(Path(table.path).glob(".spark-staging*"))
        and not staged_dfs[0].storageLevel.useMemory
    )
    *entry, error_message = read_run_log(
        warehouse, "status", "records_processed", "details", "error_message"
    )[-1]
    assert entry == ["FAILED", records, details] and "disk full" in error_message


@pytest.mark.parametrize("load", DAILY_LOADS, ids=lambda load: load.fact.name)
def test_partition_is_not_committed_when_success_logging_fails(
    sources, warehouse, load
):
    table = warehouse.fact(load.fact)
    failing_warehouse = WarehouseWithFailingLog(warehouse.spark, warehouse.root)
    with pytest.raises(LoadError, match=f"^{load.error_prefix}: "):
        load.run(sources, failing_warehouse, DAY)
    assert rows(table.read()) == []

    load.run(sources, warehouse, DAY)
    rows_before = rows(table.read())
    filtered_sources = sources.using(
        loans=sources["loans"].filter("loan_id = 1"),
        payments=sources["payments"].limit(1),
    )
    with pytest.raises(LoadError, match=f"^{load.error_prefix}: "):
        load.run(filtered_sources, failing_warehouse, DAY)
    assert rows(table.read()) == rows_before
    assert read_run_log(warehouse, "status") == [("FAILED",), ("SUCCESS",), ("FAILED",)]


def test_unwritable_run_log_does_not_mask_load_error(sources, warehouse, monkeypatch):
    def failing_append(*args):
        raise OSError("disk full")

    monkeypatch.setattr(RunLog, "append", failing_append)
    with pytest.raises(LoadError, match="^Loan fact load failed: disk full"):
        LOAN_LOAD.run(sources, warehouse, DAY)
    assert rows(warehouse.fact(facts.LOANS).read()) == []


def test_source_read_error_is_logged_and_raised(sources, warehouse):
    with pytest.raises(LoadError, match="^Loan fact load failed: .*PATH_NOT_FOUND"):
        LOAN_LOAD.run(replace(sources, root=f"{sources.root}/nowhere"), warehouse, DAY)
    assert read_run_log(warehouse, "status") == [("FAILED",)]


def test_balance_backfill_logs_empty_day_as_failed_and_continues(
    make_sources, warehouse
):
    sources = make_sources(
        bank_accounts=[
            make_account(1, opening_date=DAY, extract_date=day) for day in (EVE, DAY)
        ]
    )
    for _ in range(2):
        table = backfill.backfill_balances(sources, warehouse)
    assert rows(table.read(), "date_id") == [(20250115,)]
    assert (
        read_run_log(warehouse, "status", "records_processed")
        == [("FAILED", 0), ("SUCCESS", 1)] * 2
    )


def test_loan_backfill_preserves_partition_when_account_extract_is_purged(
    sources, warehouse
):
    rows_before = rows(backfill.backfill_loans(sources, warehouse).read())
    purged_sources = sources.using(
        bank_accounts=sources.on_days([DAY])["bank_accounts"]
    )
    assert (
        rows(backfill.backfill_loans(purged_sources, warehouse).read()) == rows_before
    )
    second_run = read_run_log(warehouse, "details", "records_processed")[2:]
    assert second_run == [
        ("Loaded loan facts for 2025-01-14", 2),
        ("Loaded loan facts for 2025-01-15", 0),
    ]


def test_balance_backfill_preserves_partition_when_loan_extract_is_purged(
    sources, warehouse
):
    rows_before = rows(backfill.backfill_balances(sources, warehouse).read())
    purged_sources = sources.using(loans=sources.on_days([DAY])["loans"])
    assert (
        rows(backfill.backfill_balances(purged_sources, warehouse).read())
        == rows_before
    )
    assert read_run_log(warehouse, "status", "error_message")[2:] == [
        ("FAILED", "Cannot repeat 2025-01-16: its extract of loans is gone"),
        ("SUCCESS", None),
    ]


def test_payment_backfill_overwrites_only_days_present_in_source(
    sources, make_sources, warehouse
):
    backfill.backfill_payments(sources, warehouse)
    reversed_payment = make_payment(3, transaction_date=NEXT, status="REVERSED")
    updated_sources = make_sources(
        payments=[reversed_payment, make_payment(4, transaction_date=EVE)]
    )
    table = backfill.backfill_payments(updated_sources, warehouse)
    assert rows(table.read(), "date_id", "payment_id") == [
        (20250114, 4),
        (20250115, 1),
        (20250115, 2),
    ]


def test_backfilled_payments_keep_country_when_bank_extract_is_purged(
    make_sources, warehouse
):
    payments = [make_payment(1, counterparty_bank_id=7)]
    banks = [{"bank_id": 7, "country_id": 4, "extract_date": EVE}]
    table = backfill.backfill_payments(
        make_sources(payments=payments, partner_banks=banks), warehouse
    )
    for rerun in (backfill.backfill_payments, partial(PAYMENT_LOAD.run, day=DAY)):
        with pytest.raises(LoadError, match="of partner_banks (is|are) gone"):
            rerun(make_sources(payments=payments), warehouse)
    assert rows(table.read(), "country_id") == [(4,)]


def test_resume_loads_only_missed_days_and_continues_after_failure(
    make_sources, warehouse
):
    sources = make_sources(
        bank_accounts=[
            make_account(1, opening_date=DAY, extract_date=day)
            for day in (EVE, DAY, NEXT)
        ]
    )
    warehouse.run_log.record(
        BALANCE_LOAD.success(DAY, 77),
        BALANCE_LOAD.failure(NEXT, 0, "outage"),
        *(LOAN_LOAD.success(day, 5) for day in (EVE, NEXT)),
    )

    def resume_and_get_outcomes():
        attempts = catch_up.resume_snapshots(sources, warehouse)
        return [
            (attempt.process_name, attempt.day, bool(attempt.error))
            for attempt in attempts
        ]

    empty_day = (BALANCE_LOAD.process_name, EVE, True)
    assert resume_and_get_outcomes() == [
        empty_day,
        (BALANCE_LOAD.process_name, NEXT, False),
        (LOAN_LOAD.process_name, DAY, False),
    ]
    assert resume_and_get_outcomes() == [empty_day]
    assert warehouse.fact(facts.ACCOUNT_BALANCES).days() == {20250116}


def test_merge_inserts_late_payments_once_without_rewriting_files(
    sources, make_sources, warehouse
):
    table = backfill.backfill_payments(sources, warehouse)
    mtimes_before = get_file_mtimes(table.path)
    updated_sources = make_sources(
        payments=[
            make_payment(1),
            *[make_payment(9, posted_at=datetime(2025, 1, 19, 23))] * 2,
        ]
    )

    assert rows(catch_up.merge_missing_payments(updated_sources, warehouse)) == [
        (20250115, 1, 5, 4)
    ]
    assert rows(catch_up.merge_missing_payments(updated_sources, warehouse)) == []
    assert rows(table.read(), "payment_id") == [(1,), (2,), (3,), (9,)]
    mtimes_after = get_file_mtimes(table.path)
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and len(mtimes_after) == len(mtimes_before) + 1
    )
    assert read_run_log(warehouse, "records_processed")[-2:] == [(1,), (0,)]


def test_each_completed_payment_is_accepted_or_quarantined(make_sources, warehouse):
    valid_keys = {"account_id": 1, "customer_id": 1}
    cases = [{}, {"transaction_date": None}, {"amount": None}]
    cases += [{"account_id": None}, {"account_id": 2}, {"customer_id": 2}]
    sources = make_sources(
        payments=[
            make_payment(i, **valid_keys | overrides)
            for i, overrides in enumerate(cases)
        ]
        * 2
        + [make_payment(9, status="FAILED")],
        bank_accounts=[
            make_account(1),
            make_account(2),
            make_account(2, closing_date=EVE, extract_date=NEXT),
        ],
        crm_customers=[{"customer_id": 1, "extract_date": NEXT}],
    )
    release = quarantine.validate_payments(sources, warehouse)
    assert rows(release.read(quarantine.ACCEPTED), "payment_id") == [(0,)]
    reasons = [
        "BAD_DATE",
        "NO_AMOUNT",
        "UNKNOWN_ACCOUNT",
        "ACCOUNT_NOT_OPEN",
        "UNKNOWN_CUSTOMER",
    ]
    assert rows(release.read(quarantine.QUARANTINED), "payment_id", "reason") == list(
        enumerate(reasons, 1)
    )
    assert read_run_log(warehouse, "details", "records_processed") == [
        ("Accepted payments", 1),
        ("Quarantined payments", 5),
    ]


def test_loan_lifecycle_upsert_is_idempotent(make_sources, warehouse):
    sources = make_sources(
        loans=[
            make_loan(
                1,
                5,
                extract_date=EVE,
                principal_past_due=3,
                principal_paid=9,
                loan_amount=9,
            ),
            make_loan(1, None),
            make_loan(2, 6, extract_date=EVE),
        ]
    )
    for day in (EVE, DAY, EVE, DAY):
        lifecycles_df = derived_tables.upsert_loan_lifecycles(
            sources.on_days([day])["loans"], warehouse
        )
    assert rows(lifecycles_df) == [
        (1, None, EVE, DAY, EVE, EVE, 3, None),
        (2, 6, EVE, EVE, None, None, None, None),
    ]
