"""Tests for backfills, nightly loads, outage recovery, purges and jobs that read only from the warehouse.

All personal data is fictional.
"""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main, discover_queries
from tallyhouse.errors import LoadError, OutOfOrderLoadError
from tallyhouse.functions.dates import OPEN_END_DATE as OPEN
from tallyhouse.jobs import backfill, catch_up, erasure, monthly_mart, summaries
from tallyhouse.jobs import sql as job_sql
from tallyhouse.jobs.dimensions import load_dimensions
from tallyhouse.jobs.drills import WarehouseWithFailingLog
from tallyhouse.jobs.facts import DAILY_LOADS, PAYMENT_RELOAD
from tallyhouse.jobs.inferred_members import infer_members, read_placeholders
from tallyhouse.jobs.nightly import load_current_state, run_all_loads
from tallyhouse.plans import facts
from tallyhouse.plans.dimensions import (
    ACCOUNT,
    ADDRESS,
    BANK,
    BRANCH,
    CURRENCY,
    CUSTOMER,
    DEPARTMENTS,
)
from tallyhouse.plans.placeholders import DIMENSION_BY_FOREIGN_KEY
from tallyhouse.reports import loans
from tallyhouse.reports.stored import STORED_REPORTS, StarSchema
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.day_table import DayPartitionedTable
from tallyhouse.sinks.run_log import RunLog
from tallyhouse.sources.tables import EXTRACTED_TABLES, Sources
from tests.support import assert_equals_sql, get_file_mtimes, rows, write_sources

JAN = date(2025, 1, 15)
LATE_JAN = date(2025, 1, 30)
FEB = date(2025, 2, 10)
MARCH = date(2025, 3, 5)


def make_payment(payment_id, day, **overrides):
    defaults = {
        "status": "COMPLETED",
        "posted_at": datetime(2025, 3, 9),
        "amount": 5,
        "account_id": 1,
        "branch_id": 1,
    }
    return defaults | {"payment_id": payment_id, "transaction_date": day} | overrides


def make_account(day, **overrides):
    defaults = {
        "account_id": 1,
        "account_type_id": 1,
        "branch_id": 1,
        "currency_id": 1,
        "opening_date": JAN,
    }
    return defaults | {"extract_date": day} | overrides


def customer(day, customer_id, **overrides):
    return {"customer_id": customer_id, "extract_date": day} | overrides


def snapshot_warehouse(warehouse):
    dimension_rows = {
        name: rows(warehouse.dimension(name))
        for name in warehouse.dimensions.latest().tables
    }
    return dimension_rows | {
        load.fact.name: rows(warehouse.fact(load.fact).read()) for load in DAILY_LOADS
    }


def get_table_file_mtimes(warehouse):
    return {
        path: mtime
        for path, mtime in get_file_mtimes(warehouse.root).items()
        if not path.startswith("etl_log")
    }


@pytest.fixture(scope="module")
def caught_up(spark, odd_dir, tmp_path_factory):
    """Return a warehouse of the edge-case data after a backfill, one nightly load and a catch-up, with outages between."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("caught-up")))
    path_args = ["--source", odd_dir, "--warehouse", warehouse.root]
    catch_up.load_pending_days(
        Sources(spark, odd_dir), warehouse, through=date(2025, 1, 10)
    )
    assert (
        main(["nightly", "--day", "2025-02-01", *path_args])
        == main(["catch-up", *path_args])
        == 0
    )
    return warehouse


def test_catch_up_fills_gaps_and_is_idempotent(spark, odd_dir, caught_up):
    mtimes_before = get_table_file_mtimes(caught_up)
    catch_up.load_pending_days(Sources(spark, odd_dir), caught_up)
    assert get_table_file_mtimes(caught_up) == mtimes_before
    totals_df = summaries.compute_daily_control_totals(caught_up)
    assert_equals_sql(
        (totals_df.columns, rows(totals_df)), job_sql.WAREHOUSE_CATCH_UP, odd_dir
    )


@pytest.mark.parametrize("name", STORED_REPORTS)
def test_warehouse_report_matches_source_report(spark, odd_dir, caught_up, name):
    if name == "loan_roll_rates":
        expected_df = loans.roll_rates(
            facts.join_loans_to_accounts(
                *Sources(spark, odd_dir).read("loans", "bank_accounts")
            )
        )
    else:
        expected_df = discover_queries()[name](spark, odd_dir)
    actual_df = STORED_REPORTS[name](StarSchema(caught_up))
    assert (actual_df.dtypes, rows(actual_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )


def test_report_reads_only_requested_date_partitions(caught_up):
    report_df = STORED_REPORTS["loan_arrears_by_officer"](
        StarSchema(caught_up, JAN, JAN)
    )
    assert set(re.findall(r"date_id=(\d+)", " ".join(report_df.inputFiles()))) == {
        "20250115"
    }


TABLES_COVERING_ALL_SOURCES = (ADDRESS, ACCOUNT, BANK, CURRENCY, DEPARTMENTS)


@pytest.fixture(scope="module")
def one_night(spark, tmp_path_factory):
    base_record = {"extract_date": JAN}
    source_dir = write_sources(
        tmp_path_factory.mktemp("sources"),
        bank_accounts=[make_account(JAN)],
        crm_customers=[customer(JAN, 1)],
        loans=[
            base_record | {"loan_id": loan_id, "account_id": 1} for loan_id in (1, 2)
        ],
        deposits=[
            base_record | {"deposit_id": 1, "account_id": 1, "interest_accrued": 3}
        ],
        partner_banks=[
            base_record | {"bank_id": 7, "country_id": 4},
            {"bank_id": 7, "extract_date": date(2025, 1, 1)},
        ],
        branches=[base_record | {"branch_id": 1}],
        employees=[base_record | {"employee_id": 1}],
        bank_departments=[base_record | {"department_id": 1}],
        reference_codes=[base_record | {"code_id": 1, "code_list": "CURRENCY"}],
        account_types=[{"account_type_id": 1, "type_category": "DEPOSIT"}],
        payments=[make_payment(1, JAN, counterparty_bank_id=7)],
    )
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("one-night")))
    run_all_loads(sources, warehouse, JAN, TABLES_COVERING_ALL_SOURCES)
    return sources, warehouse, snapshot_warehouse(warehouse)


@pytest.mark.parametrize("table", sorted({*EXTRACTED_TABLES, "payments"}))
def test_nightly_rerun_after_source_purge_leaves_rows_unchanged(one_night, table):
    sources, warehouse, snapshot_before = one_night
    date_column = "transaction_date" if table == "payments" else "extract_date"
    purged_sources = sources.using(
        **{table: sources[table].filter(f"{date_column} != '{JAN}'")}
    )
    with suppress() if table == "payments" else pytest.raises(LoadError, match="gone"):
        run_all_loads(purged_sources, warehouse, JAN, TABLES_COVERING_ALL_SOURCES)
    assert snapshot_warehouse(warehouse) == snapshot_before


def test_tables_without_extract_dates_load_as_current_state(spark, warehouse, tmp_path):
    for day, iban in ((JAN, "old"), (FEB, "new")):
        write_sources(
            tmp_path,
            bank_accounts=[make_account(None, iban=iban)],
            loans=[{"loan_id": 9, "account_id": 1}],
        )
        for path in (tmp_path / f"{table}.parquet" for table in EXTRACTED_TABLES):
            pq.write_table(pq.read_table(path).drop_columns("extract_date"), path)
        load_current_state(Sources(spark, str(tmp_path)), warehouse, day, [ACCOUNT])

    mtimes_before = get_table_file_mtimes(warehouse)
    with pytest.raises(OutOfOrderLoadError):
        load_current_state(Sources(spark, str(tmp_path)), warehouse, JAN, [ACCOUNT])
    assert get_table_file_mtimes(warehouse) == mtimes_before

    versions = rows(
        warehouse.dimension(ACCOUNT.name), "valid_from", "valid_until", "account_iban"
    )
    assert versions == [(JAN, date(2025, 2, 9), "old"), (FEB, OPEN, "new")]
    assert rows(warehouse.fact(facts.LOANS).read(), "date_id", "loan_id") == [
        (20250115, 9),
        (20250210, 9),
    ]


def test_current_state_load_rejects_future_date(make_sources, warehouse):
    with pytest.raises(LoadError, match="lies ahead"):
        load_current_state(make_sources(), warehouse, date(2925, 1, 15))


@pytest.mark.parametrize(
    "job", [*backfill.FACT_BACKFILLS, catch_up.merge_missing_payments]
)
def test_job_logs_failure_when_success_cannot_be_logged(one_night, warehouse, job):
    with pytest.raises(OSError):
        job(one_night[0], WarehouseWithFailingLog(warehouse.spark, warehouse.root))
    assert rows(warehouse.run_log.read(), "status") == [("FAILED",)]


def test_run_log_failure_does_not_mask_job_error(warehouse, monkeypatch):
    def failing_append(*args):
        raise OSError("disk full")

    monkeypatch.setattr(RunLog, "append", failing_append)
    with pytest.raises(
        LoadError, match="no extract\n.*disk full"
    ), warehouse.run_log.recording_failure("job"):
        raise LoadError("no extract")


def test_mart_rebuilds_only_changed_months(make_sources, warehouse):
    sources = make_sources(
        bank_accounts=[
            make_account(JAN, current_balance=1),
            make_account(LATE_JAN, current_balance=70),
            make_account(FEB, currency_id=2),
        ],
        loans=[
            {
                "loan_id": loan_id,
                "account_id": 1,
                "principal_past_due": 4,
                "extract_date": LATE_JAN,
            }
            for loan_id in (1, 2)
        ],
        branches=[
            {
                "branch_id": 1,
                "branch_name": "Old",
                "status": "INACTIVE",
                "extract_date": LATE_JAN,
            }
        ],
        reference_codes=[
            {
                "code_id": 1,
                "code_list": "CURRENCY",
                "code_value": "EUR",
                "extract_date": JAN,
            }
        ],
        payments=[
            make_payment(1, date(2024, 12, 31)),
            make_payment(2, JAN),
            make_payment(3, MARCH),
            make_payment(4, JAN, commission=1),
        ],
    )
    on_time_sources = sources.using(
        payments=sources["payments"].filter("payment_id < 4")
    )
    dimensions = (ACCOUNT, BRANCH, CURRENCY)
    catch_up.load_pending_days(on_time_sources, warehouse, dimensions, through=LATE_JAN)
    backfill.backfill_payments(on_time_sources, warehouse, [MARCH])
    assert monthly_mart.refresh_mart(warehouse) == [202412, 202501, 202503]

    catch_up.merge_missing_payments(sources, warehouse)
    assert monthly_mart.refresh_mart(warehouse) == [202501]
    load_dimensions(sources, warehouse, [FEB], dimensions)
    assert monthly_mart.refresh_mart(warehouse) == [202503]
    assert rows(monthly_mart.read_mart(warehouse)) == [
        (202412, 1, None, None, None, 1, 5, 0, 0, 0, 0, 0),
        (202501, 1, 1, "Old", "EUR", 2, 10, 1, 1, 70, 2, 8),
        (202503, 1, 2, "Old", None, 1, 5, 0, 0, 0, 0, 0),
    ]

    PAYMENT_RELOAD.run(make_sources(), warehouse, MARCH)
    assert monthly_mart.refresh_mart(warehouse) == [202503]
    mtimes_before = get_table_file_mtimes(warehouse)
    assert (
        monthly_mart.refresh_mart(warehouse) == []
        and get_table_file_mtimes(warehouse) == mtimes_before
    )
    assert rows(monthly_mart.read_mart(warehouse), "month_id") == [(202412,), (202501,)]


def test_inferred_member_is_used_until_dimension_row_arrives(make_sources, warehouse):
    customer_refs = [(1, JAN), (2, JAN), (2, LATE_JAN), (3, MARCH), (None, JAN)]
    sources = make_sources(
        crm_customers=[
            customer(JAN, 1),
            customer(FEB, 2, last_name="Late"),
            customer(FEB, 3),
        ],
        payments=[
            make_payment(
                payment_id,
                day,
                customer_id=customer_id,
                account_id=None,
                branch_id=None,
            )
            for payment_id, (customer_id, day) in enumerate(customer_refs)
        ],
    )
    dimensions = tuple(DIMENSION_BY_FOREIGN_KEY.values())
    load_dimensions(sources, warehouse, [JAN], dimensions)
    backfill.backfill_payments(sources, warehouse)
    mtimes_before = get_table_file_mtimes(warehouse)
    inferred = infer_members(warehouse)
    assert rows(read_placeholders(inferred)) == [
        ("dim_customer", 2, JAN, OPEN, 2),
        ("dim_customer", 3, MARCH, OPEN, 1),
    ]
    assert (
        infer_members(warehouse) == inferred
        and mtimes_before.items() <= get_table_file_mtimes(warehouse).items()
    )

    load_dimensions(sources, warehouse, [JAN, FEB], dimensions)
    customers_df = warehouse.dimension("dim_customer")
    assert rows(
        customers_df,
        "customer_id",
        "valid_from",
        "valid_until",
        "surname",
        "is_inferred",
    ) == [
        (1, JAN, OPEN, None, False),
        (2, JAN, date(2025, 2, 9), None, True),
        (2, FEB, OPEN, "Late", False),
        (3, FEB, OPEN, None, False),
    ]


def test_truncated_extract_blocks_erasure_unless_max_shrinkage_is_raised(
    make_sources, warehouse
):
    sources = make_sources(
        crm_customers=[
            *(customer(JAN, customer_id) for customer_id in range(4)),
            *[customer(FEB, 0)] * 4,
        ],
        payments=[make_payment(1, JAN, customer_id=1, counterparty_name="Grocer")],
    )
    load_dimensions(sources, warehouse, [JAN], (CUSTOMER, ADDRESS))
    payments_table = backfill.backfill_payments(sources, warehouse)
    command = ["erase", "--source", sources.root, "--warehouse", warehouse.root]
    mtimes_before = get_table_file_mtimes(warehouse)
    assert main(command) == 1 and get_table_file_mtimes(warehouse) == mtimes_before
    assert rows(
        warehouse.run_log.read().filter("status = 'FAILED'"), "error_message"
    ) == [("Nothing erased: the extract of 2025-02-10 has 1 of 4 customers",)]
    assert main([*command, "--max-shrinkage", "0.8"]) == 0
    assert rows(payments_table.read(), "counterprty_name") == [(None,)]


def test_interrupted_erasure_completes_on_retry_and_leaves_no_copies(
    make_sources, warehouse, monkeypatch
):
    def crash(*args):
        raise OSError("power cut")

    sources = make_sources(
        crm_customers=[
            *(
                customer(
                    day,
                    1,
                    last_name=f"Leaver {day}",
                    street=f"Leaver {day}",
                    city="Town",
                )
                for day in (JAN, FEB)
            ),
            *(
                customer(day, 2, last_name="Stayer", street="Long Road")
                for day in (JAN, FEB, MARCH)
            ),
        ],
        branches=[{"branch_id": 1, "street": "High Street", "extract_date": JAN}],
        payments=[
            make_payment(1, JAN, customer_id=1, counterparty_name="Leaver's dentist"),
            *(
                make_payment(payment_id, day, customer_id=2, counterparty_name="Grocer")
                for payment_id, day in ((2, JAN), (3, FEB))
            ),
        ],
    )
    for day in (JAN, FEB, MARCH):
        load_dimensions(sources, warehouse, [day], (CUSTOMER, ADDRESS))
    payments_table = backfill.backfill_payments(sources, warehouse)
    departed_df = erasure.find_departed_customers(sources["crm_customers"])
    february_mtimes = get_file_mtimes(f"{payments_table.path}/date_id=20250210")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DayPartitionedTable, "replace_days", crash)
        erasure.erase_customers(warehouse, departed_df)
    assert erasure.erase_customers(warehouse, departed_df) == {
        "dim_customer": 0,
        "dim_address": 0,
        "fact_payments": 1,
    }
    mtimes_after_erasure = get_table_file_mtimes(warehouse)
    assert (
        not any(erasure.erase_customers(warehouse, departed_df).values())
        and get_table_file_mtimes(warehouse) == mtimes_after_erasure
    )
    logged_counts = rows(
        warehouse.run_log.read()
        .filter("details LIKE 'Erased%'")
        .groupBy("details")
        .sum("records_processed")
    )
    assert logged_counts == [
        ("Erased in dim_address", 2),
        ("Erased in dim_customer", 2),
        ("Erased in fact_payments", 1),
    ]

    assert not any(
        "Leaver" in str(pq.read_table(path).to_pylist())
        for path in Path(warehouse.root).rglob("*.parquet")
    )
    assert get_file_mtimes(f"{payments_table.path}/date_id=20250210") == february_mtimes
    payment_rows = rows(
        payments_table.read(), "payment_id", "counterprty_name", "amount"
    )
    assert payment_rows == [(1, None, 5), (2, "Grocer", 5), (3, "Grocer", 5)]
    assert rows(
        warehouse.dimension("dim_address"), "source_id", "source_type", "street", "city"
    ) == [
        (1, "BRANCH", "High Street", None),
        (1, "CUST", None, "Town"),
        (1, "CUST", None, "Town"),
        (2, "CUST", "Long Road", None),
    ]
