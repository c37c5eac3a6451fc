from __future__ import annotations

from datetime import date

from tallyhouse.cli import main
from tallyhouse.jobs.facts import DAILY_LOADS
from tallyhouse.plans.dimensions import ALL_DIMENSIONS
from tallyhouse.streaming.extracts import LatestAccountsFeed
from tallyhouse.views import create_views
from tests.support import rows, write_rows


def test_nightly_writes_all_tables_and_logs_row_counts(spark, odd_dir, warehouse):
    assert (
        main(
            [
                "nightly",
                "--day",
                "2025-01-15",
                "--source",
                odd_dir,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )

    release = warehouse.dimensions.latest()
    log_df = warehouse.run_log.read()
    assert release.tables.keys() == {dimension.name for dimension in ALL_DIMENSIONS}
    assert rows(release.read("dim_account").select("valid_from").distinct()) == [
        (date(2025, 1, 15),)
    ]
    row_counts = {
        load.process_name: warehouse.fact(load.fact).read().count()
        for load in DAILY_LOADS
    }
    assert dict(rows(log_df, "process_name", "records_processed")) == row_counts | {
        "ETL LOAD": 0
    }
    assert log_df.dropna(subset=["execution_date", "created_at"]).count() == 5


def test_repaired_dimensions_join_in_sql_without_dropping_or_duplicating_rows(
    spark, odd_dir, warehouse
):
    path_args = ["--source", odd_dir, "--warehouse", warehouse.root]
    assert (
        main(["dimensions", "--repaired", *path_args])
        == main(["backfill", "balances", *path_args])
        == 0
    )
    assert len(create_views(warehouse)) == len(ALL_DIMENSIONS) + 4

    balances_df = spark.sql(
        """SELECT * FROM fact_account_balance f JOIN dim_date d USING (date_id)
        JOIN dim_account a ON a.account_id = f.account_id AND d.date BETWEEN a.valid_from AND a.valid_until"""
    )
    customer_risk_df = spark.sql(
        "SELECT * FROM dim_customer JOIN dim_risk_category USING (risk_category_id)"
    )
    assert balances_df.count() == spark.table("fact_account_balance").count() > 0
    assert customer_risk_df.count() == spark.table("dim_customer").count() > 0


def test_nightly_without_accounts_fails_after_running_other_jobs(
    make_sources, warehouse, capsys
):
    path_args = ["--source", make_sources().root, "--warehouse", warehouse.root]
    assert (
        main(["nightly", "--day", "2025-01-15", "--expect-extracts", *path_args]) == 1
    )
    assert (
        "No account balance data found for date: 2025-01-15" in capsys.readouterr().err
    )
    assert rows(warehouse.run_log.read(), "status") == [
        ("END",),
        ("FAILED",),
        ("START",),
        ("SUCCESS",),
        ("SUCCESS",),
    ]


def test_nightly_without_extracts_loads_only_payments(make_sources, warehouse):
    assert (
        main(
            [
                "nightly",
                "--day",
                "2025-01-15",
                "--source",
                make_sources().root,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert rows(warehouse.run_log.read(), "process_name", "status") == [
        ("fact_payments_daily_load", "SUCCESS")
    ]


def test_query_writes_result_for_requested_day(spark, make_sources, tmp_path):
    sources = make_sources(
        crm_customers=[
            {"customer_id": day, "extract_date": date(2024, 5, day)} for day in (1, 2)
        ]
    )
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "customers_as_of",
                "--day",
                "2024-05-01",
                "--source",
                sources.root,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(output), "customer_id") == [(1,)]


def test_feed_ingests_inbox_files(make_sources, warehouse, tmp_path):
    write_rows(
        tmp_path / "inbox/bank_accounts/first.parquet",
        "bank_accounts",
        [{"account_id": 4}],
    )
    path_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--source",
        make_sources().root,
        "--warehouse",
        warehouse.root,
    ]
    assert main(["feed", "accounts", *path_args]) == 0
    assert rows(LatestAccountsFeed(warehouse).read(), "account_id") == [(4,)]
