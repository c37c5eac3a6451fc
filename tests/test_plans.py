"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tallyhouse.audits import queries as audits
from tallyhouse.cli import discover_queries
from tallyhouse.jobs import backfill, catch_up
from tallyhouse.jobs.dimensions import merge_extracts
from tallyhouse.jobs.facts import DAILY_LOADS, PAYMENT_LOAD
from tallyhouse.models.anomalies import compute_anomaly_scores
from tallyhouse.models.closure import aggregate_recent_payments
from tallyhouse.operators.skew import HotKeys, distinct_semi_join
from tallyhouse.plans import facts
from tallyhouse.plans.dimensions import ALL_DIMENSIONS, HISTORY_DIMENSIONS
from tallyhouse.reports import queries as reports
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.releases import Draft
from tallyhouse.sinks.scratch import Scratch
from tallyhouse.sources import Sources
from tests.support import rows

DAY = date(2025, 1, 15)
READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ in (audits.__name__, reports.__name__)
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_has_no_python_udfs_or_cartesian_joins(spark, odd_dir, plan_of, name):
    plan = plan_of(READ_ONLY_QUERIES[name](spark, odd_dir))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize("load", DAILY_LOADS, ids=lambda load: load.fact.name)
def test_daily_load_pushes_down_date_filter_to_every_dated_source(
    spark, odd_dir, plan_of, load
):
    plan = plan_of(load.stage(Sources(spark, odd_dir).on_days([DAY]), DAY))
    scans = re.findall(r"/(\w+)\.parquet\]\n(.*)", plan)
    assert {table for table, _ in scans} == set(load.reads)
    assert all(
        "_date,2025-01-15)" in pushed_filters
        for table, pushed_filters in scans
        if table != "account_types"
    )
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_date_partitioned_source_is_pruned_and_matches_unpartitioned(
    spark, odd_dir, plan_of, tmp_path
):
    unpartitioned_sources = Sources(spark, odd_dir)
    unpartitioned_sources["loans"].write.partitionBy("extract_date").parquet(
        str(tmp_path / "loans.parquet")
    )
    pruned_df = Sources(spark, str(tmp_path)).on_days([DAY])["loans"]
    assert re.search(r"PartitionFilters: .*= 2025-01-15", plan_of(pruned_df))
    assert rows(pruned_df) == rows(unpartitioned_sources.on_days([DAY])["loans"])


def test_payment_load_shuffles_payments_once(spark, odd_dir, plan_of):
    plan = plan_of(PAYMENT_LOAD.stage(Sources(spark, odd_dir).on_days([DAY]), DAY))
    assert len(re.findall(r"hashpartitioning\(.*payment_id", plan)) == 1
    assert count_operators(plan, "BroadcastHashJoin") == 1


@pytest.mark.parametrize(
    "dimension", HISTORY_DIMENSIONS, ids=lambda dimension: dimension.name
)
def test_scd2_merge_has_no_join_and_one_sort_by_key(spark, odd_dir, plan_of, dimension):
    plan = plan_of(dimension.history(Sources(spark, odd_dir)))
    assert "Join" not in plan
    assert count_operators(plan, "Exchange") == (1 if dimension.rule.has_copies else 3)
    assert len(re.findall(r"Arguments: \[[^\n(]*valid_from#\d+ ASC", plan)) == 1


def test_reports_prune_unused_columns(spark, odd_dir, plan_of):
    assert "counterparty" not in plan_of(reports.payment_cube(spark, odd_dir))


def test_top_customers_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "10, Partial" in plan_of(reports.top_customers_by_commission(spark, odd_dir))


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_distinct_semi_join_filters_before_deduplicating(
    without_broadcasts, odd_dir, plan_of
):
    keys_df = without_broadcasts.range(9).toDF("payment_id")
    plan = plan_of(
        distinct_semi_join(Sources(without_broadcasts, odd_dir)["payments"], keys_df)
    )
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == [
        "payment_id"
    ] * count_operators(plan, "Exchange")
    assert count_operators(plan, "Exchange") == 2


def test_late_payments_are_read_only_from_affected_dates(
    without_broadcasts, odd_dir, plan_of, tmp_path, monkeypatch
):
    sources = Sources(without_broadcasts, odd_dir)
    warehouse = Warehouse(without_broadcasts, str(tmp_path))
    other_days_df = sources["payments"].where(f"transaction_date != '{DAY}'")
    backfill.backfill_payments(sources.using(payments=other_days_df), warehouse)
    original_keep, plans = Scratch.keep, []
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda self, df: plans.append(plan_of(df)) or original_keep(self, df),
    )
    catch_up.merge_missing_payments(sources, warehouse)
    wide_scan_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*amount", "".join(plans)
    )
    assert (
        len(wide_scan_filters) == 1
        and f"EqualTo(transaction_date,{DAY})" in wide_scan_filters[0]
    )


@pytest.mark.parametrize(
    "countries", [facts.by_latest_banks, facts.by_banks_of_the_time]
)
def test_payment_backfill_shuffles_payments_once(spark, odd_dir, plan_of, countries):
    plan = plan_of(
        facts.build_range_partitioned_payment_facts(
            *Sources(spark, odd_dir).read("payments", "partner_banks"), countries
        )
    )
    assert re.findall(r"(\w+)partitioning\(.*(?:payment_id|date_id)", plan) == ["range"]
    assert "SortMergeJoin" not in plan


def test_dimension_load_reuses_cached_scan_for_auxiliary_customer_tables(
    spark, odd_dir, warehouse, monkeypatch
):
    plans = {}

    def capture_plan(draft, name, df, settled):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()

    monkeypatch.setattr(Draft, "write", capture_plan)
    merge_extracts(Sources(spark, odd_dir), warehouse.dimensions, [DAY], ALL_DIMENSIONS)
    cache_readers = {name for name, plan in plans.items() if "InMemoryRelation" in plan}
    customer_readers = {
        dimension.name
        for dimension in ALL_DIMENSIONS
        if "crm_customers" in dimension.reads
    }
    assert customer_readers - cache_readers == {"dim_address", "dim_customer"}


def test_recent_payment_aggregation_reads_only_lookback_window(spark, odd_dir, plan_of):
    plan = plan_of(
        aggregate_recent_payments(Sources(spark, odd_dir)["payments"], [DAY])
    )
    assert (
        "GreaterThanOrEqual(posted_at,2024-12-18T00:00), LessThan(posted_at,2025-01-15T00:00)"
        in plan
    )


def test_anomaly_scores_do_not_shuffle_by_peer_group(spark, odd_dir, plan_of):
    plan = plan_of(
        compute_anomaly_scores(
            *Sources(spark, odd_dir).read("payments", "crm_customers", "partner_banks")
        )
    )
    assert "hashpartitioning(peer_group" not in plan


def test_hot_key_is_split_into_a_few_salt_buckets_per_partition(cluster_like_spark):
    hot_keys = HotKeys.find(
        cluster_like_spark.range(100_000).selectExpr("id", "1 AS key"),
        ["key"],
        row_id="id",
    )
    assert rows(hot_keys.pieces, "_pieces") == [(12,)]
