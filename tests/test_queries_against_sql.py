"""Compare every query that has an exact result with independently written reference SQL.

Each query runs on the sample tables, and on an edge-case dataset using the plans Spark picks for large tables.
"""

from __future__ import annotations

from functools import partial

import pytest

from tallyhouse.audits import sql as audit_sql
from tallyhouse.cli import discover_queries
from tallyhouse.jobs import sql as job_sql
from tallyhouse.models import sql as model_sql
from tallyhouse.networks import sql as network_sql
from tallyhouse.reports import sql as report_sql
from tests.support import (
    assert_equals_sql,
    run_queries_concurrently,
    get_selected_names,
)

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (job_sql, audit_sql, report_sql, network_sql, model_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    source_dir = f"{data_dir}/sf0.001"
    return run_queries_concurrently(
        {
            name: partial(QUERIES[name], spark, source_dir)
            for name in get_selected_names(request)
        }
    )


@pytest.fixture(scope="module")
def odd_results(request, cluster_like_spark, odd_dir):
    names = get_selected_names(request)
    return run_queries_concurrently(
        {name: partial(QUERIES[name], cluster_like_spark, odd_dir) for name in names}
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(sample_results, data_dir, name):
    assert_equals_sql(
        sample_results[name].result(), SQL_STATEMENTS[name], f"{data_dir}/sf0.001"
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(odd_results, odd_dir, name):
    columns, rows = odd_results[name].result()
    assert rows, "the odd bank should give every query something to find"
    assert_equals_sql((columns, rows), SQL_STATEMENTS[name], odd_dir)


def test_only_approximate_queries_and_fitted_models_lack_reference_sql():
    assert QUERIES.keys() - SQL_STATEMENTS.keys() == {
        "approx_active_customers",
        "approx_amount_quantiles",
        "approx_frequent_counterparties",
        "account_closure_model",
        "loan_arrears_model",
        "customer_segments",
        "payment_anomaly_scores",
    }
