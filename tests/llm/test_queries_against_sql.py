"""Validate the exactly specified columns of the corpus queries against independent reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from tallyhouse.llm import queries, sql
from tests.support import sort_rows, rows


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return f"{data_dir}/sf0.01"


def assert_matches_sql(df, statement, source_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        expected = conn.sql(statement)
        assert rows(df, *expected.columns) == [
            pytest.approx(row) for row in sort_rows(expected.fetchall())
        ]


def test_url_verdicts(spark, source_dir):
    verdicts_df = queries.url_verdicts(spark, source_dir)
    assert_matches_sql(
        verdicts_df.selectExpr("*", "nvl2(rule, verdict, NULL) AS ruling"),
        sql.URL_FILTER_DECISIONS,
        source_dir,
    )
    assert set(rows(verdicts_df.filter("rule IS NULL"), "verdict")) == {
        ("allow",),
        ("block",),
    }


def test_archived_pages(spark, source_dir):
    assert_matches_sql(
        queries.archived_pages(spark, source_dir), sql.ARCHIVED_PAGES, source_dir
    )


def test_source_mix(spark, source_dir):
    mix_df = queries.source_mix(spark, source_dir)
    assert_matches_sql(mix_df, sql.SOURCE_TARGETS, source_dir)
    assert mix_df.filter(
        "taken NOT IN (size * floor(rate), size * ceil(rate)) OR taken > 3 * size"
    ).isEmpty()
    for _, target, sampled_size in rows(
        mix_df.groupBy("source_size", "target").sum("taken")
    ):
        assert sampled_size == pytest.approx(target, rel=0.15)
