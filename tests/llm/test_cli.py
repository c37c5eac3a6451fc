"""Tests for the corpus CLI. The toxic text and password are synthetic test data."""

from __future__ import annotations

import pytest

from tallyhouse.llm.cli import main
from tallyhouse.llm.token_rollup import TokenRollup
from tallyhouse.llm.warc import read_manifest
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import texts
from tests.support import rows


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    documents_df = texts(spark, ["you stupid idiot", "password=hunter22"])
    tables = {
        "documents": documents_df.selectExpr("*", "'en' AS lang", "'web' AS source"),
        "labels": create_local_df(spark, [], "doc_id bigint, toxic int"),
        "pages": create_local_df(
            spark, [(1, "http://a/", "<p>")], "page_id bigint, url string, html string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{source_dir}/{name}.parquet")
    return lambda *args, output: main(
        [*args, "--source", str(source_dir), "--output", str(output)]
    )


def test_query_writes_results(spark, run, tmp_path):
    run("query", "secret_findings", output=tmp_path / "found")
    assert rows(spark.read.parquet(f"{tmp_path}/found"), "doc_id", "spans") == [
        (0, ""),
        (1, "assign:0:17"),
    ]


def test_pages_are_archived(spark, run, tmp_path):
    run("archive", output=tmp_path)
    assert rows(read_manifest(spark, str(tmp_path)), "records") == [(1,)]


def test_score_toxicity_uses_saved_model(spark, run, tmp_path):
    run("fit-toxicity", output=tmp_path)
    run("score-toxicity", "--model", str(tmp_path), output=tmp_path / "scores")
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert rows(scores_df.selectExpr("doc_id", "score >= 0.5")) == [
        (0, True),
        (1, False),
    ]


def test_count_tokens_is_idempotent_and_supports_withdrawal(spark, run, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    for _ in range(2):
        run("count-tokens", "--batch", "1", output=tmp_path)
    assert rows(rollup.totals(), "source", "lang", "n_documents") == [("web", "en", 2)]
    run("count-tokens", "--batch", "2", "--withdraw", output=tmp_path)
    assert rows(rollup.totals()) == []
