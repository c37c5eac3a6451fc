"""End-to-end corpus pipeline tests. The insults and the password are synthetic test data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import bpe, queries
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import random_words
from tests.support import rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = ("score", "secrets", "copy", "size", "document", "row", "kept")
TOXIC = 100
NEAR_COPY = 101
EXACT_COPY = 102
LEAKY = 103
NULL_TEXT = 104


def write_corpus(spark, corpus_dir, records, labels):
    documents_df = create_local_df(spark, records, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS}
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input documents and each stage's output, read back from Parquet."""
    rng = random.Random(1)
    texts_by_id = {
        i: " ".join(random_words(rng, 80)) + " you pathetic idiot" * (i % 4 == 0)
        for i in range(TOXIC + 1)
    }
    texts_by_id |= {
        NEAR_COPY: texts_by_id[1] + " more",
        EXACT_COPY: texts_by_id[2],
        LEAKY: "my password=hunter22 ok",
        NULL_TEXT: None,
    }
    records = [
        (i, text, "en", ("a", "b", None)[i % 3], text and len(text))
        for i, text in texts_by_id.items()
    ]
    records += [records[3], (None, "no id", None, None, None)]
    labels = [(i, int(i % 4 == 0)) for i in range(TOXIC)]

    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), records, labels)
    results = {
        "documents": (
            documents_df := queries.read_table(spark, corpus_dir, "documents")
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        documents_df = results[name] = spark.read.parquet(f"{corpus_dir}/{name}")
    return results


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in rows(df, "doc_id")]


def test_all_stages_except_last_preserve_input_schema(stages):
    assert all(
        df.dtypes == stages["documents"].dtypes
        for name, df in stages.items()
        if name != "bpe"
    )
    assert set(rows(stages["bpe"], *CONFLICTING_COLUMNS)) == {
        ("own",) * len(CONFLICTING_COLUMNS)
    }


def test_toxicity_filter_drops_only_toxic_documents(stages):
    assert collect_doc_ids(stages["toxicity"]) == [
        doc_id
        for doc_id in collect_doc_ids(stages["documents"])
        if doc_id not in range(0, TOXIC + 1, 4)
    ]


def test_deduplication_keeps_one_document_per_cluster(stages):
    input_ids = dict.fromkeys(collect_doc_ids(stages["toxicity"]))
    assert collect_doc_ids(stages["near_duplicates"]) == [
        doc_id for doc_id in input_ids if doc_id not in (NEAR_COPY, EXACT_COPY)
    ]


def test_redacts_only_secrets(stages):
    changed_df = stages["secrets"].exceptAll(stages["near_duplicates"])
    assert rows(changed_df, "doc_id", "text", "n_chars") == [
        (LEAKY, "my password=[SECRET] ok", 23)
    ]
    assert collect_doc_ids(stages["secrets"]) == collect_doc_ids(
        stages["near_duplicates"]
    )


def test_source_proportions_match_mixing_weights(stages):
    word_counts = dict(
        rows(queries.word_sizes(stages["mixing"]).groupBy("source").sum("size"))
    )
    proportions = {
        source: size / sum(word_counts.values()) for source, size in word_counts.items()
    }
    assert proportions == pytest.approx({"a": 5 / 8, "b": 2 / 8, None: 1 / 8}, abs=0.03)


def test_tokens_decode_to_mixing_stage_texts(stages):
    decoded_df = bpe.decode(stages["bpe"], queries.standard_vocabulary()).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert rows(decoded_df) == rows(
        stages["mixing"].fillna("", "text"), "doc_id", "text"
    )


def test_cli_writes_each_stage_and_reports_row_counts(spark, tmp_path, capsys):
    values = ["you stupid idiot", "a fine day", "a fine day"]
    source_dir = write_corpus(
        spark,
        tmp_path,
        [(i, text, "en", "a", len(text)) for i, text in enumerate(values)],
        [],
    )
    corpus_pipeline.main(["--source", source_dir, "--output", f"{tmp_path}/built"])
    assert capsys.readouterr().out.splitlines()[:2] == [
        "toxicity: 2 rows",
        "near_duplicates: 1 rows",
    ]
    assert collect_doc_ids(spark.read.parquet(f"{tmp_path}/built/5-bpe")) == [1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []
