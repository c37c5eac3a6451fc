from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import resample_documents, plan_mix, word_count
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import texts
from tests.support import rows


def make_sizes_df(spark, documents):
    records = [(doc_id, *document) for doc_id, document in enumerate(documents)]
    return create_local_df(spark, records, "doc_id long, source string, size long")


def make_weights_df(spark, weights):
    return create_local_df(spark, list(weights.items()), "source string, weight int")


def test_word_count_splits_on_ascii_whitespace_only(spark):
    documents_df = texts(
        spark, [None, "", " a\tb\x0bc\r\n", "a\xa0b\x1cc", "a " * 300_000]
    )
    assert [
        size for _, size in rows(documents_df.select("doc_id", word_count("text")))
    ] == [0, 0, 3, 1, 300_000]


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sizes_df = make_sizes_df(
        spark, [(source, 1) for source in ("b", None, "😀", "￿", "B", "", "b")]
    )
    assert dict(rows(queries.source_weights(sizes_df))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "￿": 5,
        "😀": 2,
        None: 1,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes_df = make_sizes_df(
        spark,
        [
            ("tiny", 10),
            ("small", 80),
            (None, 400),
            ("large", 500),
            ("blank", None),
            ("spare", 10),
        ],
    )
    plan = plan_mix(
        sizes_df,
        make_weights_df(
            spark, {"tiny": 5, "small": 2, None: 1, "large": 1, "blank": 5, "absent": 9}
        ),
    )
    assert rows(plan, "source", "source_size", "target", "rate") == [
        (None, 400, 365.0, 365 / 400),
        ("blank", 0, 0.0, 0.0),
        ("large", 500, 365.0, 365 / 500),
        ("small", 80, 240.0, 3.0),
        ("spare", 10, 0.0, 0.0),
        ("tiny", 10, 30.0, 3.0),
    ]


@pytest.mark.parametrize("seed_trials", [1, 16])
def test_resampling_emits_floor_rate_copies_and_samples_remainder(
    spark, cluster_like_spark, seed_trials
):
    documents = [("hot", 1)] * 6000 + [(None, 1)] * 2000

    def collect_resampled_rows(session, num_partitions):
        sizes_df = make_sizes_df(session, documents).repartition(num_partitions)
        plan = plan_mix(
            sizes_df,
            make_weights_df(session, {"hot": 3, None: 5}),
            seed_trials=seed_trials,
        )
        return rows(resample_documents(sizes_df, plan), "doc_id", "source", "copy")

    resampled_rows = collect_resampled_rows(spark, 2)
    assert resampled_rows == collect_resampled_rows(cluster_like_spark, 5)
    copy_counts = Counter((source, copy) for _, source, copy in resampled_rows)
    assert copy_counts == {
        ("hot", 0): pytest.approx(3000, abs=150),
        (None, 0): 2000,
        (None, 1): 2000,
        (None, 2): pytest.approx(1000, abs=90),
    }


def test_resampling_preserves_columns_and_duplicate_rows(spark):
    conflicting_columns = {
        name: F.lit("kept") for name in ("rate", "seed", "key", "document")
    }
    sizes_df = make_sizes_df(spark, [("a", 4)]).withColumns(conflicting_columns)
    sizes_df = sizes_df.union(sizes_df).union(
        sizes_df.withColumn("doc_id", F.lit(None))
    )
    resampled_df = resample_documents(
        sizes_df.withColumn("copy", F.lit("old")),
        plan_mix(sizes_df, make_weights_df(spark, {"a": 1}), scale=2),
    )
    assert rows(resampled_df.drop("copy")) == rows(sizes_df.union(sizes_df))


def test_empty_input_returns_no_rows(spark):
    sizes_df = make_sizes_df(spark, [])
    assert (
        rows(
            resample_documents(
                sizes_df, plan_mix(sizes_df, queries.source_weights(sizes_df))
            )
        )
        == []
    )
