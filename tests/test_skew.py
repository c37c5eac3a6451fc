"""Tests that skew-aware operators distribute hot keys evenly and match the equivalent plain join or window."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.ordering import add_row_numbers, with_running_totals_and_lags
from tallyhouse.operators.skew import (
    HotKeys,
    fan_out_join,
    lookup_join,
    deduplicate_if_skewed,
)
from tests.support import rows


def make_keyed_df(spark, row_id_col, keys):
    return create_local_df(
        spark, list(enumerate(keys)), f"{row_id_col} bigint, key int"
    )


def test_hot_key_is_detected_and_salted_evenly(spark):
    df = spark.range(1_500_000).withColumn(
        "key", F.when(F.col("id") < 500_000, -1).otherwise(F.col("id"))
    )
    hot_keys = HotKeys.find(df, ["key"], "id")
    assert rows(hot_keys.pieces, "_hot_key.key") == [(-1,)]
    max_bucket_size = (
        hot_keys.scatter(df, "salt")
        .groupBy("key", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < 65_000


def test_deduplicates_only_when_skewed(spark):
    uniform_df = spark.range(200_000).selectExpr("id DIV 2 AS key")
    assert deduplicate_if_skewed(uniform_df, ["key"]) is uniform_df
    assert (
        deduplicate_if_skewed(
            uniform_df.union(spark.range(100_000).selectExpr("7L")), ["key"]
        ).count()
        == 100_000
    )


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not HotKeys.find(
        spark.range(200_000).withColumn("key", F.floor(F.col("id") / 100)),
        ["key"],
        "id",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(cluster_like_spark, how):
    facts_df = make_keyed_df(
        cluster_like_spark, "id", [1] * 60 + [2] * 30 + [None] * 30 + [3, 4, 5]
    )
    lookup_df = make_keyed_df(cluster_like_spark, "label", [1, 1, 3, 9, None])
    salted_df = lookup_join(facts_df, lookup_df, ["key"], row_id="id", how=how)
    assert "_salt" in salted_df._jdf.queryExecution().analyzed().toString()
    assert rows(salted_df) == rows(
        facts_df.join(lookup_df, "key", how), *salted_df.columns
    )


def test_fan_out_join_matches_left_join_with_hot_keys_on_either_side(
    cluster_like_spark,
):
    left_df = make_keyed_df(
        cluster_like_spark,
        "a",
        [1] * 20 + [2] * 20 + [3] + [4] * 20 + [None] * 20 + [5, 6],
    )
    right_df = make_keyed_df(
        cluster_like_spark, "b", [1] * 25 + [2] + [3] * 200 + [5, 5, 7]
    )
    joined_df = fan_out_join(
        left_df,
        right_df,
        HotKeys.find(left_df, ["key"], "a"),
        HotKeys.find(right_df, ["key"], "b"),
    )
    assert rows(joined_df) == rows(
        left_df.join(right_df, "key", "left"), "a", "key", "b"
    )


def test_fan_out_join_preserves_left_null_key_when_null_is_hot_on_right(
    cluster_like_spark,
):
    left_df = make_keyed_df(cluster_like_spark, "a", [None, 1])
    right_df = make_keyed_df(cluster_like_spark, "b", [None] * 40 + [1])
    joined_df = fan_out_join(
        left_df, right_df, HotKeys(["key"], "a"), HotKeys.find(right_df, ["key"], "b")
    )
    assert rows(joined_df) == [(0, None, None), (1, 1, 40)]


def test_add_row_numbers_is_gapless_across_range_partitions(cluster_like_spark):
    words = [f"{number:x}" for number in range(500)] + ["", "é", "😀", "\uffff"]
    df = create_local_df(cluster_like_spark, [(word,) for word in words], "word string")
    byte_sorted_words = sorted(words, key=str.encode)
    assert rows(add_row_numbers(df, ["word"], "nr", first=11), "nr", "word") == list(
        enumerate(byte_sorted_words, 11)
    )
    assert rows(add_row_numbers(df.limit(0), ["word"], "nr")) == []


def test_running_totals_and_lags_match_plain_window(cluster_like_spark):
    rng = Random(2)
    keys = (
        [1] * 300 + [None] * 120 + [2] * 9 + [rng.randrange(3, 60) for _ in range(100)]
    )
    records = [
        (i, key, rng.randrange(4), rng.choice([None, -3, 5]))
        for i, key in enumerate(keys)
    ]
    df = create_local_df(
        cluster_like_spark, records, "id bigint, key int, day int, value int"
    )

    value = F.coalesce("value", F.lit(0))
    window = Window.partitionBy("key").orderBy("day", "id")
    duplicated_df = create_local_df(
        cluster_like_spark, records + records[::5] + records[-1:] * 50, df.schema
    )
    result_df = with_running_totals_and_lags(
        duplicated_df,
        ["key"],
        ["day", "id"],
        totals={"sum": value},
        previous={"before": "value"},
    )
    assert rows(result_df) == rows(
        df.select("*", F.sum(value).over(window), F.lag("value").over(window))
    )
