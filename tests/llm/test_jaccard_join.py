from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.batches import rebatch_on_key_boundaries
from tallyhouse.llm.chosen_paths import ChosenPathConfig
from tallyhouse.llm.jaccard_join import deduplicate_documents, link_similar_texts
from tallyhouse.llm.shingles import mix64, sketch, to_sketch_matrix
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import random_words, texts, brute_force_dedup_results
from tests.support import rows


def expected_dedup_results(texts_by_id):
    def build_shingles(words):
        return (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = {
        doc_id: build_shingles((text or "").lower().split())
        for doc_id, text in texts_by_id.items()
    }
    return brute_force_dedup_results(
        shingle_sets, lambda a, b: a and 5 * len(a & b) >= 4 * len(a | b)
    )


@pytest.fixture(scope="module")
def corpus():
    """A large cluster near the threshold, a transitive chain, exact duplicates, and non-duplicates sharing a passage."""
    rng = random.Random(1)
    original = random_words(rng, 150)
    passage = random_words(rng, 60)
    long_text = random_words(rng, 400)

    def apply_random_edits(num_edits):
        positions = rng.sample(range(len(original)), num_edits)
        return [
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        ]

    documents = [apply_random_edits(rng.randint(0, 3)) for _ in range(120)]
    documents += [long_text[start : start + 100] for start in range(0, 300, 8)]
    documents += [passage + random_words(rng, 40) for _ in range(100)]
    documents += rng.choices(documents, k=30)
    return [" ".join(words) for words in rng.sample(documents, len(documents))]


def test_links_and_clusters_match_brute_force(spark, corpus):
    assert rows(link_similar_texts(texts(spark, corpus))) == expected_dedup_results(
        dict(enumerate(corpus))
    )


def test_oversized_buckets_and_cells_do_not_drop_matches(cluster_like_spark, corpus):
    config = ChosenPathConfig(small_bucket=4, task_bucket=12, max_depth=5)
    result_df = link_similar_texts(
        texts(cluster_like_spark, corpus), search=config, block_shingles=2000
    )
    assert rows(result_df) == expected_dedup_results(dict(enumerate(corpus)))


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, placements
):
    original = random_words(random.Random(3), 200)
    near_duplicates = [
        " ".join([*original[: i % 200], f"edit{i}", *original[i % 200 + 1 :]])
        for i in range(600)
    ]
    result_df = link_similar_texts(texts(spark, near_duplicates), block_shingles=2000)
    assert rows(result_df) == [(doc_id, 599, 0, doc_id == 0) for doc_id in range(600)]
    assert placements[-1] == 600


@pytest.mark.parametrize("target", [0.9, 0.999])
def test_pairs_at_threshold_meet_target_recall(target):
    config = ChosenPathConfig(target_recall=target)
    rng = np.random.default_rng(2)
    hits = 0
    trials = 1500
    for _ in range(trials):
        shingles = rng.integers(0, 2**64, 100, np.uint64)
        tokens = to_sketch_matrix([sketch(shingles[:90]), sketch(shingles[10:])])
        members = np.repeat([0, 1], config.runs)
        paths = np.tile(mix64(np.arange(config.runs, dtype=np.uint64)), 2)
        for _ in range(config.max_depth):
            members, paths = config.split(tokens, members, paths)
        shares_bucket = (
            len(np.intersect1d(paths[members == 0], paths[members == 1])) > 0
        )
        hits += (
            shares_bucket and (tokens[0] == tokens[1]).sum() >= config.least_agreement
        )
    assert hits / trials >= target - 3 * (target * (1 - target) / trials) ** 0.5


def test_deduplicates_edge_case_documents(spark):
    long_text = " ".join(f"word{i}" for i in range(150_000))
    texts_by_id = {
        1: None,
        2: None,
        3: "",
        4: " \n",
        5: "Two words",
        6: "two  WORDS",
        7: "two",
        -8: long_text,
    }
    texts_by_id |= {
        9: long_text + " more",
        10: "a b c d e f g h",
        11: "a b c d e f g h i",
        12: "b c d e f g h x",
    }
    records = [
        *texts_by_id.items(),
        (5, "Two words"),
        (6, "two  WORDS"),
        (10, "shorter"),
        (None, "two"),
    ]
    documents_df = create_local_df(spark, records, "doc_id bigint, text string")
    documents_df = documents_df.withColumns(
        {name: F.lit(0) for name in ("id", "kept", "count", "listed_id", "row")}
    )

    decisions_df = link_similar_texts(documents_df)
    assert rows(decisions_df) == expected_dedup_results(texts_by_id)
    assert (11, 1, 10, False) in rows(decisions_df)
    deduped_df = deduplicate_documents(documents_df, decisions_df)
    assert deduped_df.columns == documents_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "two"),
        *((i, texts_by_id[i]) for i in (-8, 1, 2, 3, 4, 5, 7, 10, 12)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(link_similar_texts(texts(spark, []))) == []


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_on_key_boundaries(batches, "key")
    ] == [[1], [2, 2, 2], [3], [4, 4]]


def test_sample_corpus_duplicates_match_brute_force(spark, data_dir):
    texts_by_id = dict(
        rows(
            queries.read_table(spark, f"{data_dir}/sf0.001", "documents"),
            "doc_id",
            "text",
        )
    )
    assert rows(
        queries.text_duplicates(spark, f"{data_dir}/sf0.001")
    ) == expected_dedup_results(texts_by_id)
