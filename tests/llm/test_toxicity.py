"""Toxicity classifier tests. All insults are synthetic test data, including the invented "grok..." words."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.llm.toxicity_features import FEATURES, Lexicon, extract_features
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import random_words, texts
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def extract_feature_dicts(*values, **weights):
    return [
        dict(zip(FEATURES, row, strict=True))
        for row in extract_features(pa.array(values), Lexicon(weights))
    ]


def generate_text(rng, is_toxic):
    words = random_words(rng, 60) + [
        f"grok{suffix}" for suffix in random_words(rng, 3) if is_toxic
    ]
    return " ".join(rng.sample(words, len(words)))


def test_extracts_features_from_short_toxic_text():
    (features,) = extract_feature_dicts(
        "YOU st00pid, worthless 1d10t!! grokba go awaaay now", grok=0.75
    )
    assert features == pytest.approx(
        {
            "insults": 2,
            "insult_density": 2 / 8,
            "learnt_weight": 0.75,
            "learnt_density": 0.75 / 8,
            "hits": 3,
            "hit_density": 3 / 8,
            "second_person_density": 1 / 8,
            "second_person_proximity": 1 / 2 + 1 / 3 + 1 / 4,
            "capital_rate": 1 / 8,
            "shouting_rate": 1 / 8,
            "punctuation_rate": 2 / 8,
            "exclamation_rate": 1 / 8,
            "obfuscation_rate": 3 / 8,
        }
    )


def test_features_are_independent_of_batching():
    values = ["thank you", "idiot", "", " \n", "you"]
    assert extract_feature_dicts(*values) == [
        extract_feature_dicts(value)[0] for value in values
    ]
    assert not any(extract_feature_dicts("")[0].values())


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    labelled = [(generate_text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(240)]
    duplicated_text = (
        generate_text(rng, True)
        + " "
        + " ".join(f"quill{letter}pen" for letter in "abcdef")
        + " xylophone yacht"
    )
    return [
        *labelled,
        *((f"{duplicated_text} {i}", 1) for i in range(4)),
        (None, 0),
        ("", 0),
        ("unlabelled", None),
    ]


def fit_model(spark, examples, num_partitions):
    documents_df = texts(spark, [text for text, _ in examples]).repartition(
        num_partitions
    )
    labels_df = create_local_df(
        spark,
        [*((i, label) for i, (_, label) in enumerate(examples)), (None, 1)],
        LABELS_SCHEMA,
    )
    return fit_toxicity(
        documents_df.union(documents_df.limit(5)), labels_df.union(labels_df), trees=8
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_model(spark, examples, 2)


def test_lexicon_learns_stem_and_ignores_rare_words_in_near_duplicates(model):
    assert model.lexicon["grok"] > 0.9
    assert len(model.lexicon) <= 6


def test_classifies_unseen_texts_without_truncation(spark, model):
    rng = random.Random(2)
    unseen_texts = [generate_text(rng, i % 2) for i in range(60)]
    text_with_toxic_suffix = " ".join(random_words(rng, 50_000) + ["grokba"] * 2500)
    scores = [
        score
        for _, score in rows(
            model.score(texts(spark, [*unseen_texts, "", text_with_toxic_suffix])),
            "doc_id",
            "score",
        )
    ]
    assert [score >= 0.5 for score in scores] == [False, True] * 31
    assert all(0 <= score <= 1 for score in scores)


def test_scoring_preserves_rows_and_columns(spark, model):
    conflicting_columns = (
        "features",
        "prediction",
        "probability",
        "rawPrediction",
        "raw",
        "label",
        "score",
    )
    documents_df = texts(spark, [None, ""]).withColumns(
        {name: F.lit("kept") for name in conflicting_columns}
    )
    scored_df = model.score(documents_df.union(documents_df))
    assert scored_df.columns == documents_df.columns
    assert rows(scored_df.drop("score")) == rows(
        documents_df.union(documents_df).drop("score")
    )
    assert len(set(rows(scored_df, "score"))) == 1
    assert rows(model.score(texts(spark, []))) == []


def test_model_is_independent_of_partitioning(spark, examples, model):
    documents_df = texts(spark, [text for text, _ in examples])
    assert rows(fit_model(spark, examples, 5).score(documents_df)) == rows(
        model.score(documents_df)
    )


def test_save_and_load_preserve_scores(spark, examples, model, tmp_path):
    model.save(spark, str(tmp_path))
    documents_df = texts(spark, [text for text, _ in examples])
    assert rows(ToxicityModel.load(spark, str(tmp_path)).score(documents_df)) == rows(
        model.score(documents_df)
    )


def test_save_rejects_overwrite_and_load_rejects_feature_mismatch(
    spark, tmp_path, monkeypatch
):
    ToxicityModel({"grök": 0.75}).save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        ToxicityModel({}).save(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["model"]
    assert ToxicityModel.load(spark, str(tmp_path)) == ToxicityModel({"grök": 0.75})

    monkeypatch.setattr(toxicity, "FEATURES", FEATURES[::-1])
    with pytest.raises(ValueError, match="other features"):
        ToxicityModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_falls_back_to_insult_list_when_a_label_class_is_missing(spark, labels):
    documents_df = texts(
        spark, ["a fine day", "take out the trash", "you stupid idiot"]
    )
    scored_df = fit_toxicity(
        documents_df, create_local_df(spark, labels, LABELS_SCHEMA)
    ).score(documents_df)
    assert [score >= 0.5 for _, score in rows(scored_df, "doc_id", "score")] == [
        False,
        False,
        True,
    ]


def test_holdout_precision_and_recall_on_sample_corpus(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, f"{data_dir}/sf0.1")
    holdout_df = scores_df.filter("held_out").join(
        queries.read_table(spark, f"{data_dir}/sf0.1", "labels"), "doc_id"
    )
    outcomes = rows(holdout_df, "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.85
