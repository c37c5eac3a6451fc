"""Score texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import split_by_bytes, to_list_array
from tallyhouse.llm.frames import bounded_sample, prepare_for_python_udf, sanitize_text
from tallyhouse.llm.toxic_lexicon import learn_lexicons
from tallyhouse.llm.toxicity_features import FEATURES, Lexicon, extract_features
from tallyhouse.sinks import files
from tallyhouse.sinks.scratch import Scratch

THRESHOLD = 0.5
"""Decision threshold: the score at or above which a text is classified as toxic."""

_FOLDS = 4
_CALIBRATION_FOLD = 0
_LEAF_EXAMPLES = 20
_PRIOR_POINTS = 10
_MODEL, _DESCRIPTION = "model", "description.json"


@dataclass(frozen=True)
class ToxicityModel:
    """A learnt lexicon, a GBT classifier and its calibration model.

    Without trees, scoring falls back to a heuristic that flags texts with at least two built-in insult matches.
    """

    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``: the probability that the full ``text`` is toxic, based on the text alone.

        Null text is treated as empty. Rows are scored independently: duplicates are preserved, and empty
        input gives empty output.
        """
        features_col, raw_score_col, score_col = (
            f"{name}_{uuid4().hex}" for name in ("features", "raw", "score")
        )
        featurized = prepare_for_python_udf(documents).withColumn(
            features_col, _extract_features(sanitize_text("text"), self.lexicon)
        )
        if self.trees is None:
            scored = featurized.withColumn(
                score_col,
                1 - F.pow(2 / 3, F.col(features_col)[FEATURES.index("insults")]),
            )
        else:
            param_map = {
                self.calibration.featuresCol: raw_score_col,
                self.calibration.predictionCol: score_col,
            }
            scored = self.calibration.transform(
                _with_raw_score(self.trees, featurized, features_col, raw_score_col),
                param_map,
            )
        return scored.withColumn("score", F.col(score_col)).drop(
            features_col, raw_score_col, score_col
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model atomically, so later batches are scored consistently. Never overwrites an existing model."""
        staging_dir = files.UniqueFolder(spark, folder, f"_{_MODEL}")
        try:
            if self.trees is not None:
                self.trees.save(f"{staging_dir.path}/trees")
                self.calibration.save(f"{staging_dir.path}/calibration")
            metadata = {
                "features": FEATURES,
                "has_trees": self.trees is not None,
                "lexicon": dict(self.lexicon),
            }
            files.create_whole(
                spark, staging_dir.path, _DESCRIPTION, json.dumps(metadata)
            )
            files.rename(spark, staging_dir.path, f"{folder}/{_MODEL}")
        finally:
            staging_dir.discard()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """The model saved in the folder. One that was fitted on other features than the present ones is refused."""
        model_path = f"{folder}/{_MODEL}"
        metadata = json.loads(files.read_text(spark, f"{model_path}/{_DESCRIPTION}"))
        if tuple(metadata["features"]) != FEATURES:
            raise ValueError(
                f"The model in {folder} was fitted on other features: {metadata['features']}"
            )
        if not metadata["has_trees"]:
            return cls(metadata["lexicon"])
        trees = GBTClassificationModel.load(f"{model_path}/trees")
        return cls(
            metadata["lexicon"],
            trees,
            IsotonicRegressionModel.load(f"{model_path}/calibration"),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    trees: int = 20,
    max_depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``text`` of up to ``max_examples`` documents whose ``doc_id`` is labelled ``toxic`` 0 or 1.

    Examples are assigned to folds by text hash. Each is featurized with an out-of-fold lexicon to prevent
    target leakage. One fold is held out from tree training for calibration.

    Null labels and ids are ignored. An id with conflicting labels is treated as toxic, and duplicate
    documents count once. If the training split lacks either class, the model has no trees.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_labels = F.broadcast(
        bounded_sample(doc_labels, "doc_id", max_examples, doc_labels.count())
    )
    labelled = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("text", sanitize_text("text"))
    )
    fold = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_FOLDS))

    with Scratch(documents.sparkSession, "toxicity") as scratch:
        examples = prepare_for_python_udf(
            scratch.keep(labelled.distinct().withColumn("fold", fold))
        )
        *fold_lexicons, lexicon = learn_lexicons(examples, _FOLDS)
        schema = "label int, fold bigint, features array<double>"
        featurized = examples.mapInArrow(
            partial(_featurize_examples, fold_lexicons), schema
        )
        # Sort the bounded sample into a single file, so the model does not depend on input partitioning.
        featurized = scratch.keep(
            featurized.repartition(1).sortWithinPartitions("features", "label", "fold")
        )

        is_calibration = F.col("fold") == _CALIBRATION_FOLD
        training = featurized.filter(~is_calibration).withColumn(
            "features", array_to_vector("features")
        )
        minority_count = min(
            training.agg(
                F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
            ).first()
        )
        if minority_count == 0:
            return ToxicityModel(lexicon)
        # Keep leaves large enough to avoid overfitting, but small enough for the minority class to fill several.
        classifier = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=0.2, maxBins=128, seed=seed
        )
        model = classifier.setMinInstancesPerNode(
            min(_LEAF_EXAMPLES, 1 + minority_count // 3)
        ).fit(training)
        return ToxicityModel(
            lexicon, model, _calibrate(model, featurized.filter(is_calibration))
        )


def _calibrate(
    trees: GBTClassificationModel, examples: DataFrame
) -> IsotonicRegressionModel:
    # A few identity prior points (label = raw score) fill the gaps between calibration examples.
    prior = examples.sparkSession.range(_PRIOR_POINTS + 1, numPartitions=1).selectExpr(
        f"id / {_PRIOR_POINTS} AS raw", f"id / {_PRIOR_POINTS} AS label"
    )
    observed = _with_raw_score(trees, examples, "features", "raw").select(
        "raw", "label"
    )
    return IsotonicRegression(featuresCol="raw").fit(observed.unionByName(prior))


def _with_raw_score(
    trees: GBTClassificationModel, rows: DataFrame, features: str, raw_score_col: str
) -> DataFrame:
    disabled_outputs = dict.fromkeys([trees.rawPredictionCol, trees.predictionCol], "")
    param_map = {
        trees.featuresCol: features,
        trees.probabilityCol: raw_score_col,
        **disabled_outputs,
    }
    predictions = trees.transform(
        rows.withColumn(features, array_to_vector(features)), param_map
    )
    return predictions.withColumn(
        raw_score_col, vector_to_array(F.col(raw_score_col))[1]
    )


def _extract_features(text: Column, weights: Mapping[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def featurize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(weights)
        for texts in split_by_bytes(batches):
            yield _build_feature_array(texts, lexicon)

    return featurize_batches(text)


def _featurize_examples(
    fold_weights: Sequence[Mapping[str, float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicons = [Lexicon(weights) for weights in fold_weights]
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            for chunk in split_by_bytes([batch.filter(pc.equal(batch["fold"], fold))]):
                yield chunk.select(["label", "fold"]).append_column(
                    "features", _build_feature_array(chunk["text"], lexicon)
                )


def _build_feature_array(texts: pa.StringArray, lexicon: Lexicon) -> pa.ListArray:
    return to_list_array(
        extract_features(texts, lexicon).ravel(), [len(FEATURES)] * len(texts)
    )
