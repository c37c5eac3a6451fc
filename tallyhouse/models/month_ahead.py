"""Predict loan and account events one month ahead by training on pairs of historical extracts."""

from __future__ import annotations

import logging
from calendar import monthrange
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.extracts import get_extract
from tallyhouse.operators.frames import create_local_df
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.releases import Draft, Release
from tallyhouse.sinks.run_log import SUCCESS, LogEntry
from tallyhouse.sinks.scratch import Scratch, scratch_scope
from tallyhouse.sources import Sources

logger = logging.getLogger(__name__)

FEATURES, SCORES = "features", "scores"

_TOLERANCE_DAYS = 7


@dataclass(frozen=True)
class EvaluationMetrics:
    """Class counts and ROC AUC for labelled rows. ``auc`` is None unless both classes are present."""

    positives: int
    negatives: int
    auc: float | None


@dataclass(frozen=True)
class MonthAheadModel:
    """Logistic regression model for an event recorded in the extracts of ``table``.

    ``has_happened`` returns a row-level predicate for the event. ``features`` returns ``key``,
    ``extract_date`` and point-in-time features for rows on the given dates where it has not yet occurred.
    """

    name: str
    table: str
    key: str
    outcome: str
    has_happened: Callable[[], Column]
    features: Callable[[Sources, Sequence[date]], DataFrame]

    def run(self, sources: Sources, warehouse: Warehouse, day: date) -> Release:
        """Train on the extracts up to ``day``, save the model, and score that day's rows.

        The release contains the ``FEATURES`` and ``SCORES`` tables, with the model path and metrics in its
        metadata. If an extract from a month later exists, it is used only to populate the outcome column.
        """
        days = sources.extract_days([self.table])
        training_pairs = pair_month_ahead_dates(
            [extract_date for extract_date in days if extract_date <= day]
        )
        holdout_pairs = {
            start: end
            for start, end in pair_month_ahead_dates(days).items()
            if start == day
        }

        with warehouse.run_log.recording_failure(self.name), Draft(
            warehouse.store(self.name).latest()
        ) as draft:
            with scratch_scope():
                draft.write(FEATURES, self.features(sources, [*training_pairs, day]))
            features = draft.read(FEATURES)
            model_path = draft.attachment("model")
            self._fit(features, self._outcomes(sources, training_pairs)).save(
                model_path
            )

            scores = self.score(get_extract(features, day), model_path)
            draft.write(
                SCORES,
                scores.join(
                    self._outcomes(sources, holdout_pairs).drop("extract_date"),
                    self.key,
                    "left",
                ),
            )
            metrics = evaluate_scores(draft.read(SCORES), self.outcome)
            release = draft.publish(
                day=day.isoformat(),
                model=model_path,
                features=self._names(features),
                quality=asdict(metrics),
            )
        logger.info("%s for %s: %s", self.name, day, metrics)
        warehouse.run_log.record(
            LogEntry(
                self.name,
                SUCCESS,
                release.row_count(SCORES),
                f"Scored {day}: {metrics}",
            )
        )
        return release

    def score(self, features: DataFrame, model_path: str) -> DataFrame:
        """Return ``key`` and ``score`` for one day's features, using a model saved on or before that day."""
        predictions = LogisticRegressionModel.load(model_path).transform(
            self._vectors(features)
        )
        return predictions.select(
            self.key, vector_to_array("probability")[1].alias("score")
        )

    def _fit(self, features: DataFrame, labels: DataFrame) -> LogisticRegressionModel:
        training_df = features.join(labels, [self.key, "extract_date"])
        # Add one all-zero example per class as a prior, so the model can be fitted even without history.
        zero_vector = array_to_vector(
            F.array_repeat(F.lit(0.0), len(self._names(features)))
        )
        prior = features.sparkSession.range(2, numPartitions=1).select(
            zero_vector, F.col("id").cast("int")
        )
        estimator = LogisticRegression(
            labelCol=self.outcome, regParam=0.003, maxIter=50, tol=1e-4
        )
        # Materialize the training set: fitting makes several passes and would recompute the join on each.
        with Scratch(features.sparkSession, "examples") as scratch:
            return estimator.fit(
                self._vectors(scratch.keep(training_df))
                .select("features", self.outcome)
                .union(prior)
            )

    def _names(self, features: DataFrame) -> list[str]:
        return [
            column
            for column in features.columns
            if column not in (self.key, "extract_date", self.outcome)
        ]

    def _vectors(self, features: DataFrame) -> DataFrame:
        """Assemble the feature columns into a ``features`` vector, replacing nulls with 0."""
        values = F.array(
            *(
                F.coalesce(F.col(name).cast("double"), F.lit(0.0))
                for name in self._names(features)
            )
        )
        return features.withColumn("features", array_to_vector(values))

    def _outcomes(self, sources: Sources, date_pairs: dict[date, date]) -> DataFrame:
        """Label each key and start date with 1 if the paired later extract shows the event, otherwise 0."""
        labels = sources.on_days(list(date_pairs.values()))[self.table].select(
            self.key,
            F.col("extract_date").alias("later"),
            self.has_happened().cast("int").alias(self.outcome),
        )
        calendar = create_local_df(
            sources.spark, list(date_pairs.items()), "extract_date date, later date"
        )
        return labels.distinct().join(F.broadcast(calendar), "later").drop("later")


def pair_month_ahead_dates(days: Sequence[date]) -> dict[date, date]:
    """Map each date to the one closest to a month later, within a tolerance of one week."""
    date_pairs = {}
    for start in days:
        _, month_length = monthrange(start.year, start.month)
        deviation_days, end = min(
            (abs((candidate - start).days - month_length), candidate)
            for candidate in days
        )
        if deviation_days <= _TOLERANCE_DAYS:
            date_pairs[start] = end
    return date_pairs


def evaluate_scores(scores: DataFrame, label_col: str) -> EvaluationMetrics:
    """Compute class counts and the ROC AUC of ``score`` over rows with a non-null label."""
    labelled = scores.dropna(subset=[label_col])
    positives, negatives = labelled.agg(
        F.count_if(F.col(label_col) == 1), F.count_if(F.col(label_col) == 0)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=label_col
    )
    return EvaluationMetrics(
        positives,
        negatives,
        round(evaluator.evaluate(labelled), 4) if positives and negatives else None,
    )
