"""Cluster customers by payment frequency, payment size and account balances."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, safe_divide
from tallyhouse.operators.extracts import get_extract, deduplicate_extracts
from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans.facts import is_completed
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.releases import Draft
from tallyhouse.sources import Sources

STORE = "customer_segments"
FEATURES = "features"
CENTRES = "centres"

_FEATURE_NAMES = ("activity", "payment_size", "holdings")
_CENTROIDS_SCHEMA = "segment int, feature string, centre double, scale double"


def customer_features(
    customers: DataFrame, accounts: DataFrame, payments: DataFrame, day: date
) -> DataFrame:
    """Compute log1p of payment count, mean payment amount and total credit balance for each customer on ``day``."""
    abs_amount = F.abs("amount")
    payment_stats = (
        payments.filter(is_completed())
        .dropDuplicates(["payment_id"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("activity"),
            safe_divide(F.sum(abs_amount), F.count(abs_amount)).alias("payment_size"),
        )
    )
    balances = (
        deduplicate_extracts(
            get_extract(accounts, day).filter(F.col("current_balance") > 0),
            "account_id",
        )
        .groupBy("customer_id")
        .agg(F.sum("current_balance").alias("holdings"))
    )
    return (
        get_extract(customers, day)
        .select("customer_id")
        .distinct()
        .join(payment_stats, "customer_id", "left")
        .join(balances, "customer_id", "left")
        .select(
            "customer_id",
            *(F.log1p(coalesce_zero(name)).alias(name) for name in _FEATURE_NAMES),
        )
    )


def fit_centroids(
    features: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Fit k-means on the features, each scaled by its standard deviation.

    Returns one row per ``segment`` and ``feature`` with the unscaled centroid coordinate (``centre``) and
    the divisor used (``scale``). Segments are numbered in ascending order of activity.
    """
    stddevs = features.agg(*(F.stddev_pop(name) for name in _FEATURE_NAMES)).first()
    scales = {
        name: stddev or 1.0
        for name, stddev in zip(_FEATURE_NAMES, stddevs, strict=True)
    }
    scaled = array_to_vector(
        F.array(*(F.col(name) / scale for name, scale in scales.items()))
    )
    points = features.select(scaled.alias("features"))
    if any(stddevs):
        centroids = (
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005)
            .fit(points)
            .clusterCenters()
        )
    else:
        # K-means fails with fewer than two distinct points, so use the only point, if any, as the centroid.
        centroids = [point.toArray() for (point,) in points.take(1)]

    rows = [
        (segment, name, coordinate * scale, scale)
        for segment, centroid in enumerate(
            sorted(vector.tolist() for vector in centroids)
        )
        for (name, scale), coordinate in zip(scales.items(), centroid, strict=True)
    ]
    return create_local_df(features.sparkSession, rows, _CENTROIDS_SCHEMA)


def assign_segments(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each row the ``segment`` of its nearest centroid. The centroids may have been fitted on another day."""
    distances = {}
    for segment, name, coordinate, scale in sorted(centroids.collect()):
        distances[segment] = (
            distances.get(segment, 0) + ((F.col(name) - coordinate) / scale) ** 2
        )
    if not distances:
        return features.withColumn("segment", F.lit(None).cast("int"))
    candidates = (
        F.struct(distance, F.lit(segment).alias("segment"))
        for segment, distance in distances.items()
    )
    return features.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def segment_customers(sources: Sources, warehouse: Warehouse, day: date) -> DataFrame:
    """Publish ``FEATURES`` and the fitted ``CENTRES`` for ``day``, and return the segment assignments."""
    with Draft(warehouse.store(STORE).latest()) as draft:
        draft.write(
            FEATURES,
            customer_features(
                *sources.read("crm_customers", "bank_accounts", "payments"), day
            ),
        )
        draft.write(CENTRES, fit_centroids(draft.read(FEATURES)).coalesce(1))
        release = draft.publish(day=day.isoformat())
    return assign_segments(release.read(FEATURES), release.read(CENTRES))
