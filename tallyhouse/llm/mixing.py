"""Resample sources to target mixture weights by upsampling and downsampling their documents.

Planning reads only ids, sources and sizes. Resampling then processes each document independently, so a
source that dominates the corpus does not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import uniform
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sinks.scratch import Scratch


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    seed_trials: int = 16,
) -> DataFrame:
    """Compute the ``source_size``, ``target``, sampling ``rate`` and sampling ``seed`` for each ``source``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``weights`` has ``source`` and ``weight``. A budget of
    ``scale`` times the total size is allocated by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed to the other sources.

    Independent sampling can miss a small source's target by a wide margin, so each source uses the best of
    ``seed_trials`` seeds. Set it to 1 for plain random sampling.

    Null is treated as a regular source. A null size counts as 0, and duplicate rows are all counted. A source
    with zero size or no positive weight gets a target and rate of 0. Empty input produces an empty plan.
    """
    spark = sizes.sparkSession
    sizes = sizes.select(
        "doc_id", _source_key(), F.coalesce("size", F.lit(0)).alias("size")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))

    with Scratch(spark, "mixing") as scratch:
        sources = scratch.keep(
            totals.join(weights, "key", "left").fillna(0.0, ["weight"])
        )
        allocation = _compute_size_per_weight(sources, scale, max_repeats) * F.col(
            "weight"
        )
        rate = F.least(
            F.coalesce(F.try_divide(allocation, "source_size"), F.lit(0.0)),
            F.lit(float(max_repeats)),
        )
        sources = sources.withColumns(
            {
                "target": F.least(allocation, max_repeats * F.col("source_size")),
                "rate": rate,
            }
        )

        seeds = range(seed * seed_trials, (seed + 1) * seed_trials)
        plan = sources.join(_select_best_seeds(sizes, sources, seeds), "key")
        return Scratch(spark, "mix-plan").keep(
            plan.select("key.source", "source_size", "target", "rate", "seed")
        )


def resample_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    All columns are preserved, and a zero-based ``copy`` index is added or replaced. The random draw depends
    only on the seed and ``doc_id``, so it is identical across reruns and for rows with the same id, including
    null. Documents whose source is missing from the plan are dropped.
    """
    with_rates = join_mix_plan(documents.drop("copy"), plan)
    num_copies = _copies(F.col("document.doc_id"), F.col("rate"), F.col("seed"))
    copy_indices = F.when(
        num_copies > 0, F.sequence(F.lit(0), num_copies.cast("int") - 1)
    )
    return with_rates.select("document.*", F.explode(copy_indices).alias("copy"))


def join_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct and join it to the plan on source."""
    packed = documents.select(F.struct("*").alias("document"), "doc_id", _source_key())
    keyed_plan = plan.select(_source_key(), "source_size", "target", "rate", "seed")
    return lookup_join(packed, keyed_plan, ["key"], row_id="doc_id", how="inner").drop(
        "doc_id", "key"
    )


def _compute_size_per_weight(
    sources: DataFrame, scale: float, max_repeats: float
) -> float:
    """Compute the size per unit weight for uncapped sources by water-filling. It rises as more hit their cap."""
    cap = max_repeats * F.col("source_size")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= size_per_weight * F.col("weight")
        remaining_budget, uncapped_weight = sources.agg(
            scale * F.sum("source_size")
            - F.sum(F.when(is_capped & (F.col("weight") > 0), cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = remaining_budget / uncapped_weight


def _select_best_seeds(sizes: DataFrame, sources: DataFrame, seeds: range) -> DataFrame:
    with_rates = lookup_join(
        sizes,
        sources.select("key", "rate", "target"),
        ["key"],
        row_id="doc_id",
        how="inner",
    )
    trials = []
    for seed in (F.lit(seed).cast("bigint") for seed in seeds):
        sampled_size = F.sum(
            F.col("size") * _copies(F.col("doc_id"), F.col("rate"), seed)
        )
        trials.append(
            F.struct(
                F.abs(sampled_size - F.max("target")).alias("miss"), seed.alias("seed")
            )
        )
    return with_rates.groupBy("key").agg(
        F.array_min(F.array(*trials)).seed.alias("seed")
    )


def _copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    return F.floor(rate) + (uniform(seed, doc_id) < rate - F.floor(rate)).cast("bigint")


def _source_key() -> Column:
    # A struct makes the join key null-safe: unlike scalars, structs compare equal when their fields are null.
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")
