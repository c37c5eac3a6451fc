"""Test corpus builders and reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_local_df


def texts(spark: SparkSession, values: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_local_df(spark, list(enumerate(values)), "doc_id bigint, text string")


def make_embeddings_df(
    spark: SparkSession, vectors_by_id: Mapping[int, Sequence | None]
) -> DataFrame:
    records = [
        (vec_id, None if vector is None else list(vector))
        for vec_id, vector in vectors_by_id.items()
    ]
    return create_local_df(spark, records, "vec_id bigint, embedding array<float>")


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def brute_force_dedup_results(
    items: Mapping[int, object], is_match: Callable[[object, object], bool]
) -> list[tuple]:
    """Return (id, link count, component id, kept) per item, keeping the smallest id in each connected component."""
    link_counts = dict.fromkeys(items, 0)
    components = {item_id: {item_id} for item_id in items}
    for left, right in combinations(items, 2):
        if is_match(items[left], items[right]):
            link_counts[left] += 1
            link_counts[right] += 1
            if components[left] is not components[right]:
                components.update(
                    dict.fromkeys(
                        merged := components[left] | components[right], merged
                    )
                )
    return [
        (
            item_id,
            link_counts[item_id],
            min(components[item_id]),
            item_id == min(components[item_id]),
        )
        for item_id in sorted(items)
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
