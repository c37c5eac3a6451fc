"""Link near-duplicate documents by the Jaccard similarity of their word n-gram sets.

The texts are scanned twice. The first scan builds sketches, from which Chosen Path finds candidate groups.
The second fetches only the candidates' texts for exact verification. Each candidate is assigned to one cell
and probes the lower-numbered cells of its groups, so each pair is verified at most once and links can be
counted within the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import split_by_bytes
from tallyhouse.llm.chosen_paths import ChosenPathConfig, find_candidate_groups
from tallyhouse.llm.frames import (
    filter_by_ids,
    fingerprint,
    prepare_for_python_udf,
    sanitize_text,
)
from tallyhouse.llm.linking import (
    LinkAccumulator,
    group_exact_duplicates,
    build_dedup_decisions,
    should_compare_members,
    count_links_by_block,
)
from tallyhouse.llm.shingles import ShingleSets, hash_shingles, sketch
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sinks.scratch import Scratch

_SKETCH_SCHEMA = "id bigint, fingerprint struct<high: bigint, low: bigint>, shingles bigint, sketch binary"
_TEXT_KEY = ["id", "fingerprint"]
_MIN_LOAD = 100


def link_similar_texts(
    documents: DataFrame,
    *,
    width: int = 5,
    search: ChosenPathConfig | None = None,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Find near-duplicate documents and return ``n_links``, ``component_id`` and ``kept`` for each ``doc_id``.

    Each full text is treated as a set of n-grams of ``width`` lowercased words. Two documents are linked if
    their Jaccard similarity reaches ``search.threshold`` (0.8 by default); there are no false positives.
    ``n_links`` is the number of directly linked documents, ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true for that id. Each task holds about ``block_shingles`` n-grams at a time.

    A text shorter than ``width`` words is a single n-gram, and null or blank texts are never linked. Rows with
    the same id count as one document, using the longest text. Rows with a null id are dropped, and other
    columns are ignored. Empty input produces an empty result.
    """
    search = search or ChosenPathConfig()
    texts = (
        documents.select(
            F.col("doc_id").cast("bigint").alias("id"),
            sanitize_text("text").alias("text"),
        )
        .filter("id IS NOT NULL")
        .withColumn("fingerprint", fingerprint(F.col("text")))
    )
    with Scratch(documents.sparkSession, "jaccard") as scratch:
        sketches = prepare_for_python_udf(texts).mapInArrow(
            partial(_sketch_texts, width), _SKETCH_SCHEMA
        )
        longest = sketches.groupBy("id").agg(
            F.max(F.struct("shingles", "fingerprint", "sketch")).alias("text")
        )
        exact_groups = scratch.keep(
            group_exact_duplicates(
                scratch.keep(longest.select("id", "text.*")), scratch
            )
        )
        distinct = exact_groups.filter("id = class_id AND shingles > 0")

        cells = _assign_cells(
            find_candidate_groups(distinct.select("id", "sketch"), search, scratch),
            scratch,
        )
        cells = scratch.keep(
            cells.join(distinct.select("id", "fingerprint", "copies", "shingles"), "id")
        )
        candidate_texts = filter_by_ids(
            texts, "id", cells.filter("NOT is_visitor"), "left_semi"
        ).dropDuplicates(_TEXT_KEY)
        link_counts = count_links_by_block(
            cells,
            F.greatest("shingles", F.lit(_MIN_LOAD)),
            block_shingles,
            scratch,
            find_core=partial(_find_core_texts, width, search.threshold),
            count_links=partial(_verify, width, search.threshold),
            with_content=lambda rows: rows.join(candidate_texts, _TEXT_KEY).drop(
                "fingerprint", "shingles"
            ),
        )
        return build_dedup_decisions(
            exact_groups, link_counts, scratch
        ).withColumnRenamed("id", "doc_id")


def deduplicate_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents that ``decisions`` marks as duplicates, preserving all columns.

    For rows with the same id, the one with the longest text is kept. Rows with a null id are always kept.
    """
    counts = documents.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = (
        decisions.select("doc_id", "kept")
        .join(counts, "doc_id")
        .filter("NOT kept OR count > 1")
    )
    duplicate_ids = Scratch(documents.sparkSession, "rejected").keep(
        duplicate_ids.selectExpr("doc_id AS id", "kept")
    )
    unique_docs = filter_by_ids(documents, "doc_id", duplicate_ids, "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias(
        "row"
    )
    repeated_docs = filter_by_ids(
        documents, "doc_id", duplicate_ids.filter("kept"), "left_semi"
    )
    return unique_docs.union(
        repeated_docs.groupBy("doc_id").agg(longest_row).select("row.*")
    )


def _sketch_texts(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_bytes(batches):
        shingles = [hash_shingles(text, width) for text in batch["text"].to_pylist()]
        sizes = np.array([len(hashes) for hashes in shingles], np.int64)
        fingerprints = pa.StructArray.from_arrays(
            batch["fingerprint"].flatten(), ["high", "low"], mask=pa.array(sizes == 0)
        )
        sketches = pa.array(map(sketch, shingles), pa.binary())
        yield pa.record_batch(
            {
                "id": batch["id"],
                "fingerprint": fingerprints,
                "shingles": sizes,
                "sketch": sketches,
            }
        )


def _assign_cells(groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each ``id`` to the ``cell`` of its smallest leader, and add probe rows for lower cells in its groups."""
    primary_cells = groups.groupBy("id").agg(F.min("leader").alias("home"))
    assignments = scratch.keep(groups.join(primary_cells, "id"))
    group_cells = scratch.keep(
        assignments.select("leader", F.col("home").alias("cell")).distinct()
    )
    joined = lookup_join(
        assignments,
        group_cells,
        ["leader"],
        row_id="id",
        how="inner",
        condition=F.expr("cell <= home"),
    )
    return joined.selectExpr("id", "cell", "cell != home AS is_visitor").distinct()


def _to_shingle_sets(width: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.unique(hash_shingles(text, width)) for text in batch["text"].to_pylist()]


def _find_core_texts(
    width: int,
    threshold: float,
    panel: pa.RecordBatch,
    examined: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ids of texts within half the maximum Jaccard distance of the ``panel`` sample's majority n-grams."""
    consensus = ShingleSets(_to_shingle_sets(width, panel)).consensus()
    for batch in split_by_bytes(examined):
        sets = _to_shingle_sets(width, batch)
        overlaps = np.array(
            [
                len(np.intersect1d(shingles, consensus, assume_unique=True))
                for shingles in sets
            ]
        )
        similarities = overlaps / (
            np.array([len(shingles) for shingles in sets]) + len(consensus) - overlaps
        )
        yield batch.select(["id"]).filter(similarities > (1 + threshold) / 2)


def _verify(
    width: int,
    threshold: float,
    members: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    member_sets = _to_shingle_sets(width, members)
    block = ShingleSets(member_sets)
    accumulator = LinkAccumulator(members)

    def add_links(
        batch: pa.RecordBatch, sets: list[np.ndarray], is_self_join: bool
    ) -> None:
        for i, (class_id, copies) in enumerate(
            zip(batch["id"].tolist(), batch["copies"].tolist(), strict=True)
        ):
            is_link = block.jaccard(sets[i]) >= threshold
            accumulator.link(
                class_id,
                copies,
                np.flatnonzero(is_link[:i] if is_self_join else is_link),
            )

    if should_compare_members(members):
        add_links(members, member_sets, is_self_join=True)
    for batch in split_by_bytes(visitors):
        add_links(batch, _to_shingle_sets(width, batch), is_self_join=False)
        yield accumulator.drain()
    yield accumulator.finish()
