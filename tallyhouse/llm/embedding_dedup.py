"""Link near-duplicate embeddings by cosine similarity, using inverted lists and product quantisation (IVF-PQ).

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance r. If two linked
vectors are in different lists, the boundary hyperplane separates them, so one of them is within r / 2 of it.
Each vector therefore only probes the lists with a nearby boundary.

Within a list, distances to the members' PQ codes come from lookup tables. A member is pruned only if that
distance exceeds r by more than its quantisation error, so quantisation causes no false negatives. The
remaining candidates are verified with exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import split_by_rows, to_list_array
from tallyhouse.llm.frames import fingerprint, repartition_if_small
from tallyhouse.llm.linking import (
    TALLY_SCHEMA,
    LinkAccumulator,
    group_exact_duplicates,
    build_dedup_decisions,
    should_compare_members,
    count_links_by_block,
)
from tallyhouse.llm.quantiser import Quantiser
from tallyhouse.llm.vectors import (
    as_matrix,
    validate_embeddings,
    sample_matrix,
    normalize_rows,
)
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.sinks.scratch import Scratch

_INDEX_COLUMNS = "home bigint, probes array<bigint>, codes binary, error double"
_SAMPLED_ROWS_PER_LIST = 32
_TILE_SIZE = 256
_FLOAT32_TOLERANCE = 1e-4


def link_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    probe_sigmas: float = 4.5,
    subspace_width: int = 8,
    block_rows: int = 8192,
    max_sample_rows: int = 131_072,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicate embeddings and return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Two embeddings are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` is the number of directly linked embeddings, ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true for that id.

    In d dimensions, the difference between two linked vectors is about r / sqrt(d) along the normal of a given
    hyperplane. The probe margin is ``probe_sigmas`` times that; infinity guarantees that every link is found.
    The index is fitted on at most ``max_sample_rows`` vectors, with at most one list per 32 of them, which
    bounds the broadcast size. Every vector is indexed, and each task holds at most about ``block_rows`` vectors.

    Vectors that are null, zero or have a null or non-finite component are never linked. Shorter vectors are
    zero-padded. Duplicate ids count once, rows with a null id are dropped, and other columns are ignored.
    Empty input produces an empty result.
    """
    spark = embeddings.sparkSession
    with Scratch(spark, "quantised") as scratch:
        vector = F.col("vector")
        rows = validate_embeddings(embeddings).withColumn(
            "fingerprint", F.when(vector.isNotNull(), fingerprint(vector))
        )
        exact_groups = scratch.keep(group_exact_duplicates(scratch.keep(rows), scratch))
        distinct = exact_groups.filter("id = class_id AND norm > 0").select(
            "id", "copies", "vector"
        )
        num_vectors, width = distinct.agg(F.count("*"), F.max(F.size(vector))).first()

        link_counts = create_empty_df(spark, StructType.fromDDL(TALLY_SCHEMA))
        if num_vectors > 1:
            num_lists = max(
                1,
                min(math.isqrt(num_vectors), max_sample_rows // _SAMPLED_ROWS_PER_LIST),
            )
            sample = sample_matrix(
                distinct,
                min(num_lists * _SAMPLED_ROWS_PER_LIST, max_sample_rows),
                num_vectors,
                width,
            )
            num_subspaces = math.ceil(width / subspace_width)
            quantiser = Quantiser.fit(
                normalize_rows(sample),
                num_lists,
                num_subspaces,
                seed,
                least_gap=_cosine_to_distance(threshold) / 2,
            )
            model = spark.sparkContext.broadcast(
                (quantiser.centres, quantiser.codebooks)
            )

            index_fn = partial(
                _index_vectors,
                model,
                _cosine_to_distance(threshold),
                min(1.0, probe_sigmas / math.sqrt(width)),
            )
            schema = StructType([*distinct.schema, *StructType.fromDDL(_INDEX_COLUMNS)])
            indexed = scratch.keep(
                repartition_if_small(distinct).mapInArrow(index_fn, schema)
            )
            assignments = indexed.withColumn(
                "cell", F.explode(F.array_append("probes", F.col("home")))
            )
            assignments = assignments.withColumn(
                "is_visitor", F.col("cell") != F.col("home")
            )
            assignments = assignments.withColumn(
                "probes", F.when(~F.col("is_visitor"), F.col("probes"))
            )
            find_core = partial(_find_core_vectors, width, threshold)
            scan = partial(_scan_inverted_list, model, threshold)
            link_counts = count_links_by_block(
                assignments,
                F.lit(1),
                block_rows,
                scratch,
                find_core=find_core,
                count_links=scan,
            )
        return build_dedup_decisions(
            exact_groups, link_counts, scratch
        ).withColumnRenamed("id", "vec_id")


def _cosine_to_distance(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def _index_vectors(
    model: Broadcast, radius: float, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    quantiser = Quantiser(*model.value)
    for batch in split_by_rows(batches, _TILE_SIZE):
        vectors = normalize_rows(as_matrix(batch["vector"], quantiser.centres.shape[1]))
        list_ids, is_probed = quantiser.lists_near(vectors, radius, share)
        codes, errors = quantiser.encode(vectors - quantiser.centres[list_ids])
        probes = to_list_array(np.nonzero(is_probed)[1], is_probed.sum(axis=1))
        index_cols = [
            pa.array(list_ids),
            probes,
            pa.array(map(bytes, codes), pa.binary()),
            pa.array(errors),
        ]
        yield pa.record_batch(
            [*batch.columns, *index_cols],
            names=[*batch.column_names, "home", "probes", "codes", "error"],
        )


def _find_core_vectors(
    width: int,
    threshold: float,
    panel: pa.RecordBatch,
    examined: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ids of vectors within half the threshold angle of the median of the ``panel`` sample."""
    centre = np.median(normalize_rows(as_matrix(panel["vector"], width)), axis=0)
    min_dot = (math.cos(math.acos(threshold) / 2) + 1e-12) * np.linalg.norm(centre)
    for batch in split_by_rows(examined, _TILE_SIZE):
        yield batch.select(["id"]).filter(
            normalize_rows(as_matrix(batch["vector"], width)) @ centre > min_dot
        )


def _scan_inverted_list(
    model: Broadcast,
    threshold: float,
    members: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    quantiser = Quantiser(*model.value)
    cell = members["cell"][0].as_py()
    centroid = quantiser.centres[cell]
    accumulator = LinkAccumulator(members)
    vectors = normalize_rows(as_matrix(members["vector"], len(centroid)))
    codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(
        len(members), -1
    )
    max_sq_dist = (
        _cosine_to_distance(threshold) + members["error"].to_numpy()
    ) ** 2 + _FLOAT32_TOLERANCE

    for batch in split_by_rows(
        chain([members], visitors) if should_compare_members(members) else visitors,
        _TILE_SIZE,
    ):
        queries = normalize_rows(as_matrix(batch["vector"], len(centroid)))
        is_candidate = (
            quantiser.code_distances(codes, queries - centroid) <= max_sq_dist[:, None]
        ) & _get_owned_pairs_mask(members, batch)
        member_idx = np.flatnonzero(is_candidate.any(axis=1))
        query_idx = np.flatnonzero(is_candidate.any(axis=0))
        is_link = is_candidate[np.ix_(member_idx, query_idx)].T & (
            queries[query_idx] @ vectors[member_idx].T >= threshold
        )
        ids = batch["id"].to_numpy()[query_idx]
        copies = batch["copies"].to_numpy()[query_idx]
        for class_id, count, link_mask in zip(ids, copies, is_link, strict=True):
            accumulator.link(class_id, count, member_idx[link_mask])
        if len(query_idx):
            yield accumulator.drain()
    yield accumulator.finish()


def _get_owned_pairs_mask(
    members: pa.RecordBatch, queries: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of the (member, query) pairs that this block counts.

    If two vectors probe each other's lists, the pair is counted only in the list with the lower id.
    """
    is_visitor = queries["is_visitor"].to_numpy(zero_copy_only=False)
    query_lists = queries["home"].to_numpy()
    list_ids, list_idx = np.unique(query_lists, return_inverse=True)
    probes = members["probes"].flatten().to_numpy()
    member_idx = np.repeat(
        np.arange(len(members)), members["probes"].value_lengths().to_numpy()
    )
    is_lower_mutual = np.isin(probes, list_ids) & (probes < members["cell"][0].as_py())
    counted_elsewhere = np.zeros((len(members), len(list_ids)), bool)
    counted_elsewhere[
        member_idx[is_lower_mutual], np.searchsorted(list_ids, probes[is_lower_mutual])
    ] = True
    return ~counted_elsewhere[:, list_idx] & (
        is_visitor | (members["id"].to_numpy()[:, None] < queries["id"].to_numpy())
    )
