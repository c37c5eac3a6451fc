from __future__ import annotations

import pyarrow as pa
import pytest

from tallyhouse.llm import frames
from tallyhouse.llm.batches import MAX_SLICE_BYTES, split_by_bytes
from tests.llm.support import physical_plan
from tests.support import rows


@pytest.mark.parametrize(("chosen", "expected"), [(None, str(4 << 20)), ("1m", "1m")])
def test_udf_batch_size_defaults_to_small_unless_configured(spark, chosen, expected):
    session = spark.newSession()
    if chosen:
        session.conf.set(frames.BATCH_SETTING, chosen)
    frames.prepare_for_python_udf(session.range(1))
    assert session.conf.get(frames.BATCH_SETTING) == expected


def test_slices_respect_byte_limit_unless_single_row():
    values = (
        ["short"] * 5 + ["x" * 2 * MAX_SLICE_BYTES] + ["y" * (MAX_SLICE_BYTES // 3)] * 6
    )
    slices = list(split_by_bytes([pa.array(values), pa.array([], pa.string())]))
    assert [value for chunk in slices for value in chunk.to_pylist()] == values
    assert all(
        len(chunk) == 1 or 0 < chunk.nbytes <= MAX_SLICE_BYTES for chunk in slices
    )


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        rows(frames.bounded_sample(spark.range(5000, numPartitions=n), "id", 50, 5000))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50


@pytest.mark.parametrize(
    ("listed", "join"), [(3, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_filter_by_ids_broadcasts_only_within_threshold(
    cluster_like_spark, monkeypatch, listed, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 3)
    unmatched_df = frames.filter_by_ids(
        cluster_like_spark.range(6), "id", cluster_like_spark.range(listed), "left_anti"
    )
    assert join in physical_plan(unmatched_df)
    assert rows(unmatched_df) == [(row_id,) for row_id in range(listed, 6)]
