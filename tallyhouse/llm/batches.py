"""Utilities for splitting and rebatching the stream of Arrow batches that a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

MAX_SLICE_BYTES = 2 << 20


def split_by_bytes(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield non-empty slices of at most ``MAX_SLICE_BYTES`` to limit memory use when converting to Python objects.

    A single row that exceeds the limit is yielded as its own slice.
    """
    for batch in filter(len, batches):
        yield from _bisect_batch(batch)
    # Python workers are reused across tasks, so the memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def _bisect_batch(batch: pa.RecordBatch | pa.Array) -> list[pa.RecordBatch | pa.Array]:
    if batch.nbytes <= MAX_SLICE_BYTES or len(batch) == 1:
        return [batch]
    return _bisect_batch(batch.slice(0, len(batch) // 2)) + _bisect_batch(
        batch.slice(len(batch) // 2)
    )


def split_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def split_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key values, slice)`` for each run of rows with equal ``keys`` in a batch. Keys must be non-null."""
    for batch in filter(len, batches):
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(column[start] for column in columns), batch.slice(
                start, end - start
            )


def rebatch_on_key_boundaries(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that all rows with the same ``key`` are in one batch. The input must be sorted by ``key``."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        key_values = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(key_values, key_values[-1]))
        if last_group_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build a list array from flat ``values`` and the length of each row's list."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
