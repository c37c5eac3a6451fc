"""Vectorized byte pair encoding (BPE) for batches of short byte strings.

Strings with the same token count form the columns of a matrix, and each step applies one merge per column.
The columns shrink by one token and are then batched with the strings of that byte length, so no padding is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import to_list_array

NO_MERGE_RANK = 1 << 25
"""Sentinel rank for adjacent tokens that don't merge. Small enough to pack with a position into 32 bits."""

_POSITION_BITS = 5
_FILTER_SLOTS = 1_000_003


class LeafMerger:
    """Applies a vocabulary's BPE merges using a sorted lookup table from token id pairs to merged token ids."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if max(ranks.values()) >= NO_MERGE_RANK:
            raise ValueError(f"Ranks must lie below {NO_MERGE_RANK}")
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        table = np.array(
            [*merges, (NO_MERGE_RANK << 32 | NO_MERGE_RANK, NO_MERGE_RANK)]
        )
        self._pairs, self._merged = table[table[:, 0].argsort()].T.copy()
        # Most adjacent pairs don't merge; this hash filter rejects them without a binary search.
        self._may_merge = np.zeros(_FILTER_SLOTS, bool)
        self._may_merge[self._pairs % _FILTER_SLOTS] = True
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._byte_pairs = self._ranks_of(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        ).reshape(256, 256)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the token ids of each string, given their concatenated bytes. Strings are limited to 32 bytes."""
        offsets = np.cumsum(lengths) - lengths
        max_length = int(lengths.max(initial=0))
        # Once a string is fully merged, its token ids are written starting at its byte offset.
        output_ids = np.full(len(data), NO_MERGE_RANK, np.int32)
        counts = np.zeros_like(lengths)
        string_idx = np.zeros(0, np.int64)
        ids = ranks = np.zeros((max_length, 0), np.int32)
        for size in range(max_length, 0, -1):
            positions = np.arange(size, dtype=np.int32)[:, None]
            new_idx = np.flatnonzero(lengths == size)
            new_bytes = data[offsets[new_idx] + positions]
            string_idx, ids = np.hstack([string_idx, new_idx]), np.hstack(
                [ids, self._byte_ids[new_bytes]]
            )
            ranks = np.hstack(
                [ranks, self._byte_pairs[new_bytes, np.roll(new_bytes, -1, axis=0)]]
            )
            ranks[-1] = NO_MERGE_RANK

            merged_ids, merge_pos = np.divmod(
                (ranks << _POSITION_BITS | positions).min(axis=0), 1 << _POSITION_BITS
            )
            done, active = np.flatnonzero(merged_ids == NO_MERGE_RANK), np.flatnonzero(
                merged_ids != NO_MERGE_RANK
            )
            (
                output_ids[offsets[string_idx[done]] + positions],
                counts[string_idx[done]],
            ) = (ids.take(done, axis=1), size)
            string_idx, *state = (
                values.take(active, axis=-1)
                for values in (string_idx, ids, ranks, merge_pos, merged_ids)
            )
            ids, ranks = self._merge_once(*state)
        return to_list_array(output_ids[output_ids != NO_MERGE_RANK], counts)

    def _merge_once(
        self,
        ids: np.ndarray,
        ranks: np.ndarray,
        merge_pos: np.ndarray,
        merged_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one token pair per column. Neighbour lookups wrap around, so the last row of ranks is invalid."""
        cols = np.arange(len(merge_pos))
        is_before_merge = np.arange(len(ids) - 1, dtype=np.int32)[:, None] < merge_pos
        ids, ranks = (
            np.where(is_before_merge, values[:-1], values[1:])
            for values in (ids, ranks)
        )
        ids[merge_pos, cols] = merged_ids
        ranks[merge_pos, cols] = self._ranks_of(
            merged_ids, ids[merge_pos + 1 - len(ids), cols]
        )
        ranks[merge_pos - 1, cols] = self._ranks_of(
            ids[merge_pos - 1, cols], merged_ids
        )
        return ids, ranks

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        ranks = np.full(len(left), NO_MERGE_RANK, np.int32)
        candidates = np.flatnonzero(self._may_merge[pairs % _FILTER_SLOTS])
        table_idx = np.searchsorted(self._pairs, pairs[candidates])
        ranks[candidates] = np.where(
            self._pairs[table_idx] == pairs[candidates],
            self._merged[table_idx],
            NO_MERGE_RANK,
        )
        return ranks
