"""A merge-on-read table of partial aggregates, so that a small batch needs only a small write."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sinks.releases import Draft, Release, ReleaseStore

MAX_PARTS = 12

_PARTS = "parts"


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A table aggregated by ``fold``, which must preserve the schema and be associative and commutative."""

    store: ReleaseStore
    fold: Callable[[DataFrame], DataFrame]

    def parts(self) -> DataFrame | None:
        """Return the unmerged partial aggregates, or None before the first batch."""
        latest = self.store.latest()
        return latest.read(_PARTS) if latest.tables else None

    def read(self) -> DataFrame:
        """Read the table, merging its partial aggregates."""
        latest = self.store.latest()
        return (
            self.fold(latest.read(_PARTS))
            if len(latest.folders(_PARTS)) > 1
            else latest.read(_PARTS)
        )

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Aggregate ``df`` into a new part unless ``batch_id`` was the last batch written, then compact if needed."""
        latest = self.store.latest()
        if latest.notes.get("batch") != batch_id:
            latest = self._publish(latest, df, set(), batch_id)
        if len(row_counts := latest.folders(_PARTS)) > MAX_PARTS:
            parts_to_compact = _select_parts_to_compact(row_counts)
            self._publish(
                latest,
                latest.read_folders(_PARTS, parts_to_compact),
                parts_to_compact,
                batch_id,
            )

    def _publish(
        self, latest: Release, df: DataFrame, replaced_parts: set[str], batch_id: str
    ) -> Release:
        with Draft(latest, self.store.release(0)) as draft:
            draft.write(_PARTS, self.fold(df))
            draft.adopt(_PARTS, latest.folders(_PARTS).keys() - replaced_parts)
            return draft.publish(batch=batch_id)


def _select_parts_to_compact(row_counts: dict[str, int]) -> set[str]:
    """Select parts for compaction, so that large parts are rarely rewritten.

    Repeatedly excludes the largest part while it has more rows than the rest combined, leaving at least two.
    """
    parts = sorted(row_counts, key=row_counts.get)
    while len(parts) > 2 and row_counts[parts[-1]] > sum(
        row_counts[part] for part in parts[:-1]
    ):
        parts.pop()
    return set(parts)
