"""Word n-gram shingling: shingle hashes, MinHash sketches and exact Jaccard similarity between shingle sets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SKETCH_SIZE = 128
"""Number of 16-bit tokens per sketch. The fraction of matching tokens estimates the Jaccard similarity."""

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_TILE_SIZE = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 constants."""
    values = values + _HASH_BASE
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


_PERMUTATIONS = mix64(np.arange(SKETCH_SIZE, dtype=np.uint64)).astype(np.uint32) | 1


def hash_shingles(text: str, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each lowercased word n-gram.

    Text with fewer than ``ngram_size`` words yields one shingle, or none if it is blank.
    """
    words = text.lower().split()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    num_shingles = max(len(words) - ngram_size + 1, 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(ngram_size, len(words))):
        shingles = shingles * _HASH_BASE + hashes[offset : offset + num_shingles]
    return shingles


def sketch(shingles: np.ndarray) -> bytes:
    """Compute a MinHash sketch with two bytes of the minimum hash under each of ``SKETCH_SIZE`` permutations.

    All low bytes are stored first, followed by all high bytes.
    """
    hashes = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.full(SKETCH_SIZE, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _TILE_SIZE):
        np.minimum(
            min_hashes,
            (hashes[start : start + _TILE_SIZE, None] * _PERMUTATIONS).min(axis=0),
            out=min_hashes,
        )
    return np.concatenate([min_hashes >> 1, min_hashes >> 9]).astype(np.uint8).tobytes()


def truncate_sketch_tokens(sketches: Column) -> Column:
    """Truncate each sketch token to its low byte, which is enough to distinguish a few thousand sets."""
    return F.substring(sketches, 1, SKETCH_SIZE)


def to_sketch_matrix(sketches: Sequence[bytes]) -> np.ndarray:
    """Decode full or truncated sketches into a token matrix with one row per sketch."""
    planes = np.frombuffer(b"".join(sketches), np.uint8).reshape(
        len(sketches), -1, SKETCH_SIZE
    )
    return (
        planes[:, 0]
        if planes.shape[1] == 1
        else planes[:, 0] | planes[:, 1].astype(np.uint16) << 8
    )


class ShingleSets:
    """Shingle sets delta-encoded against their majority consensus, which makes near-duplicates cheap to compare."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._shingles, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        is_common = 2 * counts > len(sets)
        self._common = np.flatnonzero(is_common)
        is_extra = ~is_common[codes]

        is_missing = np.ones((len(sets), len(self._common)), bool)
        is_missing[set_ids[~is_extra], (np.cumsum(is_common) - 1)[codes[~is_extra]]] = (
            False
        )
        missing_set_ids, missing_common_idx = np.nonzero(is_missing)
        self._owners = np.concatenate([set_ids[is_extra], missing_set_ids])
        self._codes = np.concatenate(
            [codes[is_extra], self._common[missing_common_idx]]
        )
        self._signs = np.repeat([1.0, -1.0], [is_extra.sum(), len(missing_set_ids)])

    def consensus(self) -> np.ndarray:
        """Return the shingles that occur in more than half of the sets."""
        return self._shingles[self._common]

    def jaccard(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity between a non-empty shingle set and each stored set."""
        indices = np.minimum(
            np.searchsorted(self._shingles, shingles), len(self._shingles) - 1
        )
        in_query = np.zeros(len(self._shingles), bool)
        in_query[indices[self._shingles[indices] == shingles]] = True
        deltas = np.bincount(
            self._owners, self._signs * in_query[self._codes], len(self._sizes)
        )
        intersection_sizes = np.count_nonzero(in_query[self._common]) + deltas
        return intersection_sizes / (self._sizes + len(shingles) - intersection_sizes)
