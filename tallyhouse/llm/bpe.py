"""Byte-level BPE as a tree reduction: encode each half independently, then re-encode around the boundary.

Text is recursively bisected into short spans, and each piece (a match of the pre-tokenization pattern) into
a few bytes. At both levels, adjacent results are joined by recomputing a window around their boundary, which
grows until everything outside it is provably unaffected. Joining is associative, so the result does not
depend on the shape of the tree.

Token joins are correct because a token sequence is the encoding of its bytes if and only if every adjacent
pair is the encoding of its own bytes: the first merge to cross a token boundary in the full sequence would
also cross it in that pair alone (see Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    StructField,
    StructType,
)

from tallyhouse.llm.batches import split_by_bytes, to_list_array
from tallyhouse.llm.bpe_leaves import LeafMerger
from tallyhouse.llm.frames import prepare_for_python_udf, sanitize_text

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits added after Unicode 16. tiktoken sees them as unassigned and treats them as symbols.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHARACTER = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
    )
    + "]"
)
_UNASSIGNED = "\uffff"

_LEAF_CHARACTERS = 2048
_LEAF_BYTES = 16
_LEAF_TOKENS = 2048
_LOOKAHEAD_PIECES = 2

Tokens = tuple[bytes, ...]


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and the pre-tokenization pattern. A token's rank is both its ID and its merge priority.

    Like the standard patterns, ``pattern`` must cover every character, use no lookbehind, and look ahead
    at most two pieces.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("The split pattern must not have capturing groups")

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document in full, without special tokens, replacing ``text`` with ``token_ids``.

    Each match of the split pattern is encoded independently, and merges of equal rank are applied left to
    right. Null or empty text produces no tokens. An existing ``token_ids`` column is overwritten, and other
    columns pass through. Duplicate rows are preserved, and empty input produces empty output.
    """
    ranks = documents_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(ranks.value, pattern)
        for batch in split_by_bytes(batches):
            yield batch.set_column(0, "value", encoder.encode(batch["value"]))

    text_df = (
        prepare_for_python_udf(documents_df)
        .withColumn("token_ids", sanitize_text("text"))
        .drop("text")
    )
    return _map_column(text_df, "token_ids", encode_partition, ArrayType(IntegerType()))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    Cast it to string to get the text. It is null if the array is null or contains a null or out-of-vocabulary ID.
    """
    ranks = encoded_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_lookup = _build_token_lookup(ranks.value)
        for batch in split_by_bytes(batches):
            decoded = [
                _decode_or_null(ids.values, token_lookup) for ids in batch["value"]
            ]
            yield batch.set_column(0, "value", pa.array(decoded, pa.binary()))

    token_ids_df = encoded_df.withColumn(
        "decoded", F.col("token_ids").cast("array<int>")
    )
    return _map_column(token_ids_df, "decoded", decode_partition, BinaryType())


def round_trip(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute :func:`encode` followed by :func:`decode` in one pass, to avoid sending the IDs back to Python."""
    ranks = documents_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(ranks.value, pattern)
        token_lookup = _build_token_lookup(ranks.value)
        for batch in split_by_bytes(batches):
            encoded = encoder.encode(batch["value"])
            decoded = pa.array(
                [_concatenate(ids.values, token_lookup) for ids in encoded], pa.binary()
            )
            yield batch.set_column(
                0,
                "value",
                pa.StructArray.from_arrays([encoded, decoded], ["ids", "bytes"]),
            )

    text_df = (
        prepare_for_python_udf(documents_df)
        .withColumn("token_ids", sanitize_text("text"))
        .drop("text", "decoded")
    )
    result_df = _map_column(
        text_df,
        "token_ids",
        round_trip_partition,
        StructType.fromDDL("ids array<int>, bytes binary"),
    )
    return result_df.withColumns(
        {
            "token_ids": result_df["token_ids.ids"],
            "decoded": result_df["token_ids.bytes"],
        }
    )


def _map_column(
    df: DataFrame, col_name: str, func: Callable, return_type: DataType
) -> DataFrame:
    """Transform one column with ``mapInArrow`` and move it to the end of the schema.

    ``func`` receives it as the first column, named ``value``. The other columns may have any name.
    """
    other_cols = [
        f"`{column.replace('`', '``')}`" for column in df.drop(col_name).columns
    ]
    aliases = [f"other_{i}" for i in range(len(other_cols))]
    aliased_df = df.select(col_name, *other_cols).toDF("value", *aliases)
    mapped_df = aliased_df.mapInArrow(
        func, StructType([StructField("value", return_type), *aliased_df.schema[1:]])
    )
    return mapped_df.select(*aliases, "value").toDF(
        *df.drop(col_name).columns, col_name
    )


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
    )


def _decode_or_null(ids: pa.Array | None, token_lookup: pa.BinaryArray) -> bytes | None:
    try:
        return None if ids is None else _concatenate(ids, token_lookup)
    except IndexError:
        return None


def _concatenate(ids: pa.Array, token_lookup: pa.BinaryArray) -> bytes:
    if len(ids) <= _LEAF_TOKENS:
        return _gather(token_lookup, ids)[0].tobytes()
    mid = len(ids) // 2
    return _concatenate(ids[:mid], token_lookup) + _concatenate(ids[mid:], token_lookup)


def _gather(
    values: pa.BinaryArray, indices: pa.Array | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the entries at ``indices`` and their offsets, including the final end offset."""
    selected = values.take(indices)
    if selected.null_count:
        raise IndexError("No such entry")
    _, offsets, data = selected.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(selected) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class BpeEncoder:
    """Byte-level BPE encoder, instantiated once per task."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._tokens = _build_token_lookup(ranks)
        self._pattern = regex.compile(pattern)
        self._leaves = LeafMerger(ranks)

    def encode(self, texts: pa.StringArray | Sequence[str]) -> pa.ListArray:
        """Return the token IDs of one or more texts, encoding each distinct piece only once."""
        texts = pa.array(texts)
        has_recent_chars = pc.match_substring_regex(
            texts, _RECENT_CHARACTER
        ).to_pylist()
        pieces = [
            pa.array(
                self._split_masked(text) if needs_masking else self.split(text),
                pa.string(),
            )
            for text, needs_masking in zip(
                texts.to_pylist(), has_recent_chars, strict=True
            )
        ]
        dict_encoded = pc.dictionary_encode(pa.concat_arrays(pieces))
        ids = self._encode_pieces(dict_encoded.dictionary.cast(pa.binary())).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, pieces)])), ids.values
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        # A piece found in the vocabulary is emitted as a single token, even if no sequence of merges produces it.
        vocab_ids = pc.index_in(pieces, self._tokens)
        is_token = np.asarray(vocab_ids.is_valid())
        is_short = np.asarray(pc.binary_length(pieces)) <= _LEAF_BYTES
        token_idx, short_idx, long_idx = map(
            np.flatnonzero, (is_token, ~is_token & is_short, ~is_token & ~is_short)
        )

        data, offsets = _gather(pieces, short_idx)
        reduced = [
            [self._ranks[token] for token in self.reduce(piece)]
            for piece in pieces.take(long_idx).to_pylist()
        ]
        encoded = [
            to_list_array(vocab_ids.drop_null().to_numpy(), np.ones_like(token_idx)),
            self._leaves.merge(data, np.diff(offsets)),
            pa.array(reduced, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([token_idx, short_idx, long_idx]))
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` into pieces by recursively splitting each half and joining the results."""
        if len(text) <= _LEAF_CHARACTERS:
            return self._pattern.findall(text, concurrent=False)
        return self.join_pieces(
            self.split(text[: len(text) // 2]), self.split(text[len(text) // 2 :])
        )

    def _split_masked(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, treating post-Unicode 16 characters as unassigned though ``regex`` supports them."""
        masked_pieces = self.split(regex.sub(_RECENT_CHARACTER, _UNASSIGNED, text))
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, masked_pieces), initial=0))
        ]

    def join_pieces(self, left: list[str], right: list[str]) -> list[str]:
        """Join the pieces of two adjacent spans that were pre-tokenized independently.

        On the left, only the last pieces can depend on text past the boundary. On the right, the window doubles
        until a piece unaffected by the window's end finishes at an existing piece boundary. From that point on,
        the matches are the same as before.
        """
        num_left = _LOOKAHEAD_PIECES
        num_right = 4
        overlap = _LOOKAHEAD_PIECES + 1
        while True:
            window = self._pattern.findall(
                "".join(left[-num_left:] + right[:num_right]), concurrent=False
            )
            if (
                num_right >= len(right)
                or window[-overlap:] == right[num_right - overlap : num_right]
            ):
                return [*left[:-num_left], *window, *right[num_right:]]
            num_right *= 2

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode both halves and join them. Splitting at a power of two keeps repeated bytes aligned."""
        if len(data) <= _LEAF_BYTES:
            return self.merge(data)
        split_point = 1 << ((len(data) - 1).bit_length() - 1)
        return self.join_tokens(
            self.reduce(data[:split_point]), self.reduce(data[split_point:])
        )

    def join_tokens(self, left: Tokens, right: Tokens) -> Tokens:
        """Join the tokens of two adjacent parts of a piece that were encoded independently.

        A window around the boundary is re-encoded, and doubles on each side whose outermost token changed.
        Once both are stable, every adjacent token pair comes from a single encoding, so tokens outside the
        window cannot change.
        """
        num_left = num_right = 1
        while True:
            window = self.merge(b"".join(left[-num_left:] + right[:num_right]))
            left_stable = num_left >= len(left) or window[0] == left[-num_left]
            right_stable = num_right >= len(right) or window[-1] == right[num_right - 1]
            if left_stable and right_stable:
                return left[:-num_left] + window + right[num_right:]
            num_left = num_left if left_stable else 2 * num_left
            num_right = num_right if right_stable else 2 * num_right

    def merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window: merge the lowest-ranked adjacent pair until no merges remain."""
        size, get_rank = len(data), self._ranks.get
        # Tokens form a doubly linked list: a token starting at i ends at ends[i]; one ending at j starts at starts[j].
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        pair_ranks = enumerate(get_rank(data[i : i + 2]) for i in range(size - 1))
        merge_heap = [
            (rank, i, i + 1, i + 2) for i, rank in pair_ranks if rank is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start > 0 and (rank := get_rank(data[starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, end, ends[end]))
        return tuple([data[start:end] for start, end in enumerate(ends) if end])
