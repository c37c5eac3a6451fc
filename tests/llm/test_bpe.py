from __future__ import annotations

import random
import sys
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import (
    SPLIT_PATTERN,
    BpeEncoder,
    Vocabulary,
    decode,
    encode,
    round_trip,
)
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import texts
from tests.support import rows

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.standard_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoding(vocabulary.ranks).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BpeEncoder(vocabulary.ranks)


@given(text=st.text() | st.text(" \n\t\x1c\x85\xa0'sdlaé1.一", max_size=200))
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_encoding_matches_tiktoken(encoder, expected_ids, text):
    assert encoder.encode([text]).tolist() == [expected_ids(text)]


@pytest.mark.parametrize(("neighbour", "kind"), [("a", r"\p{L}"), ("1", r"\p{N}")])
def test_unicode_letter_and_number_classes_match_tiktoken(neighbour, kind):
    """``neighbour`` merges with any following byte in the same piece, so token ids reveal the split boundaries."""
    ranks = BYTE_RANKS | {
        neighbour.encode() + byte: 256 + value for byte, value in BYTE_RANKS.items()
    }
    characters = regex.findall(kind, "".join(map(chr, range(sys.maxunicode + 1))))
    text = "\n".join(neighbour + character for character in characters)
    assert BpeEncoder(ranks).encode([text]).tolist() == [
        make_tiktoken_encoding(ranks).encode_ordinary(text)
    ]


def test_join_pieces_matches_full_split_at_any_boundary(encoder):
    rng = random.Random(1)
    for text in ("".join(rng.choices("  \n''lsre1.", k=40)) for _ in range(500)):
        for offset in range(len(text) + 1):
            assert encoder.join_pieces(
                encoder.split(text[:offset]), encoder.split(text[offset:])
            ) == encoder.split(text)


def test_divide_and_conquer_matches_direct_merge_for_long_piece(encoder):
    data = "".join(random.Random(2).choices("etaoinshr", k=3000)).encode()
    assert encoder.reduce(data) == encoder.merge(data)


@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=6), unique=True, max_size=25),
    text=st.text("ab", max_size=300),
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_boundary_merges_match_tiktoken_for_any_merge_order(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert BpeEncoder(ranks).encode([text]).tolist() == [
        make_tiktoken_encoding(ranks).encode_ordinary(text)
    ]


def test_batch_encodes_short_pieces_of_mixed_lengths(encoder, expected_ids):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("aaeetnsßя", k=rng.randint(0, 16))) for _ in range(5000)
    ]
    assert encoder.encode(words).tolist() == list(map(expected_ids, words))


def test_join_tokens_propagates_boundary_changes_and_is_associative():
    join = BpeEncoder(BYTE_RANKS | {b"aa": 256}).join_tokens
    single, pairs = (b"a",), (b"aa",) * 40
    assert join(single, pairs) == (*pairs, b"a")
    assert (
        join(join(single, pairs), single)
        == join(single, join(pairs, single))
        == (b"aa",) * 41
    )


def test_round_trip_preserves_edge_case_and_long_texts(spark, vocabulary, expected_ids):
    long_word = "".join(random.Random(1).choices("etaoinshrß", k=60_000))
    values = [None, "", " ", "<|endoftext|>", "I'll  go\r\n\x00😀 "]
    values += [" " + "a" * 20_001, long_word, "to be " * 200_000]
    documents_df = texts(spark, values).withColumns(
        {name: F.lit("old") for name in ("token_ids", "decoded", "a.b")}
    )
    result_df = decode(encode(documents_df.union(documents_df), vocabulary), vocabulary)
    assert result_df.columns == ["doc_id", "a.b", "token_ids", "decoded"]
    expected = [
        (doc_id, "old", expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(values)
    ]
    assert rows(result_df) == sorted(expected * 2)
    assert rows(round_trip(documents_df, vocabulary)) == expected
    assert rows(decode(encode(texts(spark, []), vocabulary), vocabulary)) == []


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [None], [-1], [256]]
    result_df = decode(
        create_local_df(
            spark, list(enumerate(id_lists)), "n int, token_ids array<long>"
        ),
        Vocabulary(BYTE_RANKS),
    )
    assert [decoded for _, decoded in rows(result_df, "n", "decoded")] == [
        b"hi",
        b"",
        *[None] * 4,
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_sample_corpus_digests_match_reference(spark, data_dir, expected_ids):
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, f"{data_dir}/sf0.001", "documents"), "doc_id", "text"
    ):
        ids = expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.token_digests(spark, f"{data_dir}/sf0.001")) == expected
