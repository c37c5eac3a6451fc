"""Learn a language-agnostic lexicon of words and stems that indicate toxic documents.

A term is a candidate if it occurs mostly in documents labelled toxic. That also holds for every
rare word in a toxic text with a few duplicates. To filter those out, each toxic document votes for the terms
of its few highest-weighted words, and only terms with multiple votes are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import split_by_bytes, to_list_array
from tallyhouse.llm.toxicity_features import Lexicon, TokenizedTexts

MAX_CANDIDATES = 50_000
"""Maximum number of candidate terms, which also bounds the model size."""

_CLEAN_PSEUDOCOUNT = 2
_MIN_WEIGHT = 0.6
_VOTES_PER_DOCUMENT = 3
_MIN_VOTES = 2


def learn_lexicons(examples: DataFrame, folds: int) -> list[dict[str, float]]:
    """Return one lexicon per held-out fold, followed by one learnt from all folds.

    ``examples`` holds materialized rows of ``text``, ``label`` and ``fold``. A term's weight is the smoothed
    fraction of its occurrences that are in toxic documents.
    """
    candidate_rows = _select_candidate_terms(examples, folds).collect()
    candidates = [
        {
            term: weights[held_out_fold]
            for term, weights in candidate_rows
            if weights[held_out_fold] >= _MIN_WEIGHT
        }
        for held_out_fold in range(folds + 1)
    ]

    votes = examples.filter("label = 1").mapInArrow(
        partial(_vote_for_terms, candidates), "left_out bigint, term string"
    )
    lexicons: list[dict[str, float]] = [{} for _ in range(folds + 1)]
    for held_out_fold, term, _ in (
        votes.groupBy("left_out", "term")
        .count()
        .filter(F.col("count") >= _MIN_VOTES)
        .collect()
    ):
        lexicons[held_out_fold][term] = candidates[held_out_fold][term]
    return lexicons


def _select_candidate_terms(examples: DataFrame, folds: int) -> DataFrame:
    partial_counts = examples.mapInArrow(
        partial(_count_term_occurrences, folds), "term string, uses array<bigint>"
    )
    term_counts = partial_counts.groupBy("term").agg(
        *(F.sum(F.col("uses")[i]).alias(f"uses_{i}") for i in range(2 * folds))
    )

    def compute_weight(held_out_fold: int) -> Column:
        clean_count, toxic_count = (
            sum(
                F.col(f"uses_{2 * fold + label}")
                for fold in range(folds)
                if fold != held_out_fold
            )
            for label in (0, 1)
        )
        return toxic_count / (toxic_count + clean_count + _CLEAN_PSEUDOCOUNT)

    term_weights = term_counts.select(
        "term", F.array(*map(compute_weight, range(folds + 1))).alias("weights")
    )
    max_weight = F.array_max("weights")
    return (
        term_weights.filter(max_weight >= _MIN_WEIGHT)
        .orderBy(max_weight.desc(), "term")
        .limit(MAX_CANDIDATES)
    )


def _count_term_occurrences(
    folds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count term occurrences by fold and label. A document counts once per distinct token that yields the term."""
    for batch in split_by_bytes(batches):
        tokenized = TokenizedTexts(batch["text"])
        text_indices, token_ids = _distinct_pairs(
            tokenized.text_of, tokenized.spelling_of
        )
        fold_label_bins = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[
            text_indices
        ]
        for terms in map(pc.dictionary_encode, tokenized.terms()):
            n_terms = len(terms.dictionary)
            term_ids = terms.indices.fill_null(n_terms).to_numpy()[token_ids]
            counts = np.bincount(
                (term_ids * 2 * folds + fold_label_bins)[term_ids < n_terms],
                minlength=n_terms * 2 * folds,
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "uses": to_list_array(counts, np.full(n_terms, 2 * folds)),
                }
            )


def _vote_for_terms(
    candidates: list[dict[str, float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicons = [Lexicon(weights) for weights in candidates]
    for batch in split_by_bytes(batches):
        tokenized = TokenizedTexts(batch["text"])
        fold_ids = batch["fold"].to_numpy()
        text_indices, token_ids = _distinct_pairs(
            tokenized.text_of, tokenized.spelling_of
        )
        for held_out_fold, lexicon in enumerate(lexicons):
            term_indices = tokenized.best_terms(lexicon)[token_ids]
            eligible = np.flatnonzero(
                (term_indices < len(lexicon.terms))
                & (fold_ids[text_indices] != held_out_fold)
            )
            sorted_indices = eligible[
                np.lexsort((term_indices[eligible], text_indices[eligible]))
            ]
            ranks = np.arange(len(sorted_indices)) - np.searchsorted(
                text_indices[sorted_indices], text_indices[sorted_indices]
            )
            top_indices = sorted_indices[ranks < _VOTES_PER_DOCUMENT]
            terms = lexicon.terms.take(
                _distinct_pairs(text_indices[top_indices], term_indices[top_indices])[1]
            )
            yield pa.record_batch(
                {"left_out": np.full(len(terms), held_out_fold), "term": terms}
            )


def _distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs = np.sort(text_indices << 32 | codes)
    return np.divmod(packed_pairs[np.diff(packed_pairs, prepend=-1) != 0], 1 << 32)
