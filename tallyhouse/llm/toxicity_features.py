"""Vectorized extraction of dense toxicity features from batches of full texts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Common English insults and profanity. Other words and languages are learnt from labelled documents.
INSULTS = (
    "arsehole",
    "asshole",
    "bastard",
    "bitch",
    "brainless",
    "bullshit",
    "clown",
    "coward",
    "creep",
    "cretin",
    "degenerate",
    "despicable",
    "dickhead",
    "dimwit",
    "disgusting",
    "douchebag",
    "dumb",
    "dumbass",
    "filth",
    "fool",
    "freak",
    "fuck",
    "fucker",
    "fucking",
    "halfwit",
    "idiot",
    "idiotic",
    "imbecile",
    "jackass",
    "jerk",
    "loser",
    "lowlife",
    "moron",
    "moronic",
    "pathetic",
    "prick",
    "repulsive",
    "scum",
    "scumbag",
    "shit",
    "slut",
    "stupid",
    "trash",
    "twat",
    "vermin",
    "vile",
    "wanker",
    "whore",
    "worthless",
)

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "yourselves",
    "you're",
    "youre",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "eres",
    "usted",
    "ustedes",
    "vosotros",
)

FEATURES = (
    "insults",
    "insult_density",
    "learnt_weight",
    "learnt_density",
    "hits",
    "hit_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

STEM_LENGTHS = (4, 5, 6, 7, 40)
"""Prefix lengths that define a word's terms. A space marks the word's end, so the longest term is the whole word."""

_PUNCTUATION = ".,;:!?\"'()[]{}<>|*_-…«»“”‘’¿¡"
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$*!]+\pL",
        r"^[$@]\pL",
        r"^(\pL[._-]){3}",
        *(3 * c for c in ascii_lowercase),
    ]
)
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "._-*")
_MAX_SECOND_PERSON_DISTANCE = 8


class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts, so each distinct token is processed only once."""

    def __init__(self, texts: pa.StringArray) -> None:
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = pc.dictionary_encode(tokens.flatten())
        self.texts = len(texts)
        self.text_of = pc.list_parent_indices(tokens).to_numpy()
        self.spelling_of = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary

        normalized = pc.utf8_trim(pc.utf8_lower(self.spellings), _PUNCTUATION)
        self.is_disguised = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        deobfuscated = [
            _deobfuscate(token)
            for token in normalized.filter(self.is_disguised).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            normalized, self.is_disguised, pa.array(deobfuscated, normalized.type)
        )

    def terms(self) -> Iterator[pa.StringArray]:
        """Yield the distinct tokens' terms for each of ``STEM_LENGTHS``, with null where a term repeats a shorter one."""
        end_marker = pa.scalar(" ", self.plain.type)
        separator = pa.scalar("", self.plain.type)
        terminated = pc.binary_join_element_wise(self.plain, end_marker, separator)
        lengths = pc.utf8_length(terminated)
        for prev_length, length in zip((1, *STEM_LENGTHS), STEM_LENGTHS, strict=False):
            yield pc.if_else(
                pc.greater(lengths, prev_length),
                pc.utf8_slice_codeunits(terminated, 0, length),
                None,
            )

    def best_terms(self, lexicon: Lexicon) -> np.ndarray:
        """Return the lexicon index of each distinct token's highest-weighted term, or ``len(lexicon.terms)`` if none."""
        term_indices = (
            pc.index_in(terms, lexicon.terms).fill_null(len(lexicon.terms)).to_numpy()
            for terms in self.terms()
        )
        return np.minimum.reduce(list(term_indices))

    def total(self, token_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum values over each text's tokens, given one value per distinct token."""
        return np.bincount(
            self.text_of,
            np.asarray(token_values, np.float64)[self.spelling_of],
            self.texts,
        )


class Lexicon:
    """Terms sorted by descending weight, then ascending length. ``weights`` ends with a 0 sentinel for no match."""

    def __init__(self, weights: Mapping[str, float]) -> None:
        terms = sorted(weights, key=lambda term: (-weights[term], len(term), term))
        self.terms = pa.array(terms, pa.string())
        self.weights = np.array([*(weights[term] for term in terms), 0.0])


def extract_features(texts: pa.StringArray, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Texts must be non-null; a blank text yields all zeros."""
    tokenized = TokenizedTexts(texts)
    n_tokens = np.maximum(np.bincount(tokenized.text_of, minlength=tokenized.texts), 1)

    def compute_match_rate(pattern: str) -> np.ndarray:
        return (
            tokenized.total(pc.match_substring_regex(tokenized.spellings, pattern))
            / n_tokens
        )

    is_insult = np.asarray(
        pc.is_in(
            tokenized.plain, pa.array([*INSULTS, *(f"{insult}s" for insult in INSULTS)])
        )
    )
    is_second_person = np.asarray(pc.is_in(tokenized.plain, pa.array(SECOND_PERSON)))
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokenized.spellings),
        pc.greater(pc.utf8_length(tokenized.plain), 2),
    )
    token_weights = lexicon.weights[tokenized.best_terms(lexicon)]
    is_hit = is_insult | (token_weights > 0)
    n_insults = tokenized.total(is_insult)
    learnt_weight = tokenized.total(token_weights)
    n_hits = tokenized.total(is_hit)

    features = {
        "insults": n_insults,
        "insult_density": n_insults / n_tokens,
        "learnt_weight": learnt_weight,
        "learnt_density": learnt_weight / n_tokens,
        "hits": n_hits,
        "hit_density": n_hits / n_tokens,
        "second_person_density": tokenized.total(is_second_person) / n_tokens,
        "second_person_proximity": _second_person_proximity(
            tokenized, is_hit, is_second_person
        ),
        "capital_rate": compute_match_rate(r"\p{Lu}"),
        "shouting_rate": tokenized.total(is_all_caps) / n_tokens,
        "punctuation_rate": compute_match_rate(r"\pP"),
        "exclamation_rate": compute_match_rate(r"!|\?\?"),
        "obfuscation_rate": tokenized.total(tokenized.is_disguised) / n_tokens,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _deobfuscate(token: str) -> str:
    return re.sub(r"(.)\1\1+", r"\1", token.translate(_LEETSPEAK_TABLE))


def _second_person_proximity(
    tokenized: TokenizedTexts, is_hit: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """For each text, sum the inverse distance from each lexicon hit to the nearest second-person word in range."""
    hit_positions = np.flatnonzero(is_hit[tokenized.spelling_of])
    proximity = np.zeros(len(hit_positions))
    for distance in range(_MAX_SECOND_PERSON_DISTANCE, 0, -1):
        for neighbors in (hit_positions - distance, hit_positions + distance):
            clipped = neighbors.clip(0, len(tokenized.text_of) - 1)
            is_same_text = (neighbors == clipped) & (
                tokenized.text_of[clipped] == tokenized.text_of[hit_positions]
            )
            proximity[
                is_same_text & is_second_person[tokenized.spelling_of[clipped]]
            ] = (1 / distance)
    return np.bincount(tokenized.text_of[hit_positions], proximity, tokenized.texts)
