"""Detect and redact credentials in text using known regex patterns and entropy.

All logic is built from row-level Column expressions, so a scan needs no shuffle and no Python worker.
Offsets are zero-based and measured in code points, and a span's end is exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import sanitize_text


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for a known kind of secret.

    The secret is the capture ``group``, which must end the match and have at least ``least_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from ``alphabet``.

    A run is flagged if any substring of length ``window`` has at least ``least_bits`` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    least_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", ascii_uppercase + digits, 20, 3.5),
    CharacterClass("entropy_mixed", ascii_letters + digits + "+/_-", 24, 3.95),
)

# High-entropy false positives: words, identifiers and paths; constants; UUIDs; placeholders and sequential characters.
ALLOW_LIST = (
    "^(?:[A-Za-z][a-z]{2,}+|[0-9]++|[/_+-](?:[a-z]{1,2}(?![A-Za-z0-9]))?)++$",
    "^[A-Z_]++$",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "(?i:example|sample|dummy|placeholder|abcdefgh|23456789)",
)

PLACEHOLDER = "[SECRET]"

_CHUNK_SIZE = 256
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, rank: int, end: int>>)"


def scan_secrets(
    documents: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Spans are sorted by start, then by rule order. Each pattern is matched independently, left to right and
    without overlaps, and its spans are always kept. High-entropy runs are added unless they match an
    ``allow_list`` pattern or are contained in another span. Null or empty text has no secrets. Rows are
    scanned independently, so duplicate rows are preserved and empty input produces empty output.

    A pattern's span is its capture group, the part to redact. With ``whole_matches`` it is the full
    match, so an assignment starts at its key. In both cases, the minimum length applies to the group.
    """
    kinds = F.array(*(F.lit(rule.kind) for rule in (*patterns, *char_classes)))

    def find_secrets(text: Column) -> Column:
        pattern_spans = [
            _find_pattern_spans(text, rule, rank, whole_matches)
            for rank, rule in enumerate(patterns)
        ]
        spans = F.concat(
            *pattern_spans,
            _find_entropy_spans(text, char_classes, allow_list, len(patterns)),
        )
        return F.transform(
            F.sort_array(_drop_covered_spans(spans, len(patterns))),
            lambda span: F.struct(
                kinds[span.rank].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    return documents.withColumn(
        "secrets", _evaluate_once(sanitize_text("text"), find_secrets)
    )


def redact_text(
    text: Column, secrets: Column, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each group of overlapping secrets with one ``placeholder``. Text without secrets is unchanged."""

    def build_redacted(max_ends: Column) -> Column:
        def redact_segment(span: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(
                    text.substr(prev_end + 1, span.start - prev_end), F.lit(placeholder)
                ),
            )

        return F.concat(
            F.array_join(F.transform(secrets, redact_segment), ""),
            F.substr(text, F.array_max(max_ends) + 1),
        )

    return F.when(
        F.size(secrets) > 0,
        _evaluate_once(_prefix_scan(secrets.end, F.greatest), build_redacted),
    ).otherwise(text)


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``run``.

    ``run`` must be at least ``window`` characters long. A window's entropy is log2(window) - weight / window,
    where weight is the sum of c * log2(c) over its character counts. Each step changes two counts, so the
    weight is updated incrementally from two entries of a small lookup table.
    """
    weights = [
        count * math.log2(count) if count else 0.0 for count in range(window + 2)
    ]
    deltas = F.array(
        *(F.lit(weights[count + 1] - weights[count]) for count in range(window + 1))
    )

    def make_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("lightest")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        incoming, outgoing = step.enters, step.leaves
        decrement = F.when(outgoing >= 0, deltas[acc.counts[outgoing] - 1]).otherwise(
            0.0
        )
        increment = deltas[acc.counts[incoming] - (incoming == outgoing).cast("int")]
        return make_state(
            F.transform(
                acc.counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            ),
            acc.weight + increment - decrement,
            F.when(outgoing >= 0, F.least(acc.lightest, acc.weight)).otherwise(
                acc.lightest
            ),
        )

    def build_steps(codes: Column) -> Column:
        def make_step(code: Column, idx: Column) -> Column:
            return F.struct(
                code.alias("enters"),
                F.coalesce(F.get(codes, idx - window), F.lit(-1)).alias("leaves"),
            )

        return F.transform(codes, make_step)

    codes = F.transform(
        F.split(run, ""), lambda character: F.position(character, F.lit(alphabet)) - 1
    )
    return F.aggregate(
        _evaluate_once(codes, build_steps),
        make_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(math.inf)
        ),
        slide_window,
        lambda acc: math.log2(window) - F.least(acc.lightest, acc.weight) / window,
    )


def _find_pattern_spans(
    text: Column, rule: SecretPattern, rank: int, whole_matches: bool
) -> Column:
    return _find_match_spans(
        text,
        rule.pattern,
        rule.group,
        rank,
        lambda capture: F.length(capture) >= rule.least_length,
        whole_matches,
    )


def _find_entropy_spans(
    text: Column,
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rank: int,
) -> Column:
    if not char_classes:
        return F.expr(_EMPTY_SPANS_SQL)

    def find_class_spans(rule: CharacterClass, rank: int) -> Column:
        def is_secret(run: Column) -> Column:
            is_allowed = run.rlike("|".join(allow_list)) if allow_list else F.lit(False)
            return ~is_allowed & _has_high_entropy_window(run, rule)

        return _find_match_spans(
            text, _build_run_pattern(rule.alphabet, rule.window), 0, rank, is_secret
        )

    # Most texts have no long run of any character class, so prefilter for all classes in a single regex pass.
    prefilter = _build_run_pattern(
        "".join(rule.alphabet for rule in char_classes),
        min(rule.window for rule in char_classes),
    )
    spans = F.concat(
        *(
            find_class_spans(rule, rank)
            for rank, rule in enumerate(char_classes, first_rank)
        )
    )
    return F.when(text.rlike(prefilter), spans).otherwise(F.expr(_EMPTY_SPANS_SQL))


def _has_high_entropy_window(run: Column, rule: CharacterClass) -> Column:
    """Check for a high-entropy window in overlapping chunks, to limit memory use and stop at the first hit."""
    chunk_pattern = (
        f"(?=(.{{{rule.window},{_CHUNK_SIZE + rule.window - 1}}})).{{1,{_CHUNK_SIZE}}}"
    )
    chunks = F.array_distinct(F.regexp_extract_all(run, F.lit(chunk_pattern), 1))
    return F.exists(
        chunks,
        lambda chunk: max_window_entropy(chunk, rule.alphabet, rule.window)
        >= rule.least_bits,
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int,
    rank: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return the span of each capture ``group`` that satisfies ``predicate``, or its full match if ``whole_matches``.

    The group must end the match. End offsets are the cumulative lengths of the matches and the gaps before them.
    """

    def get_span_length(match: Column, capture: Column) -> Column:
        return F.when(predicate(capture), F.length(match if whole_matches else capture))

    def make_span(length: Column, end: Column) -> Column:
        start = end - length
        return F.when(
            length.isNotNull(),
            F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _add,
        )
        groups = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        spans = F.zip_with(
            F.zip_with(matches, groups, get_span_length), ends, make_span
        )
        return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(
            F.expr(_EMPTY_SPANS_SQL)
        )

    return _evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _drop_covered_spans(spans: Column, first_optional_rank: int) -> Column:
    def select_outermost(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, idx: Column) -> Column:
                return (
                    (span.rank < first_optional_rank)
                    | (idx == 0)
                    | (span.end > F.get(max_ends, idx - 1))
                )

            return F.filter(sorted_spans, should_keep)

        return _evaluate_once(_prefix_scan(sorted_spans.end, F.greatest), filter_spans)

    longest_first = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(span.start, -span.end, span.alias("span"))
        )
    )
    return _evaluate_once(longest_first.span, select_outermost)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride is O(n log n), whereas appending would be O(n²)."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            acc,
            lambda x, idx: F.when(idx < stride, x).otherwise(
                combine(x, acc[idx - stride])
            ),
        )

    def run_scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return _evaluate_once(values, run_scan)


def _add(left: Column, right: Column) -> Column:
    return left + right


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
