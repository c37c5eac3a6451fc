"""Case conversions that differ from Spark's built-in functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title_case(text: Column) -> Column:
    """Convert to title case, treating each alphanumeric sequence as a word.

    Unlike ``initcap``, which splits words only on spaces, this converts ``NON-PROFIT`` to ``Non-Profit``.
    """
    tokens = F.regexp_extract_all(text, F.lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_lowercase, ascii_uppercase)
    return F.when(is_ascii, F.upper(text)).otherwise(translated)
