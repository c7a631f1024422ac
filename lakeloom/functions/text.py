"""Tokenizers as Spark column expressions (JVM regular expressions, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.money import col_of

# Raw tokens: runs of space, tab, line feed, carriage return and form feed only.
RAW_SEPARATORS = r"[ \t\n\r\f]+"

# Normalised tokens: runs of Unicode whitespace, namely U+0009-U+000D, U+001C-U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_SEPARATORS = r"[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

# Punctuation stripped from both ends of a normalised token.
STRIP_CHARS = ".,;:!?\"'()[]"


def raw_tokens(line: str | Column) -> Column:
    """Array of raw tokens of a line: case and punctuation kept, empty tokens removed."""
    return F.filter(F.split(col_of(line), RAW_SEPARATORS), lambda t: t != F.lit(""))


def normalized_tokens(line: str | Column, strip_chars: str = STRIP_CHARS) -> Column:
    """Array of normalised tokens: lower-cased, split on Unicode whitespace, outer punctuation stripped."""
    parts = F.split(F.lower(col_of(line)), UNICODE_SEPARATORS)
    stripped = F.transform(parts, lambda t: F.btrim(t, F.lit(strip_chars)))
    return F.filter(stripped, lambda t: t != F.lit(""))
