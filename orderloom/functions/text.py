"""Name and key formatting, and text normalization for case- and accent-insensitive comparison."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)

# Unicode blocks covering Latin, Greek and Cyrillic letters, typographic spaces and marks, and full-width ASCII.
_FOLDED_BLOCKS = (
    range(0xA0, 0x530),
    range(0x1E00, 0x2030),
    range(0xFB00, 0xFB07),
    range(0xFF01, 0xFF5F),
)
# Characters that Unicode doesn't decompose, mapped to their base characters.
_CHAR_VARIANTS = dict(zip("ðøđħłґͺ‘’‚‛“”„‟", "dodhlгι''''\"\"\"\""))
_CHAR_VARIANTS |= dict(
    zip("æœƍƾȸȹʣʦʪʫ", ["ae", "oe", "zw", "ts", "db", "qp", "dz", "ts", "ls", "lz"])
)
# Marks ignored in comparisons: accents, Hebrew and Arabic points, Devanagari dots, Thai tones, and invisible
# formatting characters. Indic vowel signs distinguish letters, so they are preserved.
_IGNORED_CHARS_PATTERN = (
    r"[\u0300-\u0362\u0483-\u0489\u0591-\u05BD\u05BF\u05C1\u05C2\u0640\u064B-\u065F\u0670\u0900-\u0903\u093C"
    r"\u0E47-\u0E4E\u00AD\u200B-\u200F\u202A-\u202E\uFE00-\uFE0F\uFEFF]"
)
# Cyrillic short I is a distinct letter, not an accented variant.
_SHORT_I = "й"


def _build_normalization_map() -> dict[str, str]:
    """Map lowercase and caseless characters to their equivalents without accents, ligatures or width variants."""
    replacements = {}
    for char in (chr(code_point) for block in _FOLDED_BLOCKS for code_point in block):
        normalized = (
            _CHAR_VARIANTS.get(char)
            or re.sub(
                _IGNORED_CHARS_PATTERN, "", unicodedata.normalize("NFKD", char)
            ).casefold()
        )
        # A standalone accent decomposes into a space and a combining mark, but must not be mapped to a space.
        if char == char.lower() != _SHORT_I and (
            normalized.strip() == normalized != "" or char.isspace()
        ):
            replacements[char] = "".join(
                _CHAR_VARIANTS.get(part, part) for part in normalized
            )
    return {
        char: normalized
        for char, normalized in replacements.items()
        if normalized != char
    }


_NORMALIZATION_MAP = _build_normalization_map()
_SINGLE_CHAR_MAP = {
    char: normalized
    for char, normalized in _NORMALIZATION_MAP.items()
    if len(normalized) == 1
}


def fold(text: Column) -> Column:
    """Normalize case and accents in ``text`` so that equality matches the UNICODE_CI_AI collation.

    Whitespace and punctuation are preserved. Normalized text allows hash aggregation and hash joins, whereas the
    collation would force a sort. Letter variants in scripts other than Latin, Greek and Cyrillic remain distinct.
    """
    lowercased = lower(text)
    normalized = replace(
        lowercased, lit(unicodedata.normalize("NFD", _SHORT_I)), lit(_SHORT_I)
    )
    normalized = translate(
        normalized, "".join(_SINGLE_CHAR_MAP), "".join(_SINGLE_CHAR_MAP.values())
    )
    for char in sorted(_NORMALIZATION_MAP.keys() - _SINGLE_CHAR_MAP.keys()):
        normalized = replace(normalized, lit(char), lit(_NORMALIZATION_MAP[char]))
    # Treat the middle dot in the Catalan double l as an accent.
    normalized = replace(normalized, lit("l·"), lit("l"))
    return when(octet_length(text) == length(text), lowercased).otherwise(
        regexp_replace(normalized, _IGNORED_CHARS_PATTERN, "")
    )


def fold_case(text: Column) -> Column:
    """Lowercase ``text``, map 'ß' to 'ss' and normalize final sigma, so uppercased input gives the same result."""
    return replace(replace(lower(text), lit("ß"), lit("ss")), lit("ς"), lit("σ"))


def full_name() -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def format_key(columns: Sequence[str]) -> Column:
    """Format key columns as a '/'-separated string, rendering nulls as 'null'."""
    return concat_ws(
        "/", *[coalesce(col(name).cast("string"), lit("null")) for name in columns]
    )


def coalesce_unknown(column_name: str) -> Column:
    return coalesce(column_name, lit("unknown")).alias(column_name)
