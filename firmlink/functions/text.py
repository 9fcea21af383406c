"""Column functions that standardise names, addresses and supplier lists.

Every function maps Columns to a Column, so the work stays inside the JVM
and whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes that agree with Python's str.isspace() / \w on Unicode text.
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x{1c}-\x{1f}"
WORD_CLASS = r"\p{L}\p{N}_"

# Legal-form words removed from company names wherever they stand as a whole word.
LEGAL_SUFFIX_WORDS = ("inc", "corp", "ltd", "llc", "company", "co")

_EDGE_WHITESPACE = rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def clean_name(c: Column | str, suffix_words: tuple[str, ...] = LEGAL_SUFFIX_WORDS) -> Column:
    """Standardise a company name for matching.

    NULL or '' gives ''. Otherwise: lower-case, delete every character that is
    neither a letter, digit, underscore nor white space, delete the whole words
    in ``suffix_words`` wherever they stand, collapse white space and trim.
    """
    words = "|".join(suffix_words)
    x = F.lower(_col(c))
    x = F.regexp_replace(x, rf"[^{WORD_CLASS}{WHITESPACE_CLASS}]", "")
    x = F.regexp_replace(x, rf"[{WHITESPACE_CLASS}]+", " ")
    if words:
        # A word is delimited by the plain spaces left above or by the string ends.
        x = F.regexp_replace(x, rf"(?<![^ ])(?:{words})(?![^ ])", "")
    x = F.trim(F.regexp_replace(x, " +", " "))
    return F.coalesce(x, F.lit(""))


def simplify_address(c: Column | str) -> Column:
    """Reduce an address to its last two comma-separated parts.

    NULL or '' gives ''. With a comma, the last two parts are stripped, joined
    by one space and lower-cased; the result is not trimmed again, so a trailing
    comma leaves a trailing space. Without a comma the whole string is
    lower-cased and stripped.
    """
    x = _col(c)
    parts = F.split(x, ",", -1)
    last_two = F.concat(
        strip_whitespace(F.try_element_at(parts, F.lit(-2))),
        F.lit(" "),
        strip_whitespace(F.try_element_at(parts, F.lit(-1))),
    )
    return (
        F.when(x.isNull(), F.lit(""))
        .when(F.instr(x, ",") > 0, F.lower(last_two))
        .otherwise(strip_whitespace(F.lower(x)))
    )


def supplier_count(c: Column | str, null_count: int | None = -1) -> Column:
    """Number of listed suppliers, duplicates and NULL elements included.

    A NULL list gives ``null_count`` (-1 by default, NULL when None).
    """
    x = _col(c)
    missing = F.lit(null_count).cast("int") if null_count is not None else F.lit(None).cast("int")
    return F.when(x.isNull(), missing).otherwise(F.size(x)).cast("int")


def is_missing_double(c: Column | str) -> Column:
    """True for NULL or NaN doubles."""
    x = _col(c)
    return x.isNull() | F.isnan(x)
