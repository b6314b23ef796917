"""Column helpers for validating and typing text fields.

All helpers return JVM-side expressions, so they stay inside whole-stage
code generation and push through Catalyst like any built-in function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set stripped from both ends of a
# text field (spaces, tabs, line breaks and other control characters).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

UNSIGNED_INT_RE = r"\A[0-9]+\z"
SIGNED_INT_RE = r"\A-?[0-9]+\z"
DECIMAL_RE = r"\A-?[0-9]+(\.[0-9]+)?\z"
FOUR_DIGITS_RE = r"\A[0-9]{4}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c: str | Column) -> Column:
    """Strip every character up to U+0020 from both ends."""
    return F.btrim(col_of(c), F.lit(CONTROL_AND_SPACE))


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; false for null."""
    return F.coalesce(col_of(c).rlike(pattern), F.lit(False))


def upper_trim(c: str | Column) -> Column:
    """Trimmed, upper-cased text; null when empty after trimming."""
    t = F.upper(trim_ctl(c))
    return F.when(t != "", t)


def int_or_null(c: str | Column) -> Column:
    """The 32-bit integer a trimmed text spells as -?[0-9]+, else null."""
    t = trim_ctl(c)
    return F.when(full_match(t, SIGNED_INT_RE), t.try_cast("int"))


def decimal_or_null(c: str | Column) -> Column:
    """The double a trimmed text spells as -?[0-9]+(.[0-9]+)?, else null."""
    t = trim_ctl(c)
    return F.when(full_match(t, DECIMAL_RE), t.try_cast("double"))


def flag_or_null(c: str | Column) -> Column:
    """True for 1, false for 0, null for anything else (after trimming)."""
    t = trim_ctl(c)
    return F.when(t == "1", F.lit(True)).when(t == "0", F.lit(False))


def round_half_away(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(col_of(c), places)
