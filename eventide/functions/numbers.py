"""Text-to-number conversions that never throw, and integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional minus sign and ASCII digits, nothing else.
LONG_TEXT = r"^-?[0-9]+\z"

# A floating-point field: optional surrounding characters up to U+0020, an
# optional sign, then NaN, Infinity, or a decimal number with an optional
# exponent (".5", "5.", "1e3", "-2.5E-3").
DOUBLE_TEXT = (
    r"^[\x{0000}-\x{0020}]*[+-]?"
    r"(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    r"[\x{0000}-\x{0020}]*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """Text to a 64-bit integer: ``-?[0-9]+`` within range, else null.

    Unlike a plain cast this rejects surrounding spaces and a leading ``+``,
    and ``try_cast`` turns out-of-range digits into null instead of failing.
    """
    v = _col(c)
    return F.when(v.rlike(LONG_TEXT), v.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Text to a double: a decimal or exponent number, NaN or Infinity, with
    surrounding spaces allowed; anything else gives null.  Spark's cast
    reads every form the pattern admits, so one match and one cast do."""
    v = _col(c)
    return F.when(v.rlike(DOUBLE_TEXT), v.try_cast("double"))


def long_text(c: Column | str) -> Column:
    """A 64-bit integer written in decimal, ``-`` for negatives; null stays null."""
    return _col(c).cast("bigint").cast("string")


def rem_trunc(c: Column | str, d: int) -> Column:
    """Remainder with the sign of the dividend (``-3 % 2`` is ``-1``)."""
    return _col(c) % F.lit(d)


def div_trunc(column_name: str, d: int) -> Column:
    """Integer division truncated toward zero (``-3 div 2`` is ``-1``)."""
    return F.expr(f"`{column_name}` div {int(d)}")
