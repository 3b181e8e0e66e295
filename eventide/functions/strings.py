"""String column functions with the exact semantics event jobs rely on.

All helpers return Column expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that the classic "trim" of JVM strings removes: every code
# point from U+0000 to U+0020 (space and the C0 control characters).
_CONTROL_OR_SPACE = r"[\x{0000}-\x{0020}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters whose code is U+0020 or below.

    Spark's ``trim`` removes spaces only; this also removes tabs, line
    breaks and other control characters, leaving inner characters alone.
    """
    return F.regexp_replace(_col(c), f"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\\z", "")


def strip_trailing(c: Column | str, separator: str) -> Column:
    """Remove every copy of a literal separator at the very end of a value; a
    line break after it counts as data."""
    if len(separator) == 1:
        return F.rtrim(_col(c), F.lit(separator))
    return F.regexp_replace(_col(c), f"(?:{re.escape(separator)})+\\z", "")


def split_dropping_trailing(c: Column | str, separator: str | Column) -> Column:
    """Split on a literal separator and drop trailing empty strings.

    This is the classic split-with-limit-zero rule: ``"a,,b,,"`` gives
    ``["a", "", "b"]``, a value made only of separators gives ``[]`` and the
    empty string gives ``[""]``.  Leading and inner empty fields are kept.
    A null value gives null.  ``separator`` is a literal string, or a
    column holding an already regex-escaped separator per row.
    """
    v = _col(c)
    if isinstance(separator, str):
        sep = F.lit(re.escape(separator))
        stripped = strip_trailing(v, separator)
    else:
        sep = separator
        stripped = F.regexp_replace(v, F.concat(F.lit("(?:"), sep, F.lit(r")+\z")), F.lit(""))
    return (
        F.when(v.isNull(), F.lit(None))
        .when(v == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def space_tokens(c: Column | str) -> Column:
    """Tokens of a line split at each single space, trailing empties dropped."""
    return split_dropping_trailing(c, " ")


def slice_chars(c: Column | str, start: int, end: int) -> Column:
    """Zero-based, end-exclusive substring by code points; shorter input gives
    what exists (possibly the empty string) instead of failing."""
    return F.substring(_col(c), start + 1, end - start)


def starts_with(c: Column | str, prefix: str) -> Column:
    """Case-sensitive prefix test with no trimming; null stays null."""
    return _col(c).startswith(prefix)


def non_empty(c: Column | str) -> Column:
    """True when the string has at least one character; null stays null."""
    return F.length(_col(c)) > 0


def null_as_text(c: Column | str) -> Column:
    """Render a value as text, writing null as the four letters ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def tuple_text(*cols: Column | str) -> Column:
    """Render values the way a tuple prints: ``(a,b,...)`` with ``null`` for
    missing parts."""
    parts = [null_as_text(c) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


# Pattern of a word for word counting: a maximal run of Unicode letters,
# digits and underscores.
WORD_RUN = r"[\p{L}\p{Nd}_]+"


def word_runs(c: Column | str) -> Column:
    """All maximal runs of letters, digits and underscores, in order."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_RUN), 0)
