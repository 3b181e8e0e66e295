"""Event-time helpers: epoch milliseconds, UTC labels and window bounds.

Windows are half-open ``[start, end)`` and aligned to the epoch, as event
processing systems define them.  Bounds are returned as epoch milliseconds.
The results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Largest epoch-millisecond magnitude with a timestamp: 64-bit microseconds hold it.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (an instant).  Null, and times that no
    timestamp can hold, give null instead of failing the query.

    Python's own datetime ends with the year 9999; later timestamps can be
    written, compared and cast, but not collected as such."""
    x = _col(c)
    return F.when(x.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(x))


def timestamp_to_ms(c: Column | str) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(_col(c))


def utc_wall_clock(ms: Column | str) -> Column:
    """Epoch milliseconds as a zone-less timestamp holding the UTC wall clock,
    so formatting it never depends on the session time zone."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_hour_label(ms: Column | str) -> Column:
    """UTC hour bucket name ``yyyy-MM-dd--HH`` of an epoch-millisecond time."""
    return F.date_format(utc_wall_clock(ms), "yyyy-MM-dd--HH")


def tumbling_start(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``."""
    t = _col(ms)
    return t - F.pmod(t, F.lit(int(size_ms)))


def duration_ms(text: str | int) -> int:
    """Parse ``"10 seconds"``, ``"500 ms"``, ``"1 day"`` or an int of ms."""
    if isinstance(text, int):
        return text
    value, unit = text.strip().split()
    unit = unit.lower().rstrip("s") if unit.lower() not in ("ms",) else "ms"
    scale = {
        "ms": 1,
        "millisecond": 1,
        "second": 1000,
        "minute": 60_000,
        "hour": 3_600_000,
        "day": 86_400_000,
    }[unit]
    return int(float(value) * scale)
