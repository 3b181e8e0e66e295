"""Parse raw delimited records into typed events.

A raw event record is ``id,ts,user_id,page,duration`` (or the same fields
separated by single spaces).  Parsing is positional and driven by a field
list, never inferred from the data.  A record is valid when it has at least
as many fields as declared (extra fields are ignored) and every typed field
converts; otherwise it is rejected as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_double, parse_long
from eventide.functions.strings import split_dropping_trailing, strip_trailing
from eventide.functions.time import ms_to_timestamp

# Field list of the event record: (name, type) in wire order.
EVENT_FIELDS: tuple[tuple[str, str], ...] = (
    ("event_id", "bigint"),
    ("ts", "bigint"),
    ("user_id", "bigint"),
    ("page", "string"),
    ("duration", "double"),
)

# Separator of each known topic; other topics use the default.
TOPIC_SEPARATORS: Mapping[str, str] = {"page-log": ",", "page-log-ssv": " "}
DEFAULT_SEPARATOR = ","


def separator_of(
    topic: Column | None,
    separators: Mapping[str, str] = TOPIC_SEPARATORS,
    default_separator: str = DEFAULT_SEPARATOR,
) -> Column:
    """The regex-escaped separator of each row's topic."""
    out = F.lit(re.escape(default_separator))
    if topic is None or not separators:
        return out
    expr = None
    for name, sep in separators.items():
        lit = F.lit(re.escape(sep))
        expr = F.when(topic == name, lit) if expr is None else expr.when(topic == name, lit)
    return expr.otherwise(out)


def record_fields(
    value: Column,
    topic: Column | None = None,
    separators: Mapping[str, str] = TOPIC_SEPARATORS,
    default_separator: str = DEFAULT_SEPARATOR,
) -> Column:
    """The record's fields, split on the separator of its topic with
    trailing empty fields dropped.  Each topic's trailing separators are
    stripped with its own fixed pattern; the split uses a single-character
    separator, which splits without a regular expression."""
    if topic is None or not separators:
        return split_dropping_trailing(value, default_separator)
    sep = separator_of(topic, separators, default_separator)
    stripped = strip_trailing(value, default_separator)
    expr = None
    for name, s in separators.items():
        branch = strip_trailing(value, s)
        expr = F.when(topic == name, branch) if expr is None else expr.when(topic == name, branch)
    stripped = expr.otherwise(stripped)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def _convert(field: Column, kind: str) -> Column:
    if kind in ("bigint", "long"):
        return parse_long(field)
    if kind == "double":
        return parse_double(field)
    if kind == "string":
        return field
    raise ValueError(f"unsupported field type {kind!r}")


def parse_fields(
    df: DataFrame,
    fields_col: str = "_fields",
    schema: Sequence[tuple[str, str]] = EVENT_FIELDS,
    ok_col: str = "ok",
) -> DataFrame:
    """Typed columns from an array of text fields, plus a validity flag.

    Invalid rows keep their row with every typed column null.  Each
    conversion is computed once in its own projection, so the validity
    test and the output reuse it instead of repeating the expression.
    """
    arr = F.col(fields_col)
    raw = {f"_raw_{name}": _convert(F.get(arr, i), kind) for i, (name, kind) in enumerate(schema)}
    staged = df.withColumns(raw)
    checks = [F.size(arr) >= len(schema)]
    for name, kind in schema:
        if kind != "string":
            checks.append(F.col(f"_raw_{name}").isNotNull())
    ok = F.coalesce(arr.isNotNull() & _all(checks), F.lit(False))
    out = staged.withColumn(ok_col, ok)
    out = out.withColumns({name: F.when(F.col(ok_col), F.col(f"_raw_{name}")) for name, _ in schema})
    return out.drop(*raw)


def _all(conds: list[Column]) -> Column:
    acc = conds[0]
    for c in conds[1:]:
        acc = acc & c
    return acc


def leading_fields(value: Column, topic: Column | None, n: int, separators: Mapping[str, str] = TOPIC_SEPARATORS) -> Column:
    """The first ``n`` fields of a record (the rest stays in one more
    element).  Dropping trailing empty fields never changes these when the
    last typed field must be non-empty, so no pattern is needed."""
    return F.split(value, separator_of(topic, separators), n + 1)


def parse_event_records(
    df: DataFrame,
    value_col: str = "value",
    topic_col: str | None = "topic",
    schema: Sequence[tuple[str, str]] = EVENT_FIELDS,
    separators: Mapping[str, str] = TOPIC_SEPARATORS,
    keep_value: bool = False,
) -> DataFrame:
    """Add ``ok`` and the typed event fields to every row; no row is dropped.

    The record is split once with a field limit; the last declared field
    is numeric and so never empty when valid, which makes the limited
    split agree with the split that drops trailing empty fields.
    """
    topic = F.col(topic_col) if topic_col else None
    if schema[-1][1] == "string":
        fields = record_fields(F.col(value_col), topic, separators)
    else:
        fields = leading_fields(F.col(value_col), topic, len(schema), separators)
    with_fields = df.withColumn("_fields", fields)
    parsed = parse_fields(with_fields, "_fields", schema)
    if not keep_value:
        parsed = parsed.drop(value_col)
    return parsed.drop("_fields")


def parse_strict(df: DataFrame, **kwargs) -> DataFrame:
    """Parse and fail the query on the first record that does not parse."""
    parsed = parse_event_records(df, keep_value=True, **kwargs)
    value_col = kwargs.get("value_col", "value")
    failed = F.raise_error(F.concat(F.lit("unparsable record: "), F.coalesce(F.col(value_col), F.lit("null"))))
    return parsed.withColumn("ok", F.when(F.col("ok"), F.lit(True)).otherwise(failed.cast("boolean"))).drop(value_col)


def rows_where(df: DataFrame, cond: Column, columns: Sequence[str]) -> DataFrame:
    """Rows where ``cond`` holds, keeping ``columns``.

    Written as a generator over a zero- or one-element array: the optimizer
    would push a plain filter below the parsing projection and evaluate the
    parse twice (once for the condition, once for the output); a generator
    keeps one evaluation per row.
    """
    picked = F.when(F.coalesce(cond, F.lit(False)), F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(F.coalesce(picked, F.array().cast(f"array<{df.select(F.struct(*columns)).schema[0].dataType.simpleString()}>"))))


def split_parsed(df: DataFrame, parse: bool = True, **kwargs) -> tuple[DataFrame, DataFrame]:
    """Lenient parse: ``(parsed, quarantine)``.  The quarantine keeps the
    rejected rows with their raw value and a reason.

    Each of the two parses every row when it is used.  To parse once for both,
    persist what ``parse_event_records`` gives with its values kept, and pass
    that with ``parse=False``."""
    parsed = parse_event_records(df, keep_value=True, **kwargs) if parse else df
    value_col = kwargs.get("value_col", "value")
    names = [n for n, _ in kwargs.get("schema", EVENT_FIELDS)]
    rest = [c for c in parsed.columns if c not in (value_col, "ok", *names)]
    good = rows_where(parsed, F.col("ok"), [*rest, *names])
    reason = F.when(F.col(value_col).isNull(), F.lit("null value")).otherwise(F.lit("does not parse"))
    bad = rows_where(parsed.withColumn("reason", reason), ~F.col("ok"), [*rest, value_col, "reason"])
    return good, bad


def with_event_time(df: DataFrame, ts_col: str = "ts", out_col: str = "event_time") -> DataFrame:
    """Attach the event time (UTC instant) of an epoch-millisecond field."""
    return df.withColumn(out_col, ms_to_timestamp(F.col(ts_col)))
