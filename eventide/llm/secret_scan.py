"""Secrets in documents, found through a trigram index, with DataFrame functions only.

Every rule is a regular expression.  From it follow the trigrams that any
match must hold, as an AND of ORs of trigram sets.  The index lists, for each
such trigram, the documents that have it; intersecting the lists leaves a
rule's candidates, and only those run its expression.  A rule without
mandatory trigrams runs on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import BROADCAST_LIMIT_BYTES, measured_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long one group of it must be."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 0


#: Rules that every scan reports by count; ``hex`` has no mandatory trigram.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", "[0-9a-f]{16,}"),
)
#: Published token formats that the scan adds.
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

#: Strings that a stretch of an expression may stand for before it counts as open.
MOST_STRINGS = 64

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that every match of ``pattern`` holds, letters in lower case.

    The result is an AND of ORs: of each inner list, one set must be present
    as a whole.  It is empty if no trigram is mandatory.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        sets = [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)]
        if sets and all(sets):
            clauses.append(sets)

    def strings_of(node: tuple) -> set[str] | None:
        """All strings that a node stands for, or None if there are too many."""
        kind, value = str(node[0]), node[1]
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(c).lower() for _, c in value}
        if kind == "SUBPATTERN":
            return sequence(value[-1])
        if kind == "BRANCH":
            parts = [sequence(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if kind == "MAX_REPEAT" and value[1] == 1:
            inner = sequence(value[2])
            return inner and (inner | {""} if value[0] == 0 else inner)
        return None

    def sequence(nodes) -> set[str] | None:
        strings = {""}
        for node in nodes:
            more = strings_of(node)
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a, b in product(strings, more)}
        return strings

    run = {""}
    for node in regex_parser.parse(pattern):
        more = strings_of(node)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            close(run)
            run = {""} if more is None else more
        else:
            run = {a + b for a, b in product(run, more)}
    close(run)
    return clauses


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Postings ``trigram, doc_id`` of the trigrams that the rules ask for."""
    asked = sorted({t for r in rules for clause in trigram_query(r.pattern) for s in clause for t in s})
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in asked)))
    return low.select("doc_id", F.explode(held).alias("trigram")).select("trigram", "doc_id")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query each document meets."""
    merged = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def met(rule: Rule) -> Column:
        result = F.lit(True)
        for clause in trigram_query(rule.pattern):
            some = F.lit(False)
            for trigrams in clause:
                asked = F.array(*map(F.lit, sorted(trigrams)))
                some |= F.size(F.array_except(asked, "held")) == 0
            result &= some
        return result

    kinds = F.array_compact(
        F.array(*(F.when(met(r), F.lit(r.kind)) for r in rules if trigram_query(r.pattern)))
    )
    return merged.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, rank: int) -> Column:
    """Where a rule's matches stand in ``text``, those of too short a group left out.

    Splitting at the matches gives the stretches between them, so the lengths
    of stretches and matches add up to each match's place.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.char_length).alias("checked"),
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(piece["checked"] >= rule.length, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    found = F.aggregate(F.filter(pieces, lambda p: p["size"].isNotNull()), begin, step, lambda s: s["spans"])
    return F.when(F.rlike("text", pattern), found)


def _set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one struct ``row``, so no names clash."""
    rest = [name for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*rest) if rest else F.lit(0)).alias("row"))


def _restored(name: str) -> Column:
    return F.col(name) if name in ("doc_id", "text") else F.col("row")[name].alias(name)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """The rows of ``docs`` with a column ``secrets``: spans ``start, rank, end, kind``.

    Places are code points from 0, end exclusive; spans are ordered by start,
    then by the order of the rules.  A null or empty text has no spans.
    Columns beside ``doc_id`` and ``text`` pass through; one named ``secrets``
    is replaced.  Rows of the same (or null) id share their index entries, which only
    adds candidates.

    The candidates are found first.  Up to ``limit_bytes`` of them travel to the
    texts; beyond that, texts and candidates are exchanged by id.
    """
    met = candidates(trigram_index(docs, rules), rules).withColumnRenamed("doc_id", "candidate_id").checkpoint()
    size = measured_bytes(met.withColumn("kinds", F.array_join("kinds", ",")))
    met = F.broadcast(met) if size <= limit_bytes else met.hint("shuffle_hash")
    joined = _set_apart(docs).join(met, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    none = F.array().cast(_SPAN)
    parts = []
    for rank, rule in enumerate(rules):
        spans = _spans(rule, rank)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        parts.append(F.coalesce(spans, none))
    kept = [_restored(name) for name in docs.columns if name != "secrets"]
    return joined.select(*kept, F.array_sort(F.concat(*parts)).alias("secrets"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret, or overlapping run of them, replaced by ``mark``.

    All columns stay; ``n_chars``, where there is one, follows the new text.
    """

    def step(state: Column, span: Column) -> Column:
        new = F.concat(state["out"], F.substring("text", state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], new).otherwise(state["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.char_length("text")))
    found = find_secrets(_set_apart(docs))
    text = F.when(F.size("secrets") > 0, F.aggregate("secrets", begin, step, end)).otherwise(F.col("text")).alias("text")
    out = found.select(*(text if name == "text" else _restored(name) for name in docs.columns))
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def matches(text: str, rule: Rule) -> list[tuple[int, int]]:
    """What ``find_secrets`` reports for one text and rule, with Python's expressions."""
    found = re.finditer(rule.pattern, text, re.ASCII)
    return [m.span() for m in found if len(m[rule.group]) >= rule.length]
