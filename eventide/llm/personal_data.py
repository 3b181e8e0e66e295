"""Personal data in documents: exact patterns, widened by a skip-chain CRF.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  A conditional random field then labels these and all other groups of
digits.  Neighbouring tokens share potentials, and so do distant tokens that
repeat each other, so a number that is written out in full once is found again
where only a part of it stands.  Loopy belief propagation settles the labels of
a document together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# Each pattern takes a whole run of its first characters at once, also where no
# match follows, so long runs are read once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_GROUPS = re.compile(r"[0-9]++(?:[\x20().-]{1,2}+[0-9]++)*+")
_MARKED = re.compile("[0-9@]")

#: Documents with digits or addresses that the field is trained on, about.
SAMPLE_ROWS = 2_000
FEATURES = 64
ROUNDS = 10
#: Digits in a row that a token must share with a known number to repeat it.
SHARED_DIGITS = 7
#: Digits of the longest number that a pattern finds.
MOST_DIGITS = 19
#: Share of planted repeats that the field may miss; it sets the probability from which tokens are reported.
MISSED = 0.05


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches ``(kind, start, end)`` by kind, then start."""
    spans: list[Span] = []
    if "@" in text:
        spans += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and all(map(small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return spans


@dataclass
class Field:
    """Weights: features x labels, and label x label for neighbours and for repeats.

    ``sure`` is the probability from which a token that no pattern covers is reported.
    """

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    sure: float = 0.9


@dataclass
class Graph:
    """Tokens of a text with their features, pattern labels and links."""

    spans: list[tuple[int, int]]
    features: np.ndarray  # tokens x active features
    label: np.ndarray  # 0: none, else 1 + place in KINDS
    chain: np.ndarray  # pairs of tokens
    skip: np.ndarray
    planted: int = 0  # tokens at the end that training added


class Numbers:
    """Numbers of a text that patterns have found, by the stretches of digits in them."""

    def __init__(self):
        self.tokens: dict[str, int] = {}
        self.stretches: dict[str, list[str]] = {}

    def add(self, digits: str, token: int) -> None:
        if digits not in self.tokens:
            self.tokens[digits] = token
            for i in range(len(digits) - SHARED_DIGITS + 1):
                self.stretches.setdefault(digits[i : i + SHARED_DIGITS], []).append(digits)

    def repeats(self, text: str, start: int, end: int) -> Iterator[tuple[int, int, int | None]]:
        """Cut groups of digits into parts of known numbers and the groups between them."""
        groups = [m.span() for m in re.compile("[0-9]+").finditer(text, start, end)]
        i = 0
        while i < len(groups):
            best, digits = (i, None), ""
            for j in range(i, len(groups)):
                digits += text[slice(*groups[j])]
                if len(digits) > MOST_DIGITS:
                    break
                whole = next((n for n in self.stretches.get(digits[:SHARED_DIGITS], ()) if digits in n), None)
                if whole:
                    best = j, self.tokens[whole]
            yield groups[i][0], groups[best[0]][1], best[1]
            i = best[0] + 1


def _parts(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """What is left of a number without its first or last groups of digits."""
    groups = [m.span() for m in re.compile("[0-9]+").finditer(text, start, end)]
    cut = [(a, end) for a, _ in groups[1:]] + [(groups[0][0], b) for _, b in groups[:-1]]
    return [(a, b) for a, b in cut if sum("0" <= c <= "9" for c in text[a:b]) >= SHARED_DIGITS]


def graph_of(text: str, found: list[Span], plant: bool = False) -> Graph:
    """The field's graph: spans of patterns, and the groups of digits between them.

    A token that repeats a known address or number, or a part of one, is linked
    with its first occurrence.  With ``plant``, each phone and card number gets
    partial repeats, with the label that they should have.
    """
    spans: list[tuple[int, int]] = []
    features, label, chain, skip, planted = [], [], [], [], []
    first: dict[str, int] = {}
    numbers = Numbers()

    def add(start: int, end: int, kind: int) -> None:
        # What the token looks like: its number of digits, its other characters, its beginning.
        token = text[start:end]
        shape = re.sub("[0-9]+", "0", re.sub(r"[^\W\d]+", "a", token))[:8]
        digits = sum("0" <= c <= "9" for c in token)
        features.append([min(digits, 15), 16 + _bucket(shape), 40 + _bucket(token[:1] if not token[:1].isalnum() else "")])
        label.append(kind)

    known, at = [], 0
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= at:
            known.append((start, end, 1 + KINDS.index(kind)))
            at = end
    marks, at = [], 0
    for start, end, kind in [*known, (len(text), len(text), 0)]:
        marks += [(*m.span(), 0) for m in _GROUPS.finditer(text, at, start)]
        if kind:
            marks.append((start, end, kind))
        at = end
    # Numbers come first, as a part may stand before the whole.
    tokens = []
    for start, end, kind in marks:
        if KINDS[kind - 1] in ("phone", "card") and kind:
            numbers.add(re.sub("[^0-9]", "", text[start:end]), start)
    for start, end, kind in marks:
        tokens += [(start, end, kind, None)] if kind else [(a, b, 0, whole) for a, b, whole in numbers.repeats(text, start, end)]
    place = {start: i for i, (start, *_) in enumerate(tokens)}
    for i, (start, end, kind, whole) in enumerate(tokens):
        if spans and start - spans[-1][1] <= 3:
            chain.append((i - 1, i))
        spans.append((start, end))
        add(start, end, kind)
        if kind:
            value = text[start:end].lower() if "@" in text[start:end] else re.sub("[^0-9]", "", text[start:end])
            if first.setdefault(value, i) != i:
                skip.append((first[value], i))
            if plant and KINDS[kind - 1] in ("phone", "card"):
                planted += [(a, b, kind, i) for a, b in _parts(text, start, end)]
        elif whole is not None:
            skip.append((place[whole], i))
    for start, end, kind, i in planted:
        skip.append((i, len(label)))
        add(start, end, kind)
    pairs = lambda x: np.array(x, dtype=np.int64).reshape(-1, 2)
    rows = np.array(features, dtype=np.int64).reshape(-1, 3)
    return Graph(spans, rows, np.array(label, dtype=np.int64), pairs(chain), pairs(skip), len(planted))


def _bucket(text: str) -> int:
    """One of 24 hashed features, the same in every process."""
    return sum(ord(c) * 31**i for i, c in enumerate(text)) % 24


def fit(graphs: list[Graph], steps: int = 200, rate: float = 0.5) -> Field:
    """Train by pseudo-likelihood: each token's label given its neighbours' labels.

    What repeats a token of a pattern without being part of one has no known
    label and is left out.
    """
    n = 1 + len(KINDS)
    field = Field(np.zeros((FEATURES, n)), np.zeros((n, n)), np.eye(n))
    if not graphs:
        return field
    offsets = np.cumsum([0, *(len(g.label) for g in graphs)])
    features, label = np.concatenate([g.features for g in graphs]), np.concatenate([g.label for g in graphs])
    chain = np.concatenate([g.chain + o for g, o in zip(graphs, offsets)])
    skip = np.concatenate([g.skip + o for g, o in zip(graphs, offsets)])
    right = np.eye(n)[label]
    unknown = np.zeros(len(label), dtype=bool)
    for a, b in (skip.T, skip.T[::-1]):
        unknown[a] |= (label[a] == 0) & (label[b] > 0)
    chain, skip = (e[~unknown[e].any(axis=1)] for e in (chain, skip))
    ends = [(np.concatenate([e, e[:, ::-1]]), w) for e, w in ((chain, field.chain), (skip, field.skip))]
    for _ in range(steps):
        scores = field.unary[features].sum(axis=1)
        for e, weights in ends:
            np.add.at(scores, e[:, 0], weights[label[e[:, 1]]])
        wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
        wrong = wrong / wrong.sum(axis=1, keepdims=True) - right
        wrong[unknown] = 0
        back = np.zeros_like(field.unary)
        np.add.at(back, features, wrong[:, None, :])
        field.unary -= rate * back / (1 + np.bincount(features.ravel(), minlength=FEATURES)[:, None])
        for e, weights in ends:
            back = np.zeros_like(weights)
            np.add.at(back, label[e[:, 1]], wrong[e[:, 0]])
            weights -= rate * (back + back.T) / (1 + len(e))
    sure = [p for g in graphs if g.planted for p in _hidden(g, field)]
    if sure:
        field.sure = float(np.clip(np.quantile(sure, MISSED), 0.5, 0.9))
    return field


def _hidden(graph: Graph, field: Field) -> np.ndarray:
    """Probabilities of the planted tokens' labels when these aren't known."""
    label = graph.label.copy()
    label[-graph.planted :] = 0
    found = beliefs(replace(graph, label=label), field)[-graph.planted :]
    return found[np.arange(graph.planted), graph.label[-graph.planted :]]


def beliefs(graph: Graph, field: Field) -> np.ndarray:
    """Label probabilities of each token by loopy sum-product messages.

    Tokens that a pattern covers keep its label.
    """
    scores = field.unary[graph.features].sum(axis=1)
    known = graph.label > 0
    scores[known] = np.where(np.eye(scores.shape[1], dtype=bool)[graph.label[known]], 0.0, -50.0)
    edges = np.concatenate([graph.chain, graph.skip])
    if len(edges):
        weights = np.concatenate([np.repeat(field.chain[None], len(graph.chain), 0), np.repeat(field.skip[None], len(graph.skip), 0)])
        source, to = np.concatenate([edges, edges[:, ::-1]]).T
        weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        sent = np.zeros((len(source), scores.shape[1]))
        for _ in range(ROUNDS):
            total = scores.copy()
            np.add.at(total, to, sent)
            mine = (total[source] - sent[back])[:, :, None] + weights
            top = mine.max(axis=1, keepdims=True)
            new = np.log(np.exp(mine - top).sum(axis=1)) + top[:, 0]
            sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(scores, to, sent)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def added_spans(text: str, found: list[Span], field: Field) -> list[Span]:
    """Tokens outside the patterns' spans that the field is sure about.

    Only tokens tied to a repeat can be more than their looks, so a text
    without repeats has none.
    """
    graph = graph_of(text, found)
    if not len(graph.skip):
        return []
    tied = np.zeros(len(graph.label), dtype=bool)
    tied[graph.skip.ravel()] = True
    sure = beliefs(graph, field)
    best = sure[:, 1:].argmax(axis=1) + 1
    new = np.flatnonzero((graph.label == 0) & tied & (sure[np.arange(len(best)), best] >= field.sure))
    return [(KINDS[best[i] - 1], *graph.spans[i]) for i in new]


def _train(docs: DataFrame) -> Field:
    """Fit on about ``SAMPLE_ROWS`` whole documents with digits or addresses, chosen by a hash."""
    parts = ("features", "label", "chain", "skip")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            graphs = [graph_of(text, pattern_spans(text), plant=True) for text in batch["text"].to_pylist()]
            rows = [{k: getattr(g, k).ravel().tolist() for k in parts} | {"planted": g.planted} for g in graphs]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([*((k, pa.list_(pa.int64())) for k in parts), ("planted", pa.int64())]))

    marked = docs.where(F.rlike("text", F.lit(r"[0-9]{2}|@")))
    share = min(1.0, SAMPLE_ROWS / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    # The limit only matters where very many rows share an id.
    table = chosen.limit(2 * SAMPLE_ROWS).mapInArrow(run, ", ".join(f"{k} array<bigint>" for k in parts) + ", planted bigint").toArrow()
    whole = lambda x, n: np.array(x, dtype=np.int64).reshape(-1, n)
    graphs = [
        Graph([], whole(r["features"], 3), np.array(r["label"], dtype=np.int64), whole(r["chain"], 2), whole(r["skip"], 2), r["planted"])
        for r in table.to_pylist()
    ]
    return fit(sorted(graphs, key=lambda g: g.features.tobytes() + g.label.tobytes()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, added`` for each row of ``docs(doc_id, text)``.

    ``base`` has the patterns' spans ``kind, start, end`` by kind and start
    (code points, end exclusive), ``added`` those of the field alone.  Both are
    empty for a null or empty text.
    """
    field = _train(docs)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, added = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                found = pattern_spans(text) if _MARKED.search(text) else []
                more = added_spans(text, found, field) if found else []
                base.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                added.append([dict(zip(("kind", "start", "end"), s)) for s in more])
            yield pa.record_batch([batch["doc_id"], pa.array(base, pa.list_(span)), pa.array(added, pa.list_(span))], ["doc_id", "base", "added"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, f"doc_id bigint, base {spans}, added {spans}")
