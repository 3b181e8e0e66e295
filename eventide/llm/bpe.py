"""Byte-pair encoding of whole partitions with an index of pair positions.

The words that a task has not met before lie side by side in one row of
symbols.  An index maps each pair of neighbouring symbols to all its places.
The pair that the vocabulary merges first is merged everywhere at once, which
only touches the entries of the neighbouring pairs; then comes the next one
that still has places.  A word met again is looked up.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventide.llm.words import chunks

#: Encoded words that a worker remembers before it starts anew.
REMEMBERED = 500_000

#: In place of a symbol that has become part of the one before it.
GONE = 0xFFFFFFFF

#: White space of the word pattern, as ranges of code points.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BEYOND = re.compile("[\U00010000-\U0010FFFF]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@lru_cache(maxsize=2)
def word_pattern(top: int = 0x10FFFF) -> re.Pattern:
    """Runs of letters, single digits, contractions, and runs of anything else but white space.

    ``top`` is the highest code point of the texts; a table of the first 65,536
    is looked up much faster than the ranges beyond.
    """
    kinds = groupby(range(top + 1), lambda c: unicodedata.category(chr(c))[0])
    ranges: dict[str, list[str]] = defaultdict(list)
    for kind, run in kinds:
        if kind in "LN":
            run = list(run)
            ranges[kind].append(f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}")
    letters, digits = "".join(ranges["L"]), "".join(ranges["N"])
    return re.compile(f"[{letters}]+|[{digits}]|'s|'t|'re|'ve|'m|'ll|'d|[^{SPACES}{letters}{digits}]+")


class Codec:
    """Encodes and decodes with the vocabulary of a tokenizer file, given as its JSON text."""

    def __init__(self, source: str):
        file = json.loads(source)
        model = file["model"]
        ids: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.pairs: list[tuple[int, int]] = []
        for rank, (a, b) in enumerate(model["merges"]):
            self.pairs.append((ids[a], ids[b]))
            self.merges[ids[a], ids[b]] = rank, ids[a + b]
        self.inner = [ids[c] for c in byte_characters()]
        self.last = [ids[c + suffix] for c in byte_characters()]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else r"(?!)")
        self.known: dict[str, bytes] = {}
        spelled = {i: token for token, i in (ids | self.special).items()}
        self.spelled = pa.array([spelled.get(i) for i in range(max(spelled) + 1)], pa.large_string())

    def words(self, text: str) -> list[str]:
        """The words of a text in lower case; special tokens in it are words of their own."""
        found: list[str] = []
        for part in self.marks.split(text):
            if part in self.special:
                found.append(part)
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # no special form at the end of a word
            part = part.lower()
            found += word_pattern(0x10FFFF if BEYOND.search(part) else 0xFFFF).findall(part)
        return found

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, all words being merged together."""
        symbols: list[int] = []
        starts = [0]
        for word in words:
            data = word.encode()
            symbols += [self.inner[b] for b in data[:-1]]
            symbols.append(self.last[data[-1]])
            starts.append(len(symbols))
        word_of = np.repeat(np.arange(len(words)), np.diff(starts)).tolist() + [-1]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols)))
        symbols.append(GONE)
        merges, places = self.merges, defaultdict(list)
        for at, pair in enumerate(pairwise(symbols)):
            if pair in merges and word_of[at] == word_of[at + 1]:
                places[merges[pair][0]].append(at)
        active = sorted(places)
        while active:
            rank = heappop(active)
            pair = left, right = self.pairs[rank]
            merged = merges[pair][1]
            waiting = None
            for at in sorted(places.pop(rank)):
                to, word = after[at], word_of[at]
                if symbols[at] != left or symbols[to] != right or word_of[to] != word:
                    continue
                touched = [at]
                if word != waiting:
                    symbols[at], symbols[to] = merged, GONE
                    after[at] = to = after[to]
                    before[to] = at
                    if word_of[before[at]] == word:
                        touched.append(before[at])
                for first in touched:
                    to = after[first]
                    found = merges.get((symbols[first], symbols[to]))
                    if found and word_of[to] == word:
                        if found[0] not in places:
                            heappush(active, found[0])
                        places[found[0]].append(first)
                        if found[0] < rank:
                            waiting = word  # an earlier merge became possible: the rest of this word comes after it
        ids = np.array(symbols, dtype="<u4")
        ends = np.cumsum(ids != GONE)[np.array(starts[1:], dtype=int) - 1].tolist()
        data = ids[ids != GONE].tobytes()
        return [data[4 * a : 4 * b] for a, b in pairwise([0, *ends])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers; none for null."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known |= {token: np.array([i], dtype="<u4").tobytes() for token, i in self.special.items()}
        found = [self.words(t) if t else [] for t in texts]
        new = list({w for words in found for w in words}.difference(self.known))
        self.known |= zip(new, self.merge(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in found]

    def decode(self, encoded: list[bytes]) -> pa.Array:
        """The tokens of each text with one space between them.

        The vocabulary marks the ends of words and keeps no white space, so the
        marks stay in the text.
        """
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
        tokens = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), self.spelled.take(pa.array(ids)))
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))


@lru_cache(maxsize=2)
def codec(source: str) -> Codec:
    """The codec of a tokenizer file, built once in each process."""
    return Codec(source)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each row of ``docs(doc_id, text)``, and the text they decode to.

    Returns ``doc_id, n_tokens, token_bytes`` (ids as little-endian 32-bit
    integers, the form that training files hold) and ``decoded``.  An empty or
    null text has no tokens and decodes to an empty text.  Other columns are
    left out; repeated rows are encoded each.

    ``tokenizer`` is a tokenizer file that the driver reads, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  It must hold
    a byte-level BPE vocabulary with word ends.  Capital letters that Unicode
    has added since Python's own tables are not lower-cased.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        source = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(source)
        for batch in batches:
            for start, texts in chunks(batch["text"]):
                encoded = own.encode(texts.to_pylist())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(start, len(texts)),
                        "n_tokens": pa.array([len(e) // 4 for e in encoded], pa.int64()),
                        "token_bytes": pa.array(encoded, pa.binary()),
                        "decoded": own.decode(encoded).cast(pa.string()),
                    }
                )

    columns = "doc_id bigint, n_tokens bigint, token_bytes binary, decoded string"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, columns)
