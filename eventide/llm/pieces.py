"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds every piece of a vocabulary and reads a text once.  At
each character it reports all pieces that end there, longest first, through
its output links; each relaxes the best score of reaching that place.
Characters without a piece of their own become byte pieces, so decoding gives
back the exact text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from eventide.llm.words import chunks

SPACE = "▁"

#: Encoded words that a worker remembers before it starts anew.
REMEMBERED = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores, and the ids of the 256 byte pieces (empty without them)."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    unknown_id: int
    special_ids: frozenset[int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file; only its pieces and scores are used."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        return cls(
            tuple(model.id_to_piece(i) for i in ids),
            tuple(model.get_score(i) for i in ids),
            tuple(sorted(byte_ids, key=model.id_to_piece)),
            model.unk_id(),
            frozenset(special),
        )


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        apart = vocabulary.special_ids | set(vocabulary.byte_ids)
        self.automaton = ahocorasick.Automaton()
        plain = [i for i in range(len(vocabulary.pieces)) if i not in apart]
        for i in plain:
            self.automaton.add_word(vocabulary.pieces[i], (len(vocabulary.pieces[i]), vocabulary.scores[i], i))
        self.automaton.make_automaton()
        self.unknown_score = min((vocabulary.scores[i] for i in plain), default=0.0) - 10
        # Where no piece has a space mark after another character, the best
        # path always has a cut there, and words can be encoded one by one.
        cuts = not any(SPACE in vocabulary.pieces[i].lstrip(SPACE) for i in plain)
        self.word = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if cuts else r"(?s:.+)")
        self.known: dict[str, bytes] = {}

    def best_path(self, text: str) -> list[int]:
        """Ids of the pieces that cover ``text`` with the highest total score.

        Of equal totals the one whose last piece is longer wins.
        """
        best, came = [0.0], [(0, 0)]
        matches = self.automaton.iter(text)
        end, match = next(matches, (len(text), None))
        for at in range(len(text)):
            score, source, single = float("-inf"), None, False
            while end == at:
                size, gain, piece = match
                single |= size == 1
                if best[at + 1 - size] + gain > score:
                    score, source = best[at + 1 - size] + gain, (at + 1 - size, piece)
                end, match = next(matches, (len(text), None))
            if not single and best[at] + self.unknown_score > score:
                score, source = best[at] + self.unknown_score, (at, -1)
            best.append(score)
            came.append(source)
        ids: list[int] = []
        at = len(text)
        while at:
            start, piece = came[at]
            ids.extend([piece] if piece >= 0 else reversed(self.character(text[start:at])))
            at = start
        return ids[::-1]

    def character(self, char: str) -> list[int]:
        """A character without a piece: its UTF-8 bytes, or the unknown id."""
        byte_ids = self.vocabulary.byte_ids
        return [byte_ids[b] for b in char.encode()] if byte_ids else [self.vocabulary.unknown_id]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text's pieces.  A space mark in the text itself becomes bytes."""
        if not text:
            return np.empty(0, dtype=np.int32)
        parts: list[bytes] = []
        for i, part in enumerate(text.replace(" ", "\0 ").split(SPACE) if SPACE in text else [text]):
            part = part.replace("\0 ", " ") if SPACE in text else part
            if i:
                parts.append(np.array(self.character(SPACE), dtype=np.int32).tobytes())
            for word in self.word.findall(("" if i else SPACE) + part.replace(" ", SPACE)):
                ids = self.known.get(word)
                if ids is None:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    ids = self.known[word] = np.array(self.best_path(word), dtype=np.int32).tobytes()
                parts.append(ids)
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    @cached_property
    def spelled(self) -> pa.Array:
        """The bytes that each id stands for."""
        of = [p.replace(SPACE, " ").encode() for p in self.vocabulary.pieces]
        for i in self.vocabulary.special_ids:
            of[i] = b""
        of[self.vocabulary.unknown_id] = "�".encode()
        for value, i in enumerate(self.vocabulary.byte_ids):
            of[i] = bytes([value])
        return pa.array(of, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null for null."""
        flat = self.spelled.take(ids.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        offsets = np.frombuffer(flat.buffers()[1], dtype=np.int64)[: len(flat) + 1][ends] if len(flat) else ends * 0
        data = flat.buffers()[2] if len(flat) else pa.py_buffer(b"")
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int64)), data])
        texts = pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1)
        return pc.if_else(ids.is_valid(), texts, None)


@lru_cache(maxsize=2)
def codec(vocabulary: Vocabulary) -> Codec:
    """The codec of a vocabulary, built once in each process."""
    return Codec(vocabulary)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Piece ids of each row of ``docs(doc_id, text)``, decoded again as a check.

    Returns ``doc_id, token_ids, n_tokens, round_trip`` for every row;
    ``round_trip`` says whether decoding gave back the exact text.  An empty
    text has no ids; a null text has null ids, no tokens and no round trip.
    ``model`` is a SentencePiece model file that the driver reads, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary.read(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            for start, texts in chunks(batch["text"]):
                ids = [own.encode(t) if t is not None else None for t in texts.to_pylist()]
                sizes = [0 if x is None else len(x) for x in ids]
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                flat = pa.array(np.concatenate([x for x in ids if x is not None] or [np.empty(0, np.int32)]))
                missing = texts.is_null()
                lists = pa.ListArray.from_arrays(offsets, flat, mask=missing)
                same = pc.equal(own.decode(lists), texts.cast(pa.large_string()))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(start, len(texts)),
                        "token_ids": lists,
                        "n_tokens": pa.array(sizes, pa.int64()),
                        "round_trip": same,
                    }
                )

    columns = "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, columns)
