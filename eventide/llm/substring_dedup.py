"""Removal of word passages that an earlier document already has.

A passage is a window of ``WINDOW`` words.  The word positions modulo
``PERIOD`` that lie in ``COVER`` form a difference cover: for any two window
starts there is a step below ``PERIOD`` after which both stand on a cover
position.  So two equal windows share an anchor, the gram of ``ANCHOR`` words
at that step, and only anchors are compared over the whole corpus.  Windows
around anchors that occur again are then hashed whole, and each goes to the
first document that has it.  Windows are equal if a 64-bit hash agrees and a
second one names the same bucket; buckets grow with the text, so chance matches
don't become more likely in a large corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import NOT_SPACE, Words, chunks, find_words, hash_runs, hash_words, mix

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

#: Text bytes behind each bucket of hashes and each partition of documents.
BUCKET_BYTES = 16 << 20

_NO_ID = -(1 << 63)
_PACKED = "bucket int, ids binary, hashes binary"


def _first_of_each(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in order of (hash, id), each pair once, and where a new hash begins."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new_hash = np.ones(len(ids), dtype=bool)
    new_hash[1:] = hashes[1:] != hashes[:-1]
    new_pair = new_hash.copy()
    new_pair[1:] |= ids[1:] != ids[:-1]
    return ids[new_pair], hashes[new_pair], new_hash[new_pair]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) % buckets


def _pack(ids: np.ndarray, hashes: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """One row per bucket; within a row ids rise, so they compress well."""
    order = np.lexsort((ids, bucket))
    ids, hashes, bucket = ids[order], hashes[order], bucket[order]
    names, first = np.unique(bucket, return_index=True)
    edges = [*first.tolist(), len(ids)]
    cut = lambda x: [x[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    return pa.record_batch([pa.array(names.astype(np.int32)), pa.array(cut(ids), pa.binary()), pa.array(cut(hashes), pa.binary())], ["bucket", "ids", "hashes"])


def _anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every anchor."""
    grams = hash_runs(hashes, ANCHOR)
    place = np.arange(len(grams)) - np.repeat(words.first[:-1], np.diff(words.first))[: len(grams)]
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (words.left()[: len(grams)] >= ANCHOR))
    return at, grams[at]


def _windows(words: Words, text: np.ndarray, hashes: np.ndarray, again: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window with an anchor that occurs again.

    ``again`` has the hashes of each text's anchors that other texts have too;
    anchors that the text itself repeats are found here.
    """
    at, grams = _anchors(words, hashes)
    owner = text[at]
    known = np.concatenate([np.empty(0, np.uint64), *again])
    known_owner = np.repeat(np.arange(len(again)), [len(x) for x in again])
    # Rank (text, hash) pairs of both lists together to find the common ones.
    both = np.concatenate([grams, known])
    owners = np.concatenate([owner, known_owner])
    order = np.lexsort((both, owners))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (both[order][1:] != both[order][:-1]) | (owners[order][1:] != owners[order][:-1])
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.cumsum(new) - 1
    repeated = np.bincount(rank, minlength=1)[rank[: len(at)]] > 1
    marked = np.zeros(len(words) + 1, dtype=np.int64)
    marked[at[repeated] + 1] = 1
    marked = np.cumsum(marked)
    whole = hash_runs(hashes, WINDOW)
    n = len(whole)
    steps = marked[np.arange(n) + PERIOD] - marked[:n]
    start = np.flatnonzero((steps > 0) & (words.left()[:n] >= WINDOW))
    return start, whole[start]


def _ship_anchors(buckets: int):
    """Anchors by bucket of their hash; those settled here go to a bucket of their chunk, below zero.

    An anchor that two documents of a chunk share occurs again for sure.  Only
    one of its documents goes on to meet the other chunks, so a passage that a
    third of all documents hold brings one entry per chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch["text"]):
                words = find_words(texts, NOT_SPACE, lower=False)
                at, hashes = _anchors(words, hash_words(words))
                ids = batch["id"].slice(start, len(texts)).to_numpy()[words.text_of()[at]]
                ids, hashes, new = _first_of_each(ids, hashes)
                again = ~new
                again[:-1] |= ~new[1:]
                settled = _pack(ids[again], hashes[again], np.zeros(again.sum(), dtype=np.int64))
                chunk = int(mix(ids[:1].astype(np.uint64))[0] >> np.uint64(33)) if len(ids) else 0
                names = pa.array([-1 - chunk] * settled.num_rows, pa.int32())
                yield pa.record_batch([names, settled["ids"], settled["hashes"]], settled.schema)
                yield _pack(ids[new], hashes[new], _bucket(hashes[new], buckets))

    return run


def _ship_windows(buckets: int):
    """Windows around repeated anchors, each with the chunk's first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch["text"]):
                words = find_words(texts, NOT_SPACE, lower=False)
                text = words.text_of()
                word_hashes = hash_words(words)
                at, hashes = _windows(words, text, word_hashes, _lists(batch["again"], start, len(texts)))
                ids = batch["id"].slice(start, len(texts)).to_numpy()[text[at]]
                second = hash_runs(mix(~word_hashes), WINDOW)[at]
                order = np.lexsort((ids, second, hashes))
                ids, hashes, second = ids[order], hashes[order], second[order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (second[1:] != second[:-1])
                yield _pack(ids[new], hashes[new], _bucket(second[new], buckets))

    return run


def _lists(column: pa.Array, start: int, n: int) -> list[np.ndarray]:
    """The hashes of each row's list; none for null."""
    rows = column.slice(start, n)
    return [x.values.to_numpy().view(np.uint64) if x.is_valid else np.empty(0, np.uint64) for x in rows]


def _settle(first_only: bool):
    """Resolve one bucket: hashes that several documents have, or each hash's first document."""

    def run(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), dtype=kind) for x in table[name]])
        ids, hashes = read("ids", "<i8"), read("hashes", "<u8")
        if table["bucket"][0].as_py() >= 0:
            ids, hashes, new = _first_of_each(ids, hashes)
            keep = new
            if not first_only:
                keep = ~new
                keep[:-1] |= ~new[1:]
            ids, hashes = ids[keep], hashes[keep]
        return pa.table({"id": ids, "hash": hashes.view(np.int64)})

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop covered words: windows that no list names as this document's own."""
    for batch in batches:
        for start, texts in chunks(batch["text"]):
            words = find_words(texts, NOT_SPACE, lower=False)
            text = words.text_of()
            at, hashes = _windows(words, text, hash_words(words), _lists(batch["again"], start, len(texts)))
            own = _lists(batch["own"], start, len(texts))
            starts = np.searchsorted(text[at], np.arange(len(texts) + 1))
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            for i, mine in enumerate(own):
                a, b = starts[i], starts[i + 1]
                if a == b:
                    continue
                first = np.zeros(b - a, dtype=bool)
                first[np.unique(hashes[a:b], return_index=True)[1]] = True
                removed = at[a:b][~(first & np.isin(hashes[a:b], mine))]
                np.add.at(gone, removed, 1)
                np.add.at(gone, removed + WINDOW, -1)
            kept = np.cumsum(gone[:-1]) == 0
            raw = words.data.tobytes()
            left = []
            for a, b in zip(words.first, words.first[1:]):
                keep = np.flatnonzero(kept[a:b]) + a
                left.append(b" ".join([raw[s:e] for s, e in zip(words.start[keep].tolist(), words.end[keep].tolist())]).decode())
            n_words = np.diff(words.first)
            n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
            yield pa.record_batch(
                {
                    "doc_id": batch["id"].slice(start, len(texts)),
                    "n_words": pa.array(n_words),
                    "n_removed": pa.array(n_words - n_kept),
                    "kept": pa.array(left, pa.string()),
                }
            )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` without words of passages seen earlier.

    A word goes if a window of 20 words around it starts earlier too, in a
    document of smaller ``doc_id`` or further up in the same one.  Returns
    ``doc_id, n_words, n_removed, kept`` (the words left, joined by a space)
    for every row.  A null text has no words.  Null ids are one id before all
    others; rows of the same id are never earlier than each other.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 8
    # One exchange of the texts serves all three passes.
    keyed = rows.repartition(buckets, "id")

    def by_document(packed: DataFrame, name: str, first_only: bool) -> DataFrame:
        found = packed.groupBy("bucket").applyInArrow(_settle(first_only), "id bigint, hash bigint")
        return found.repartition(buckets, "id").groupBy("id").agg(F.collect_list("hash").alias(name))

    again = by_document(keyed.mapInArrow(_ship_anchors(buckets), _PACKED), "again", False)
    marked = keyed.join(again.hint("shuffle_hash"), "id", "left")
    own = by_document(marked.mapInArrow(_ship_windows(buckets), _PACKED), "own", True)
    result = marked.join(own.hint("shuffle_hash"), "id", "left").mapInArrow(
        _remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )
    return result.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))


def digest(kept: DataFrame) -> DataFrame:
    """``remove_repeats`` with the words left as a SHA-256 digest."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
