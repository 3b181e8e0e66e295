"""Training documents that hold passages of benchmark items, by winnowing.

Words are runs of ASCII letters (A-Z as a-z), digits and characters outside
ASCII.  Of every ``SPAN - GRAM + 1`` neighbouring word grams the one with the
smallest hash is kept, so any shared run of ``SPAN`` words has a kept gram on
both sides.  Kept grams of documents and items are joined on their hash, and
each hit is extended word by word to the full shared run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.graph import stored
from eventide.llm.words import ALPHANUMERIC, Words, chunks, find_words, hash_runs, hash_words

#: Words of a shared run that counts.
SPAN = 10
#: Words of a gram; grams are kept from every SPAN - GRAM + 1 neighbours.
GRAM = 5
#: Words beside a gram that a run of SPAN words around it can reach.
REACH = SPAN - GRAM

#: The filter of item grams has this many bits (2 MiB), whatever the benchmark's size.
FILTER_BITS = 24

_ANCHOR = "struct<size:int,hash:bigint,at:int,before:int,words:string>"


def winnow(words: Words, hashes: np.ndarray) -> np.ndarray:
    """First words of the grams that winnowing keeps (all of equal minima)."""
    grams = hash_runs(hashes, GRAM)
    keep = np.zeros(len(grams), dtype=bool)
    n = len(grams) - REACH
    if n > 0:
        near = np.lib.stride_tricks.sliding_window_view(grams, REACH + 1)
        least, whole = near.min(axis=1), words.left()[:n] >= SPAN
        for step in range(REACH + 1):
            keep[step : step + n] |= whole & (near[:, step] == least)
    return np.flatnonzero(keep)


def _anchors(words: Words, text: np.ndarray, hashes: np.ndarray, at: np.ndarray, size: int, reach: int) -> dict:
    """Where, in which text and among which words the grams ``at`` stand."""
    first, last = words.first[text[at]], words.first[text[at] + 1]
    begin, end = np.maximum(at - reach, first), np.minimum(at + size + reach, last)
    raw = words.data.tobytes() if len(at) else b""
    spans = [b" ".join(raw[s:e] for s, e in zip(words.start[b:c], words.end[b:c])) for b, c in zip(begin, end)]
    return {
        "text": text[at],
        "size": np.full(len(at), size, dtype=np.int32),
        "hash": hashes[at].view(np.int64),
        "at": (at - first).astype(np.int32),
        "before": (at - begin).astype(np.int32),
        "words": spans,
    }


def _scan(docs: DataFrame, sizes: list[int] | None, known: np.ndarray | None) -> DataFrame:
    """Rows ``id, text_hash, n_words, anchors`` for each row of ``docs(id, text)``.

    For documents, ``sizes`` are the lengths of shorter items, whose grams are
    sought at every word, and ``known`` is the filter of item grams.  Without
    them the rows are items: one shorter than ``SPAN`` words is a gram itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch["text"]):
                words = find_words(texts, ALPHANUMERIC, lower=True)
                hashes, text, count = hash_words(words), words.text_of(), np.diff(words.first)
                found = [(GRAM, REACH, hash_runs(hashes, GRAM), winnow(words, hashes))]
                for size in range(1, SPAN) if sizes is None else sizes:
                    grams = hash_runs(hashes, size)
                    whole = words.left()[: len(grams)] >= size
                    if sizes is None:
                        whole &= count[text[: len(grams)]] == size
                    found.append((size, 0, grams, np.flatnonzero(whole)))
                parts = []
                for size, reach, grams, at in found:
                    if known is not None:
                        place = grams[at] >> np.uint64(64 - FILTER_BITS)
                        at = at[known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1]
                    size = size if reach else -size
                    parts.append(_anchors(words, text, grams, at, abs(size), reach) | {"size": np.full(len(at), size, np.int32)})
                joined = {k: np.concatenate([p[k] for p in parts]) for k in parts[0] if k != "words"}
                spans = [s for p in parts for s in p["words"]]
                order = np.argsort(joined["text"], kind="stable")
                fields = [pa.array(joined[k][order]) for k in ("size", "hash", "at", "before")]
                fields.append(pa.array([spans[i].decode() for i in order], pa.string()))
                anchors = pa.StructArray.from_arrays(fields, ["size", "hash", "at", "before", "words"])
                offsets = np.searchsorted(joined["text"][order], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "id": batch["id"].slice(start, len(texts)),
                        "text_hash": batch["text_hash"].slice(start, len(texts)),
                        "n_words": pa.array(count.astype(np.int64)),
                        "anchors": pa.ListArray.from_arrays(pa.array(offsets), anchors),
                    }
                )

    with_hash = docs.select("id", "text", F.xxhash64("text").alias("text_hash"))
    return with_hash.mapInArrow(run, f"id bigint, text_hash bigint, n_words bigint, anchors array<{_ANCHOR}>")


def _filter_of(grams: DataFrame) -> np.ndarray:
    """A bit for each leading ``FILTER_BITS`` bits of a hash in ``grams``.

    Spark folds the bits into at most 2^18 words before they reach the driver,
    so the filter's size does not follow the benchmark's.
    """
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    folded = (
        grams.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    known = np.zeros(1 << (FILTER_BITS - 6), dtype="<i8")
    known[folded["word"].to_numpy(dtype=np.int64)] = folded["bits"].to_numpy(dtype=np.int64)
    return known.view(np.uint8)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend joined grams to the run of words that both sides share."""
    for batch in batches:
        rows = [batch[n].to_pylist() for n in ("size", "at", "before", "words", "item_before", "item_words")]
        begin, end = [], []
        for size, at, before, words, item_before, item_words in zip(*rows):
            ours, theirs = words.split(" "), item_words.split(" ")
            need, size = (SPAN, size) if size > 0 else (-size, -size)
            left = right = 0
            if ours[before : before + size] == theirs[item_before : item_before + size]:
                while left < min(before, item_before) and ours[before - left - 1] == theirs[item_before - left - 1]:
                    left += 1
                right = size
                for a, b in zip(ours[before + size :], theirs[item_before + size :]):
                    if a != b:
                        break
                    right += 1
            whole = left + right >= need
            begin.append(at - left if whole else None)
            end.append(at + right if whole else None)
        kept = pa.array([b is not None for b in begin], pa.bool_())
        out = pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "item": batch["item"],
                "begin": pa.array(begin, pa.int32()),
                "end": pa.array(end, pa.int32()),
            }
        )
        yield out.filter(kept)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each row of ``docs(doc_id, text)`` shares with ``benchmark(item_id, text)``.

    Returns for every row ``doc_id, n_words, n_hit`` (words inside a shared
    run of 10 words, or inside a whole shorter item), ``item_ids`` (sorted
    strings) and ``contaminated``.  Null and empty texts have no words and
    hold nothing; items without words are never held.  Rows that repeat both
    id and text repeat their result.  Items with a null id count for words but
    are not listed.
    """
    items = _scan(benchmark.select(F.col("item_id").cast("long").alias("id"), "text"), None, None)
    grams = stored(items.select("id", F.explode("anchors").alias("a")).select("id", "a.*").distinct())
    sizes = [-r[0] for r in grams.select("size").where("size < 0").distinct().collect()]  # nine at most
    documents = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    scanned = stored(_scan(documents, sizes, _filter_of(grams)))
    known = grams.select(
        "size", "hash", F.col("id").alias("item"), F.col("before").alias("item_before"), F.col("words").alias("item_words")
    ).distinct()
    runs = (
        scanned.select("id", "text_hash", F.explode("anchors").alias("a"))
        .select("id", "text_hash", "a.*")
        .distinct()
        .join(known, ["size", "hash"])
        .select("id", "text_hash", "at", "size", "before", "words", "item", "item_before", "item_words")
        .mapInArrow(_extend, "id bigint, text_hash bigint, item bigint, begin int, end int")
    )
    # Runs of a document in order: each adds the words past the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("begin", "end"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, r: F.struct(
            (s.n + F.greatest(F.lit(0), r.end - F.greatest(r.begin, s.upto))).alias("n"),
            F.greatest(s.upto, r.end).alias("upto"),
        ),
        lambda s: s.n.cast("long"),
    )
    hits = runs.groupBy("id", "text_hash").agg(
        covered.alias("n_hit"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("item_ids")
    )
    same = F.col("s.id").eqNullSafe(F.col("h.id")) & (F.col("s.text_hash") == F.col("h.text_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        scanned.alias("s")
        .join(hits.alias("h"), same, "left")
        .select(
            F.col("s.id").alias("doc_id"),
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no run with a benchmark item.

    Rows with a null ``doc_id`` are judged together with all other such rows.
    """
    held = contamination(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("held_id")).distinct()
    return docs.join(held, docs["doc_id"].eqNullSafe(held["held_id"]), "left_anti")
