"""Stretches of text that repeat with a period, such as stuck generators leave.

A dictionary of basic factors names every stretch of 1, 2, 4, ... words so that
equal stretches of one text have equal names.  Successor occurrences of a
factor propose periods: within twice its length they form a few arithmetic
progressions, and only the borders of these can start a new period.  Each
proposal is extended both ways with the same names, and equal results are
merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.words import chunks

#: In place of the name of a factor that its text has only once.
ONCE = -1


def _named(at: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Names for equal keys: (name of each of ``n`` places, places grouped by name).

    Keys that occur once have no name.  The last entry is the name of any place
    outside the texts.
    """
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    same = np.flatnonzero(keys[1:] == keys[:-1])
    kept = np.zeros(len(at), dtype=bool)
    kept[same] = kept[same + 1] = True
    at, keys = at[kept], keys[kept]
    names = np.full(n + 1, ONCE, dtype=np.int32)
    if len(at):
        names[at] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
    return names, at


def _factors(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For lengths 1, 2, 4, ... what ``_named`` returns, as long as anything recurs."""
    names, at = _named(np.arange(len(words)), words, len(words))
    levels, size = [], 1
    while len(at):
        levels.append((names, at))
        behind = names[np.minimum(at + size, len(words))]
        at, behind = at[behind != ONCE], behind[behind != ONCE]
        names, at = _named(at, names[at].astype(np.int64) << 32 | behind, len(words))
        size *= 2
    return levels


def _proposed(names: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of ``size`` up to twice that which a factor's occurrences propose.

    Occurrences at most half the size apart form a progression whose step is
    the factor's own period.  Where a run starts, and one period later, the
    factor stands in two progressions and is the first of at least one of them:
    were it not, the word before the run would continue its period.
    """
    breaks = np.concatenate([[True], (at[1:] - at[:-1] > size // 2) | (names[at[1:]] != names[at[:-1]])])
    own = np.cumsum(breaks) - 1
    first = at[breaks]
    places, periods = [], []
    step = 1
    while True:
        later = own + step
        ok = later < len(first)
        a, b = at[ok], first[later[ok]]
        near = (names[a] == names[b]) & (b - a < 2 * size)
        earlier = own - step
        ok = earlier >= 0
        c, d = first[earlier[ok]], at[ok]
        also = (names[c] == names[d]) & (d - c < 2 * size)
        if not near.any() and not also.any():
            break
        places += [a[near], c[also]]
        periods += [(b - a)[near], (d - c)[also]]
        step += 1
    place, period = np.concatenate(places or [at[:0]]), np.concatenate(periods or [at[:0]])
    place, period = place[period >= size], period[period >= size]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # Of neighbouring places with one period the first will do: they extend to the same run.
    new = np.ones(len(place), dtype=bool)
    new[1:] = (period[1:] != period[:-1]) | (place[1:] - place[:-1] > 1)
    return place[new], period[new]


def runs_of(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal runs (start, end, period) of ``least`` words and two periods at least."""
    levels = _factors(words)
    found = [_proposed(names, at, 1 << k) for k, (names, at) in enumerate(levels)]
    place = np.concatenate([x for x, _ in found] or [np.empty(0, dtype=np.int64)])
    period = np.concatenate([x for _, x in found] or [np.empty(0, dtype=np.int64)])
    start, end = place.copy(), place + period
    for k in reversed(range(len(levels))):
        names, size = levels[k][0], 1 << k
        here = names[np.minimum(end - period, len(words))]
        end = end + size * ((here != ONCE) & (here == names[np.minimum(end, len(words))]))
        left = np.where(start >= size, start - size, len(words))
        here = names[left]
        start = start - size * ((here != ONCE) & (here == names[np.minimum(left + period, len(words))]))
    long = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Periodic runs of each row of ``docs(doc_id, text)``, and the text without their repeats.

    A run is a stretch of words whose smallest period fits at least twice, of
    ``least`` words or more, that can't be extended with that period.  Words are
    separated by ASCII white space.  Returns ``doc_id, n_words``, ``runs`` (word
    number ``start``, ``length`` and ``period``, by start, then period) and
    ``collapsed``: the words that no run holds after its first period, with one
    space between them.  A null or empty text has no words and no runs.
    Repeated rows are handled each, other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                words = [x.split() if x else [] for x in texts.cast(pa.large_binary()).to_pylist()]
                sizes = np.array([len(x) for x in words])
                first = np.concatenate([[0], np.cumsum(sizes)])
                seen: dict[bytes, int] = {}
                ids = np.array([seen.setdefault(w, len(seen)) for x in words for w in x], dtype=np.int64)
                # Words of different texts are never equal.
                start, end, period = runs_of(ids + np.repeat(np.arange(len(words)), sizes) * len(seen), least)
                text_of = np.searchsorted(first, start, side="right") - 1
                dropped = np.zeros(len(ids) + 1, dtype=np.int64)
                np.add.at(dropped, start + period, 1)
                np.add.at(dropped, end, -1)
                kept = np.cumsum(dropped)[:-1] == 0
                whole = np.logical_and.reduceat(np.append(kept, True), first[:-1]) if len(words) else kept
                collapsed = [
                    b" ".join(x if all_kept else compress(x, kept[a : a + len(x)].tolist()))
                    for x, a, all_kept in zip(words, first.tolist(), whole.tolist())
                ]
                offsets = np.searchsorted(text_of, np.arange(len(words) + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays(
                    [pa.array(x, pa.int64()) for x in (start - first[text_of], end - start, period)], ["start", "length", "period"]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(at, len(texts)),
                        "n_words": pa.array(sizes, pa.int64()),
                        "runs": pa.ListArray.from_arrays(pa.array(offsets), runs),
                        "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
                    }
                )

    columns = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, columns)
