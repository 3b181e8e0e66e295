"""Words of whole Arrow text columns, found and hashed with numpy.

Texts are handled as UTF-8 bytes.  Every separator is an ASCII character, so
a byte above 0x7F always belongs to a word and words never split a code point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; one longer text is handled alone.
CHUNK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Everything but space, tab, line feed, vertical tab, form feed and return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True

_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_S32 = np.uint64(32)
_S29 = np.uint64(29)


@dataclass
class Words:
    """Words of a run of texts: byte range of each, and each text's first word.

    ``first`` has one entry more than there are texts; text ``i`` holds the
    words ``first[i]`` to ``first[i + 1]``, end exclusive.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from it on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> _S32)) * _M1
    h = (h ^ (h >> _S29)) * _M2
    return h ^ (h >> _S32)


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of about ``CHUNK_BYTES``: (first row, texts)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = int(sizes[at - 1]) if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, side="right")))
        yield at, texts.slice(at, upto - at)
        at = upto


def find_words(texts: pa.Array, is_word: np.ndarray, lower: bool) -> Words:
    """The words of every text; a null text has none.

    ``is_word`` says for each byte whether it belongs to a word; ``lower``
    turns A-Z into a-z first.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, dtype=np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = is_word[data[:size]]
    begins, ends = inside.copy(), inside.copy()
    if size:
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < size)]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    lanes = np.ndarray((len(words.data) - 7,), dtype="<u8", buffer=words.data, strides=(1,))
    size = words.end - words.start
    h = mix((lanes[words.start] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * _M2)
    more = np.flatnonzero(size > 8)
    at = 8
    while len(more):
        lane = lanes[words.start[more] + at] & _KEEP[np.minimum(size[more] - at, 8)]
        h[more] = mix(h[more] * _M1 + lane)
        at += 8
        more = more[size[more] > at]
    return h


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive words, by first word (doubling steps).

    The result has ``n - 1`` entries fewer; runs across two texts are the
    caller's to leave out.
    """
    if len(hashes) < n:
        return hashes[:0]
    out, length = hashes, 1
    while 2 * length <= n:
        out = mix(out[:-length] * _M2 + out[length:])
        length *= 2
    if length < n:
        out = mix(out[: len(hashes) - n + 1] * _M1 + out[n - length :])
    return out
