"""Near-duplicate documents by SimHash, found through an index of byte positions.

Two 64-bit fingerprints that differ in at most three bits agree in at least
five of their eight bytes.  Of any five byte positions, three lie in the same
half of the fingerprint, so the pair shares one of eight lists, each named by
three positions and their bytes.  Within a list the shared positional bytes of
a pair are counted, pairs with fewer than five are left out, and the rest are
verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.graph import components, forest, stored

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LANES = np.arange(8, dtype=np.uint64)
_ONES = np.uint64(0x0101010101010101)

#: Fingerprints compared with each other in one go; longer lists are cut into
#: blocks of about this size and every two blocks are compared.
BLOCK = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles (XXH64, seed 42), as unsigned 64 bits.

    A-Z count as a-z; words are runs without ASCII white space.  A text of
    fewer words is one shingle; a text of none, or null, gives zero.  A bit is
    set if over half of the shingles, repeats included, have it set.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, 42) for run in runs), dtype=np.uint64)
    set_in = np.zeros((8, 8), dtype=np.int64)  # by bit of a byte, then by byte
    for at in range(0, len(hashes), 255):  # byte-wide counters hold 255 at most
        bits = (hashes[at : at + 255, None] >> _LANES) & _ONES
        set_in += bits.sum(axis=0, dtype=np.uint64).view(np.uint8).reshape(8, 8)
    over_half = 2 * set_in > len(hashes)
    return int(np.packbits(over_half.T, axis=1, bitorder="little").reshape(8).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, bits``: the fingerprint of each row, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(bits.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _lists(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions that name the lists for a greatest distance.

    The eight bytes are dealt into halves.  With ``max_bits`` bytes touched,
    one half keeps at least ``ceil((8 - max_bits) / 2)`` bytes whole.
    """
    whole = (8 - max_bits + 1) // 2
    return [c for half in (range(4), range(4, 8)) for c in combinations(half, whole)]


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            sides = [batch[name] for name in ("bits", "nodes", "other_bits", "other_nodes")]
            for row in range(batch.num_rows):
                a, m, b, n = (side[row].values.to_numpy() for side in sides)
                differ = a[:, None] ^ b[None, :]
                shared = (differ[:, :, None].view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2)
                near = (shared >= 8 - max_bits) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
                near &= m[:, None] != n[None, :]
                found.append(forest(near, m, n))
            if found:
                yield pa.record_batch({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([y for _, y in found])})

    return run


def links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all of ``nodes(node, bits)`` within reach.

    ``bits`` must be distinct.  Lists of one fingerprint are left out; a long
    list is cut into blocks that are compared two by two, in separate tasks.
    Of each comparison only as many links as connect its members are returned.
    """
    names = []
    for number, positions in enumerate(_lists(max_bits)):
        mask = sum(0xFF << 8 * p for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        names.append(F.struct(F.lit(number).alias("list"), F.col("bits").bitwiseAND(F.lit(signed)).alias("bytes")))
    postings = nodes.select("node", "bits", F.explode(F.array(*names)).alias("at")).select("node", "bits", "at.*")
    sizes = (
        postings.groupBy("list", "bytes")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .drop("n")
    )
    blocks = (
        postings.join(sizes, ["list", "bytes"])
        .withColumn("block", F.expr("pmod(xxhash64(bits), blocks)"))
        .groupBy("list", "bytes", "blocks", "block")
        .agg(F.collect_list(F.struct("bits", "node")).alias("members"))
    )
    one = blocks.where("blocks = 1").withColumn("others", F.col("members"))
    many = blocks.where("blocks > 1")
    against = many.withColumn("block", F.explode(F.expr("sequence(0L, block)"))).select(
        "list", "bytes", "block", F.col("members").alias("others")
    )
    pairs = one.select("members", "others").union(
        many.join(against, ["list", "bytes", "block"]).select("members", "others")
    )
    return pairs.select(
        F.col("members.bits").alias("bits"),
        F.col("members.node").alias("nodes"),
        F.col("others.bits").alias("other_bits"),
        F.col("others.node").alias("other_nodes"),
    ).mapInArrow(_compare(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over fingerprints that differ in ``max_bits``
    bits or fewer (3 at most), for every row of ``docs``.  Null and empty texts
    have fingerprint zero and link like any other; a null ``doc_id`` never
    names a group, and its group is null if no other row is in reach.  Rows
    repeated in the input are repeated in the result.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index holds distances of 0 to 3 bits")
    marked = stored(fingerprints(docs, shingle))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    unnamed = F.expr("shiftleft(1L, 62) + (xxhash64(bits) & (shiftleft(1L, 61) - 1))")
    distinct = stored(distinct.withColumn("node", F.coalesce("node", unnamed)))
    joined = components(links(distinct.select("node", "bits"), max_bits))
    groups = (
        distinct.join(joined, "node", "left")
        .where("copies > 1 or component is not null")
        .select("bits", F.coalesce("component", "node").alias("component"))
    )
    least = F.coalesce("component", "doc_id")
    return marked.join(groups, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull() | (least < 2**62), least).alias("component_id"),
    )


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near copies: each group keeps its smallest ``doc_id``.

    Rows with a null ``doc_id`` stay.  Rows that repeat a kept ``doc_id`` stay.
    """
    gone = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
