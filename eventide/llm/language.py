"""Language identification with averaged subword embeddings and a linear softmax.

Runs of ``GRAMS`` bytes of a text are hashed to rows of an embedding table;
their mean goes through a linear layer and a softmax.  Both layers are trained
by stochastic gradient descent on a bounded sample of labelled documents.  A
part of the sample sets the softmax's temperature.  The softmax only compares
the learned languages with each other; a text in none of them is known by its
byte runs, which are rare in all of them, and is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import chunks

#: Lengths of the hashed byte runs.
GRAMS = (3, 4)
TABLE_BITS = 15
WIDTH = 16
EPOCHS = 8

#: Labelled documents of each language that training uses.
SAMPLE_ROWS = 300

#: A text is rejected if the mean log frequency of its runs is so far below what
#: all but this share of its language's held-out texts reach.
RARER = 0.5
RARE_TEXTS = 0.01
#: Short texts vary more: this over the root of a text's bytes is allowed too.
SHORT = 3.0
#: A language with fewer held-out texts takes the limit of all languages, or that
#: of its own rarest text if it is lower.  With fewer in all, nothing is rejected.
LEAST_HELD = 10

#: Parts that the tasks' choices of a language are first compared in.
PARTS = 512

UNKNOWN = "und"

_MIX = np.uint32(0x9E3779B1)
# Lower-case letters and bytes outside ASCII stand for themselves, the rest for a space.
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class Model:
    """Per language, what each hashed run adds to its score, and how usual texts are."""

    languages: list[str]
    weights: np.ndarray  # languages x table rows
    bias: np.ndarray
    usual: np.ndarray  # log frequency of each table row in the learned languages
    reject_below: np.ndarray  # per language, for the mean of those


def hashed_runs(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Table rows of the byte runs of some texts, and where each text begins.

    There is one array for each length; runs near the end of a text reach
    into the space that is put after it.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets - offsets[0]
    data = _FOLD[np.insert(raw, starts[1:], 32)]
    starts = starts + np.arange(len(starts))
    data = np.concatenate([data, np.full(max(GRAMS), 32, dtype=np.uint32)])
    n, rows, joined = int(starts[-1]), [], np.zeros(len(data), dtype=np.uint32)
    for size in range(1, max(GRAMS) + 1):
        joined = (joined[: len(data) - size + 1] << np.uint32(8)) | data[size - 1 :]
        if size in GRAMS:
            rows.append(((joined[:n] * _MIX + np.uint32(size)) * _MIX) >> np.uint32(32 - TABLE_BITS))
    return rows, starts


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct table rows with the share of its runs they hold."""
    for batch in batches:
        ids, shares = [], []
        for row in range(batch.num_rows):
            found, _ = hashed_runs(batch["text"].slice(row, 1))
            counts = np.bincount(np.concatenate(found), minlength=1)
            held = np.flatnonzero(counts)
            ids.append(held.astype(np.int32))
            shares.append((counts[held] / counts.sum()).astype(np.float32))
        yield pa.record_batch({"lang": batch["lang"], "ids": pa.array(ids, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float32()))})


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(sample: pd.DataFrame, seed: int = 7) -> Model | None:
    """Train on rows ``lang, ids, shares``; None if there are none.

    Every fifth row is left out of training and sets the temperature (least
    log loss) and how rare a text's runs may be.
    """
    if sample.empty:
        return None
    random = np.random.default_rng(seed)
    languages = sorted(sample["lang"].unique())
    target = np.searchsorted(languages, sample["lang"])
    rows = list(zip(sample["ids"], sample["shares"], target))
    held = [r for i, r in enumerate(rows) if i % 5 == 4] or rows
    learn = [r for i, r in enumerate(rows) if i % 5 != 4]
    table = random.normal(0, 0.1, (1 << TABLE_BITS, WIDTH))
    layer, bias = random.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for i in random.permutation(len(learn)):
            ids, shares, right = learn[i]
            mean = shares @ table[ids]
            wrong = _softmax(mean @ layer + bias)
            wrong[right] -= 1
            back = layer @ wrong
            layer -= rate * np.outer(mean, wrong)
            bias -= 0.1 * rate * wrong
            # A run's share is small; its row learns faster to make up for it.
            table[ids] -= 10 * rate * np.outer(shares, back)
    weights = (table @ layer).T
    logits = np.array([weights[:, ids] @ shares + bias for ids, shares, _ in held])
    right = np.array([t for _, _, t in held])
    pick = np.arange(len(right))
    sharpness = min((0.125, 0.25, 0.5, 1), key=lambda s: -np.log(_softmax(s * logits)[pick, right] + 1e-12).mean())
    runs = np.zeros((len(languages), 1 << TABLE_BITS))
    for ids, shares, of in learn:
        runs[of, ids] += shares
    # Each language counts the same; a run that none of them has keeps a small part.
    usual = np.log(0.9 * (runs / np.maximum(runs.sum(axis=1, keepdims=True), 1)).mean(axis=0) + 0.1 / (1 << TABLE_BITS))
    means = np.array([usual[ids] @ shares for ids, shares, _ in held])
    own = [means[right == t] for t in range(len(languages))]
    pooled = np.quantile(means, RARE_TEXTS) if len(means) >= LEAST_HELD else -np.inf
    reject_below = np.array([np.quantile(x, RARE_TEXTS) if len(x) >= LEAST_HELD else min(pooled, *x, np.inf) for x in own]) - RARER
    return Model(languages, (sharpness * weights).astype(np.float32), sharpness * bias, usual.astype(np.float32), reject_below)


def train(docs: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Fit on up to ``sample_rows`` rows of each ``lang`` among the ``usable`` ones.

    Rows are chosen by a hash of their id: first within every ``PARTS``-th
    task, then among those, so no task reads a language's choice of all tasks.
    Languages are few, so the chosen ids fit a broadcast and the sample fits
    the driver.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}")))
    chosen = labelled.select("doc_id", "lang", (F.spark_partition_id() % PARTS).alias("part"))
    for group in ("lang, part", "lang"):
        number = f"row_number() over (partition by {group} order by xxhash64(doc_id), doc_id) as number"
        chosen = chosen.selectExpr("doc_id", "lang", "part", number).where(F.col("number") <= sample_rows)
    chosen = chosen.select("doc_id").distinct()
    rows = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "text")
    sample = rows.mapInArrow(_features, "lang string, ids array<int>, shares array<float>").toArrow().to_pandas()
    order = sample["ids"].map(lambda x: zlib.crc32(x.tobytes()))  # the same model whatever the order of tasks
    return fit(sample.iloc[np.lexsort((order, sample["lang"]))])


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for each row of ``docs(doc_id, text)``.

    A text that is null or has no letter is ``und`` with score 0 and is
    rejected, as is every text where there was nothing to learn from.  A text
    whose byte runs are too rare in the learned languages is rejected whatever
    its score.  Equal scores go to the language that sorts first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch["text"]):
                found, starts = hashed_runs(texts)
                sums = [sum(np.add.reduceat(w[rows], starts[:-1], dtype=np.float64) for rows in found) for w in (*model.weights, model.usual)]
                size = np.diff(starts)
                means = np.stack(sums, axis=1) / (len(GRAMS) * size)[:, None]
                scores = _softmax(means[:, :-1] + model.bias)
                letters = batch["letters"].slice(start, len(texts)).to_numpy(zero_copy_only=False)
                best = scores.argmax(axis=1)
                top = np.where(letters, scores.max(axis=1), 0.0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(start, len(texts)),
                        "lang_pred": pa.array(np.where(letters, np.array(model.languages, dtype=object)[best], UNKNOWN), pa.string()),
                        "score": pa.array(top),
                        "rejected": pa.array(~letters | (means[:, -1] < model.reject_below[best] - SHORT / np.sqrt(size))),
                    }
                )

    letters = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)).alias("letters")
    rows = docs.select(F.col("doc_id").cast("long"), "text", letters)
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double, rejected boolean")


def held_out() -> Column:
    """Whether a row is kept from training: a quarter of all ids, by CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """``predict`` for ``docs(doc_id, text, lang)`` by a model of its rows that aren't held out.

    Rows with a null id are neither held out nor learned from.
    """
    model = train(docs, ~held_out() & F.col("doc_id").isNotNull())
    return predict(docs, model).withColumn("held_out", held_out())


def keep_known(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised.

    Rows that repeat a rejected id go with it; rows with a null id stay if
    they have a letter.
    """
    gone = identify(docs).where("rejected").select("doc_id").distinct()
    named = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    return named.where(F.col("doc_id").isNotNull() | F.rlike("text", F.lit(r"\p{L}")))
