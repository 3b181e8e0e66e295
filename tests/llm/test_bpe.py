"""Byte-pair encoding against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import bpe, queries

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

PIECES = ["a", "th", "ing", "'", "s", "ll", " ", "\t", "\x1c", "\x85", "\u00a0", "e\u0301", "Σ", "İ", "ß", "٣", "½", "你", "😀", "...", "\x00", "<|endoftext|>", "<|", "|>"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    mixed = ["".join(r.choice(PIECES) for _ in range(r.randrange(40))) for _ in range(2000)]
    letters = ["".join(r.choice("etaoinshrdlu ") for _ in range(r.randrange(200))) for _ in range(400)]
    return [None, "", " \n", "a" * 900, "<|startoftext|>" * 3, "The SAME words, the same Words"] + mixed + letters


def test_ids_and_decoded_texts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(PATH)
    rows = [(i, t, 7, b"x") for i, t in enumerate(texts + texts[:9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, token_bytes binary").repartition(3)
    found = {r.doc_id: r for r in bpe.encode_documents(docs).collect()}
    assert len(found) == len(rows)
    for i, text, _, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].token_bytes, "<u4").tolist() == ids, text
        assert found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_a_merge_that_becomes_possible_comes_before_later_ones(tmp_path):
    """``xyz`` can be put together in two ways; the later one makes an earlier merge possible."""
    tokens = [c + end for c in bpe.byte_characters() for end in ("", "</w>")] + ["xy", "yz", "xyz", "xyzx", "zx"]
    merges = [["y", "z"], ["xyz", "x"], ["x", "yz"]]
    model = {"type": "BPE", "end_of_word_suffix": "</w>", "vocab": {t: i for i, t in enumerate(tokens)}, "merges": merges}
    source = json.dumps({"version": "1.0", "added_tokens": [], "model": model, "pre_tokenizer": None, "normalizer": None})
    library = Tokenizer.from_str(source)
    words = ["xyzxyzxyz", "xyzxyza", "xyzxxyzx", "yzxyzxa"]
    found = bpe.Codec(source).merge(words)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [library.encode(w).ids for w in words]


def test_empty_table(spark):
    assert bpe.encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_digests_ids_and_texts(spark, tmp_path):
    library = Tokenizer.from_file(PATH)
    docs = [(1, "One two"), (2, None), (3, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in queries.word_token_ids(spark, str(tmp_path)).collect()}
    for i, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False).encode()]
        assert found[i] == (len(ids), *(hashlib.sha256(d).hexdigest() for d in digests))
