"""The corpus pipeline from documents to token ids.

All texts and the credential are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_on_odd_rows_too(spark, tmp_path):
    r = random.Random(4)
    prose = lambda n: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(n))
    item, copied = prose(12), prose(60)
    texts = {i: prose(50) for i in range(20)}
    texts |= {20: copied, 21: copied, 22: f"{prose(30)} {item} {prose(5)}", 23: None, 24: "", 25: "12 34", 26: f"{prose(30)} password=abcdef123456789 {prose(20)}"}
    rows = [(i, t, "x" if i % 3 else None, None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[3], (None, None, None, None, None)], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {x.doc_id for x in found} == {*range(21), 26}
    assert all(x.round_trip and x.n_tokens == len(x.token_ids) > 0 for x in found)

    masked = corpus_pipeline.masked_secrets(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path))
    assert masked.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    (hidden,) = [x for x in masked.collect() if x.doc_id == 26]
    assert "[SECRET]" in hidden.text and "abcdef123456789" not in hidden.text and hidden.n_chars == len(hidden.text)
