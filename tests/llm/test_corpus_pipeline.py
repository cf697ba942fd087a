"""The corpus pipeline from raw documents to tokens, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from crease.llm import sentencepieces
from crease.llm.tables import tokenizer_file


def test_pipeline_keeps_clean_text_and_drops_the_rest(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(2000)]
    prose = lambda n: "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(n))
    junk = lambda: " ".join(rng.choice(["###", "$$$ buy", "!!! %%%", "&&& win"]) for _ in range(80))
    clean = {i: prose(rng.randint(8, 20)) for i in range(120)}
    bad = {i: junk() for i in range(200, 280)}
    item = " ".join(rng.choices(words, k=30))
    footer = " ".join(rng.choices(words, k=15))
    special = {300: clean[3], 304: clean[5], 301: f"{prose(9)}\n{item}\n{prose(5)}", 302: f"{prose(12)}\n{footer}", 303: f"{prose(12)}\n{footer}"}
    texts = clean | bad | special
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i in clean), 0) for i in [*clean, *bad]], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Line dedup empties both copies, and near-duplicate removal keeps the first of the empty texts.
    assert set(rows) == set(clean) | {300, 302, 303}
    library = sentencepieces.PrefixTableEncoder(tokenizer_file(sentencepieces.VOCABULARY)).library
    for i, r in rows.items():
        text = {300: "", 303: texts[303].removesuffix(f"\n{footer}")}.get(i, texts[i])
        assert np.frombuffer(r.ids, "<u4").tolist() == [1, *library.encode(text), 2]
