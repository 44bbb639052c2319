"""Stages of the corpus pipeline; the texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline


def test_unlabelled_documents_with_letters_stay(spark):
    docs = [(1, "Some words.", None), (2, "12 + 3", None), (3, None, None), (4, "", None), (5, "5\né", None), (6, "日本", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, df, "")
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [1, 5, 6]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabulary files")
def test_every_stage_takes_its_part_and_leaves_other_columns(spark, tmp_path):
    rng = random.Random(3)
    english = "the of and to in is that it was for on are as with his they at be this from have or by one had not but what all were".split()
    german = "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()
    text = lambda words, n=60: " ".join(rng.choices(words, k=n))
    docs = {i: (text(english), "en") for i in range(20)} | {i: (text(german), "de") for i in range(20, 40)}
    item = " ".join(f"{rng.choice(english)}{i}" for i in range(40))
    docs |= {50: (docs[3][0], "en"), 51: (docs[4][0] + " more", "en"), 52: (None, "en"), 53: ("1 + 2", None),
             54: (f"{text(english)} {item} {text(english)}", "en"), 55: (f"{text(english)} password=abcdef12", "en")}
    rows = [(i, t, lang, f"s{i}", 0.5, i) for i, (t, lang) in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, secrets string, score double, lang_pred int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = {}

    def watched(name, stage):
        def run(spark, docs, data_dir):
            out = stage(spark, docs, data_dir)
            seen[name] = {r.doc_id: r.asDict() for r in out.collect()}
            return out
        return name, run

    stages = corpus_pipeline.STAGES
    corpus_pipeline.STAGES = [watched(*s) for s in stages]
    try:
        tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    finally:
        corpus_pipeline.STAGES = stages
    gone = [{52, 53}, {50, 51}, {54}, set(), set()]
    left = set(docs)
    for (name, _), ids in zip(stages, gone):
        left -= ids
        assert set(seen[name]) == left, name
    masked = seen["secret masking"]
    assert masked[55]["text"].endswith(" [SECRET]") and masked[0]["text"] == docs[0][0]
    assert all((r["secrets"], r["score"], r["lang_pred"]) == (f"s{i}", 0.5, i) for i, r in masked.items())
    assert set(tokens) == left and min(tokens.values()) > 0
