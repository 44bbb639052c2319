"""Token ids and decoded text against the tokenizers library; the texts are made up for the test."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crmpulse.llm import tokens
from crmpulse.llm.queries import vocabulary_file
from crmpulse.llm.tokens import encode_documents
from crmpulse.llm.words import PART_BYTES

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabulary files")
PIECES = ["the", "Corpus", "tokens", "don't", "3.14", " ", "  ", "\n", "\t", "é", "e\u0301", "Σ", "ΑΣ", "İ", "日本語", "😀", "\u00a0", "\u2003", "\x00", "<|", "<|endoftext|>", "|>",
          "ﬁ", "-", "...", "ÅNGSTRÖM", "x" * 300, "\u200d", "\ufeff"]


def test_encodes_and_decodes_like_the_library(spark):
    library = Tokenizer.from_file(vocabulary_file())
    library.no_truncation()
    library.no_padding()
    special = [token.content for token in library.get_added_tokens_decoder().values()]
    rng = random.Random(6)
    texts = [None, "", " ", "word " * 5000] + ["".join(rng.choices([*PIECES, *special], k=rng.randrange(1, 30))) for _ in range(1500)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    got = {r.doc_id: r for r in encode_documents(df, vocabulary_file(), with_ids=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].n_tokens == len(ids), repr(text)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest(), repr(text)


def test_empty_table_gives_no_rows(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary_file()).collect() == []


def test_long_texts_are_encoded_in_small_parts():
    texts = [None, "word " * (PART_BYTES // 5 + 9), ""] + ["many words " * 9000] * 60
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    with open(vocabulary_file(), encoding="utf-8") as f:
        parts = [p["doc_id"].to_pylist() for p in tokens._encoded(iter([batch]), tokens.encoder_of(f.read()), True)]
    assert sum(parts, []) == list(range(len(texts)))
    assert all(len(p) == 1 or sum(len(texts[i] or "") for i in p) <= PART_BYTES for p in parts)


def test_frequent_words_stay_while_rare_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    with open(vocabulary_file(), encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read())
    merged, merge = [], encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda word: merged.append(word) or merge(word))
    letters = "abcdefghijklmnopqrst"
    for rare in (a + b + c for a in letters for b in letters for c in "xyz"):
        encoder.encode(f"often, {rare}")
        assert len(encoder) + len(encoder.older) <= 100
    assert merged.count("often") == 1 and len(merged) == 1202
