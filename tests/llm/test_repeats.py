"""Removal of repeated passages against a plain count of all windows; the texts are made up for the test."""

import hashlib
import random
from collections import Counter

import pyarrow as pa

from crmpulse.llm import repeats
from crmpulse.llm.repeats import remove_repeats


def brute_force(docs, window):
    words = {i: (t or "").encode().split() for i, t in docs}
    count = Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if count[tuple(w[k:k + window])] > 1 for j in range(window)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_matches_brute_force_on_copies_overlaps_and_odd_texts(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "日本", "x y"]
    passages = [rng.choices(vocabulary, k=n) for n in (12, 13, 40, 60)]
    line = rng.choices(vocabulary, k=10)
    docs = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "go " * 50), (5, "go " * 11), (6, "go " * 12)]
    for i in range(7, 400):
        parts = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(3)]
        text = parts[0] + rng.choice(passages + [line, line]) + parts[1] + line * (i % 3 == 0) + parts[2]
        docs.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    docs += [(i + 1000, t) for i, t in docs[50:60]]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, key string, n int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(df, 12).collect()}
    assert got == brute_force(docs, 12)


def test_finds_stretches_that_repeat_only_inside_one_document(spark):
    line = " ".join(f"line{i}" for i in range(20))
    docs = [(1, "start " + "go " * 50 + "end"), (2, f"head {' '.join([line] * 5)} tail"), (3, " ".join(f"plain{i}" for i in range(90))), (4, "few " * 35)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(df).collect()}
    assert got == brute_force(docs, 35) and [got[i][1] for i in (1, 2, 3, 4)] == [50, 100, 0, 0]


def test_empty_table_gives_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_chunks_of_sorted_rows_never_cut_a_key(monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 100)
    keys = [k for k in range(40) for _ in range(1 + k % 7)]
    batches = [pa.RecordBatch.from_pydict({"key": pa.array(keys[i:i + 5], pa.int64())}) for i in range(0, len(keys), 5)]
    chunks = [t.column("key").to_pylist() for t in repeats.whole_key_chunks(iter(batches))]
    assert sum(chunks, []) == keys and len(chunks) > 5
    assert all(a[-1] < b[0] for a, b in zip(chunks, chunks[1:]))
