"""Removal of text that earlier documents hold, against a plain search; the texts are made up for the test."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from crmpulse.llm import corpus_order
from crmpulse.llm.corpus_order import GRAM, first_smallest, remove_earlier_text, rolling_hashes


def brute_force(docs, length):
    first, out = {}, {}
    texts = sorted((i, (t or "").encode()) for i, t in docs)
    for i, t in texts:
        for k in range(len(t) - length + 1):
            first.setdefault(t[k:k + length], i)
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if first[t[k:k + length]] < i:
                gone[k:k + length] = True
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest())
    return out


def made_up(seed, n):
    rng = random.Random(seed)
    letters = "abcdefgh é日\0"
    passage = lambda size: "".join(rng.choices(letters, k=size))
    passages, line = [passage(k) for k in (48, 49, 50, 51, 90, 300)], passage(80)
    docs = [(0, None), (1, ""), (2, "short"), (3, "a" * 400), (4, "b" + "a" * 60), (5, "ab" * 100), (6, "a" * 49), (7, "\0" * 90), (8, "c" + "\0" * 70)]
    for i in range(9, n):
        docs.append((i, passage(rng.randrange(60)) + rng.choice(passages) + passage(rng.randrange(40)) + line * rng.randrange(3) + passage(5)))
    docs += [(i + 5000, t) for i, t in docs[20:50]] + [(-i, t) for i, t in docs[60:65]] + [(9000, line * 40)]
    rng.shuffle(docs)
    return docs


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


@pytest.mark.parametrize("common", [1000, 30])
def test_matches_a_plain_search(spark, monkeypatch, common):
    docs = made_up(3, 400)
    monkeypatch.setattr(corpus_order, "COMMON_TEXTS", common)
    monkeypatch.setattr(corpus_order, "BUCKET_TEXTS", 100)
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, key string, at int").repartition(5)
    assert result(remove_earlier_text(df)) == brute_force(docs, 50)


def test_keeps_the_first_of_equal_texts_and_returns_what_is_left(spark):
    text = "The first document keeps this sentence, which is longer than fifty bytes."
    df = spark.createDataFrame([(5, text), (2, "Before. " + text), (9, text + " After.")], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in remove_earlier_text(df, with_text=True).collect()}
    assert kept == {2: "Before. " + text, 5: "", 9: " After."}


def test_rolling_hashes_depend_on_the_bytes_alone():
    data = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint8)
    for size in (1, 2, 7, GRAM, 50):
        hashes, seen = rolling_hashes(data, size), {}
        assert len(hashes) == len(data) - size + 1
        assert all(seen.setdefault(data[i:i + size].tobytes(), h) == h for i, h in enumerate(hashes.tolist()))
        assert len(set(seen.values())) == len(seen)


def test_first_smallest_matches_argmin():
    values = np.random.default_rng(2).integers(0, 9, 500).astype(np.uint64)
    for width in (1, 2, 5, 31):
        assert first_smallest(values, width).tolist() == [i + int(values[i:i + width].argmin()) for i in range(len(values) - width + 1)]


def test_empty_table_gives_no_rows(spark):
    assert remove_earlier_text(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_surroundings_take_little_memory():
    texts = ["".join(random.Random(i).choices("abcdefgh ", k=3000)) for i in range(1500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1500)), "text": texts})
    marks = np.full(1 << 23, 255, np.uint8)
    tracemalloc.start()
    try:
        sent = sum(sum(rows["texts"]) for rows in corpus_order._parse(iter([batch]), 50, marks, np.zeros_like(marks), 8))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sent > 200_000 and peak < 20 * sum(map(len, texts))


def test_surroundings_with_equal_hashes_are_told_apart():
    flat = np.frombuffer(b"onetwoonetwo" + bytes(10), np.uint8)
    place, size = np.array([0, 3, 6, 9]), np.full(4, 3, np.int32)
    leader, which = corpus_order._classes(flat, np.zeros(4, np.uint64), np.zeros(4, np.int32), size, place)
    text = lambda i: flat[place[i]:place[i] + 3].tobytes()
    assert which[0] == which[2] != which[1] and [text(leader[k]) for k in which] == [b"one", b"two", b"one", b"two"]


def settled(docs):
    """What is sent about documents that are parsed one by one, and which surroundings are then compared as text."""
    marks, rows = np.full(1 << 23, 255, np.uint8), []
    for doc in docs:
        batch = pa.RecordBatch.from_pydict(dict(zip(("doc_id", "text"), ([doc[0]], [doc[1]]))))
        rows += [pa.RecordBatch.from_pydict(r) for r in corpus_order._parse(iter([batch]), 50, marks, np.zeros_like(marks), 1)]
    found = list(corpus_order._settle(iter(rows)))
    return sum(b.column("packed").nbytes for b in rows), [np.concatenate([f[n] for f in found]) for n in ("doc_id", "at")]


def test_copies_are_settled_without_sending_their_text():
    text, other = ("".join(random.Random(i).choices("abcdefgh ", k=20_000)) for i in range(2))
    sent, (doc, at) = settled([(3, text), (7, text), (5, other)])
    assert sent < len(text) * 3
    assert set(doc.tolist()) == {7} and (at == -1).all()
    _, (doc, at) = settled([(3, text), (7, other[:300] + text[500:9000] + other[300:])])
    assert (doc[at == -1] == 7).all() and (at == -1).sum() > 400 and 0 < (at >= 0).sum() < 10
