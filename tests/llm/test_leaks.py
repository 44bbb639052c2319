"""Benchmark passages in documents against every window by brute force; the texts are made up for the test."""

import random

from crmpulse.llm import leaks
from crmpulse.llm.leaks import find_leaks, plain_words, without_leaks


def similar(a, b, size=5):
    shingles = lambda w: {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or {tuple(w)}
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def test_finds_all_passages_and_leaves_clean_documents(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([15, 30, 31, 60])))) for i in range(60)] + [(90, "only three words"), (91, None), (92, " .,")]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "Only, THREE words!")]
    for i in range(4, 300):
        text = rng.choices(vocabulary, k=rng.randrange(80))
        if i % 3 == 0:
            passage = rng.choice(items[:60])[1].split()
            if i % 2:
                passage[0] = "changed"
            text[10:10] = [w.upper() + "," for w in passage]
        docs.append((i, " ".join(text)))
    want = set()
    for d, text in docs:
        words = plain_words(text)
        for i, item in items:
            target = plain_words(item)
            if target and any(similar(target, words[k:k + len(target)], min(5, len(target))) >= 0.8 for k in range(len(words) - len(target) + 1)):
                want.add((d, i))
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int")
    got = {(r.doc_id, r.item_id) for r in find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(want) > 90 and got == want
    kept = without_leaks(df, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_finds_items_that_are_longer_than_the_document(spark):
    words = [f"w{i}" for i in range(38)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words[:20])), (3, " ".join(words[5:]))], "doc_id long, text string")
    assert [(r.doc_id, round(r.similarity, 3), r.first_word, r.end_word) for r in find_leaks(docs, items).orderBy("doc_id").collect()] == [(1, 0.971, 0, 37), (3, 0.853, 0, 33)]


def test_misses_no_passage_at_the_least_similarity(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(1500)]
    # Four of 36 shingles differ: 32 of 40 are common.
    docs = [(i, " ".join([f"new{i}x{k}" for k in range(4)] + text.split()[4:])) for i, text in items]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i, _ in items]


def test_similarity_depends_neither_on_twins_nor_on_blocks(spark, monkeypatch):
    twin = [f"w{i}" for i in range(15)]
    # The third item shares all but the last shingle with the twins.
    items = spark.createDataFrame([(1, " ".join(twin)), (2, " ".join(twin)), (3, " ".join([*twin[:14], "end"]))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(["changed", *twin[1:]]))], "doc_id long, text string")
    found = []
    for size in (5_000, 1):
        monkeypatch.setattr(leaks, "ITEMS_AT_A_TIME", size)
        found.append({r.item_id: round(r.similarity, 6) for r in find_leaks(docs, items).collect()})
    # Ten shingles weigh 1/2 and the last one 1; the changed one counts like the 1/2 it replaces.
    assert found[0] == found[1] == {1: round(5.5 / 6.5, 6), 2: round(5.5 / 6.5, 6)}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words are here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words are here")], "item_id long, text string")
    assert find_leaks(docs, items.limit(0)).collect() == [] and find_leaks(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in find_leaks(docs, items).collect()] == [(1, 1, 1.0, 0, 4)]
