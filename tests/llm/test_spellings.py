"""Spelling variants against a comparison of all pairs; the texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from crmpulse.llm import spellings

ALPHABET = "abé÷ÿz"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(docs, letters=5, times=3):
    n = Counter()
    for _, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            n[word] += 1
    words = {w: k for w, k in n.items() if len(w) >= letters and k >= times}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), form[w] and words[form[w]]))
    return out


def rows(df):
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("list_words", [2000, 7])
def test_matches_a_comparison_of_all_pairs(spark, monkeypatch, list_words):
    monkeypatch.setattr(spellings, "LIST_WORDS", list_words)
    rng = random.Random(5)
    base = ["".join(rng.choices(ALPHABET, k=rng.randrange(4, 9))) for _ in range(150)]
    words = []
    for w in base:
        words += [w] * rng.randrange(1, 40)
        for _ in range(3):
            at = rng.randrange(len(w))
            words += [w[:at] + rng.choice(["", *ALPHABET]) + w[at + rng.randrange(2):]] * rng.randrange(1, 9)
    rng.shuffle(words)
    docs = [(i, rng.choice([" ", "-", "日", "1"]).join(words[i * 20:i * 20 + 20])) for i in range(len(words) // 20 + 1)]
    docs += [(9001, None), (9002, ""), (9003, "!! 12"), (9004, "ABÉZZ Abézz abÉzz aaaaa aaaaaa aaaaaaa " * 9), (9005, "x" * 50_000),
             (9007, "chainaa " * 4 + "chainab " * 9 + "chainbb " * 20)]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, word string, n long").repartition(3)
    got = rows(spellings.group_spellings(spellings.vocabulary(df)))
    assert got == brute_force(docs) and any(r[1] and r[2] != r[1] for r in got)


def test_one_edit_away_equals_the_definition_on_random_lists():
    rng = random.Random(8)
    for _ in range(300):
        words = sorted({"".join(rng.choices("ab", k=rng.randrange(1, 7))) for _ in range(30)})
        asked = "".join(rng.choices("ab", k=rng.randrange(1, 7)))
        assert [words[i] for i in spellings.one_edit_away(asked, words, 0)] == [w for w in words if one_edit(w, asked)]


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spellings.group_spellings(spellings.vocabulary(empty)).collect() == []
