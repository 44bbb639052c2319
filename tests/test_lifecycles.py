"""As-of lookups and the similarity join against plain comparisons of all rows; the rows are made up for the test."""

import random
from datetime import datetime, timedelta

from crmpulse.operators.asof import state_at
from crmpulse.operators.similar import compared_texts, similar_texts

START = datetime(2024, 1, 1)


def test_state_at_equals_a_search_through_all_versions(spark):
    rng = random.Random(1)
    time = lambda: START + timedelta(days=rng.randrange(120), hours=rng.choice([0, 5]))
    versions = [(rng.choice([1, 1, 2, 3]), rng.choice([time(), time(), None]), i, START + timedelta(minutes=i)) for i in range(60)]
    versions += [(4, None, 100, START), (4, None, 101, START + timedelta(1)), (None, START, 102, START)]
    events = [(i, rng.choice([1, 1, 1, 2, 3, 4, 5, None]), rng.choice([time(), time(), None])) for i in range(400)]

    def expected(key, at):
        own = [v for v in versions if v[0] == key and key is not None]
        own = [v for v in own if v[1]] or own
        past = [v for v in own if v[1] and v[1] <= at]
        if past:
            return max(past, key=lambda v: (v[1], v[3]))[2]
        first = min((v[1] for v in own if v[1]), default=None)
        return max((v for v in own if v[1] == first), key=lambda v: v[3])[2] if own else None

    wanted = {i: s for i, key, at in events if at and (s := expected(key, at)) is not None}
    found = state_at(spark.createDataFrame(events, "id long, k long, at timestamp"),
                     spark.createDataFrame(versions, "k long, since timestamp, state long, landed timestamp"), "k", "at", "since", ["state"], "landed")
    assert {r.id: r.state_then for r in found.collect()} == wanted


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_finds_every_pair(spark):
    rng = random.Random(2)
    texts = {"a" * n for n in range(1, 45)} | {"ab" * n for n in range(4, 20)} | {"é", "日本"}
    for _ in range(60):
        text = "".join(rng.choices("abcdé ", k=rng.randrange(2, 50)))
        texts.add(text)
        for _ in range(3):
            for _ in range(rng.randrange(1, 5)):
                at = rng.randrange(len(text) + 1)
                text = text[:at] + rng.choice(["", "x", "b"]) + text[at + rng.randrange(2):]
            texts.add(text)
    texts = sorted(texts - {""})
    for share in (0.1, 0.2):
        wanted = {(a, b, n) for i, a in enumerate(texts) for b in texts[i + 1:]
                  if abs(len(a) - len(b)) <= 10 and (n := edits(a, b)) <= share * max(len(a), len(b)) + 1e-9}
        got = [tuple(r) for r in similar_texts(spark.createDataFrame([(t,) for t in texts], "text string"), share).collect()]
        assert len(got) == len(set(got)) and {(min(a, b), max(a, b), n) for a, b, n in got} == wanted


def test_few_texts_are_compared_although_all_share_syllables(spark):
    rng = random.Random(3)
    name = lambda: "".join(rng.choices(["ka", "or", "fen", "ti", "lun", "mar", "quen", "jo", "wyn", "dra", "sel", "bu"], k=4))
    people = [(name(), name(), rng.randrange(100)) for _ in range(2000)]
    texts = {f"{a} {b} {a}.{b}{n}@mail.example" for a, b, n in people}
    compared = compared_texts(spark.createDataFrame([(t,) for t in texts], "text string"), 0.1).count()
    assert compared < 5 * len(texts)
