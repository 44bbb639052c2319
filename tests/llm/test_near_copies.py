"""Groups of near copies against all pairs by brute force; the texts are made up for the test."""

import random

from crmpulse.llm.near_copies import near_copy_groups, without_near_copies


def brute_force(docs, size, percent):
    sets = {}
    for i, t in docs:
        w = [x.lower() for x in (t or "").encode().split()]
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def test_matches_brute_force_on_copies_and_odd_texts(spark):
    rng = random.Random(3)
    docs = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "One\ttwo"), (7, "é É"), (8, "é É ")]
    for g in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.choice([1, 2, 3, 30])):
            copy = list(words)
            for _ in range(rng.randrange(len(words) // 12 + 1)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10 ** 6)}"
            docs.append((len(docs) + 100, " ".join(copy)))
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, sketch string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copy_groups(df).collect()}
    assert got == brute_force(docs, 2, 80)
    left = without_near_copies(df, 5, 80)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, _, kept) in brute_force(docs, 5, 80).items() if kept}


def test_empty_table_gives_no_rows(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_an_original_stays_with_all_its_edited_copies(spark):
    rng = random.Random(9)
    original = [f"w{i}" for i in range(200)]
    docs = [(0, " ".join(original))]
    for i in range(1, 1501):
        copy = list(original)
        for at in rng.sample(range(0, 200, 2), 9):
            copy[at] = f"x{i}_{at}"
        docs.append((i, " ".join(copy)))
    docs += [(5000 + i, " ".join(f"y{i}_{k}" for k in range(200))) for i in range(50)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    groups = {r.doc_id: r.component_id for r in near_copy_groups(df).collect()}
    assert groups == {i: 0 if i < 5000 else i for i, _ in docs}
