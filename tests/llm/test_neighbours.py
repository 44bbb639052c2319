"""Graph search against brute force on made-up vectors, with odd rows."""

import numpy as np

from crmpulse.llm import neighbours


def test_recall_exact_scores_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    rng = np.random.Generator(np.random.PCG64(4))
    data = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    data[40] = data[41] = data[20]
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 16), (2060, [None] + [1.0] * 15), (2080, [float("nan")] * 16), (2100, [float("inf")] * 16)]
    df = spark.createDataFrame([(i, x, 1) for i, x in rows + odd], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        score = data @ data[q]
        assert [r for r, *_ in found] == list(range(1, 21)) and all(abs(score[i] - s) < 1e-9 for _, i, s in found)
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        best = [i for i in np.lexsort((np.arange(len(data)), -score)) if i != q][:20]
        hits += len({i for _, i, _ in found} & set(best))
    assert hits / (20 * len(got)) >= 0.9


def test_equal_vectors_give_the_smallest_ids(spark):
    rng = np.random.Generator(np.random.PCG64(5))
    data = rng.normal(size=(1200, 16))
    same = rng.permutation(1200)[:400]
    data[same] = data[same[0]]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "vec_id long, embedding array<double>")
    asked = sorted({*range(0, 1200, 20), *same[:20].tolist()})
    got = {}
    for r in neighbours.nearest(df, df.where(df.vec_id.isin(asked))).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in asked:
        score = np.round(data @ data[q], 9)
        best = [i for i in np.lexsort((np.arange(len(data)), -score)).tolist() if i != q][:20]
        hits += len(set(best) & set(got[q]))
    assert set(got) == set(asked) and hits / (20 * len(asked)) >= 0.98


def test_few_candidates_are_all_returned_and_empty_tables_give_no_rows(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in neighbours.nearest(df, df.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2, 3, 4]
    assert neighbours.nearest(df.limit(0), df).collect() == []
