"""Hard negatives against a comparison of all rows; the vectors are made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmpulse.llm import hard_negatives
from crmpulse.llm.hard_negatives import mine_hard_negatives


def brute_force(rows, every, positives, negatives):
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, v in good:
        if a % every:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in good if i != a and len(w) == len(v)))
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, pid, k + 1, i, -p, -n) for k, (n, i) in enumerate(fit[:negatives])}
    return out


def mined(spark, rows, every, positives=5, negatives=10):
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, size string").repartition(4)
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % every == 0, positives, negatives).collect()]
    assert len(got) == len(set(got))
    return set(got)


def made_up(n, size, spread, seed=4):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(n):
        c = rng.choice(centres)
        rows.append((i, [x + rng.gauss(0, spread) for x in c], rng.randrange(3)))
    return rows


@pytest.mark.parametrize("shard_values", [1 << 23, 900])
def test_matches_a_comparison_of_all_rows(spark, monkeypatch, shard_values):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", shard_values)
    rows = made_up(500, 8, 0.2)
    same = rows[7][1]
    rows += [(1000 + i, same, i % 2) for i in range(150)]
    rows += [(2000, None, 1), (2005, [1.0] * 8, None), (2010, [float("nan")] * 8, 1), (2015, [None] * 8, 1), (2020, [float("inf")] * 8, 2),
             (2025, [0.0] * 8, 1), (2030, [1.0, 2.0], 0), (2031, [1.0, 2.5], 0), (2032, [0.5, 1.0], 1), (2035, [3.0], 77), (2040, [], 1)]
    assert mined(spark, rows, 5) == brute_force(rows, 5, 5, 10)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(i, [x * 3e5 + 0.123 for x in v], label) for i, v, label in made_up(80, 4, 0.3)]
    rows = [(i, [x * 10 for x in v], label) for i, v, label in rows]
    assert mined(spark, rows, 4, 2, 3) == brute_force(rows, 4, 2, 3)


def test_spanning_tree_reaches_every_point_from_an_earlier_one():
    rng = np.random.default_rng(3)
    points = rng.normal(0, 100, 16) + rng.normal(0, 1, (40, 16))
    order, parents, edges = hard_negatives.spanning_tree(points)
    assert sorted(order) == list(range(40)) and parents[0] == -1 and (parents[1:] < np.arange(1, 40)).all()
    assert np.allclose(edges[1:], [np.linalg.norm(points[order[i]] - points[order[parents[i]]]) for i in range(1, 40)])


def test_empty_table_gives_no_rows(spark):
    assert mined(spark, [], 5) == set()
