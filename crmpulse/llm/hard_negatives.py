"""Hard negatives: rows of another label that score nearly as high with an anchor as rows of its own.

Anchors are dealt into blocks of similar ones, and a spanning tree of short
edges joins each block.  A row's score with an anchor can differ from its score
with the anchor's parent in the tree by the edge's length times the row's own
length at most.  So only the first anchor of a block is compared with all rows;
further down, a row is scored again only where these bounds overlap the scores
that are looked for.

Rows stay in shards that fit a task's memory, and blocks of anchors pass by them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmpulse.llm.words import by_batch
from crmpulse.session import WorkTables

#: Components of the vectors that one shard holds, 64 MB.
SHARD_VALUES = 1 << 23
#: Anchors joined by one tree.
BLOCK_ANCHORS = 64
#: Random planes by whose sides anchors are sorted, so that similar ones share a block.
PLANES = 12
#: Whole numbers up to this size are exact in double precision.
EXACT = 2.0**53


def runs_by(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.Table]:
    """Consecutive rows that agree in whole-number columns, each run as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in columns], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and tuple(keys[a]) != last:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(keys[a])
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table whose rows have one size."""
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points in the order in which the shortest edges reach them, the place of each one's parent in it (-1 for the first), and edge lengths."""
    n = len(points)
    order, parents, edges = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    apart, nearest = np.full(n, np.inf), np.zeros(n, np.int64)
    open_points, at = np.ones(n, bool), 0
    for place in range(n):
        if place:
            at = int(np.where(open_points, apart, np.inf).argmin()) if np.isfinite(apart[open_points]).any() else int(open_points.argmax())
            order[place], parents[place], edges[place] = at, nearest[at], apart[at]
        open_points[at] = False
        lengths = np.sqrt(((points - points[at]) ** 2).sum(1))
        nearer = lengths < apart
        apart[nearer], nearest[nearer] = lengths[nearer], place
    return order, parents, edges


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for table in runs_by(batches, "size", "block"):
        order, parents, edges = spanning_tree(matrix(table))
        table = table.take(order).combine_chunks()
        yield {**{c: table.column(c).combine_chunks() for c in ("vec_id", "label", "size", "vector", "block")}, "place": np.arange(len(order)), "parent": parents, "edge": edges}


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _walk(batches: Iterator[pa.RecordBatch], wanted: Callable, chosen: Callable) -> Iterator[dict]:
    """Take blocks of anchors through the shard before them.

    ``wanted(anchor, ids, labels, low, high)`` says which rows need their exact score, given
    bounds of all; ``chosen(anchor, ids, scores)`` turns these rows into columns of the result.
    """
    loaded = None
    for table in runs_by(batches, "size", "shard", "block"):
        first = table.slice(0, 1).to_pylist()[0]
        if first["block"] < 0:
            loaded = first["size"], first["shard"]
            data, ids, labels = matrix(table), table.column("vec_id").to_numpy(), table.column("label").to_numpy()
            lengths = np.sqrt((data**2).sum(1))
            continue
        if loaded != (first["size"], first["shard"]):
            continue
        vectors = matrix(table)
        # Where sums leave double precision, Python's whole numbers give all scores.
        big = np.abs(data).max(initial=0) * np.abs(vectors).max(initial=0) * first["size"] >= EXACT
        whole = lambda x: np.frompyfunc(int, 1, 1)(x) if big else x
        rows = whole(data)
        children = np.bincount([p for p in table.column("parent").to_pylist() if p >= 0], minlength=len(table))
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for anchor, vector in zip(table.drop_columns(["vector"]).to_pylist(), vectors):
            parent = anchor["parent"]
            if parent < 0 or big:
                low = high = (rows @ whole(vector)).astype(np.int64 if big else np.float64)
                need = wanted(anchor, ids, labels, low, high)
                scores = low[need]
            else:
                reach = anchor["edge"] * lengths * (1 + 1e-9)
                low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
                need = wanted(anchor, ids, labels, low, high)
                low[need] = high[need] = scores = data[need] @ vector
            place = anchor["place"]
            if children[place]:
                bounds[place] = low, high
            if parent >= 0:
                children[parent] -= 1
                if not children[parent]:
                    bounds.pop(parent, None)
            yield chosen(anchor, ids[need], scores)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90, scale: float = 256) -> DataFrame:
    """Negatives for every anchor and each of its nearest positives.

    ``vectors`` has vec_id (unique), label and embedding.  Every component x
    becomes the whole number floor(``scale`` * x), so that scores, the inner
    products, are exact.  The ``positives`` rows of an anchor's label that
    score highest with it are its positives.  For each, the result holds the
    ``negatives`` highest rows of other labels whose score is between
    ``lowest`` and ``highest`` percent of the positive's; a positive with a
    score below zero has none.  Ties go to the smaller vec_id, and an anchor is
    not compared with itself.

    Rows take no part if label or vector is null or a component is null or not
    finite, and vectors of different sizes never meet.  Scores returned must
    fit 64 bits.  ``anchors`` is a condition on ``vectors``.
    """
    work = WorkTables(vectors.sparkSession, "hard-negatives")
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = work.write(vectors.where(F.col("label").isNotNull() & value.isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(value) > 0)).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.size(value).alias("size"), F.coalesce(anchors, F.lit(False)).alias("anchor"), value.cast("array<double>").alias("vector")))
    base = "vec_id long, label long, size int, vector array<double>"
    base_schema = [("vec_id", pa.int64()), ("label", pa.int64()), ("size", pa.int32()), ("vector", pa.list_(pa.float64()))]

    def whole_numbers(batches: Iterator[pa.RecordBatch], planes: int) -> Iterator[dict]:
        for table in runs_by(batches, "size"):
            data = np.floor(matrix(table) * scale)
            out = {c: table.column(c).combine_chunks() for c in ("vec_id", "label", "size")}
            sides = data @ np.random.Generator(np.random.PCG64(11)).standard_normal((data.shape[1], planes)) > 0
            offsets = pa.array(np.arange(len(data) + 1) * data.shape[1], pa.int32())
            yield {**out, "vector": pa.ListArray.from_arrays(offsets, pa.array(data.ravel())), "code": sides @ (1 << np.arange(planes))}

    def rounded(some: DataFrame) -> DataFrame:
        schema = pa.schema([*base_schema, ("code", pa.int64())])
        return some.drop("anchor").mapInArrow(lambda b: by_batch((x for one in b for x in whole_numbers(iter([one]), PLANES)), schema), f"{base}, code long")

    sizes = rows.agg(F.count(F.lit(1)), F.max("size")).first()
    shards = max(1, -(-sizes[0] * (sizes[1] or 0) // SHARD_VALUES))
    sorted_anchors = rounded(rows.where("anchor")).repartitionByRange("size", "code", "vec_id").sortWithinPartitions("size", "code", "vec_id")
    tree_schema = pa.schema([*base_schema, ("block", pa.int64()), ("place", pa.int32()), ("parent", pa.int32()), ("edge", pa.float64())])
    trees = work.write(sorted_anchors.withColumn("block", F.expr(f"monotonically_increasing_id() div {BLOCK_ANCHORS}")).drop("code")
                       .mapInArrow(lambda b: by_batch(_trees(b), tree_schema), f"{base}, block long, place int, parent int, edge double"))
    held = rounded(rows).drop("code").withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "block": F.lit(-1).cast("long")})

    def passed_by(asked: DataFrame, wanted: Callable, chosen: Callable, columns: str, schema: pa.Schema) -> DataFrame:
        visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        return (held.unionByName(visits, allowMissingColumns=True).repartition("size", "shard").sortWithinPartitions("size", "shard", "block", "place")
                .mapInArrow(lambda b: by_batch(_walk(b, wanted, chosen), schema), columns))

    def maybe_positive(anchor: dict, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        if len(same) <= positives:
            return same
        return same[high[same] >= np.partition(low[same], len(same) - positives)[len(same) - positives]]

    def positive_rows(anchor: dict, ids: np.ndarray, scores: np.ndarray) -> dict:
        top = best(scores, ids, positives)
        return {"anchor_id": np.full(len(top), anchor["vec_id"]), "positive_id": ids[top], "score": scores[top].astype(np.int64)}

    found = passed_by(trees, maybe_positive, positive_rows, "anchor_id long, positive_id long, score long",
                      pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("score", pa.int64())]))
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    pairs = found.withColumn("rank", place).where(F.col("rank") <= positives)
    # Anchors without positives stay, as parents of others.
    targets = work.write(trees.join(pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives")), "vec_id", "left"))

    def limits(score: int) -> tuple[int, int]:
        """The lowest and highest whole score of a negative for a positive's."""
        return -(-lowest * score // 100), highest * score // 100

    def maybe_negative(anchor: dict, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        scores = [p["score"] for p in anchor["positives"] or () if p["score"] >= 0]
        if not scores:
            return np.zeros(0, np.int64)
        return np.flatnonzero((labels != anchor["label"]) & (high >= limits(min(scores))[0]) & (low <= limits(max(scores))[1]))

    def negative_rows(anchor: dict, ids: np.ndarray, scores: np.ndarray) -> dict:
        out = {name: [] for name in ("positive_id", "positive_score", "negative_id", "negative_score")}
        for p in anchor["positives"] or ():
            least, most = limits(p["score"])
            fit = np.flatnonzero((scores >= least) & (scores <= most))
            top = fit[best(scores[fit], ids[fit], negatives)]
            out["positive_id"] += [p["positive_id"]] * len(top)
            out["positive_score"] += [p["score"]] * len(top)
            out["negative_id"] += ids[top].tolist()
            out["negative_score"] += map(int, scores[top])
        return {"anchor_id": [anchor["vec_id"]] * len(out["positive_id"]), **out}

    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    hard = passed_by(targets, maybe_negative, negative_rows, ", ".join(f"{n} long" for n in names), pa.schema([(n, pa.int64()) for n in names]))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (hard.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
