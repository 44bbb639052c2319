"""Approximate nearest neighbours by inner product, on pruned directed graphs.

Vectors are dealt into shards of bounded size.  In each shard, vectors join a
graph batch by batch: a greedy search proposes neighbours, and pruning keeps an
edge only if no kept neighbour is much nearer to its target, which leaves few
but diverse edges.  A query walks every shard's graph with a beam of the best
vectors seen so far.

Equal vectors are one vector in the graph, with as many of their smallest ids
as a result can hold; the ids are put in after the search.

An extra coordinate gives all vectors one length, so that the nearest by
distance are those with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmpulse.session import WorkTables

SHARD_ROWS = 20_000
#: Queries that one task takes through one shard.
BLOCK_QUERIES = 20_000
DEGREE, BUILD_BEAM, QUERY_BEAM = 32, 64, 160
#: An edge is dropped if a kept neighbour is nearer to its target by this factor.
RELAX = 1.15
BATCH = 1_000
#: Parts in which the copies of one vector are ranked before all are.
PARTS = 16


def beam_search(data: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ids and inner products of the best vectors met, best first; -1 fills up."""
    n = len(queries)
    ids = np.full((n, beam), -1, np.int64)
    scores = np.full((n, beam), -np.inf, np.float32)
    ids[:, : len(starts)] = starts
    scores[:, : len(starts)] = queries @ data[starts].T
    done = np.zeros((n, beam), bool)
    active = np.arange(n)
    while len(active):
        waiting = np.where(done[active] | (ids[active] < 0), -np.inf, scores[active])
        pick = waiting.argmax(1)
        left = waiting[np.arange(len(active)), pick] > -np.inf
        active, pick = active[left], pick[left]
        if not len(active):
            break
        done[active, pick] = True
        near = graph[ids[active, pick]].astype(np.int64)
        near[(near[:, :, None] == ids[active][:, None, :]).any(2)] = -1
        found = np.where(near >= 0, np.einsum("qd,qkd->qk", queries[active], data[near]), -np.inf).astype(np.float32)
        all_ids, all_scores = np.concatenate((ids[active], near), 1), np.concatenate((scores[active], found), 1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        ids[active] = np.take_along_axis(all_ids, order, 1)
        scores[active] = np.take_along_axis(all_scores, order, 1)
        done[active] = np.take_along_axis(np.concatenate((done[active], np.zeros(near.shape, bool)), 1), order, 1)
        ids[active] = np.where(scores[active] > -np.inf, ids[active], -1)
    return ids, scores


def prune(data: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Diverse near neighbours of each point among its candidates; -1 marks none."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == points[:, None]] = -1
    vectors = data[candidates]
    length = float((data[0] ** 2).sum())
    apart = np.maximum(0, 2 * length - 2 * np.einsum("pd,pkd->pk", data[points], vectors))
    between = np.maximum(0, 2 * length - 2 * vectors @ vectors.transpose(0, 2, 1))
    apart[candidates < 0] = np.inf
    kept, rows = np.full((len(points), DEGREE), -1, np.int32), np.arange(len(points))
    for k in range(DEGREE):
        best = apart.argmin(1)
        some = apart[rows, best] < np.inf
        if not some.any():
            break
        kept[some, k] = candidates[rows, best][some]
        covered = RELAX**2 * between[rows, best] <= apart
        apart[covered] = np.inf
        apart[rows, best] = np.inf
    return kept


def build_graph(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of every vector, and the vectors at which searches start."""
    n = len(data)
    graph = np.full((n, DEGREE), -1, np.int32)
    order = np.random.Generator(np.random.PCG64(1)).permutation(n)
    starts = order[:1]
    size = 1
    while size < n:
        # Batches double with the graph, so that new vectors find most of their neighbours in it.
        points = order[size : size + min(size, BATCH)]
        found, _ = beam_search(data, graph, starts, data[points], BUILD_BEAM)
        graph[points] = prune(data, points, found)
        source = np.repeat(points, DEGREE)
        target = graph[points].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        touched, first, counts = np.unique(target, return_index=True, return_counts=True)
        # Edges back are added in rounds, so that a vector wanted by many is pruned a bounded number at a time.
        for taken in range(0, int(counts.max(initial=0)), DEGREE):
            more = counts > taken
            slots = first[more, None] + taken + np.arange(DEGREE)
            back = np.where(taken + np.arange(DEGREE) < counts[more, None], source[np.minimum(slots, len(source) - 1)], -1)
            own = np.concatenate((graph[touched[more]], back), 1)
            graph[touched[more]] = prune(data, touched[more], own)
        size += len(points)
    return graph, starts


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and its size, without vectors that are null or zero or hold null or non-finite values."""
    value = F.col("embedding")
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(value.isNotNull()).where(F.coalesce(whole, F.lit(False))).where(F.exists(value, lambda x: x != 0))
            .select("vec_id", value.cast("array<double>").alias("embedding"), F.size(value).alias("size")))


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """embedding, size and vec_ids, the ``ids`` smallest in ascending order, of every distinct vector."""
    vectors = vectors.withColumns({"code": F.xxhash64("embedding"), "part": F.pmod(F.hash("vec_id"), F.lit(PARTS))})
    for keys in (("code", "embedding", "part"), ("code", "embedding")):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))
        vectors = vectors.withColumn("place", place).where(F.col("place") <= ids)
    return vectors.groupBy("code", "embedding", "size").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids")).drop("code")


def _equal_length(data: np.ndarray) -> np.ndarray:
    """Scaled vectors with a further coordinate that gives them one length."""
    data = data / np.sqrt((data**2).sum(1).max())
    return np.concatenate((data, np.sqrt(np.maximum(0, 1 - (data**2).sum(1, keepdims=True)))), 1).astype(np.float32)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors with the largest inner products with each query.

    Both tables have vec_id and embedding; a query's own vec_id is no
    candidate.  Scores are exact, in double precision; equal ones go to the
    smaller vec_id.  Shards no larger than the beam are compared whole, so few
    candidates are all returned.  Vectors that are null or zero or hold null or
    non-finite values take no part, and vectors of different sizes never meet.
    """
    spark = vectors.sparkSession
    work = WorkTables(spark, "neighbours")
    # One id more than asked for, as a query's own is no candidate.
    base, asked = work.write(distinct_vectors(usable(vectors), k + 1).withColumn("vec_id", F.col("vec_ids")[0])), usable(queries)
    shards = -(-base.count() // SHARD_ROWS) or 1
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    part = lambda column, n: F.pmod(F.xxhash64(column, F.lit(7)), F.lit(n)).cast("int")

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        graph, starts = build_graph(_equal_length(np.stack(rows["embedding"])))
        return rows.assign(place=np.arange(len(rows), dtype=np.int32), edges=list(graph), start=np.isin(np.arange(len(rows)), starts))

    index = work.write(base.withColumn("shard", part("vec_id", shards)).groupBy("size", "shard").applyInPandas(
        built, "embedding array<double>, size int, vec_ids array<long>, vec_id long, shard int, place int, edges array<int>, start boolean"))

    def searched(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("place", ignore_index=True)
        exact, ids = np.stack(shard["embedding"]), shard["vec_id"].to_numpy()
        copies = np.full((len(shard), int(shard["vec_ids"].map(len).max())), -1, np.int64)
        for row, same in zip(copies, shard["vec_ids"]):
            row[: len(same)] = same
        wanted, out = np.stack(block["embedding"]), []
        data, graph = _equal_length(exact), np.stack(shard["edges"])
        for a in range(0, len(block), BATCH):
            ask = wanted[a : a + BATCH]
            if len(ids) <= QUERY_BEAM:
                found = np.tile(np.arange(len(ids)), (len(ask), 1))
            else:
                found, _ = beam_search(data, graph, np.flatnonzero(shard["start"]), np.concatenate((ask, np.zeros((len(ask), 1))), 1).astype(np.float32), QUERY_BEAM)
            score = np.where(found >= 0, np.einsum("qd,qkd->qk", ask, exact[found]), -np.inf)
            # The results are among the copies of the best k + 1 vectors, one of which may be the query itself.
            best = np.lexsort((ids[found], -score), axis=1)[:, : k + 1]
            found, score = np.take_along_axis(found, best, 1), np.take_along_axis(score, best, 1)
            every_id = copies[found].reshape(len(ask), -1)
            query = np.broadcast_to(block["vec_id"].to_numpy()[a : a + BATCH, None], every_id.shape)
            score = np.where((every_id < 0) | (every_id == query), -np.inf, np.repeat(score, copies.shape[1], axis=1))
            order = np.lexsort((every_id, -score), axis=1)[:, :k]
            take = lambda x: np.take_along_axis(x, order, 1).ravel()
            out.append(pd.DataFrame({"query_id": take(query), "vec_id": take(every_id), "score": take(score)}))
        out = pd.concat(out)
        return out[out["score"] > -np.inf]

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.withColumn("block", every(blocks)).groupBy("size", "shard", "block")
    right = asked.withColumn("block", part("vec_id", blocks)).withColumn("shard", every(shards)).groupBy("size", "shard", "block")
    found = left.cogroup(right).applyInPandas(searched, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
