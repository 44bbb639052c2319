"""Groups of near-identical documents, by a forest of sorted MinHash signatures.

Every tree of the forest sorts all documents by its own sequence of MinHash
values.  A document's neighbours in that order have the longest prefix in
common with it, so the depth that counts adapts to each region: shallow where
documents are few, deep where thousands are alike.  Neighbours whose sketches
agree become candidates, and candidates are confirmed on full shingle sets.

A region is a stretch of rows that start with the same values.  Where it has
more rows than are compared as neighbours, they are also compared with the row at
its centre, so an original stays in touch with any number of edited copies.

Documents with equal sets are one class from the start.  A few trees then link
every document to its most alike candidates, which joins dense groups.  The whole
forest proposes only pairs between groups, so a group of thousands costs a few
checks per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.llm.marks import mark_table, marked, may_be_among
from crmpulse.llm.words import MIX, STEP, by_batch, distinct, hash_words, shingle_hashes, words_of
from crmpulse.operators.components import connected_components
from crmpulse.session import WorkTables, text_batches

#: Sort orders, and hash values of two bytes in each.
TREES, DEPTH = 24, 10
#: Of these, the ones that link dense groups first.
FIRST_TREES = 4
#: Neighbours on either side that each order compares.
REACH = 4
#: Values that the rows of a region start with.
REGION = 2
#: Hash values of which a sketch keeps two bits each.
SKETCHED = 128
#: Candidates may look less alike by this much, four standard errors of a sketch.
SLACK = 0.16
#: Shingles that are hashed at a time, to bound memory on very long texts.
BLOCK = 4096

FACTORS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text after lower-casing A-Z."""
    return distinct(shingle_hashes(hash_words([w.lower() for w in words_of(text)]), size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a non-empty set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), BLOCK):
        np.minimum(least, ((shingles[i : i + BLOCK, None] * FACTORS) >> np.uint64(32)).min(0), out=least)
    return least


def _profiles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[dict]:
    for batch in batches:
        out: dict[str, list] = {"doc_id": batch.column("doc_id"), "n_shingles": [], "class_key": [], "labels": [], "sketch": []}
        known: dict[bytes, tuple[bytes, bytes]] = {}
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), size)
            key = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
            if key and key not in known:
                least = signature(shingles)
                bits = np.stack((least[:SKETCHED] & 1, (least[:SKETCHED] >> 1) & 1), 1).astype(np.uint8)
                known[key] = ((least >> np.uint64(2)).astype(">u2").tobytes(), np.packbits(bits).tobytes())
            labels, sketch = known.get(key, (None, None))
            for name, value in (("n_shingles", len(shingles)), ("class_key", key), ("labels", labels), ("sketch", sketch)):
                out[name].append(value)
        yield out


def _labels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The label of every row in every tree, and a 64-bit key of the region that it lies in."""
    labels = np.frombuffer(b"".join(batch.column("labels").to_pylist()), np.uint8).reshape(batch.num_rows, TREES, 2 * DEPTH)
    heads = np.ascontiguousarray(labels[:, :, : 2 * REGION]).view(np.uint32)[:, :, 0].astype(np.uint64)
    keys = (heads * np.uint64(TREES) + np.arange(TREES, dtype=np.uint64)) * STEP
    return labels, (keys ^ (keys >> np.uint64(32))) * MIX


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of every region in a batch."""
    for batch in batches:
        keys, counts = np.unique(_labels(batch)[1], return_counts=True)
        yield {"key": keys.view(np.int64), "n": counts}


def _forest(batches: Iterator[pa.RecordBatch], trees: int, marks: np.ndarray) -> Iterator[dict]:
    """A row for every tree in which a document has others in its region."""
    def binary(rows: np.ndarray) -> pa.Array:
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())

    for batch in batches:
        labels, keys = _labels(batch)
        row, tree = np.nonzero(marked(keys[:, :trees], marks))
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        yield {"tree": tree, "label": binary(labels[row, tree]), "sketch": binary(sketches[row]),
               **{n: batch.column(n).to_numpy()[row] for n in ("doc_id", "group_id", "n_shingles")}}


def alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Estimated similarity of the sets behind sketches."""
    lanes = np.uint64(0x5555555555555555)
    differ = x ^ y
    return 1 - np.bitwise_count((differ | (differ >> np.uint64(1))) & lanes).sum(1) / (SKETCHED * 0.75)


def centres(sketches: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Rows that are like many others: each with those it is like, until only rows with few like them are left."""
    rest = np.arange(len(sketches))
    while len(rest) > 2 * REACH:
        bits = np.unpackbits(sketches[rest].view(np.uint8), axis=1)
        usual = 2 * bits.sum(0, dtype=np.int64) > len(rest)
        centre = rest[(bits == usual).sum(1).argmax()]
        near = alike(sketches[rest], sketches[centre]) >= least
        if near.sum() <= 2 * REACH:
            return
        yield int(centre), rest[near]
        rest = rest[~near]


def _neighbours(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[dict]:
    """Candidate pairs of different groups among rows sorted by tree and label."""
    tail = None
    held: list[tuple[float, tuple]] = []
    for batch in batches:
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
        rows = (*(batch.column(n).to_numpy() for n in ("tree", "region", "doc_id", "group_id", "n_shingles")), sketches)
        rows = tuple(map(np.concatenate, zip(tail, rows))) if tail else rows
        start = len(tail[0]) if tail else 0
        found: dict[str, list] = {"a": [], "b": [], "likeness": []}

        def propose(left: tuple, right: tuple) -> None:
            (tree, _, ids, groups, sizes, sketch), (other_tree, _, other, other_groups, other_sizes, other_sketch) = left, right
            likeness = alike(sketch, other_sketch)
            fit = np.minimum(sizes, other_sizes) >= share * np.maximum(sizes, other_sizes)
            keep = (tree == other_tree) & (groups != other_groups) & fit & (likeness >= share - SLACK)
            a, b = ids[keep], np.broadcast_to(other, ids.shape)[keep]
            found["a"].append(np.minimum(a, b)), found["b"].append(np.maximum(a, b)), found["likeness"].append(likeness[keep])

        for k in range(1, REACH + 1):
            i = np.arange(max(start, k), len(rows[0]))
            propose(tuple(x[i] for x in rows), tuple(x[i - k] for x in rows))
        edges = np.flatnonzero((np.diff(rows[0][start:], prepend=-1) != 0) | (np.diff(rows[1][start:], prepend=-1) != 0)) + start
        for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(rows[0])]):
            # Centres found in earlier batches of the region meet its later rows too.
            held = [h for h in held if h[1][0][0] == rows[0][a] and h[1][1][0] == rows[1][a]]
            if not held and b - a <= 2 * REACH:
                continue
            region = tuple(x[a:b] for x in rows)
            for _, centre in held:
                propose(region, centre)
            for place, near in centres(region[-1], share - SLACK):
                centre, around = tuple(x[place : place + 1] for x in region), tuple(x[near] for x in region)
                propose(around, centre)
                # Of centres that are alike, the one most like the rows around it goes on.
                score = alike(around[-1], centre[-1]).mean()
                rivals = [h for h in held if alike(h[1][-1], centre[-1])[0] >= share - SLACK]
                if all(score > h[0] for h in rivals):
                    held = [h for h in held if not any(h is r for r in rivals)] + [(score, centre)]
        yield {name: np.concatenate(parts) for name, parts in found.items()}
        tail = tuple(x[-REACH:] for x in rows)


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[dict]:
    """Of candidate pairs with both texts, those whose full sets are alike enough."""
    for batch in batches:
        sets: dict[int, np.ndarray] = {}
        out = {"a": [], "b": []}
        for a, b, x, y in zip(*(batch.column(n).to_pylist() for n in ("a", "b")), batch.column("text_a"), batch.column("text_b")):
            for i, text in ((a, x), (b, y)):
                if i not in sets:
                    sets[i] = shingle_set(text.as_py(), size)
            common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                out["a"].append(a), out["b"].append(b)
        yield out


def _candidates(classes: DataFrame, share: float, trees: int, marks: Broadcast) -> DataFrame:
    """Distinct candidate pairs with different group_id over the first ``trees`` trees.

    Ranges of the sort order, not single values, are dealt to tasks, so a
    region of any size is split evenly.
    """
    rows = pa.schema([("tree", pa.int32()), ("label", pa.binary()), ("sketch", pa.binary()), ("doc_id", pa.int64()), ("group_id", pa.int64()), ("n_shingles", pa.int32())])
    forest = classes.select("doc_id", "group_id", "n_shingles", "labels", "sketch").mapInArrow(
        lambda b: by_batch(_forest(b, trees, marks.value), rows), "tree int, label binary, sketch binary, doc_id bigint, group_id bigint, n_shingles int")
    region = F.conv(F.hex(F.substring("label", 1, 2 * REGION)), 16, 10).cast("bigint").alias("region")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("likeness", pa.float64())])
    pairs = (forest.repartitionByRange("tree", "label", "doc_id").sortWithinPartitions("tree", "label", "doc_id")
             .select("tree", region, "doc_id", "group_id", "n_shingles", "sketch")
             .mapInArrow(lambda b: by_batch(_neighbours(b, share), schema), "a bigint, b bigint, likeness double"))
    return pairs.groupBy("a", "b").agg(F.max("likeness").alias("likeness"))


def near_copy_groups(docs: DataFrame, shingle_words: int = 2, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    A document's set holds its distinct shingles of ``shingle_words``
    consecutive words after lower-casing A-Z, or its whole sequence if it has
    fewer words.  Two documents are linked if 100 times their sets'
    intersection is at least ``percent`` times the union.  Documents without
    words (null, empty or blank texts) are linked with nothing.

    Returns doc_id, n_shingles, component_id (the group's smallest doc_id) and
    kept (whether that is the document's own).  doc_id must be unique; other
    columns of ``docs`` are ignored.
    """
    work = WorkTables(docs.sparkSession, "near-copies")
    docs = docs.select("doc_id", "text")
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class_key", pa.binary()), ("labels", pa.binary()), ("sketch", pa.binary())])
    with text_batches(docs.sparkSession):
        profiles = work.write(docs.mapInArrow(lambda b: by_batch(_profiles(b, shingle_words), schema),
                                   "doc_id bigint, n_shingles bigint, class_key binary, labels binary, sketch binary"))
    firsts = work.write(profiles.where("class_key IS NOT NULL").groupBy("class_key").agg(F.min("doc_id").alias("first_id")))
    classes = work.write(profiles.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id").drop("class_key"))
    key_schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])
    regions = classes.select("labels").mapInArrow(lambda b: by_batch(_regions(b), key_schema), "key bigint, n bigint")
    marks = docs.sparkSession.sparkContext.broadcast(mark_table(regions.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")))

    def confirmed(chosen: DataFrame) -> DataFrame:
        chosen = work.write(chosen.select("a", "b"))
        with text_batches(docs.sparkSession):
            # A few texts more than needed cost less than a shuffle of all that are.
            texts = work.write(docs.where(may_be_among("doc_id", chosen.select(F.explode(F.array("a", "b")).alias("doc_id")))))
            both = (chosen.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                    .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
            links = pa.schema([("a", pa.int64()), ("b", pa.int64())])
            found = work.write(both.mapInArrow(lambda b: by_batch(_confirm(b, shingle_words, percent), links), "a bigint, b bigint"))
        work.delete(texts)
        return found

    def most_alike(pairs: DataFrame, *keys: str) -> DataFrame:
        best = F.max(F.struct("likeness", "a", "b")).alias("best")
        return pairs.groupBy(*keys).agg(best).select("best.a", "best.b").distinct()

    # First every document's most alike candidates, one with a smaller and one with a larger doc_id.
    ends = F.inline(F.array(F.struct(F.col("a").alias("end"), F.lit(True).alias("smaller")),
                            F.struct(F.col("b").alias("end"), F.lit(False).alias("smaller"))))
    near = _candidates(classes.withColumn("group_id", F.col("doc_id")), percent / 100, FIRST_TREES, marks)
    links = confirmed(most_alike(near.select("a", "b", "likeness", ends), "end", "smaller"))
    groups = connected_components(links)

    # Then every group's most alike candidate, and at last all that still lie between groups.
    grouped = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group_id", F.coalesce("component", "doc_id"))
    pairs = work.write(_candidates(grouped, percent / 100, TREES, marks))
    for step in ("group", "rest"):
        of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
        open_pairs = (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
                      .withColumns({"group_a": F.coalesce("of_a", "a"), "group_b": F.coalesce("of_b", "b")}).where("group_a != group_b"))
        if step == "group":
            open_pairs = most_alike(open_pairs.select(F.explode(F.array("group_a", "group_b")).alias("group"), "likeness", "a", "b"), "group")
        links = links.unionByName(confirmed(open_pairs))
        groups = connected_components(links)
    members = firsts.join(groups, firsts["first_id"] == groups["node"], "left").select(
        "class_key", F.coalesce("component", "first_id").alias("group_id"))
    return (profiles.select("doc_id", "n_shingles", "class_key").join(members, "class_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The first document of every group, and all documents without near copies, with all their columns."""
    groups = near_copy_groups(docs, shingle_words, percent)
    dropped = WorkTables(docs.sparkSession, "dropped-copies").write(groups.where("NOT kept").select("doc_id"))
    flagged = docs.withColumn("_flagged", may_be_among("doc_id", dropped))
    # Only documents that may have to go take part in the join.
    stay = flagged.where("NOT _flagged").unionByName(flagged.where("_flagged").join(dropped, "doc_id", "left_anti"))
    return stay.select(*docs.columns)
