"""Passages of benchmark items inside documents.

Both sides are lower-cased words of letters and digits, cut into shingles.  A
window can only be similar to an item if it holds most of the item's weight,
hence one at least of its heaviest shingles.  Only these are looked up in a
document; every item found this way is then compared with all windows of its
length around them, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmpulse.llm.words import by_batch, contained, hash_words, shingle_hashes
from crmpulse.session import WorkTables

#: Items that are indexed and searched at a time: bounds what is sent to executors.
ITEMS_AT_A_TIME = 5_000
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Similarities may fall short by this much, for sums of fractions are rounded.
ROUNDING = 1e-9


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII characters other than letters and digits separate them."""
    return text.lower().encode("utf-8", "surrogatepass").translate(PLAIN).split() if text else []


class ItemIndex:
    """Weighted shingles of items, and which items have each of the heaviest ones.

    A shingle weighs the inverse of the number of distinct texts of the whole
    benchmark that have it, so phrases that many items share say little.
    ``shared`` holds the sorted shingles, and their numbers, that more than one
    has.  Items with equal words are searched for once.
    """

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, least: float, shared: tuple[np.ndarray, np.ndarray]):
        self.least = least
        same: dict[bytes, list[int]] = {}
        for item_id, text in items:
            if words := plain_words(text):
                same.setdefault(b" ".join(words), []).append(item_id)
        self.ids = list(same.values())
        # An item shorter than a shingle is one shingle of its own length.
        self.widths, self.lengths, self.shingles, self.counts = [], [], [], []
        for text in same:
            words = text.split()
            shingles, counts = np.unique(shingle_hashes(hash_words(words), shingle_words), return_counts=True)
            for column, value in ((self.widths, min(shingle_words, len(words))), (self.lengths, counts.sum()), (self.shingles, shingles), (self.counts, counts)):
                column.append(value)
        self.weights = [np.ones(len(s)) for s in self.shingles]
        for shingles, weights in zip(self.shingles, self.weights):
            several = contained(shingles, shared[0])
            weights[several] = 1 / shared[1][np.searchsorted(shared[0], shingles[several])]
        self.totals = [float(w @ n) for w, n in zip(self.weights, self.counts)]
        heavy = [self.heaviest(i) for i in range(len(same))]
        keys = np.concatenate([np.zeros(0, np.uint64), *heavy])
        order = np.argsort(keys, kind="stable")
        self.owners = np.repeat(np.arange(len(same)), [len(h) for h in heavy])[order]
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.first = np.append(self.first, len(keys))
        self.screen = np.zeros(1 << 20, bool)
        self.screen[self.keys >> np.uint64(44)] = True

    def heaviest(self, item: int) -> np.ndarray:
        """Shingles without which too little of an item's weight is left to be similar."""
        order = np.argsort(-self.weights[item], kind="stable")
        left = self.totals[item] - np.cumsum((self.weights[item] * self.counts[item])[order])
        return self.shingles[item][order[: np.argmax(left < self.least * self.totals[item] - ROUNDING) + 1]]

    def similarity(self, item: int, common: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Weighted Jaccard similarity, from the weight in common and the number of shingles that the item lacks.

        These weigh 1 each, but together no more than the item's shingles that
        they replace: a changed word counts alike in rare and common phrases.
        """
        return common / (self.totals[item] + np.minimum(others, self.totals[item] - common))

    def closest(self, item: int, shingles: np.ndarray, first: int, last: int) -> tuple[float, int, int]:
        """Similarity, start and end of the most similar window of an item's length that holds shingles from first to last.

        A document shorter than the item is one window.
        """
        own, weights, counts = self.shingles[item], self.weights[item], self.counts[item]
        length = min(int(self.lengths[item]), len(shingles))
        begin = max(0, min(first, len(shingles) - length) - length + 1)
        region = shingles[begin : last + length]
        at = np.minimum(np.searchsorted(own, region), len(own) - 1)
        shared = own[at] == region
        sums = lambda x: (c := np.concatenate(([0], np.cumsum(x))))[length:] - c[:-length]
        # Repeats beyond the item's own count here, so this is the most that each window can reach.
        most = self.similarity(item, np.minimum(sums(np.where(shared, weights[at], 0.0)), self.totals[item]), sums(~shared))
        best = (0.0, 0, 0)
        for start in np.argsort(-most, kind="stable").tolist():
            if most[start] < self.least - ROUNDING or most[start] <= best[0] + ROUNDING:
                break
            window = slice(start, start + length)
            both = np.minimum(np.bincount(at[window][shared[window]], minlength=len(own)), counts)
            value = float(self.similarity(item, both @ weights, length - both.sum()))
            if value > best[0]:
                best = (value, begin + start, begin + start + length)
        return best

    def search(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """Items in a text: item_id, similarity, first word and end of the most similar window, by item_id."""
        words = plain_words(text)
        if not words or not self.ids:
            return []
        hashes, found = hash_words(words), []
        for size in set(self.widths):
            if len(hashes) < size:
                continue
            shingles = shingle_hashes(hashes, size)
            hits = np.flatnonzero(self.screen[shingles >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.keys, shingles[hits]), len(self.keys) - 1)
            known = self.keys[at] == shingles[hits]
            near: dict[int, list[int]] = {}
            for place, key in zip(hits[known].tolist(), at[known].tolist()):
                for item in self.owners[self.first[key] : self.first[key + 1]].tolist():
                    near.setdefault(item, []).append(place)
            for item, places in near.items():
                if self.widths[item] == size:
                    value, start, end = self.closest(item, shingles, places[0], places[-1])
                    if value >= self.least - ROUNDING:
                        found += [(i, value, start, end + size - 1) for i in self.ids[item]]
        return sorted(found)


def shingles_of(items: DataFrame, shingle_words: int) -> DataFrame:
    """The distinct shingles of every distinct text."""
    schema = pa.schema([("shingle", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            found = [np.unique(shingle_hashes(hash_words(plain_words(t.as_py())), shingle_words)) for t in batch.column("text")]
            yield {"shingle": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)}

    return items.select("text").distinct().mapInArrow(lambda b: by_batch(cut(b), schema), "shingle bigint")


def item_indexes(benchmark: DataFrame, shingle_words: int, least: float) -> Iterator[Broadcast]:
    """Indexes of all items with a text, each of a bounded number, sent to the executors."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    blocks = -(-items.count() // ITEMS_AT_A_TIME) or 1
    several = WorkTables(benchmark.sparkSession, "leaks").write(
        shingles_of(items, shingle_words).groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct()
        rows = chosen.collect()
        table = several.join(shingles_of(chosen, shingle_words).distinct(), "shingle").toArrow()
        shingles, n = table.column("shingle").to_numpy().view(np.uint64), table.column("n").to_numpy()
        order = np.argsort(shingles)
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex(sorted(map(tuple, rows)), shingle_words, least, (shingles[order], n[order])))


def without_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns; null texts hold none."""
    def clean(shared: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def judged(texts: pd.Series) -> pd.Series:
            return pd.Series([not shared.value.search(t) for t in texts], dtype="bool")

        return judged("text")

    for shared in item_indexes(benchmark, shingle_words, least):
        docs = docs.where(clean(shared))
    return docs


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """doc_id, item_id, similarity, first_word and end_word of every benchmark passage in a document.

    One row for each document and item, for its most similar window, if the
    similarity is at least ``least``; a document shorter than the item is
    compared as a whole.  Items are searched for in blocks of
    bounded size, each in one pass over the documents.  Null texts, and texts
    without letters or digits, match nothing; items with equal texts match
    each.  Other columns of both tables are ignored.
    """
    docs = docs.select("doc_id", "text")
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())])
    out = None
    for shared in item_indexes(benchmark, shingle_words, least):
        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[dict]:
            index = shared.value
            for batch in batches:
                found = [(doc_id, *row) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                         for row in index.search(text.as_py())]
                yield dict(zip(schema.names, zip(*found))) if found else {n: [] for n in schema.names}

        leaks = docs.mapInArrow(lambda b, f=searched: by_batch(f(b), schema), "doc_id bigint, item_id bigint, similarity double, first_word bigint, end_word bigint")
        out = leaks if out is None else out.unionByName(leaks)
    return out
