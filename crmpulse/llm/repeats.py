"""Removal of passages that occur more than once anywhere in a corpus.

A window is a fixed number of consecutive words.  Every window has a
minimiser, the smallest hash among the shorter word groups inside it, so
equal windows have equal minimisers.  Neighbouring windows mostly share
theirs and travel together, as one packed string, to the minimiser's bucket.
There all windows are sorted and equal ones are found exactly.

Two things keep buckets small.  A first pass counts minimisers: a window
whose minimiser occurs once can't be repeated and stays at home, and
minimisers that a large part of the corpus shares (a common line, say) give
way to the next smallest hash of the same window.  And packed strings that
repeat inside one batch of documents are sent once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.llm.marks import mark_table, marked
from crmpulse.llm.words import INVERSE, STEP, by_batch, contained, hash_words, hex_sha256, runs_of, shingle_hashes, words_of
from crmpulse.session import WorkTables

#: Words in the groups whose smallest hash is a window's minimiser.
GROUP = 8
#: A minimiser is common if it holds more than this share of all; there can't be more than its inverse.
COMMON_SHARE = 1e-4
#: Packed words that a bucket task handles at a time, at least one minimiser's.
CHUNK_BYTES = 24 << 20


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def window_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """A hash of every window, from running sums of word hashes times powers."""
    powers = np.cumprod(np.full(len(hashes), STEP, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    unshift = np.cumprod(np.full(len(hashes) - window + 1, INVERSE, np.uint64))
    return (sums[window:] - sums[:-window]) * unshift


def _minimisers(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[dict]:
    """Minimisers, each counted at every place where its word group is the smallest of a window.

    Equal windows hold their minimiser at different places, even when they
    overlap, so that of a repeated window is counted twice at least.
    """
    reach = window - GROUP + 1
    edge = np.full(reach - 1, np.iinfo(np.uint64).max, np.uint64)
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for text in batch.column("text"):
            words = words_of(text.as_py())
            if len(words) >= window:
                groups = shingle_hashes(hash_words(words), GROUP)
                # The largest minimiser among the windows around each group.
                largest = ~sliding_min(np.concatenate((edge, ~sliding_min(groups, reach), edge)), reach)
                found.append(groups[groups == largest])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        yield {"key": keys.view(np.int64), "n": counts}


def _packed(batches: Iterator[pa.RecordBatch], window: int, marks: np.ndarray, common: np.ndarray) -> Iterator[dict]:
    """Runs of windows that may be repeated, as packed strings with their minimiser.

    A string found before in the batch comes without its words and both
    copies are ``known`` to be repeated.
    """
    for batch in batches:
        rows: dict[str, list] = {"key": [], "doc_id": [], "first": [], "size": [], "words": [], "known": []}
        seen: dict[bytes, int] = {}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = words_of(text.as_py())
            if len(words) < window:
                continue
            groups = shingle_hashes(hash_words(words), GROUP)
            key = sliding_min(groups, window - GROUP + 1)
            go = marked(key, marks)
            if len(common) and (shared := contained(key, common)).any():
                rare = np.where(contained(groups, common), groups | np.uint64(1 << 63), groups >> np.uint64(1))
                key = np.where(shared, sliding_min(rare, window - GROUP + 1), key)
            starts = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
            for a, b, k, sent in zip(starts.tolist(), [*starts[1:].tolist(), len(key)], key[starts].view(np.int64).tolist(), go[starts].tolist()):
                if not sent:
                    continue
                packed = b" ".join(words[a : b + window - 1])
                at = seen.setdefault(packed, len(rows["key"]))
                if known := at < len(rows["key"]):
                    rows["known"][at] = True
                for name, value in (("key", xxhash.xxh3_64_intdigest(f"{doc_id} {a}") >> 1 if known else k), ("doc_id", doc_id), ("first", a), ("size", b - a), ("words", None if known else packed), ("known", known)):
                    rows[name].append(value)
        yield rows


def whole_key_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, in tables that never cut a key."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < CHUNK_BYTES:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
        size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _repeated(packed: list[bytes | None], sure: np.ndarray, window: int) -> list[np.ndarray]:
    """For every packed string, which of its windows start more than once among all.

    Windows are sorted by hash; those with equal hashes are then compared
    word by word, so a hash collision can't remove anything.
    """
    spans, hashes, place, flags = [], [], [], []
    for text in packed:
        words = text.split()
        spans.append(words)
        hashes.append(window_hashes(hash_words(words), window))
    lengths = np.fromiter(map(len, hashes), np.int64, len(hashes))
    flat = np.concatenate(hashes)
    owner = np.repeat(np.arange(len(hashes)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    repeated = np.repeat(sure, lengths)
    order = np.argsort(flat, kind="stable")
    same = flat[order][1:] == flat[order][:-1]
    begins, ends = runs_of(same)
    for a, b in zip(begins.tolist(), (ends + 1).tolist()):
        run = order[a:b]
        texts = [spans[o][p : p + window] for o, p in zip(owner[run].tolist(), place[run].tolist())]
        if all(t == texts[0] for t in texts):
            repeated[run] = True
            continue
        alike: dict[tuple, list[int]] = {}
        for i, t in zip(run.tolist(), texts):
            alike.setdefault(tuple(t), []).append(i)
        for group in alike.values():
            repeated[group] |= len(group) > 1
    return np.split(repeated, np.cumsum(lengths)[:-1])


def _judge(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[dict]:
    """Ranges of repeated windows in every document, from buckets sorted by key."""
    for table in whole_key_chunks(batches):
        ids, first, size, known = (table.column(n).to_numpy() for n in ("doc_id", "first", "size", "known"))
        owners: dict[bytes, list[int]] = {}
        out = {"doc_id": [], "first": [], "last": []}
        for i, text in enumerate(table.column("words").to_pylist()):
            if text is None:
                out["doc_id"].append(ids[i]), out["first"].append(first[i]), out["last"].append(first[i] + size[i])
            else:
                owners.setdefault(text, []).append(i)
        if owners:
            rows = list(owners.values())
            sure = np.array([len(r) > 1 or bool(known[r[0]]) for r in rows])
            for r, flags in zip(rows, _repeated(list(owners), sure, window)):
                for a, b in zip(*map(np.ndarray.tolist, runs_of(flags))):
                    for i in r:
                        out["doc_id"].append(ids[i]), out["first"].append(first[i] + a), out["last"].append(first[i] + b)
        yield out


def _keep(batches: Iterator[pa.RecordBatch], window: int, with_text: bool) -> Iterator[dict]:
    for batch in batches:
        out: dict[str, list] = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "kept_sha256": [], "kept": []}
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
            words = words_of(text.as_py())
            stay = np.ones(len(words), bool)
            for r in ranges or ():
                stay[r["first"] : r["last"] + window - 1] = False
            left = b" ".join([w for w, s in zip(words, stay.tolist()) if s] if ranges else words)
            for name, value in (("n_words", len(words)), ("n_removed", int((~stay).sum())), ("kept_sha256", hex_sha256(left)), ("kept", left.decode("utf-8", "surrogatepass") if with_text else None)):
                out[name].append(value)
        yield out


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, first, last: windows starting at words first to last (exclusive) occur elsewhere too."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    key_schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])
    counts = WorkTables(spark, "repeats").write(
        docs.mapInArrow(lambda b: by_batch(_minimisers(b, window), key_schema), "key bigint, n bigint")
        .groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = np.sort(np.array([r.key for r in counts.where(F.col("n") > max(1000, total * COMMON_SHARE)).select("key").collect()], np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast((mark_table(counts), common))
    packed_schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()), ("size", pa.int32()), ("words", pa.binary()), ("known", pa.bool_())])
    packed = docs.mapInArrow(lambda b: by_batch(_packed(b, window, *shared.value), packed_schema),
                             "key bigint, doc_id bigint, first int, size int, words binary, known boolean")
    range_schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
    return packed.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda b: by_batch(_judge(b, window), range_schema), "doc_id bigint, first int, last int")


def remove_repeats(docs: DataFrame, window: int = 35, with_text: bool = False) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    A window counts as repeated if its words, unchanged, also start anywhere
    else, in the same document included; all windows are judged on the input.
    Words are runs of characters other than ASCII white space.  Returns one
    row per document: doc_id, n_words, n_removed, kept_sha256 of the words
    left, joined by single spaces, and that text as ``kept`` on request.  Null
    and empty texts have no words; documents shorter than a window stay whole;
    other columns of ``docs`` are ignored.  doc_id must be unique.
    """
    if window < GROUP:
        raise ValueError(f"a window needs at least {GROUP} words")
    ranges = (repeated_ranges(docs, window).groupBy("doc_id")
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())])
    out = docs.select("doc_id", "text").join(ranges, "doc_id", "left").mapInArrow(
        lambda b: by_batch(_keep(b, window, with_text), schema),
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")
    return out if with_text else out.drop("kept")
