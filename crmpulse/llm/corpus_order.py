"""Removal of byte strings that an earlier document of the corpus holds already.

Equal strings are found in suffix order, which prefix-free parsing makes cheap
on repetitive text.  A rolling hash picks triggers in every text: the smallest
hash within reach of a string's start ends a phrase there, so that every string
of the searched length of the searched length holds a trigger, and equal strings the same one.  What
matters about a text around a trigger is the phrase before it and the text that
follows.  Equal surroundings, as copies have them by the thousand, are first
settled by their hashes alone: only the first document that holds them can hold
anything new, and only if its trigger has other surroundings too, as it has at
the edges of copies.

Phrases and followers of these travel to the bucket of their trigger.  Sorting the
phrases from their ends gives the suffix order of the dictionary, sorting the
followers gives that of the parse.  A string that starts in a phrase is a suffix
of the phrase and a prefix of what follows, so its place in the order of the whole
corpus is a pair of ranks, and no string is ever written out or sorted itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.llm.marks import marked, marks_of
from crmpulse.llm.words import INVERSE, MIX, STEP, by_batch, hex_sha256, runs_of, text_parts

#: Bytes under the rolling hash; a searched string must be longer.
GRAM = 16
#: Bytes of whole texts that are parsed at a time, at least one text.
BLOCK_BYTES = 1 << 18
#: Hashes are counted by their first 40 bits, in two to the power of RANGE_BITS ranges.
KEY_BITS, RANGE_BITS = 40, 10
#: Tables of marks have two to these powers of bits: 32 MB for repeated hashes, 8 MB for common ones.
REPEATED_BITS, COMMON_BITS = 28, 26
#: Hashes that more texts have are common, which bounds the buckets.  On very large
#: corpora the limit rises, so that the marks of common hashes stay sparse.
COMMON_TEXTS, MOST_COMMON = 1_000, 1 << 24
#: Surroundings in a bucket on average; those of one bucket are sorted together.
BUCKET_TEXTS = 1 << 16
#: Bytes of whole texts among which equal surroundings are sent once.
BATCH_BYTES = 48 << 20
#: Copies that are compared byte by byte at a time.
COMPARED = 1 << 14
LAST = np.uint64(np.iinfo(np.uint64).max)


def blocks_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts of a batch in blocks: their doc_ids, all bytes one text after the other, and where texts start and the last ends."""
    text = pc.fill_null(batch.column("text"), "").cast(pa.binary()).cast(pa.large_binary())
    ids = batch.column("doc_id").to_numpy()
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(ids):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + BLOCK_BYTES, "right")) - 1)
        yield ids[a:b], data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        a = b


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive bytes, put together from hashes of powers of two."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    part, width, factor = data.astype(np.uint64) + np.uint64(1), 1, int(STEP)
    total, covered = None, 0
    while True:
        if size & width:
            total = part if total is None else total[: len(data) - covered - width + 1] * np.uint64(factor) + part[covered : len(data) - width + 1]
            covered += width
        if covered == size:
            break
        part = part[:-width] * np.uint64(factor) + part[width:]
        width, factor = width * 2, factor * factor % (1 << 64)
    total = total ^ (total >> np.uint64(32))
    return total * MIX


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbours the place of the smallest, the first among equals."""
    places, reach = np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = slice(None, len(values) - step), slice(step, None)
        later = values[right] < values[left]
        values, places = np.where(later, values[right], values[left]), np.where(later, places[right], places[left])
        reach += step
    return places


def strings_of(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of all strings of ``length`` bytes within one text."""
    inside = np.zeros(max(0, len(data) - length + 1), bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        inside[a : max(a, b - length + 1)] = True
    return np.flatnonzero(inside)


def pack(*columns: np.ndarray | bytes) -> tuple[bytes, int]:
    """Columns as one compressed string, and its size before compression.

    Numbers are stored by significance, all first bytes, then all second ones:
    the upper bytes of small numbers then take almost no room.
    """
    data = b"".join(c if isinstance(c, bytes) else c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
    return pa.compress(data, codec="zstd", asbytes=True), len(data)


def unpack(packed: bytes, size: int, *columns: tuple[type, int]) -> list[np.ndarray]:
    """Columns from a packed string, given their types and lengths; one more holds the bytes left."""
    data, at, out = np.frombuffer(pa.decompress(packed, size, codec="zstd", asbytes=True), np.uint8), 0, []
    for kind, length in columns:
        width = np.dtype(kind).itemsize
        out.append(np.ascontiguousarray(data[at : at + length * width].reshape(width, length).T).view(kind).reshape(length))
        at += length * width
    return [*out, data[at:]]


def _triggers(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[dict]:
    """Hashes at triggers, with the number of texts that have each, sorted and packed by range."""
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for _, data, bounds in blocks_of(batch):
            starts = strings_of(data, bounds, length)
            if len(starts):
                grams = rolling_hashes(data, GRAM)
                at = first_smallest(grams, length - GRAM + 1)[starts]
                at = at[np.diff(at, prepend=-1) != 0]
                owner = np.searchsorted(bounds, at, "right")
                keys = grams[at]
                order = np.lexsort((owner, keys))
                keys, owner = keys[order], owner[order]
                found.append(keys[(np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(owner, prepend=-1) != 0)])
        keys, counts = np.unique(np.concatenate(found) >> np.uint64(64 - KEY_BITS), return_counts=True)
        part, low = (keys >> np.uint64(KEY_BITS - RANGE_BITS)).astype(np.int32), keys.astype(np.uint32) & np.uint32((1 << (KEY_BITS - RANGE_BITS)) - 1)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        packed = [(int(part[a]), b - a, *pack(np.diff(low[a:b], prepend=np.uint32(0)), counts[a:b].astype(np.int32))) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        if packed:
            yield dict(zip(("part", "keys", "packed", "size"), zip(*packed)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """For every range, how many texts have its repeated hashes, and the marks of these and of common ones."""
    for part, rows in by_group(batches, ("part", "keys", "packed", "size")):
        keys, counts = [], []
        for n, packed, size in rows:
            gaps, times, _ = unpack(packed, size, (np.uint32, n), (np.int32, n))
            keys.append(np.cumsum(gaps, dtype=np.uint32)), counts.append(times)
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[first], np.add.reduceat(counts[order], first, dtype=np.int64)
        total = int(counts[counts > 1].sum())
        common = counts > max(COMMON_TEXTS, (total << RANGE_BITS) // MOST_COMMON)
        marks = (marks_of(keys[some] >> np.uint32(KEY_BITS - bits), bits - RANGE_BITS).tobytes() for some, bits in ((counts > 1, REPEATED_BITS), (common, COMMON_BITS)))
        yield dict(zip(("part", "total", "repeated", "common"), ([part], [total], *([m] for m in marks))))


def by_group(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Rows sorted by the first of some columns: its values, each with the other columns of its rows."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    for value, group in groupby(rows, itemgetter(0)):
        yield value, (row[1:] for row in group)


def _text_hashes(data: np.ndarray, first: np.ndarray, size: np.ndarray, trigger: np.ndarray) -> np.ndarray:
    """A hash of every stretch of ``data`` and of its trigger's place, from running sums of bytes times powers."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * np.cumprod(np.full(len(data), STEP, np.uint64)), out=sums[1:])
    hashes = (sums[first + size] - sums[first]) * np.cumprod(np.full(len(data), INVERSE, np.uint64))[first]
    return ((hashes ^ (hashes >> np.uint64(32))) * MIX + trigger.astype(np.uint64)) * STEP + size.astype(np.uint64)


def _classes(flat: np.ndarray, hashes: np.ndarray, trigger: np.ndarray, size: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One of each kind of equal surroundings, and the kind of all.

    Those with equal hashes are compared byte by byte; one that differs from
    the first of its hash is a kind of its own.
    """
    _, leader, which = np.unique(hashes, return_index=True, return_inverse=True)
    first = leader[which]
    same = (trigger == trigger[first]) & (size == size[first])
    rows = np.lib.stride_tricks.sliding_window_view(flat, int(size.max()))
    copies = np.flatnonzero(same & (first != np.arange(len(first))))
    for some in np.split(copies, range(COMPARED, len(copies), COMPARED)):
        differ = rows[place[some]] != rows[place[first[some]]]
        same[some] = ~(differ & (np.arange(differ.shape[1]) < size[some, None])).any(1)
    other = np.flatnonzero(~same)
    which[other] = len(leader) + np.arange(len(other))
    leader = np.append(leader, other)
    # In the order of the texts neighbours overlap, which makes them compress well.
    order = np.argsort(leader)
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    return leader[order], moved[which]


def _stretches(doc: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[int, bytes, int]:
    """Places of documents in the order of their texts, packed; those that lie next to each other are one."""
    begins = (doc[1:] != doc[:-1]) | (first[1:] != stop[:-1])
    begin, end = np.flatnonzero(np.append(True, begins)[: len(doc)]), np.flatnonzero(np.append(begins, True)[: len(doc)])
    return len(begin), *pack(doc[begin], first[begin].astype(np.int32), stop[end].astype(np.int32))


def _parse(batches: Iterator[pa.RecordBatch], length: int, marks: np.ndarray, common: np.ndarray, buckets: int) -> Iterator[dict]:
    """Hashes and places of the surroundings of triggers that several texts have, packed by bucket.

    Further documents of a batch with the same surroundings have nothing new
    there; such stretches are sent as documents and places, with ``texts`` zero.
    """
    for batch in text_parts(batches, BATCH_BYTES):
        parts = []
        for ids, data, bounds in blocks_of(batch):
            starts = strings_of(data, bounds, length)
            if not len(starts):
                continue
            grams = rolling_hashes(data, GRAM)
            trigger = first_smallest(grams, length - GRAM + 1)[starts]
            key = grams[trigger]
            go = marked(key, marks)
            shared = marked(key, common)
            if shared.any():
                # Very common hashes give way to the next ones; strings with no other are their own trigger.
                rare = np.where(marked(grams, common), LAST, grams >> np.uint64(1))
                other = first_smallest(rare, length - GRAM + 1)[starts]
                alone = rare[other] == LAST
                other = np.where(alone, starts, other)
                other_key = np.where(alone, rolling_hashes(data, length)[starts], rare[other])
                trigger, key = np.where(shared, other, trigger), np.where(shared, other_key, key)
            edge = np.flatnonzero((np.diff(trigger, prepend=-1) != 0) | (np.diff(key, prepend=~key[:1]) != 0))
            ends = np.append(edge[1:], len(starts))
            sent = go[edge]
            first, stop, trigger, key = starts[edge][sent], starts[ends - 1][sent] + 1, trigger[edge][sent], key[edge][sent]
            owner = np.searchsorted(bounds, first, "right") - 1
            size = stop + length - 1 - first
            parts.append((_text_hashes(data, first, size, trigger - first), key, ids[owner], first - bounds[owner], stop - bounds[owner], trigger - first))
        if not sum(len(p[0]) for p in parts):
            continue
        hashes, keys, doc, first, stop, trigger = map(np.concatenate, zip(*parts))
        del parts
        order = np.argsort(hashes, kind="stable")
        kinds = np.flatnonzero(np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(keys[order]) != 0)))
        least = np.minimum.reduceat(doc[order], kinds)
        later = np.empty(len(doc), bool)
        later[order] = doc[order] > np.repeat(least, np.diff(np.append(kinds, len(doc))))
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        packed = [(int(bucket[0]), 0, *_stretches(doc[later], first[later], stop[later]))]
        rest = np.flatnonzero(~later)
        rest = rest[np.argsort(bucket[rest], kind="stable")]
        bucket = bucket[rest]
        columns = ((keys[rest] // np.uint64(buckets)).astype(np.uint32), hashes[rest], doc[rest], first[rest].astype(np.int32), (stop - first)[rest].astype(np.int32), trigger[rest].astype(np.int32))
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            packed.append((int(bucket[a]), b - a, 0, *pack(*(c[a:b] for c in columns))))
        yield dict(zip(("bucket", "texts", "places", "packed", "size"), zip(*packed)))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Places of surroundings that a smaller document has too, and of those whose text must be compared.

    The former have ``at`` -1.  The latter are the first of their kind, at a
    trigger with other kinds; ``at`` is the trigger's place in them.  Kinds are
    told apart by 64 bits of their own hash besides those of the trigger's.
    """
    for _, rows in by_group(batches, ("bucket", "texts", "places", "packed", "size")):
        parts = []
        for texts, places, packed, size in rows:
            if texts:
                parts.append(unpack(packed, size, *((kind, texts) for kind in (np.uint32, np.uint64, np.int64, np.int32, np.int32, np.int32)))[:-1])
            else:
                doc, first, last, _ = unpack(packed, size, (np.int64, places), (np.int32, places), (np.int32, places))
                yield {"doc_id": doc, "first": first, "last": last, "at": np.full(places, -1, np.int32)}
        if not parts:
            continue
        keys, hashes, doc, first, width, at = map(np.concatenate, zip(*parts))
        order = np.lexsort((hashes, keys))
        keys, hashes, doc, first, width, at = (c[order] for c in (keys, hashes, doc, first, width, at))
        new_key = np.append(True, keys[1:] != keys[:-1])
        new_kind = new_key | np.append(True, hashes[1:] != hashes[:-1])
        kind, key = np.cumsum(new_kind) - 1, np.cumsum(new_key) - 1
        later = doc > np.minimum.reduceat(doc, np.flatnonzero(new_kind))[kind]
        sent = later | (np.bincount(key, new_kind)[key] > 1)
        yield {"doc_id": doc[sent], "first": first[sent], "last": (first + width)[sent], "at": np.where(later, np.int32(-1), at)[sent]}


def _surroundings(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[dict]:
    """Surroundings whose text must be compared, packed by bucket.

    Equal ones are sent once for a batch, under its first document: doc_id,
    the trigger's place in them, their size, how often the document holds them
    and at which places.  Stretches of further documents are sent as by ``_parse``.
    """
    for batch in text_parts(batches, BATCH_BYTES):
        parts, texts, offset, row = [], [], 0, 0
        found = batch.column("found")
        rows = np.repeat(np.arange(len(found)), pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False))
        places = [found.flatten().field(n).to_numpy() for n in ("first", "last", "at")]
        compared = places[2] >= 0
        rows, places = rows[compared], [p[compared] for p in places]
        for ids, data, bounds in blocks_of(batch):
            some = slice(*np.searchsorted(rows, (row, row + len(ids))))
            owner, (first, stop, trigger) = rows[some] - row, (p[some] for p in places)
            row += len(ids)
            size = stop - first + np.int32(length - 1)
            inside = first + size <= np.diff(bounds)[owner]
            if inside.any():
                owner, first, stop, trigger, size = (c[inside] for c in (owner, first, stop, trigger, size))
                place = bounds[owner] + first
                parts.append((_text_hashes(data, place, size, trigger), ids[owner], first, stop, trigger, size, place + offset))
                texts.append(data)
                offset += len(data)
        if not parts:
            continue
        hashes, doc, first, stop, trigger, size, place = map(np.concatenate, zip(*parts))
        flat = np.concatenate((*texts, np.zeros(2 * length, np.uint8)))
        del parts, texts
        leader, which = _classes(flat, hashes, trigger, size, place)
        trigger, size, place = trigger[leader], size[leader], place[leader]
        grams = np.lib.stride_tricks.sliding_window_view(flat, GRAM)[place + trigger].view(np.uint64)
        bucket = (((grams[:, 0] * STEP + grams[:, 1]) * MIX >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, trigger, size, place = bucket[order], trigger[order], size[order], place[order]
        moved = np.empty(len(order), np.int64)
        moved[order] = np.arange(len(order))
        which = moved[which]
        least = np.full(len(order), np.iinfo(np.int64).max)
        np.minimum.at(least, which, doc)
        later = doc > least[which]
        packed = [(int(bucket[0]), 0, *_stretches(doc[later], first[later], stop[later]))]
        held = np.argsort(which[~later], kind="stable")
        firsts = first[~later][held].astype(np.int32)
        times = np.bincount(which, ~later, len(order)).astype(np.int32)
        values = np.concatenate(([0], np.cumsum(times)))
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            around = b"".join([flat[p : p + n] for p, n in zip(place[a:b].tolist(), size[a:b].tolist())])
            packed.append((int(bucket[a]), b - a, int(values[b] - values[a]),
                           *pack(least[a:b], trigger[a:b], size[a:b], times[a:b], firsts[values[a] : values[b]], around)))
        yield dict(zip(("bucket", "texts", "places", "packed", "size"), zip(*packed)))


def _sorted_rows(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte strings read from ``starts`` forwards or backwards, and the prefix that each shares with the one before."""
    width = -(-width // 8) * 8
    place = starts[:, None] + step * np.arange(width)
    rows = np.where(np.arange(width) < lengths[:, None], flat[np.clip(place, 0, len(flat) - 1)], 0).astype(np.uint8)
    order = np.lexsort(rows.view(">u8").T[::-1])
    differ = rows[order[1:]] != rows[order[:-1]]
    return order, np.where(differ.any(1), differ.argmax(1), width)


def earlier_strings(flat: np.ndarray, bounds: np.ndarray, at: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For every surroundings, which lie in ``flat`` between ``bounds``, and every start in them, whether a smaller document has the string too."""
    n, starts = len(docs), np.diff(bounds) - length + 1
    trigger = bounds[:-1] + at
    phrases, shared_phrase = _sorted_rows(flat, trigger - 1, at, -1, length)
    followers, shared_follower = _sorted_rows(flat, trigger, bounds[1:] - trigger, 1, length)
    flags = np.zeros((n, int(starts.max()) + 1), bool)
    phrase, follower = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for before in range(int(at.max()) + 1):
        rows = np.flatnonzero((before <= at) & (before > at - starts))
        if len(rows) < 2:
            continue
        # Ranks, the same for rows whose phrases end, and followers start, with the same bytes.
        phrase[phrases[1:]] = np.cumsum(shared_phrase < before)
        follower[followers[1:]] = np.cumsum(shared_follower < length - before)
        phrase[phrases[0]] = follower[followers[0]] = 0
        rank = phrase[rows] * n + follower[rows]
        order = np.argsort(rank, kind="stable")
        first = np.flatnonzero(np.diff(rank[order], prepend=-1) != 0)
        least = np.minimum.reduceat(docs[rows][order], first)
        flags[rows[order], at[rows][order] - before] = np.repeat(least, np.diff(np.append(first, len(rows)))) < docs[rows][order]
    return flags


def _judge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[dict]:
    """Places of each document, first to last (exclusive), where strings start that smaller documents have."""
    for _, rows in by_group(batches, ("bucket", "texts", "places", "packed", "size")):
        parts = []
        for texts, places, packed, size in rows:
            if texts:
                parts.append(unpack(packed, size, (np.int64, texts), (np.int32, texts), (np.int32, texts), (np.int32, texts), (np.int32, places)))
            else:
                doc, first, last, _ = unpack(packed, size, (np.int64, places), (np.int32, places), (np.int32, places))
                yield {"doc_id": doc, "first": first, "last": last, "at": np.full(places, -1, np.int32)}
        if not parts:
            continue
        docs, at, sizes, times, firsts, flat = map(np.concatenate, zip(*parts))
        flags = earlier_strings(flat, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), at.astype(np.int64), docs, length)
        width = flags.shape[1]
        begin, end = runs_of(flags.ravel())
        row = begin // width
        ends = np.cumsum(times, dtype=np.int64)
        times = times[row]
        base = firsts[np.repeat(ends[row] - np.cumsum(times), times) + np.arange(times.sum())]
        yield {"doc_id": np.repeat(docs[row], times), "first": base + np.repeat(begin - row * width, times), "last": base + np.repeat(end - row * width, times), "at": np.full(len(base), -1, np.int32)}


def _keep(batches: Iterator[pa.RecordBatch], length: int, with_text: bool) -> Iterator[dict]:
    for batch in batches:
        out: dict[str, list] = {"doc_id": batch.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
        for text, *places in zip(batch.column("text"), batch.column("found"), batch.column("places")):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            removed = spans = 0
            if any(p.is_valid for p in places):
                gone = np.zeros(len(data), bool)
                for found in (p.values for p in places if p.is_valid):
                    for a, b, at in zip(*(found.field(n).to_pylist() for n in ("first", "last", "at"))):
                        if at < 0:
                            gone[a : b + length - 1] = True
                removed, spans = int(gone.sum()), len(runs_of(gone)[0])
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            for name, value in (("n_bytes", len(data) + removed), ("n_removed", removed), ("n_spans", spans), ("kept_sha256", hex_sha256(data)), ("kept", data if with_text else None)):
                out[name].append(value)
        yield out


def repeated_triggers(docs: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many texts have repeated triggers, each counted, and the marks of these and of common ones."""
    schema = pa.schema([("part", pa.int32()), ("keys", pa.int32()), ("packed", pa.binary()), ("size", pa.int32())])
    ranges = pa.schema([("part", pa.int32()), ("total", pa.int64()), ("repeated", pa.binary()), ("common", pa.binary())])
    counted = (docs.mapInArrow(lambda b: by_batch(_triggers(b, length), schema), "part int, keys int, packed binary, size int")
               .repartition("part").sortWithinPartitions("part")
               .mapInArrow(lambda b: by_batch(_counted(b), ranges), "part int, total long, repeated binary, common binary"))
    total, repeated, common = 0, *(np.zeros((1 << RANGE_BITS, 1 << (bits - RANGE_BITS - 3)), np.uint8) for bits in (REPEATED_BITS, COMMON_BITS))
    for part, n, *marks in zip(*counted.toArrow().to_pydict().values()):
        total += n
        repeated[part], common[part] = (np.frombuffer(m, np.uint8) for m in marks)
    return total, repeated.ravel(), common.ravel()


def remove_earlier_text(docs: DataFrame, length: int = 50, with_text: bool = False) -> DataFrame:
    """Remove every byte that is part of a string of ``length`` bytes which also starts in a document with a smaller doc_id.

    Texts are compared as UTF-8 bytes, as they are in the input; strings never
    span documents.  Returns one row per document: doc_id, n_bytes, n_removed,
    n_spans (stretches removed), kept_sha256 of the bytes left, and these as
    ``kept`` (binary, as a cut may split a character) on request.  Null texts
    are empty; documents shorter than ``length`` stay whole; other columns of
    ``docs`` are ignored.  doc_id must be unique.
    """
    if length <= GRAM:
        raise ValueError(f"strings must be longer than {GRAM} bytes")
    docs = docs.select("doc_id", "text")
    total, *marks = repeated_triggers(docs, length)
    shared, buckets = docs.sparkSession.sparkContext.broadcast(marks), total // BUCKET_TEXTS + 1
    sent = pa.schema([("bucket", pa.int64()), ("texts", pa.int32()), ("places", pa.int32()), ("packed", pa.binary()), ("size", pa.int32())])
    sent_columns = "bucket long, texts int, places int, packed binary, size int"
    place = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("at", pa.int32())])

    def by_document(packed: DataFrame, judge: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], name: str) -> DataFrame:
        return (packed.repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(lambda b: by_batch(judge(b), place), "doc_id long, first int, last int, at int")
                .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "at")).alias(name)))

    # Both uses of these rows share their exchanges, so that texts are moved once.
    known = docs.join(by_document(docs.mapInArrow(lambda b: by_batch(_parse(b, length, *shared.value, buckets), sent), sent_columns), _settle, "found"), "doc_id", "left")
    places = by_document(known.mapInArrow(lambda b: by_batch(_surroundings(b, length, buckets), sent), sent_columns), lambda b: _judge(b, length), "places")
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])
    out = known.join(places, "doc_id", "left").mapInArrow(
        lambda b: by_batch(_keep(b, length, with_text), schema),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out if with_text else out.drop("kept")
