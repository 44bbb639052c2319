"""Words, hashes and windows of texts, as numpy arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Odd multipliers that combine the hashes of neighbouring words.
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Undoes a multiplication by STEP.
INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))
#: Bytes of texts that are worked on at a time, at least one text, where results for all of them are held.
PART_BYTES = 2 << 20


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words; the whole sequence as one if it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        out = out * STEP + hashes[k : len(hashes) - size + 1 + k]
    out ^= out >> np.uint64(31)
    return out * MIX


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def contained(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among sorted ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def hex_sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def text_parts(batches: Iterator[pa.RecordBatch], size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in parts that hold at most ``size`` bytes in their column ``text``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(ends, size + (ends[a - 1] if a else 0), "right")))
            yield batch.slice(a, b - a)
            a = b


def by_batch(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches from dictionaries of columns, without the empty ones."""
    for columns in rows:
        arrays = [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in schema]
        batch = pa.RecordBatch.from_arrays(arrays, schema=schema)
        if batch.num_rows:
            yield batch
