"""Byte-pair encoding with a published vocabulary, and decoding.

The vocabulary file describes a tokenizer that normalises to NFC, squeezes
white space, lower-cases, splits into words and merges symbols inside them,
the last symbol of a word carrying an end mark.
"""

from __future__ import annotations

import heapq
import json
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crmpulse.llm.words import by_batch, hex_sha256, text_parts

#: White space as Unicode defines it; str.split() would also cut at four control characters.
SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
OTHER_SPACE = regex.compile(r"[\x1c-\x1f]")
#: Chunks in either part of what a worker remembers, to bound its memory.
REMEMBERED = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Encoder(dict):
    """Maps a chunk of text without white space to its ids, packed as little-endian 32-bit integers.

    The mapping is filled on demand, so a chunk that comes up again and again
    is encoded once.  A full mapping becomes ``older``, from where chunks that
    are met again come back; the others go when it is full the next time.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): r for r, m in enumerate(spec["model"]["merges"])}
        self.texts = [""] * (max([*self.ids.values(), *special.values()]) + 1)
        for text, i in [*self.ids.items(), *special.items()]:
            self.texts[i] = text
        self.special = {text: struct.pack("<I", i) for text, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.older: dict[str, bytes] = {}

    def merge(self, word: str) -> list[str]:
        """Merge the symbols of one word, lowest rank first and leftmost among equals.

        The symbols form a doubly linked list.  A priority queue holds the
        mergeable neighbours; an entry is stale, and skipped, if a merge has
        since changed one of its two symbols.
        """
        parts = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        parts[-1] += self.end
        n, ranks = len(parts), self.ranks
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [(ranks[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or parts[i] != pair[0] or parts[j] != pair[1]:
                continue
            parts[i], parts[j] = pair[0] + pair[1], ""
            after[i] = k = after[j]
            after[j] = -1
            if k >= 0:
                before[k] = i
                if (new := (parts[i], parts[k])) in ranks:
                    heapq.heappush(queue, (ranks[new], i, new))
            if (h := before[i]) >= 0 and (new := (parts[h], parts[i])) in ranks:
                heapq.heappush(queue, (ranks[new], h, new))
        return [p for p in parts if p]

    def __missing__(self, chunk: str) -> bytes:
        if (packed := self.older.get(chunk)) is None:
            words = self.pattern.findall(chunk)
            if words == [chunk]:
                ids = [self.ids[p] for p in self.merge(chunk) if p in self.ids]
                packed = struct.pack(f"<{len(ids)}I", *ids)
            else:
                packed = b"".join(map(self.__getitem__, words))
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[chunk] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        # Lower-casing letter by letter never gives the sigma that only ends words.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = SPACE.split(text) if OTHER_SPACE.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; strings of special tokens become these tokens; null is empty."""
        if not text:
            return b""
        if "<|" not in text:
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.special_pattern.split(text) if part)

    def decode(self, packed: bytes) -> str:
        """The vocabulary's strings of packed ids, joined by blanks as the format has no decoder of its own."""
        return " ".join(map(self.texts.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_ENCODERS: dict[int, Encoder] = {}


def encoder_of(description: str) -> Encoder:
    """One encoder in each worker process, with what it remembers."""
    key = hash(description)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(description)
    return _ENCODERS[key]


def _encoded(batches: Iterator[pa.RecordBatch], encoder: Encoder, with_ids: bool) -> Iterator[dict]:
    for batch in text_parts(batches):
        packed = [encoder.encode(text.as_py()) for text in batch.column("text")]
        yield {
            "doc_id": batch.column("doc_id"), "n_tokens": [len(p) // 4 for p in packed],
            "ids_sha256": list(map(hex_sha256, packed)),
            "decoded_sha256": [hex_sha256(encoder.decode(p).encode("utf-8", "surrogatepass")) for p in packed],
        } | ({"ids": [np.frombuffer(p, "<i4") for p in packed]} if with_ids else {})


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode it again and digest both.

    ``vocabulary`` is a file that the calling process can read; its content
    (a few megabytes, whatever the documents) goes to the executors.  Returns
    doc_id, n_tokens, ids_sha256 and decoded_sha256, and the ``ids``
    themselves on request.  A null or empty text has no tokens; other columns
    of ``docs`` are ignored; repeated rows are encoded each.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = [("doc_id", docs.schema["doc_id"].dataType.simpleString(), pa.int64()), ("n_tokens", "bigint", pa.int64()),
              ("ids_sha256", "string", pa.string()), ("decoded_sha256", "string", pa.string())]
    fields += [("ids", "array<int>", pa.list_(pa.int32()))] * with_ids

    schema = pa.schema([(name, kind) for name, _, kind in fields])
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: by_batch(_encoded(batches, encoder_of(shared.value), with_ids), schema), ", ".join(f"{name} {kind}" for name, kind, _ in fields))
