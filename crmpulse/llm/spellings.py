"""Spelling variants: words of a corpus that differ from each other by one character.

Two words one edit apart agree on the first or on the last half of the shorter
one.  Every word therefore meets only words of like length that share such a
half, read forwards or backwards.  There the words lie in sorted order, and each
word is compared with the list by dynamic programming: the rows of the edit
matrix, three cells wide, stay valid for the prefix that the next word shares
with the last, and once a prefix is more than one edit away, all words that
start with it are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmpulse.llm.words import by_batch
from crmpulse.session import WorkTables

#: Lists of words with a common half are split beyond this length.
LIST_WORDS = 2_000
#: Runs of letters A-Z and U+00C0 to U+00FF, in Latin-1 after lower-casing A-Z.
LETTERS = re.compile(rb"[a-z\xc0-\xff]+")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Words of every batch with their counts."""
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch.column("text"):
            # bytes.lower changes A-Z only, and a character outside Latin-1 becomes a question mark.
            counts.update(LETTERS.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
        yield {"word": [word.decode("latin-1") for word in counts], "n": list(counts.values())}


def vocabulary(docs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """word and n, its occurrences, of all words with enough ``letters`` that occur often enough.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased.  Null and empty texts have no words; columns other than text
    are ignored.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
    found = docs.select("text").mapInArrow(lambda b: by_batch(_count(b), schema), "word string, n long")
    return found.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def one_edit_away(word: str, words: list[str], shared: int) -> list[int]:
    """Places of the words in a sorted list that one edit turns into ``word``; all share its first ``shared`` characters.

    Row i of the edit matrix holds the distances of a listed word's first i
    characters to the first i - 1, i and i + 1 of ``word``.
    """
    far, size = 2, len(word)
    rows = [(1, 0, 1)] * (shared + 1)
    found, last, at = [], "", 0
    while at < len(words):
        listed = words[at]
        depth = shared
        reach = min(len(rows) - 1, len(listed))
        while depth < reach and listed[depth] == last[depth]:
            depth += 1
        del rows[depth + 1 :]
        below, same, above = rows[depth]
        dead = False
        for i in range(depth, len(listed)):
            c = listed[i]
            shorter = min(below + (i < 1 or i > size or word[i - 1] != c), same + 1)
            equal = min(same + (i >= size or word[i] != c), shorter + 1, above + 1)
            longer = min(above + (i + 1 >= size or word[i + 1] != c), equal + 1)
            below, same, above = shorter, equal, longer
            if min(below, same, above) >= far:
                # No word with this prefix can be near: go on behind the last of them.
                at = bisect_left(words, listed[:i] + chr(ord(c) + 1), at + 1)
                dead = True
                break
            rows.append((below, same, above))
        last = listed
        if dead:
            continue
        gap = size - len(listed)
        if -1 <= gap <= 1 and (below, same, above)[gap + 1] == 1:
            found.append(at)
        at += 1
    return found


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Near words of each other from lists sorted by key and part, whose own words come before further queries."""
    group, words, counts, waiting = None, [], [], []
    out: dict[str, list] = {"word": [], "near": [], "near_n": []}

    def ask(word: str, n: int) -> None:
        backwards, size = group[0][0] == "<", int(group[0][1:].split(":", 1)[0])
        half = size // 2
        for at in one_edit_away(word, words, half):
            near = words[at]
            if backwards and near[-half:] == word[-half:]:
                continue  # Also found by the half they start with.
            a, b = (word[::-1], near[::-1]) if backwards else (word, near)
            out["word"].append(a), out["near"].append(b), out["near_n"].append(counts[at])
            if len(near) > size:
                out["word"].append(b), out["near"].append(a), out["near_n"].append(n)

    def answer() -> None:
        for word, n in waiting:
            ask(word, n)
        waiting.clear()

    for batch in batches:
        for key, part, listed, word, n in zip(*(batch.column(c).to_pylist() for c in ("key", "part", "listed", "word", "n"))):
            if (key, part) != group:
                answer()
                group, words, counts = (key, part), [], []
            if listed:
                words.append(word), counts.append(n)
                if len(word) == int(key[1:].split(":", 1)[0]):
                    waiting.append((word, n))
            else:
                answer()
                ask(word, n)
        yield out
        out = {name: [] for name in out}
    answer()
    yield out


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n: all ordered pairs of distinct words that are one edit apart, with the near word's n.

    ``words`` has word and n.  A list of words that share a half is split
    into parts of bounded length, and every word of the list visits all parts.
    """
    def keyed(word: Column, mark: str, shorter: int) -> Column:
        size = F.length("word") - shorter
        half = F.substring(word, F.lit(1), F.floor(size / 2).cast("int"))
        return F.struct(F.concat(F.lit(mark), size, F.lit(":"), half).alias("key"), word.alias("word"), F.lit(shorter == 0).alias("asks"))

    backwards = F.reverse("word")
    lists = words.select("n", F.inline(F.array(*[keyed(w, m, s) for w, m in ((F.col("word"), ">"), (backwards, "<")) for s in (0, 1)])))
    long = lists.groupBy("key").count().where(F.col("count") > LIST_WORDS).select("key", F.ceil(F.col("count") / LIST_WORDS).cast("int").alias("parts"))
    dealt = (lists.join(long, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("listed", F.col("part") == F.pmod(F.xxhash64("word"), F.col("parts"))).where("listed OR asks"))
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    return (dealt.select("key", "part", "listed", "word", "n").repartition("key", "part")
            .sortWithinPartitions("key", "part", F.desc("listed"), "word")
            .mapInArrow(lambda b: by_batch(_pairs(b), schema), "word string, near string, near_n long"))


def group_spellings(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Assign every word of a vocabulary (word, n) to the usual spelling that it is a variant of.

    A word's form is the most frequent word one edit away, the first in
    code-point order among equals, if it occurs at least ``ratio`` times as
    often; else null.  Its root is the last word reached by following forms.
    Returns word, form, root, n, n_near (words one edit away) and form_n.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants, so ratio is 2 at least")
    work = WorkTables(words.sparkSession, "spellings")
    words = work.write(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rest"), F.col("near").alias("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.rest") >= ratio * F.col("n")
    judged = work.write(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rest")).alias("form_n")))
    # Every pass doubles the distance that links reach; counts at least double along them, so few are needed.
    links = work.write(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            break
        links = work.write(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return judged.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
