"""Language identification of texts that may mix languages.

A document is seen as a mixture: each of its letter groups (n-grams) comes
from one of the known languages, in unknown proportions.  Expectation
maximisation estimates the proportions from the groups' likelihoods.  Sets of
languages grow one at a time, from the single most likely one, as long as the
likelihood improves by more than a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmpulse.llm.words import by_batch

#: Hash slots for groups of three and four bytes of letters and word borders.
SLOTS = 1 << 13
#: Labelled rows of each language that the model is fitted on, at most.
FITTED_ROWS = 4_000
#: Gain in log-likelihood that a further language must bring, per logarithm of the number of groups.
PENALTY = 2.0
ROUNDS = 12
LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters all count as word borders.
BORDERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def group_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text's n-grams and how often each occurs; none without letters."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(BORDERS).split()) + b" "
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    three = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    four = three[:-1] * np.uint32(0x27D4EB2F) + codes[3:] * np.uint32(0x165667B1)
    counts = np.bincount(np.concatenate((three, four)) >> np.uint32(19), minlength=SLOTS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(np.float64)


@dataclass
class LanguageModel:
    """Languages in ascending order, and for every slot its likelihood in each of them."""

    languages: list[str]
    likelihoods: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Proportions of the languages a text is written in, largest first; empty without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return {}
        slots, counts = group_counts(text)
        given = self.likelihoods[slots]
        total = counts.sum()
        single = counts @ np.log(given)
        chosen, shares, best = [int(single.argmax())], np.ones(1), single.max()
        rest = [i for i in np.argsort(-single, kind="stable").tolist() if i != chosen[0]]
        while rest:
            # The language that best explains the groups the chosen ones explain worst.
            known = given[:, chosen] @ shares
            gains = [(counts @ np.log(0.9 * known + 0.1 * given[:, i]), -i) for i in rest]
            extra = -max(gains)[1]
            tried, mixed = given[:, [*chosen, extra]], np.append(0.9 * shares, 0.1)
            for _ in range(ROUNDS):
                parts = tried * mixed
                mixed = (counts / parts.sum(1)) @ parts / total
            fit = counts @ np.log(tried @ mixed)
            if fit - best <= PENALTY * np.log(total):
                break
            chosen, shares, best = [*chosen, extra], mixed, fit
            rest.remove(extra)
        order = sorted(range(len(chosen)), key=lambda k: (-shares[k], self.languages[chosen[k]]))
        return {self.languages[chosen[k]]: float(min(1.0, shares[k])) for k in order}


def fit_languages(labelled: DataFrame, rows: int = FITTED_ROWS) -> LanguageModel:
    """Learn n-gram likelihoods from the text and lang of labelled documents.

    Uses at most ``rows`` rows of each language, chosen by a hash of doc_id,
    and counts their groups per language on the executors.  Rows without
    letters teach nothing.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= rows).select("doc_id", "lang").distinct()
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"])
    schema = pa.schema([("lang", pa.string()), ("slot", pa.int32()), ("n", pa.float64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                slots, counts = group_counts(text)
                sums.setdefault(lang, np.zeros(SLOTS))[slots] += counts
        for lang, counts in sums.items():
            slots = np.flatnonzero(counts)
            yield {"lang": [lang] * len(slots), "slot": slots, "n": counts[slots]}

    table = (sample.mapInArrow(lambda b: by_batch(counted(b), schema), "lang string, slot int, n double")
             .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((SLOTS, len(languages)), 0.5)
    column = [languages.index(x) for x in table.column("lang").to_pylist()]
    counts[table.column("slot").to_numpy(), np.array(column, np.int64)] += table.column("n").to_numpy()
    return LanguageModel(languages, counts / counts.sum(0))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and lang_shares to every document, judged by its whole text.

    lang_pred is the language with the largest proportion and score that
    proportion, from 0 to 1; lang_shares maps all languages found to theirs.
    Texts that are null or have no letter give ``und``, 0 and an empty map.
    Equal proportions go to the language that sorts first.  Columns of ``docs``
    with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, shares array<struct<lang: string, share: double>>")
    def judged(texts):
        import pandas as pd

        found = [list(shared.value.mixture(t).items()) for t in texts]
        return pd.DataFrame({"lang": [f[0][0] if f else "und" for f in found], "score": [f[0][1] if f else 0.0 for f in found],
                             "shares": [[{"lang": k, "share": v} for k, v in f] for f in found]})

    others = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_shares")]
    return (docs.select(*others, judged("text").alias("_judged"))
            .select(*others, F.col("_judged.lang").alias("lang_pred"), F.col("_judged.score").alias("score"),
                    F.map_from_entries("_judged.shares").alias("lang_shares")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of the fit, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and lang_shares of every document, by a model of those not held out."""
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_shares")
