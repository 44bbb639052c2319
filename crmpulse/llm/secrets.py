"""Credentials in texts: known forms, and strings too random to be anything else.

Known forms are found by pattern.  For the rest, every long run of letters and
digits is taken as a value in the narrowest encoding that fits, and a battery
of tests asks whether its characters look drawn at random: chi-squared tests of a
uniform alphabet, letter by letter and by groups that words use unevenly, a runs
test, and serial correlation.

P-values of random strings are spread evenly, those of words and names lie near
zero.  So the high ones tell how many random strings there are, and what exceeds
their even spread is ordinary.  Long strings give the tests more power than short
ones; for each class of lengths the limit is the lowest p-value that keeps ordinary
strings to a small share of those reported.

Everything is built from SQL functions and stays in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Name, pattern, shortest whole match, shortest second group; in the order that settles equal starts.
#: Runs of one kind of character may state their length in the pattern: no other match can begin inside them.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 0, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 20, 0),
    ("hex", r"[0-9a-f]{24,}", 24, 0),
)
#: Runs that are tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from narrow to wide: a pattern for whole strings, and the alphabet.
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[a-z0-9]+$", DIGITS + LOWER),
    ("^[A-Z0-9]+$", DIGITS + UPPER),
    ("^[A-Za-z0-9]+$", DIGITS + UPPER + LOWER),
    ("^[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"),
    ("^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"),
)
#: Letters that make up most of words and names.
FREQUENT = "acdeilmnoprstu"
#: Groups of characters: frequent and rare letters, small and capital, and all others.
GROUPED = LOWER + UPPER + DIGITS + "+/-_"
GROUPS = "".join("1" if c in FREQUENT else "2" if c in LOWER else "3" if c.lower() in FREQUENT else "4" if c in UPPER else "5" for c in GROUPED)
#: Share of ordinary strings among those reported as random.
FALSE_DISCOVERIES = 0.05
#: Tenths of the negative logarithm of a p-value.  Strings from this bin on (p below 0.01) are never
#: reported, and those before the second (p above a half) are taken as random.
LAST_BIN, SURE_BIN = 46, 7
#: Matches whose places are added up at a time.
BLOCK = 128
MASK = "[SECRET]"


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of start, end (exclusive, in code points) and the match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start: int, end: int, match: string>>")
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.struct(F.length(g).alias("gap"), m.alias("match")))

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["gap"]
        end = start + F.length(step["match"])
        return F.struct(end.alias("at"), F.concat(seen["out"], F.array(F.struct(start.alias("start"), end.alias("end"), step["match"].alias("match")))).alias("out"))

    def join(seen: Column, block: Column) -> Column:
        moved = F.transform(block["out"], lambda s: F.struct((s["start"] + seen["at"]).alias("start"), (s["end"] + seen["at"]).alias("end"), s["match"].alias("match")))
        return F.struct((seen["at"] + block["at"]).alias("at"), F.concat(seen["out"], F.array(moved)).alias("out"))

    # Places are first added up within blocks, so that no long array grows match by match.
    first = F.struct(F.lit(0).alias("at"), none.alias("out"))
    blocks = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), lambda i: F.aggregate(F.slice(steps, i, F.lit(BLOCK)), first, add))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start: int, end: int, match: string>>>").alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(blocks, empty, join, lambda s: F.flatten(s["out"]))).otherwise(none)


def known_form(text: Column, rank: int) -> Column:
    """Spans of one of FORMS as structs of start, rank, end and kind."""
    kind, pattern, whole, group = FORMS[rank]
    spans = located(text, pattern)
    if whole:
        spans = F.filter(spans, lambda s: F.length(s["match"]) >= whole)
    if group:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], pattern, 2)) >= group)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def upper_tail(z: str) -> str:
    """SQL for the probability that a standard normal value exceeds z >= 0, by the usual polynomial."""
    t = f"(1 / (1 + 0.2316419D * {z}))"
    series = f"{t} * (0.319381530D + {t} * (-0.356563782D + {t} * (1.781477937D + {t} * (-1.821255978D + {t} * 1.330274429D))))"
    return f"greatest(0.3989422804014327D * exp(-{z} * {z} / 2) * {series}, 1e-30D)"


#: SQL that takes each array of structs a step further.  Candidates with letters and digits, and their alphabets:
WITH_ALPHABET = f"""transform(filter(_runs, s -> s.match rlike '[0-9]' and s.match rlike '[A-Za-z]'),
    s -> struct(s.start, s.end, rtrim('=', s.match) as value, case {
        " ".join(f"when rtrim('=', s.match) rlike '{pattern}' then '{letters}'" for pattern, letters in ENCODINGS)} end as alphabet))"""
#: counts of characters, of those in the alphabet's upper half, of changes between halves, and places in the alphabet:
WITH_COUNTS = f"""transform(filter(_runs, s -> s.alphabet is not null), s -> struct(s.start, s.end,
    cast(length(s.value) as double) as n, cast(length(s.alphabet) as double) as k,
    aggregate(split(s.alphabet, ''), 0D, (sum, c) -> sum + power(length(s.value) - length(replace(s.value, c, '')), 2)) as squares,
    translate(s.value, '{GROUPED}', '{GROUPS}') as groups, translate(s.alphabet, '{GROUPED}', '{GROUPS}') as sizes,
    translate(s.value, s.alphabet, concat(repeat('0', length(s.alphabet) div 2), repeat('1', length(s.alphabet) div 2))) as halves,
    transform(split(s.value, ''), c -> cast(instr(s.alphabet, c) as double)) as places))"""
WITH_MEANS = """transform(_runs, s -> struct(s.start, s.end, s.n, s.k, s.squares,
    aggregate(array('1', '2', '3', '4', '5'), 0D, (sum, g) -> sum + coalesce(try_divide(
        power(s.n - length(replace(s.groups, g, '')) - s.n * (s.k - length(replace(s.sizes, g, ''))) / s.k, 2),
        s.n * (s.k - length(replace(s.sizes, g, ''))) / s.k), 0D)) as apart,
    cast(size(filter(array('1', '2', '3', '4', '5'), g -> contains(s.sizes, g))) - 1 as double) as free,
    cast(length(replace(s.halves, '0', '')) as double) as ones,
    (2 * s.n - length(replace(s.halves, '01', '')) - length(replace(s.halves, '10', ''))) / 2 as turns,
    aggregate(s.places, cast(array(0) as array<double>), (sum, y) -> array(sum[0] + y), sum -> transform(s.places, x -> x - sum[0] / s.n)) as centred))"""
#: standard normal scores of the chi-squared (by Wilson and Hilferty), runs and serial-correlation tests:
WITH_SCORES = """transform(_runs, s -> struct(s.start, s.end, s.n,
    (power((s.k / s.n * s.squares - s.n) / (s.k - 1), 1 / 3D) - 1 + 2 / (9 * (s.k - 1))) / sqrt(2 / (9 * (s.k - 1))) as uneven,
    (power(s.apart / s.free, 1 / 3D) - 1 + 2 / (9 * s.free)) / sqrt(2 / (9 * s.free)) as wordy,
    coalesce(try_divide(abs(s.turns - 2 * s.ones * (s.n - s.ones) / s.n),
        sqrt(greatest(0D, 2 * s.ones * (s.n - s.ones) / s.n * (2 * s.ones * (s.n - s.ones) / s.n - 1) / (s.n - 1)))), 12D) as runs,
    coalesce(try_divide(abs(aggregate(zip_with(s.centred, slice(s.centred, 2, size(s.centred)), (x, y) -> coalesce(x * y, 0D)), 0D, (sum, x) -> sum + x)),
        aggregate(s.centred, 0D, (sum, x) -> sum + x * x)) * sqrt(s.n), 12D) as serial))"""
#: the sum of the negative logarithms of their p-values, and Fisher's combination of the four as a bin.
WITH_LOGS = f"""transform(_runs, s -> struct(s.start, s.end, s.n, -ln(if(s.uneven >= 0, {upper_tail("abs(s.uneven)")}, 1 - {upper_tail("abs(s.uneven)")}))
    - ln(if(s.wordy >= 0, {upper_tail("abs(s.wordy)")}, 1 - {upper_tail("abs(s.wordy)")}))
    - ln(least(1D, 2 * {upper_tail("s.runs")})) - ln(least(1D, 2 * {upper_tail("s.serial")})) as x))"""
WITH_BIN = f"""transform(_runs, s -> struct(s.start, s.end, cast(floor(log2(s.n)) as int) as size_class,
    cast(least(floor(10 * (s.x - ln(1 + s.x + s.x * s.x / 2 + s.x * s.x * s.x / 6))), {LAST_BIN}) as int) as bin))"""


def with_tested_strings(docs: DataFrame) -> DataFrame:
    """Add ``_runs``: start, end, size_class (of doubling lengths) and bin of the p-value of every tested string."""
    docs = docs.withColumn("_runs", located(F.coalesce("text", F.lit("")), CANDIDATE))
    for step in (WITH_ALPHABET, WITH_COUNTS, WITH_MEANS, WITH_SCORES, WITH_LOGS, WITH_BIN):
        docs = docs.withColumn("_runs", F.expr(step))
    return docs


def ordinary_bins(docs: DataFrame) -> dict[int, int]:
    """For each length class, the first bin of p-values whose strings are not reported, found over all documents.

    Only counts per class and bin, a table of fixed size, leave the executors.
    """
    strings = with_tested_strings(docs.select("text")).select(F.inline("_runs"))
    counts = strings.groupBy("size_class", "bin").count()
    high = Window.partitionBy("size_class").orderBy("bin")
    sure = F.sum(F.when(F.col("bin") < SURE_BIN, F.col("count"))).over(Window.partitionBy("size_class")) / (1 - math.exp(-SURE_BIN / 10))
    reported = counts.where(F.col("bin") < LAST_BIN).withColumns({"random": F.coalesce(sure, F.lit(0.0)), "reported": F.sum("count").over(high)})
    # Counts that are small may exceed the even spread by chance, by two standard errors.
    ordinary = F.col("reported") - F.col("random") * (1 - F.exp(-(F.col("bin") + 1) / 10)) - 2 * F.sqrt("random")
    passing = reported.where(ordinary <= FALSE_DISCOVERIES * F.col("reported"))
    return {r.size_class: r.bin + 1 for r in passing.groupBy("size_class").agg(F.max("bin").alias("bin")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to every document: an array of start, rank, end and kind, ordered by start.

    Kinds are those of FORMS, and ``random`` for strings that pass the
    randomness tests and overlap none of them.  Offsets count code points of
    the whole text, ends are exclusive.  Null and empty texts have none.  A
    column of that name in ``docs`` is replaced.
    """
    limits = ordinary_bins(docs)
    text = F.coalesce("text", F.lit(""))
    table = F.create_map(*[F.lit(x) for pair in (limits or {-1: 0}).items() for x in pair])
    found = with_tested_strings(docs).withColumn("_known", F.array_sort(F.concat(*[known_form(text, i) for i in range(len(FORMS))])))
    random = F.filter("_runs", lambda s: (s["bin"] < F.coalesce(F.try_element_at(table, s["size_class"]), F.lit(0)))
                      & ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    random = F.transform(random, lambda s: F.struct(s["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), s["end"].alias("end"), F.lit("random").alias("kind")))
    return found.withColumn("secrets", F.array_sort(F.concat("_known", random))).drop("_known", "_runs")


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by a mask; overlapping ones share a mask, other texts stay as they are."""
    text = F.col("text")

    def add(seen: Column, s: Column) -> Column:
        piece = F.when(s["start"] >= seen["at"], F.concat(F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(MASK))).otherwise("")
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.concat(seen["out"], F.array(piece)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate("secrets", start, add, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    # Other columns travel in one, where their names can't clash.
    others = [c for c in docs.columns if c != "text"]
    found = find_secrets(docs.select("text", F.struct(F.lit(0).alias("_"), *others).alias("_others")))
    new_text = F.when(F.size("secrets") > 0, masked).otherwise(text).alias("text")
    return found.select(*[new_text if c == "text" else F.col("_others")[c].alias(c) for c in docs.columns])


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256 and spans of every document.

    base_sha256 digests the spans of known forms, spans lists all, both as
    kind:start:end joined by commas.
    """
    found = find_secrets(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(kind) for kind, *_ in FORMS], F.sha2(as_text(known).cast("binary"), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"))
