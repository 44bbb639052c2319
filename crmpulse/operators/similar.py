"""Similarity join of short texts by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmpulse.session import WorkTables

#: Share of a text's even parts that all but the last one take: addresses tend to end alike.
EARLY = 0.8


def _without_one(text: Column) -> Column:
    """All texts that are left when one character is taken out."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.array_distinct(F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def _windows(texts: DataFrame, max_share: float, least: Column, most: Column, side: str, shifted: bool) -> DataFrame:
    """The parts of every text for every number of edits from ``least`` to ``most``: text, code and window, and the characters to take out."""
    edits = F.col("limit")
    shortest = F.ceil(edits / F.lit(max_share) - F.lit(1e-6)).cast("int")
    rows = (texts.where(most >= 1).select("text", F.explode(F.sequence(F.greatest(least, F.lit(1)), most)).alias("limit"))
            .withColumns({"parts": F.floor((edits + 1) / 2).cast("int"), "shortest": shortest})
            .withColumn("width", F.when(F.col("parts") == 1, F.col("shortest")).otherwise(F.floor(F.lit(EARLY) * F.col("shortest") / F.col("parts")).cast("int")))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    last = (F.col("part") > 0) & (F.col("part") == F.col("parts") - 1)
    start = F.when(last, F.lit(0)).otherwise(F.col("part") * F.col("width"))
    if shifted:
        inner = (F.col("part") > 0) & ~last
        start = F.explode(F.when(inner, F.sequence(F.greatest(start - edits, F.lit(0)), start + edits)).otherwise(F.array(start)))
    rows = rows.withColumn("start", start)
    width = F.when(last, F.col("shortest") - F.col("part") * F.col("width")).otherwise(F.col("width"))
    # The last part is read from the end, where no earlier edit can shift it.
    window = F.rpad(F.substring(F.when(last, F.reverse("text")).otherwise(F.col("text")), F.col("start") + 1, width), width, F.lit("\u0001"))
    taken = F.when((F.col("part") == 0) & (edits % 2 == 0), 2).otherwise(1)
    return (rows.select("text", "limit", "part", window.alias("window"), taken.alias("taken"))
            .select(F.col("text").alias(f"text_{side}"), F.xxhash64("limit", "part", "window").alias(f"code_{side}"), "limit", "part", "window", "taken"))


def _shortened(windows: DataFrame, side: str) -> DataFrame:
    """Every distinct window with all that is left of it when its characters are taken out."""
    # A small table becomes a large one here: a fixed number of partitions keeps all cores busy.
    tasks = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = _without_one(F.col("window"))
    left = F.when(F.col("taken") == 1, once).otherwise(F.array_distinct(F.flatten(F.transform(once, _without_one))))
    return (windows.select(f"code_{side}", "limit", "part", "window", "taken").repartition(tasks, f"code_{side}").distinct()
            .select(f"code_{side}", "limit", "part", F.explode(left).alias("left"))
            .select(f"code_{side}", F.xxhash64("limit", "part", "left").alias("left")))


def compared_texts(texts: DataFrame, max_share: float) -> DataFrame:
    """Pairs of texts that may be alike, the longer one first, with the edits allowed as ``limit``; some come twice."""
    size = F.length("text")
    own = F.floor(size * F.lit(max_share) + F.lit(1e-9)).cast("int")
    # Edits allowed with the longest partner that a text can have.
    most = F.floor(F.lit(max_share) * F.floor(size / F.lit(1 - max_share) + F.lit(1e-9)) + F.lit(1e-9)).cast("int")
    longer = _windows(texts, max_share, own, own, "a", shifted=False)
    shorter = _windows(texts, max_share, own, most, "b", shifted=True)
    near = _shortened(longer, "a").join(_shortened(shorter, "b"), "left").select("code_a", "code_b").distinct()
    size_a, size_b = F.length("text_a"), F.length("text_b")
    return (WorkTables(texts.sparkSession, "similar-parts").write(near)
            .join(longer.select("code_a", "text_a", "limit"), "code_a").join(shorter.select("code_b", "text_b"), "code_b")
            .where((size_a - size_b <= F.col("limit")) & ((size_a > size_b) | ((size_a == size_b) & (F.col("text_a") < F.col("text_b")))))
            .select("text_a", "text_b", "limit"))


def similar_texts(texts: DataFrame, max_share: float) -> DataFrame:
    """All pairs of distinct texts with few edits between them: text_a < text_b, and ``edits``.

    ``texts`` has one column ``text`` of distinct values.  Two texts are alike
    if at most ``max_share`` times the longer one's length characters must be
    inserted, deleted or replaced to turn one into the other.

    The longer text is cut into so many parts that one of them has a single edit
    at most (or two, in the first part, if the number of edits is even).
    That part and the same stretch of the other text are equal once as many
    characters are taken out of both.  Only texts that share such a rest are
    compared, so long parts of names must agree, not just a few letters.
    """
    texts = WorkTables(texts.sparkSession, "similar-texts").write(texts.select("text"))
    alike = compared_texts(texts, max_share).withColumn("edits", F.expr("levenshtein(text_a, text_b, limit)")).where("edits >= 0")
    return alike.select(F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"), "edits").distinct()


def joined_text(*values: str | Column) -> Column:
    """Lower-cased values without outer spaces, joined by one space; blank ones are left out, and without any the text is NULL."""
    clean = [F.nullif(F.trim(F.lower(v)), F.lit("")) for v in values]
    return F.nullif(F.concat_ws(" ", *clean), F.lit(""))
