"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.session import WorkTables

#: Parts into which the neighbours of one node are dealt when they learn its smallest neighbour.
PARTS = 8


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add to every edge (a, b) the smallest b of its a; the edges of one hub spread over PARTS keys."""
    parts = F.explode(F.array(*[F.lit(i) for i in range(PARTS)]))
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("part", parts)
    return edges.withColumn("part", F.pmod(F.hash("b"), F.lit(PARTS))).join(smallest, ["a", "part"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has a smaller one in its component to the smallest.

    ``edges`` has two columns of one orderable type; rows with NULL and loops
    link nothing.  Returns ``node`` and ``component``; nodes that are the
    smallest of their component, or touch no edge, have no row.

    Alternates two steps: every node links its larger neighbours to its
    smallest one, then its smaller neighbours to the smallest among them.
    Components become stars in a number of rounds that grows with the
    logarithm of their length.  The loop ends only when a round changes
    nothing.  Each round is written to the shared folder.
    """
    work = WorkTables(edges.sparkSession, "components")
    left, right = edges.columns
    e = work.write(edges.where(F.col(left) != F.col(right))
                   .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct())
    before = None
    while True:
        both = e.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        links = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        e = work.write(_with_smallest(large).select(F.inline(links)).where("a != b").distinct(), replaces=e)
        code = F.xxhash64("a", "b")
        now = e.agg(F.count(F.lit(1)), F.bit_xor(code), F.sum(F.shiftright(code, 32))).first()
        if now == before:
            return e.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
