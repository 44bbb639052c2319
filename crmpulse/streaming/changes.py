"""A table that micro-batches change, written as changes and merged on reading.

Batch ``n`` writes only its own rows, to ``changes/v=<n>``; a row replaces
earlier rows of its key.  Readers take the newest row of each key from the
changes and the rest from the last full copy.  After every ``merge_after``
batches the merged table becomes the next full copy, ``full/v=<n>``, so
readers merge a bounded number of batches, and the cost of a full copy is
spread over all of them.  A batch that is replayed after a restart writes the
same folders again.  Nothing is deleted: folders older than the last full copy
only serve readers that began before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmpulse.operators.versions import latest_by

MERGE_AFTER = 20


def committed(spark: SparkSession, folder: str, before: int | None = None) -> list[int]:
    """Batches, in order, whose output in ``folder`` is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    found = sorted(int(n[2:]) for n in names if n.startswith("v=") and fs.exists(path(f"{folder}/{n}/_SUCCESS")))
    return [v for v in found if before is None or v < before]


def on_equal_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """A left semi or anti join in which NULL keys equal each other."""
    right = right.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return left.join(right, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), how)


class ChangeTable:
    """The table in ``folder`` with one row per ``keys``; ``schema`` is a type or DDL."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], schema: T.StructType | str, merge_after: int = MERGE_AFTER):
        self.spark, self.folder, self.keys, self.merge_after = spark, folder, list(keys), merge_after
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _pending(self, before: int | None) -> tuple[int | None, list[int]]:
        """The last full copy, if any, and the batches after it."""
        full = committed(self.spark, f"{self.folder}/full", before)[-1:]
        changes = committed(self.spark, f"{self.folder}/changes", before)
        return (full[0] if full else None), [v for v in changes if not full or v > full[0]]

    def batch(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/changes/v={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those before a batch."""
        full, changes = self._pending(before)
        if full is None and not changes:
            return self.spark.createDataFrame([], self.schema)
        rows = None if full is None else self.spark.read.schema(self.schema).parquet(f"{self.folder}/full/v={full}")
        if changes:
            found = (self.spark.read.schema(T.StructType([*self.schema, T.StructField("v", T.IntegerType())])).option("basePath", f"{self.folder}/changes")
                     .parquet(*[f"{self.folder}/changes/v={v}" for v in changes]))
            newest = (latest_by(found, self.keys, [F.col("v")]) if len(changes) > 1 else found).drop("v")
            rows = newest if rows is None else on_equal_keys(rows, found, self.keys, "left_anti").unionByName(newest)
        return rows

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, at most one per key, and write a full copy when one is due."""
        batch.write.mode("overwrite").parquet(f"{self.folder}/changes/v={batch_id}")
        full, changes = self._pending(batch_id)
        if len(changes) + 1 >= self.merge_after:
            merged = on_equal_keys(self.read(batch_id), self.batch(batch_id), self.keys, "left_anti").unionByName(self.batch(batch_id))
            merged.write.mode("overwrite").parquet(f"{self.folder}/full/v={batch_id}")
