"""A table of marks with a fixed size: tells cheaply which keys can't be among given ones.

Every key marks one bit.  A key whose bit is clear is surely not among them;
others may be, and need an exact join.  The table never grows with the data: more
keys only let more rows through to the join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The table has two to this power of bits, 8 MB.
MARK_BITS = 26


def mark_table(keys: DataFrame) -> np.ndarray:
    """Marks of a column ``key`` of evenly spread 64-bit values, as bytes."""
    slot = F.shiftrightunsigned("key", 64 - MARK_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MARK_BITS}) & 63 as int))")
    found = keys.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.int64)
    marks[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return marks.view(np.uint8)


def marks_of(slots: np.ndarray, bits: int) -> np.ndarray:
    """The same for given bits out of two to the power of ``bits``."""
    marks = np.zeros(1 << bits, bool)
    marks[slots] = True
    return np.packbits(marks, bitorder="little")


def marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the bits of unsigned keys are set in a table, whose size is a power of two."""
    slot = keys >> np.uint64(65 - (8 * len(marks)).bit_length())
    return (marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def may_be_among(column: str, ids: DataFrame) -> Column:
    """Whether a column's value may be one of those in the same column of ``ids``; false is certain."""
    shared = ids.sparkSession.sparkContext.broadcast(mark_table(ids.select(F.xxhash64(column).alias("key"))))

    @F.pandas_udf("boolean")
    def judged(keys: pd.Series) -> pd.Series:
        return pd.Series(marked(keys.to_numpy().view(np.uint64), shared.value))

    return judged(F.xxhash64(column))
