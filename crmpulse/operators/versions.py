"""Latest-version selection for versioned CRM records.

Raw exports keep every extracted version of a record, re-extractions of an
identical version and repeated landings.  The current state of a record is
the version with the greatest update time -- a version with *no* update time
ranks above every dated one -- then the greatest extraction time.

Implemented as a top-1 ``row_number`` window filtered to the first row.
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so
each map task keeps one candidate per key: a hot key (one record holding a
third of all rows) is reduced on every mapper and never lands whole in one
task.  Unlike an aggregate over a whole-row struct, the window lets the
optimizer prune columns a downstream report does not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(c: str | Column) -> list[Column]:
    """Sort key parts that rank NULL above every value, then greater values higher."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep one row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right (``F.struct`` ordering); NULL parts
    rank lowest, so wrap a column with :func:`newest_first` to rank NULL
    highest.  Rows equal in every order part are interchangeable only when
    they are identical copies; callers add tie-breakers otherwise.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_version(
    df: DataFrame,
    keys: Sequence[str] | str,
    updated: str,
    extracted: str = "extracted_at",
    prefer: Sequence[Column] = (),
) -> DataFrame:
    """Current version per key: greatest ``updated`` (NULL first), then ``extracted``.

    ``prefer`` adds tie-breakers after the extraction time.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [*newest_first(updated), F.col(extracted), *prefer]
    return latest_by(df, keys, order)
