"""Distributed global ranking.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here rows are range-partitioned on the full sort key, each partition's size
is counted (one row per partition, a bound fixed by the partition count, not
by the data), offsets are summed over that tiny table, and a row number is
taken within each partition.  A huge group of equal scores (for example all
contacts without activity) is split across partitions by the tie-breaker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmpulse.session import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column], out: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... over all rows in ``order`` (which must be a total order).

    The range-partitioned input is checkpointed to the shared checkpoint
    folder so that partition ids stay stable between counting and numbering
    and a lost executor recomputes nothing upstream.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop("_part", "_offset")


def group_medians(df: DataFrame, keys: Sequence[str], value: str, count_as: str, median_as: str) -> DataFrame:
    """Rows and exact median of ``value`` per group; the mean of the middle two where their number is even.

    NULL values are counted but don't take part in the median.  One
    distributed sort finds the middle rows, so no group is held in one task.
    """
    keys = list(keys)
    sortable = df.select(*keys, F.col(value).cast("double").alias("_value"))
    ranked = global_row_number(sortable, [*[F.col(k).asc() for k in keys], F.col("_value").asc_nulls_last()], "_place")
    groups = ranked.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias(count_as), F.count("_value").alias("_valued"), F.min("_place").alias("_first"))
    same = F.lit(True)
    for k in keys:
        same = same & ranked[k].eqNullSafe(groups[f"_{k}"])
    # Twice the distance from the middle is at most one for the middle row or rows.
    middle = F.abs(2 * (F.col("_place") - F.col("_first")) - F.col("_valued") + 1) <= 1
    return ranked.join(groups, same).groupBy(*keys).agg(
        F.max(count_as).alias(count_as), F.avg(F.when(middle, F.col("_value"))).alias(median_as))
