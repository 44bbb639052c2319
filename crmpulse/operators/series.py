"""Period series: comparison with the same period a year (or any interval) earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.functions.columns import ratio


def with_prior_period(series: DataFrame, period: str, measure: str, interval: str,
                      prev: str, diff: str, diff_ratio: str) -> DataFrame:
    """Attach the measure of the period exactly ``interval`` earlier.

    Series have gaps, so the previous *row* is not the prior period.  Each
    row is emitted twice -- at its own period and shifted forward by
    ``interval`` -- and one aggregation per period picks up both, so the
    series is computed once instead of being joined to itself (which would
    evaluate it, and scan its inputs, twice).  Periods are unique in a
    series, so each group holds at most one value of each kind.
    """
    shifted = F.col(period) + F.expr(f"INTERVAL {interval}")
    events = series.select(F.explode(F.array(
        F.struct(F.col(period).alias("_p"), F.lit(True).alias("_own"), F.col(measure).alias("_v")),
        F.struct(shifted.alias("_p"), F.lit(False).alias("_own"), F.col(measure).alias("_v")),
    )).alias("e")).select("e.*")
    per_period = events.groupBy(F.col("_p").alias(period)).agg(
        F.count_if(F.col("_own")).alias("_present"),
        F.max(F.when(F.col("_own"), F.col("_v"))).alias(measure),
        F.max(F.when(~F.col("_own"), F.col("_v"))).alias(prev),
    ).where(F.col("_present") > 0)
    return per_period.select(
        period, measure, prev,
        (F.col(measure) - F.col(prev)).alias(diff),
        ratio(F.col(measure) - F.col(prev), F.col(prev)).alias(diff_ratio),
    )
