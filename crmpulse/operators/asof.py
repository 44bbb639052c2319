"""As-of lookups: the state of a record that was in force at the time of an event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def state_at(events: DataFrame, versions: DataFrame, key: str, at: str, since: str, state: list[str], prefer: str) -> DataFrame:
    """Add to every event the ``state`` columns that the last version not after it has.

    Events are matched on ``key`` and timed by ``at``, versions by ``since``; the
    greatest ``prefer`` wins among equal times.  Events before all versions get
    the first one.  Versions without a time count only where a key has no
    others.  Events without a time, or whose key has no version, are left out.

    Both sides are sorted together, month by month: the state at the start of
    a month is found from one row per month, so that not even a key with a
    large part of all events is sorted in one task.
    """
    held = F.struct(*state)
    order = F.coalesce(F.unix_micros(prefer), F.lit(-1 << 62))
    changes = versions.where(F.col(key).isNotNull()).select(
        key, F.trunc(since, "month").alias("_month"), F.col(since).alias("_at"), order.alias("_order"), held.alias("_state"))
    dated = events.where(F.col(at).isNotNull()).withColumn("_month", F.trunc(at, "month"))

    months = changes.groupBy(key, "_month").agg(
        F.min_by("_state", F.struct("_at", -F.col("_order"))).alias("_earliest"),
        F.max_by("_state", F.struct("_at", "_order")).alias("_latest"))
    marked = months.unionByName(dated.select(key, "_month").distinct(), allowMissingColumns=True).groupBy(key, "_month").agg(
        F.max("_earliest").alias("_earliest"), F.max("_latest").alias("_latest"))
    past = Window.partitionBy(key).orderBy("_month")
    dated_only = lambda c: F.when(F.col("_month").isNotNull(), F.col(c))
    everything = past.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entries = marked.select(
        key, "_month",
        F.coalesce(F.last(dated_only("_latest"), ignorenulls=True).over(past.rowsBetween(Window.unboundedPreceding, -1)),
                   F.first(dated_only("_earliest"), ignorenulls=True).over(everything),
                   F.first("_latest", ignorenulls=True).over(everything)).alias("_state")).where("_month IS NOT NULL")

    def placed(rows: DataFrame, kind: int) -> DataFrame:
        return rows.withColumn("_kind", F.lit(kind))

    together = (placed(dated.withColumn("_at", F.col(at)), 2)
                .unionByName(placed(changes.where("_month IS NOT NULL"), 1), allowMissingColumns=True)
                .unionByName(placed(entries, 0), allowMissingColumns=True))
    # The entry has no time and comes first; a version comes before events of the same moment.
    in_order = Window.partitionBy(key, "_month").orderBy(F.col("_at").asc_nulls_first(), "_kind", "_order")
    found = together.withColumn("_state", F.last("_state", ignorenulls=True).over(in_order))
    return found.where("_kind = 2 AND _state IS NOT NULL").select(*events.columns, *[F.col(f"_state.{c}").alias(f"{c}_then") for c in state])
