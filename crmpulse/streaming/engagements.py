"""Streaming engagement jobs: monthly volume with retractions, and landing dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpulse.functions.columns import month_start
from crmpulse.plans import staging
from crmpulse.plans.activity import activity_versions_parsed
from crmpulse.session import new_work_dir, use_utc
from crmpulse.sources import payloads
from crmpulse.sources.raw import RawTables
from crmpulse.streaming.changes import ChangeTable, committed, on_equal_keys
from crmpulse.streaming.current_state import best_version_agg

TYPE_COLUMNS = {"CALL": "calls_count", "EMAIL": "emails_count", "TASK": "tasks_created_count",
                "MEETING": "meetings_count", "NOTE": "notes_count"}
MONTH_DDL = "engagement_type string, engagement_id string, month_start timestamp"
COUNT_DDL = "month_start timestamp, engagement_type string, n bigint"


def _apply_month_moves(months: ChangeTable, counts_dir: str):
    """``foreachBatch`` function: move each changed engagement to its new month.

    The batch holds engagements whose latest version changed.  What it adds to
    the count of each month, or takes from it, is written as a few rows of its
    own; the monthly table is their sum.  A replayed batch writes the same rows.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        months.write(batch, batch_id)
        changed = months.batch(batch_id)
        left = on_equal_keys(months.read(before=batch_id), changed, months.keys, "left_semi")
        moves = changed.withColumn("n", F.lit(1)).unionByName(left.withColumn("n", F.lit(-1))).where("month_start IS NOT NULL")
        (moves.groupBy("month_start", "engagement_type").agg(F.sum("n").alias("n")).where("n != 0")
         .coalesce(1).write.mode("overwrite").parquet(f"{counts_dir}/v={batch_id}"))
    return apply


def monthly_counts(counts: DataFrame) -> DataFrame:
    """Changes (month, type, n) of the counts as one row per month, with a column per type."""
    return counts.groupBy("month_start").agg(
        F.sum("n").cast("bigint").alias("total_engagements"),
        *[F.coalesce(F.sum(F.when(F.col("engagement_type") == t, F.col("n"))), F.lit(0)).cast("bigint").alias(c)
          for t, c in TYPE_COLUMNS.items()],
    ).where("total_engagements > 0")


def engagement_volume_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                             checkpoint_dir: str | None = None) -> DataFrame:
    """Monthly engagement counts by type, corrected as newer versions arrive.

    An engagement counts once, in the month of its latest version's activity
    time; when a newer version moves it, the old month is decremented.
    """
    use_utc(spark)
    work = out_dir or new_work_dir(spark, "engagement-volume")
    checkpoint = checkpoint_dir or f"{work}/_checkpoint"
    src = RawTables(spark, raw_dir).read_stream("raw_engagements")
    versions = activity_versions_parsed(staging.parsed_engagements(src, payloads.ENGAGEMENT_ACTIVITY))
    slim = versions.select("engagement_type", "engagement_id", "updated_at", "extracted_at",
                           month_start("activity_timestamp").alias("month_start"))
    order = [F.col("updated_at").isNull(), F.col("updated_at"), F.col("extracted_at")]
    best = best_version_agg(slim, ["engagement_type", "engagement_id"], order).select(
        "engagement_type", "engagement_id", "month_start")
    months = ChangeTable(spark, f"{work}/months", ["engagement_type", "engagement_id"], MONTH_DDL)
    query = (best.writeStream.outputMode("update")
             .foreachBatch(_apply_month_moves(months, f"{work}/counts"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    batches = [f"{work}/counts/v={v}" for v in committed(spark, f"{work}/counts")]
    counts = spark.read.schema(COUNT_DDL).parquet(*batches) if batches else spark.createDataFrame([], COUNT_DDL)
    return monthly_counts(counts)


def landing_dedup_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Append each landed engagement row once, dropping repeated landings of a raw id.

    Repeats may arrive at any later time, so no watermark bounds the state:
    the state store keeps every seen raw id (use the RocksDB provider for
    large exports).  The file sink commits each batch exactly once.
    """
    work = out_dir or new_work_dir(spark, "landing-dedup")
    checkpoint = checkpoint_dir or f"{work}/_checkpoint"
    src = RawTables(spark, raw_dir).read_stream("raw_engagements")
    query = (src.dropDuplicates(["raw_id"]).writeStream.format("parquet")
             .option("path", f"{work}/clean")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(f"{work}/clean").select("raw_id", "stream", "extracted_at", "payload")
