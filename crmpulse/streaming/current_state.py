"""Streaming upkeep of current-state tables from landed exports.

The raw export is read as a file stream.  Rows are staged with the batch
staging code, and a streaming aggregation keeps, per record id, the best
version seen so far (greatest update time with NULL first, then greatest
extraction time) in the checkpointed state store.  In ``update`` mode each
micro-batch emits only the ids whose best version changed; a late older
version or a repeated landing changes nothing and emits nothing.

Each batch writes only the emitted rows (see ``changes``); a batch replayed
after a restart writes them again and never loses or repeats a record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpulse.session import new_work_dir, use_utc
from crmpulse.sources.raw import RawTables
from crmpulse.streaming.changes import ChangeTable


def best_version_agg(staged: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Streaming-compatible latest-version aggregation (state holds one row per key)."""
    cols = staged.columns
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_row")
    return staged.groupBy(*keys).agg(picked).select("_row.*").select(*cols)


def run_current_state_stream(spark: SparkSession, raw_dir: str, table: str,
                             stage: Callable[[DataFrame], DataFrame], key: str, updated: str,
                             out_dir: str | None = None, checkpoint_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything landed so far and return the current table.

    Re-running with the same ``out_dir`` and ``checkpoint_dir`` continues
    from the checkpoint: already processed files are not read again.
    """
    use_utc(spark)
    work = out_dir or new_work_dir(spark, f"{table}-current")
    checkpoint = checkpoint_dir or f"{work}/_checkpoint"
    staged = stage(RawTables(spark, raw_dir).read_stream(table, max_files_per_trigger))
    current = ChangeTable(spark, f"{work}/table", [key], staged.schema)
    order = [F.col(updated).isNull(), F.col(updated), F.col("extracted_at")]
    best = best_version_agg(staged, [key], order)
    query = (best.writeStream.outputMode("update")
             .foreachBatch(current.write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current.read()


def contacts_current_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                            checkpoint_dir: str | None = None) -> DataFrame:
    """Keep the current-contact table up to date from the contact export read as a stream."""
    from crmpulse.plans.staging import stage_contacts
    return run_current_state_stream(spark, raw_dir, "raw_contacts", stage_contacts, "contact_id", "updated_at",
                                    out_dir, checkpoint_dir)


def deals_current_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Keep the current-deal table up to date from the deal export read as a stream."""
    from crmpulse.plans.staging import stage_deals
    return run_current_state_stream(spark, raw_dir, "raw_deals", stage_deals, "deal_id", "updated_at_raw",
                                    out_dir, checkpoint_dir)
