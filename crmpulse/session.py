"""Session settings the analytics rely on."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Calendar buckets are UTC months and years, and casts must fail on bad text; pin both settings."""
    if spark.conf.get("spark.sql.ansi.enabled") != "true":
        spark.conf.set("spark.sql.ansi.enabled", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def resolve_as_of(as_of: datetime | str | None) -> datetime:
    """The clock reading used by time-relative measures, as an aware UTC datetime."""
    if as_of is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def use_text_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """Send at most so many rows at a time to Python from now on, as whole texts take much memory.

    For results that are computed later, when the caller writes them.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


@contextmanager
def text_batches(spark: SparkSession, rows: int = 2_000) -> Iterator[None]:
    """Jobs run inside send at most so many rows at a time to Python, as whole texts take much memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    use_text_batches(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by driver and executors, for checkpoints and written tables.

    It is the one named by ``spark.checkpoint.dir``, or set on the context.
    Without either, jobs that write intermediate tables can't run safely on a
    cluster, so this raises an error.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("This job writes intermediate tables: set spark.checkpoint.dir to a folder "
                           "that the driver and all executors share.")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    base = shared_dir(spark)
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{base}/{purpose}-{stamp}-{os.getpid()}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


class WorkTables:
    """Intermediate tables of one run of one job, written to the shared folder.

    A table read back has the size of its files for the optimizer to plan
    with, where a checkpoint keeps an estimate that grows with every join
    behind it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder, self.count = spark, new_work_dir(spark, purpose), 0

    def write(self, table: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
        """Write a table and read it back; then delete the earlier one of this run that it ``replaces``."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        table.write.parquet(path)
        if replaces is not None:
            self.delete(replaces)
        out = self.spark.read.schema(table.schema).parquet(path)
        out.work_path = path
        return out

    def delete(self, table: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(table.work_path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
