"""Landed CRM exports: envelope schemas and readers.

Every raw table holds one row per landed copy of one version of one CRM
record.  The envelope is fixed (``raw_id``, optional ``stream``,
``extracted_at``, ``payload``); the payload is a JSON object whose shape is
declared in :mod:`crmpulse.sources.payloads`.  Schemas are always declared,
never inferred, so a scan reads exactly the columns a plan needs.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw tables that carry a ``stream`` column naming the source stream of a row.
STREAMED_TABLES = ("raw_engagements", "raw_owners", "raw_pipelines")

RAW_TABLES = (
    "raw_engagements",
    "raw_contacts",
    "raw_deals",
    "raw_companies",
    "raw_tickets",
    "raw_form_submissions",
    "raw_owners",
    "raw_goals",
    "raw_forms",
    "raw_products",
    "raw_pipelines",
)


def envelope_schema(table: str) -> T.StructType:
    """Declared schema of the landing envelope of ``table``."""
    fields = [T.StructField("raw_id", T.LongType())]
    if table in STREAMED_TABLES:
        fields.append(T.StructField("stream", T.StringType()))
    fields += [
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
    return T.StructType(fields)


class RawTables:
    """Reads the landed raw tables under one base location.

    ``base`` may be any Hadoop-compatible path (local folder, object store).
    Each table is stored as ``<base>/<table>.parquet``.  With ``fixed``, the
    files of all tables are listed once, now: whatever lands later is left out
    of every read.  With ``files``, a listing from :meth:`files`, the tables
    are read as they were when it was made.
    """

    def __init__(self, spark: SparkSession, base: str, fixed: bool = False, files: dict[str, list[str]] | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.listed: dict[str, DataFrame] = {}
        if files is not None:
            for t, paths in files.items():
                schema = envelope_schema(t)
                self.listed[t] = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        elif fixed:
            self.listed = {t: self.table(t) for t in RAW_TABLES}

    def files(self) -> dict[str, list[str]]:
        """Paths of all files of every table."""
        return {t: [unquote(f) for f in self.table(t).inputFiles()] for t in RAW_TABLES}

    def path(self, table: str) -> str:
        return f"{self.base}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        if table in self.listed:
            return self.listed[table]
        return self.spark.read.schema(envelope_schema(table)).parquet(self.path(table))

    def read_stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The raw table as a streaming source of landed files.

        A table stored as a folder of landed files streams that folder; a
        table stored as one file streams the base folder filtered to it.
        """
        path = self.path(table)
        reader = self.spark.readStream.schema(envelope_schema(table))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        local = path.removeprefix("file:")
        if ("://" in path and not path.startswith("file:")) or os.path.isdir(local):
            return reader.parquet(path)
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(self.base)

    def stream(self, table: str, stream: str) -> DataFrame:
        """Rows of one source stream; the predicate reaches the Parquet scan."""
        return self.table(table).where(F.col("stream") == F.lit(stream))


def parse_payload(payload: Column, schema: T.StructType) -> Column:
    """Parse a JSON object payload with a declared schema.

    Missing keys and JSON nulls become NULL; unknown keys are ignored.
    FAILFAST makes a malformed payload stop the job instead of silently
    turning into NULLs (use :func:`crmpulse.plans.quality.raw_intake_check`
    to quarantine such rows before staging).
    """
    return F.from_json(payload, schema, {"mode": "FAILFAST"})
