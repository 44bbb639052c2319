"""Batch refresh jobs: staging once, then every current-state, mart and KPI table.

Outputs are written per numbered run under ``<out_dir>/run=<n>/<layer>/<table>``.
A table counts as finished when Spark's commit marker (``_SUCCESS``) is
present, and a run when its ``_COMPLETE`` marker is.  Every run records the raw
files and the clock reading that it began with.  An unfinished run of the same
job is resumed with these, without rebuilding finished tables, so all its tables
show one state of the raw exports; after a complete one, the next run
reads the exports as they are then.  ``published_table`` opens the latest complete
version of a table, whichever job wrote it, in any session; in the session of a
staging or full refresh, each table is also a temporary view under its own name once
its write has committed.  Nothing is ever deleted: old runs stay until retention
removes them.

Every table after staging reads the typed staging written in the same run,
and every downstream table reads its upstream tables back from storage, so
each JSON payload is parsed once and each shared table is computed once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crmpulse.plans.catalog import CURRENT_TABLES, KPI_TABLES, MART_TABLES, Catalog, ParsedStaging, StoredStaging
from crmpulse.plans.quality import key_checks
from crmpulse.plans.staging import (
    DERIVED, ENGAGEMENT_TABLES, PARSED, STAGING, STAGING_SOURCES, build_staged, parsed_engagements,
)
from crmpulse.session import resolve_as_of, use_utc
from crmpulse.sources.raw import RawTables

LAYERS = (("current", CURRENT_TABLES), ("mart", MART_TABLES), ("kpi", KPI_TABLES))

# Internal inputs that a written table can serve once stored (extra owner
# columns are simply not read).
STORED_ALIASES = {
    "current_contacts": ("contact_rows",),
    "current_engagements": ("engagement_rows",),
    "current_tickets": ("ticket_rows",),
    "sales_deals": ("deal_rows",),
}


RUN_SCHEMA = "job string, raw_dir string, as_of string, raw_table string, files array<string>"


def open_run(spark: SparkSession, job: str, raw_dir: str, out_dir: str, as_of: datetime | str | None = None,
             resume: bool = True) -> tuple[str, RawTables, datetime]:
    """The folder, raw tables and clock reading of the job's last run if it was stopped, else of a new run.

    A stopped run is left behind if it read another folder, or if another ``as_of`` is asked for.
    """
    out_dir = out_dir.rstrip("/")
    runs = run_numbers(spark, out_dir)
    for run in reversed(runs if resume else []):
        run_dir = f"{out_dir}/run={run}"
        begun = spark.read.schema(RUN_SCHEMA).parquet(f"{run_dir}/_begun").collect() if _exists(spark, f"{run_dir}/_begun/_SUCCESS") else []
        if not begun or begun[0].job != job:
            continue
        same = begun[0].raw_dir == raw_dir and (as_of is None or begun[0].as_of == resolve_as_of(as_of).isoformat())
        if same and not _exists(spark, f"{run_dir}/_COMPLETE"):
            return run_dir, RawTables(spark, raw_dir, files={r.raw_table: r.files for r in begun}), resolve_as_of(begun[0].as_of)
        break
    run_dir = f"{out_dir}/run={runs[-1] + 1 if runs else 1}"
    raw, as_of = RawTables(spark, raw_dir, fixed=True), resolve_as_of(as_of)
    rows = [(job, raw_dir, as_of.isoformat(), table, files) for table, files in raw.files().items()]
    spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1).write.parquet(f"{run_dir}/_begun")
    return run_dir, raw, as_of


def run_numbers(spark: SparkSession, out_dir: str) -> list[int]:
    if not _exists(spark, out_dir):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    names = [s.getPath().getName() for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    return sorted(int(n[4:]) for n in names if n.startswith("run=") and n[4:].isdigit())


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The latest complete version of a table, by name, in any session."""
    out_dir = out_dir.rstrip("/")
    for run in reversed(run_numbers(spark, out_dir)):
        run_dir = f"{out_dir}/run={run}"
        if _exists(spark, f"{run_dir}/_COMPLETE"):
            for layer in ("staging", *[layer for layer, _ in LAYERS], "tables"):
                if _exists(spark, f"{run_dir}/{layer}/{name}/_SUCCESS"):
                    return spark.read.parquet(f"{run_dir}/{layer}/{name}")
    raise ValueError(f"no complete run in {out_dir} has a table {name}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _append_line(spark: SparkSession, path: str, line: str) -> None:
    """Record a published table name in the run's list (one small file per table)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{line}")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.create(jvm_path, True).close()


def write_table(spark: SparkSession, build: Callable[[], DataFrame], path: str, partition_by: str | None = None) -> DataFrame:
    """Build and write a table unless a committed copy exists; return the stored one."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
    # A partitioned table without rows has no file to take the schema from.
    reader = spark.read.schema(build().schema) if partition_by else spark.read
    return reader.parquet(path)


def publish(spark: SparkSession, run_dir: str, name: str, stored: DataFrame) -> None:
    stored.createOrReplaceTempView(name)
    _append_line(spark, f"{run_dir}/_PUBLISHED", name)


def _source_rows(raw: RawTables) -> dict[tuple[str, str | None], int]:
    """Landed rows per raw table and stream (one aggregation per table)."""
    counts: dict[tuple[str, str | None], int] = {}
    for table in sorted({t for t, _ in STAGING_SOURCES.values()}):
        df = raw.table(table)
        if "stream" in df.columns:
            rows = df.groupBy("stream").count().collect()
            for r in rows:
                counts[(table, r["stream"])] = r["count"]
            counts[(table, None)] = sum(r["count"] for r in rows)
        else:
            counts[(table, None)] = df.count()
    return counts


def run_staging(spark: SparkSession, raw: RawTables, staged_dir: str, run_dir: str | None = None) -> dict[str, int]:
    """Write every staged table; bridges and unions are derived from written staging."""
    stored = StoredStaging(spark, staged_dir)
    rows: dict[str, int] = {}
    # The largest export is parsed once into a stream-partitioned table; each
    # engagement staging table then reads only its own partition.
    engagements = write_table(spark, lambda: parsed_engagements(raw), f"{staged_dir}/_parsed_engagements", partition_by="stream")
    order = [n for n in STAGING if n in PARSED] + [n for n in STAGING if n in DERIVED]
    for name in order:
        source = engagements if name in ENGAGEMENT_TABLES else raw
        table = write_table(spark, lambda: build_staged(name, source, stored.get), f"{staged_dir}/{name}")
        rows[name] = table.count()
        if run_dir:
            publish(spark, run_dir, name, table)
    return rows


def staging_refresh(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Parse every raw table once into typed staging; report rows per staged table.

    Returns ``(table_name, row_count, source_rows)`` where ``source_rows`` is
    the number of landed rows of the raw table and stream the table reads.
    """
    use_utc(spark)
    run_dir, raw, _ = open_run(spark, "staging_refresh", raw_dir, out_dir)
    rows = run_staging(spark, raw, f"{run_dir}/staging", run_dir)
    sources = _source_rows(raw)
    _append_line(spark, run_dir, "_COMPLETE")
    report = [(n, rows[n], sources.get(STAGING_SOURCES[n], 0)) for n in STAGING]
    return spark.createDataFrame(report, "table_name string, row_count bigint, source_rows bigint")


def full_refresh(spark: SparkSession, raw_dir: str, out_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Rebuild every staged, current-state, mart and KPI table from the raw exports.

    Runs the key checks on the written staging (failing rows go to
    ``checks/``, the check report to ``checks/report``) and returns one row
    per table: ``(layer, table_name, row_count)``.  A run that was stopped is
    resumed without building its finished tables again; after a complete run
    a new one begins.  ``published_table`` opens the results in later sessions.
    """
    use_utc(spark)
    run_dir, raw, as_of = open_run(spark, "full_refresh", raw_dir, out_dir, as_of)
    staged_dir = f"{run_dir}/staging"
    report = [("staging", n, c) for n, c in run_staging(spark, raw, staged_dir, run_dir).items()]

    stored = StoredStaging(spark, staged_dir)
    write_table(spark, lambda: key_checks(stored.get, f"{run_dir}/checks"), f"{run_dir}/checks/report")

    catalog = Catalog(stored, as_of)
    for layer, names in LAYERS:
        for name in names:
            table = write_table(spark, lambda: catalog.table(name), f"{run_dir}/{layer}/{name}")
            catalog._memo[name] = table
            for alias in STORED_ALIASES.get(name, ()):
                catalog._memo[alias] = table
            publish(spark, run_dir, name, table)
            report.append((layer, name, table.count()))
    _append_line(spark, run_dir, "_COMPLETE")
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint")


#: Tables that are rebuilt unless others are named.
USUAL_TABLES = (
    "stage_contacts", "stage_companies", "stage_deals", "current_owners", "current_contacts", "current_deals",
    "current_engagements", "marketing_leads", "sales_deals", "goals_vs_actual", "cs_tickets", "cs_clients",
)


def table_refresh(spark: SparkSession, raw_dir: str, out_dir: str, table_names: Iterable[str] = USUAL_TABLES,
                  as_of: datetime | str | None = None) -> DataFrame:
    """Rebuild the named tables from the raw exports as they are now; report rows per table.

    They are written as a run of their own beside earlier ones, which readers
    see until all new tables are complete.  Named tables that others build on are read
    back instead of computed again.  An unknown name raises before any write.
    """
    published = [*STAGING, *[name for _, names in LAYERS for name in names]]
    wanted = set(table_names)
    if unknown := wanted - set(published):
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    use_utc(spark)
    run_dir, raw, as_of = open_run(spark, "table_refresh", raw_dir, out_dir, as_of, resume=False)
    catalog = Catalog(ParsedStaging(raw), as_of)
    report = []
    for name in [n for n in published if n in wanted]:
        table = write_table(spark, lambda: catalog.table(name), f"{run_dir}/tables/{name}")
        (catalog.staging if name in STAGING else catalog)._memo[name] = table
        report.append((name, table.count()))
    _append_line(spark, run_dir, "_COMPLETE")
    return spark.createDataFrame(report, "table_name string, row_count bigint")
