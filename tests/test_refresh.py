"""The full refresh publishes exactly what the individual queries return, and resumes."""

import os
import tempfile

import pytest

from crmpulse.plans.catalog import Catalog
from crmpulse.plans import refresh
from crmpulse.plans.refresh import full_refresh, published_table, staging_refresh, table_refresh
from crmpulse.sources.raw import RAW_TABLES, envelope_schema

from conftest import raw_frame
from test_oracles import _rows

AS_OF = "2025-06-15T12:00:00Z"


@pytest.fixture(scope="module")
def refreshed(spark, sf_small):
    out = tempfile.mkdtemp(prefix="refresh-")
    report = full_refresh(spark, sf_small, out, as_of=AS_OF).collect()
    return out, report


def test_report_covers_every_table(refreshed):
    _, report = refreshed
    layers = {}
    for r in report:
        layers[r.layer] = layers.get(r.layer, 0) + 1
    assert len(report) == 73 and len({r.table_name for r in report}) == 73
    assert layers == {"staging": 23, "current": 12, "mart": 7, "kpi": 31}


def test_published_tables_equal_direct_queries(spark, sf_small, refreshed):
    out, report = refreshed
    direct = Catalog.from_raw(spark, sf_small, AS_OF)
    for r in report:
        stored = spark.table(r.table_name)
        assert stored.count() == r.row_count, r.table_name
        fresh = direct.table(r.table_name)
        assert _rows(stored.select(*fresh.columns).collect()) == _rows(fresh.collect()), r.table_name


def test_stopped_run_resumes_without_building_finished_tables(spark, sf_small, refreshed, monkeypatch):
    out, report = refreshed
    os.remove(f"{out}/run=1/_COMPLETE")

    def built(*args):
        raise AssertionError("a finished table was built again")

    monkeypatch.setattr(refresh, "build_staged", built)
    monkeypatch.setattr(Catalog, "table", built)
    again = full_refresh(spark, sf_small, out, as_of=AS_OF).collect()
    assert sorted(again) == sorted(report) and os.listdir(out) == ["run=1"]


def test_resumed_run_shows_the_exports_as_they_were_at_its_start(spark, monkeypatch):
    raw, out = tempfile.mkdtemp(prefix="raw folder "), tempfile.mkdtemp(prefix="staged-")
    for table in RAW_TABLES:
        spark.createDataFrame([], envelope_schema(table)).write.parquet(f"{raw}/{table}.parquet")

    def land(n):
        for table in ("raw_contacts", "raw_companies"):
            raw_frame(spark, table, [(n, "2024-01-01T00:00:00Z", {"id": str(n)})]).write.mode("append").parquet(f"{raw}/{table}.parquet")

    def stop_at_companies(name, *args):
        if name == "stage_companies":
            raise KeyboardInterrupt
        return build(name, *args)

    land(1)
    build = refresh.build_staged
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "build_staged", stop_at_companies)
        with pytest.raises(KeyboardInterrupt):
            staging_refresh(spark, raw, out)
    land(2)
    # Another job must not take the stopped run for its own.
    table_refresh(spark, raw, out, ["stage_owners"])
    for expected in (1, 2):
        rows = {r.table_name: (r.row_count, r.source_rows) for r in staging_refresh(spark, raw, out).collect()}
        assert rows["stage_contacts"] == rows["stage_companies"] == (expected, expected)
    table_refresh(spark, raw, out, ["stage_contacts"])
    land(3)
    assert published_table(spark, out, "stage_contacts").count() == 2
    table_refresh(spark, raw, out, ["stage_contacts"])
    assert published_table(spark, out, "stage_contacts").count() == 3
    assert published_table(spark, out, "stage_companies").count() == 2


def test_rerun_after_a_complete_run_reads_new_rows_and_other_sessions_see_them(spark):
    raw, out = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="staged-")
    for table in RAW_TABLES:
        spark.createDataFrame([], envelope_schema(table)).write.parquet(f"{raw}/{table}.parquet")
    for expected in (1, 2):
        raw_frame(spark, "raw_contacts", [(expected, "2024-01-01T00:00:00Z", {"id": str(expected)})]).write.mode("append").parquet(f"{raw}/raw_contacts.parquet")
        rows = {r.table_name: (r.row_count, r.source_rows) for r in staging_refresh(spark, raw, out).collect()}
        assert rows["stage_contacts"] == (expected, expected)
        assert published_table(spark.newSession(), out, "stage_contacts").count() == expected
