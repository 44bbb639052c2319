"""Queries against their reference SQL run in DuckDB over the same raw tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest
from pyspark.sql import Row

from crmpulse import queries
from crmpulse.plans import sql
from crmpulse.sources.raw import RAW_TABLES

AS_OF = "2025-06-15T12:00:00Z"


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def oracle_rows(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    text = sql.load(name).replace("(current_timestamp AT TIME ZONE 'UTC')", "TIMESTAMP '2025-06-15 12:00:00'")
    return con.execute(text).fetchall()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, data_root, sample, name):
    folder = os.path.join(data_root, sample)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sample} tables under the test data folder")
    fn = getattr(queries, name)
    df = fn(spark, folder, AS_OF) if "as_of" in fn.__code__.co_varnames else fn(spark, folder)
    assert _rows(df.collect()) == _rows(oracle_rows(folder, name))
