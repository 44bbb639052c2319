import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from crmpulse.sources.raw import envelope_schema


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("crmpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="crmpulse-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


def ts(text):
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def raw_frame(spark, table, rows):
    """Raw landed rows from (raw_id, extracted_at text, payload dict[, stream]) tuples."""
    out = []
    for r in rows:
        raw_id, extracted, payload = r[0], ts(r[1]), json.dumps(r[2])
        out.append((raw_id, r[3], extracted, payload) if len(r) > 3 else (raw_id, extracted, payload))
    return spark.createDataFrame(out, envelope_schema(table))


def write_raw(spark, folder, table, rows):
    raw_frame(spark, table, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
