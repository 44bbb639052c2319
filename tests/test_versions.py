from pyspark.sql import functions as F

from crmpulse.operators.versions import latest_version
from crmpulse.plans.current import current_owners


def test_null_update_time_wins_then_later_extraction(spark):
    rows = [
        (1, "2024-01-02 00:00:00", "2024-02-01 00:00:00", "a"),
        (1, None, "2024-01-01 00:00:00", "b"),
        (2, "2024-01-02 00:00:00", "2024-02-01 00:00:00", "c"),
        (2, "2024-01-02 00:00:00", "2024-03-01 00:00:00", "d"),
        (2, "2024-01-01 00:00:00", "2024-04-01 00:00:00", "e"),
    ]
    df = spark.createDataFrame(rows, "id int, updated string, extracted string, v string").select(
        "id", F.to_timestamp("updated").alias("updated"), F.to_timestamp("extracted").alias("extracted_at"), "v")
    got = {r.id: r.v for r in latest_version(df, "id", "updated").collect()}
    assert got == {1: "b", 2: "d"}


def test_latest_version_is_independent_of_partitioning(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 37).alias("k"), (F.col("id") % 11).cast("timestamp").alias("updated"),
        F.col("id").cast("timestamp").alias("extracted_at"), F.col("id").alias("v"))
    a = {tuple(r) for r in latest_version(df, "k", "updated").collect()}
    b = {tuple(r) for r in latest_version(df.repartition(13), "k", "updated").collect()}
    assert a == b and len(a) == 37


def test_archived_owner_wins_a_tie(spark):
    cols = ("owner_id bigint, email string, first_name string, last_name string, is_archived boolean, "
            "created_at timestamp, updated_at timestamp, user_id bigint, user_id_incl_inactive bigint, "
            "extracted_at timestamp")
    from datetime import datetime
    t = datetime(2024, 1, 1)
    all_rows = [(7, "x@y", "A", None, True, t, t, None, 70, t)]
    archived = spark.createDataFrame([(7, "x@y", "A", None, False, t, t, 70, t)],
                                     "owner_id bigint, email string, first_name string, last_name string, "
                                     "archived_flag boolean, created_at timestamp, updated_at timestamp, "
                                     "user_id_incl_inactive bigint, extracted_at timestamp")
    got = current_owners(spark.createDataFrame(all_rows, cols), archived).collect()
    assert len(got) == 1 and got[0].is_archived is True and got[0].user_id == 70
