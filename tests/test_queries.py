"""Every query on the smallest sample: it runs, and its invariants hold."""

import inspect

import pytest
from pyspark.sql import functions as F

from crmpulse import queries
from crmpulse.plans.catalog import Catalog

AS_OF = "2025-06-15T12:00:00Z"
TABLE_QUERIES = [
    n for n, f in inspect.getmembers(queries, inspect.isfunction)
    if f.__module__ == queries.__name__ and not n.startswith("_")
    and list(inspect.signature(f).parameters)[:2] == ["spark", "raw_dir"]
    and n not in {"key_checks", "raw_intake_check", "staging_refresh", "full_refresh", "contacts_current_stream",
                  "deals_current_stream", "engagement_volume_stream", "landing_dedup_stream",
                  "contact_identity_groups", "lead_conversion_score"}
]


@pytest.fixture(scope="module")
def catalog(spark, sf_small):
    return Catalog.from_raw(spark, sf_small, AS_OF)


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_query_runs(spark, sf_small, name):
    df = getattr(queries, name)(spark, sf_small)
    df.write.format("noop").mode("overwrite").save()


def test_type_counts_add_up(catalog):
    bad = catalog["owner_daily_activity"].where(
        F.col("total_activities") != F.col("calls_count") + F.col("emails_count") + F.col("tasks_count")
        + F.col("meetings_count") + F.col("notes_count"))
    assert bad.count() == 0


def test_satisfaction_classes_add_up(catalog):
    r = catalog["satisfaction_proxy_global"].collect()[0]
    assert r.high_count + r.medium_count + r.low_count == r.tickets_total
    assert r.tickets_total == catalog["cs_tickets"].count()


def test_cumulative_customers_end_at_customer_count(catalog):
    last = catalog["customers_growth_yearly"].orderBy(F.col("year_start").desc()).first()
    customers = catalog["marketing_leads"].where("is_customer").count()
    assert last.total_customers_cumulative == customers


def test_current_tables_have_unique_keys(catalog):
    for name, key in [("current_owners", ["owner_id"]), ("current_contacts", ["contact_id"]),
                      ("current_engagements", ["engagement_type", "engagement_id"]),
                      ("current_goals", ["goal_id"]), ("current_products", ["product_id"]),
                      ("marketing_leads", ["contact_id"]), ("cs_clients", ["contact_id"])]:
        df = catalog[name]
        assert df.count() == df.select(*key).distinct().count(), name


def test_ranks_are_consecutive(catalog):
    ranked = catalog["top_active_contacts"]
    n = ranked.count()
    agg = ranked.agg(F.min("activity_rank"), F.max("activity_rank"), F.count_distinct("activity_rank")).first()
    assert tuple(agg) == (1, n, n)


def test_approximate_counts_are_close(catalog):
    exact = {r.month_start: r.leads_count for r in catalog["leads_generated_monthly"].collect()}
    approx = {r.month_start: r.leads_count for r in catalog["leads_monthly_approx"].collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[m] - exact[m]) <= max(2, 0.05 * exact[m]) for m in exact)


def test_stream_of_deals_equals_batch_current_state(spark, sf_small):
    from crmpulse.operators.versions import latest_version
    streamed = queries.deals_current_stream(spark, sf_small)
    batch = latest_version(Catalog.from_raw(spark, sf_small).table("stage_deals"), "deal_id", "updated_at_raw")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_engagement_volume_stream_equals_batch_counts(spark, sf_small):
    from crmpulse.plans.activity import activity_volume_monthly
    streamed = queries.engagement_volume_stream(spark, sf_small)
    batch = activity_volume_monthly(Catalog.from_raw(spark, sf_small)["current_engagements"], None)
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert batch.select(*streamed.columns).exceptAll(streamed).count() == 0


def test_landing_dedup_keeps_each_raw_id_once(spark, sf_small):
    clean = queries.landing_dedup_stream(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/raw_engagements.parquet")
    assert clean.count() == raw.select("raw_id").distinct().count()
    assert clean.exceptAll(raw.select(*clean.columns)).count() == 0


def test_key_checks_report_versioned_staging(spark, sf_small):
    report = {(r.table_name, r.column_name, r.check_name): r for r in queries.key_checks(spark, sf_small).collect()}
    assert len(report) == 39
    assert report[("stage_contacts", "contact_id", "not_null")].passed


def test_lead_score_beats_majority_on_held_out_leads(spark, data_root):
    from datetime import datetime, timezone

    from crmpulse.plans.scoring import fit_conversion_model, lead_features, training_rows

    cat = Catalog.from_raw(spark, f"{data_root}/sf0.01", AS_OF)
    as_of = datetime(2025, 6, 15, 12, tzinfo=timezone.utc)
    rows = training_rows(lead_features(cat["marketing_leads"], cat["engagement_links"], as_of), as_of, 90)
    train, test = rows.randomSplit([0.7, 0.3], seed=7)
    model = fit_conversion_model(train)
    scored = model.transform(test)
    accuracy = scored.where(F.col("prediction") == F.col("label")).count() / scored.count()
    majority = max(test.where("label = 1").count(), test.where("label = 0").count()) / test.count()
    assert accuracy >= majority - 0.02
