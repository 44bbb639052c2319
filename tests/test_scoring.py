"""Lead scores rank held-out leads, and see nothing that happened after a lead's first days. All leads are made up for the test."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from crmpulse.plans.scoring import NUMERIC_FEATURES, fit_conversion_model, lead_conversion_score, lead_features, training_rows

AS_OF = datetime(2024, 12, 1, tzinfo=timezone.utc)
LEADS = ("contact_pk long, contact_id long, email string, owner_id long, owner_email string, became_lead_at timestamp, "
         "became_customer_at timestamp, is_customer boolean, is_lead boolean, analytics_source string")
LINKS = "contact_id string, engagement_type string, activity_ts timestamp"


def _leads(spark, later_activity):
    """Leads that convert more often the more calls they got early; customers are called a lot after the sale."""
    rng, leads, links = random.Random(5), [], []
    for i in range(600):
        start = AS_OF - timedelta(days=rng.randrange(100, 300))
        calls = rng.randrange(5)
        won = rng.random() < (0.05, 0.1, 0.3, 0.7, 0.9)[calls]
        sold = start + timedelta(days=rng.randrange(31, 90)) if won else None
        leads.append((i, i, f"lead{i}@x.test", None, None, start, sold, won, True, rng.choice(["ads", "web", None])))
        links += [(str(i), "CALL", start + timedelta(days=rng.randrange(30))) for _ in range(calls)]
        if later_activity:
            links += [(str(i), "EMAIL", (sold or start + timedelta(days=40)) + timedelta(days=1))] * rng.randrange(9)
    return spark.createDataFrame(leads, LEADS), spark.createDataFrame(links, LINKS)


def test_scores_rank_held_out_leads(spark):
    rows = training_rows(lead_features(*_leads(spark, True), AS_OF), AS_OF, 90)
    model = fit_conversion_model(rows.where("contact_id % 3 != 0"))
    assert BinaryClassificationEvaluator().evaluate(model.transform(rows.where("contact_id % 3 = 0"))) > 0.75


def test_later_activity_changes_no_feature(spark):
    with_later, without = [{r[0]: tuple(r) for r in lead_features(*_leads(spark, later), AS_OF).select("contact_id", "early_emails").collect()} for later in (True, False)]
    assert with_later == without and "early_emails" in NUMERIC_FEATURES


def test_every_open_lead_has_a_score(spark):
    leads, links = _leads(spark, False)
    scores = [r.conversion_score for r in lead_conversion_score(leads, links, AS_OF).collect()]
    assert len(scores) == leads.where("NOT is_customer").count() and scores == sorted(scores, reverse=True) and 0 < min(scores) < max(scores) < 1
