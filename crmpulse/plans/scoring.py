"""Lead conversion scoring learned from past lead outcomes.

A lead is judged by what was known at the end of its first ``FIRST_DAYS``
days: first-touch source, and engagements by type until then.  Every lead gets
the same time, so neither a long wait nor activity that follows a sale tells
the outcome.  Totals that the export keeps counting, such as page views, and
attributes that sales staff set later are left out for the same reason.

Leads of at least ``min_age_days`` that had not converted by then are the past:
those that became customers since are positives, the others negatives.  Every
open lead is scored with the fitted probability; for leads still in their first
days, activity so far counts.

The model is Spark ML logistic regression: features are assembled with
built-in transformers and fitted with distributed L-BFGS.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmpulse.functions.columns import count_where
from crmpulse.session import WorkTables

ENGAGEMENT_TYPES = ("CALL", "EMAIL", "MEETING", "NOTE", "TASK")
NUMERIC_FEATURES = [f"early_{t.lower()}s" for t in ENGAGEMENT_TYPES]
FIRST_DAYS = 30


def first_days_end() -> Column:
    return F.col("became_lead_at") + F.expr(f"INTERVAL {FIRST_DAYS} DAYS")


def lead_features(leads: DataFrame, links: DataFrame, as_of: datetime) -> DataFrame:
    """One row per lead with its outcome so far and the features of its first days."""
    lead_rows = leads.where(F.col("is_lead")).select(
        "contact_pk", "contact_id", "email", "owner_id", "owner_email", "became_lead_at",
        "became_customer_at", "is_customer", F.coalesce("analytics_source", F.lit("UNKNOWN")).alias("source"))
    keyed = lead_rows.select(F.col("contact_id").cast("string").alias("_cid"),
                             F.least(first_days_end(), "became_customer_at", F.lit(as_of)).alias("_cutoff"))
    early = links.join(keyed, links["contact_id"] == keyed["_cid"]).where(F.col("activity_ts") < F.col("_cutoff"))
    counts = early.groupBy("_cid").agg(*[
        count_where(F.col("engagement_type") == t).cast("double").alias(c)
        for t, c in zip(ENGAGEMENT_TYPES, NUMERIC_FEATURES)
    ])
    joined = lead_rows.join(counts, lead_rows["contact_id"].cast("string") == counts["_cid"], "left").drop("_cid")
    return joined.fillna(0.0, subset=NUMERIC_FEATURES)


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="source", outputCol="source_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="source_idx", outputCol="source_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["source_vec", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def training_rows(features: DataFrame, as_of: datetime, min_age_days: int) -> DataFrame:
    """Leads of ``min_age_days`` or more that were still open after their first days, labelled by what became of them."""
    aged = F.col("became_lead_at") <= F.lit(as_of) - F.expr(f"INTERVAL {min_age_days} DAYS")
    was_open = F.col("became_customer_at").isNull() | (F.col("became_customer_at") >= first_days_end())
    return features.where(aged & was_open).withColumn("label", F.col("is_customer").cast("double"))


def fit_conversion_model(train: DataFrame):
    return _pipeline().fit(train)


def lead_conversion_score(leads: DataFrame, links: DataFrame, as_of: datetime, min_age_days: int = 90) -> DataFrame:
    """Open leads with their modelled probability of becoming customers, highest first."""
    # Fitting passes over the features many times: write them once.
    features = WorkTables(leads.sparkSession, "lead-features").write(lead_features(leads, links, as_of))
    model = fit_conversion_model(training_rows(features, as_of, min_age_days))
    open_leads = features.where(~F.col("is_customer"))
    scored = model.transform(open_leads)
    return scored.select(
        "contact_pk", "contact_id", "email", "owner_id", "owner_email", "became_lead_at", "source",
        vector_to_array("probability")[1].alias("conversion_score"),
    ).orderBy(F.col("conversion_score").desc(), "contact_id")
