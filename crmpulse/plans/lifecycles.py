"""What was true at a given time: contacts at their engagements, deals still open after so many days, likely duplicates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmpulse.functions.columns import MICROS_PER_DAY, count_where
from crmpulse.operators.asof import state_at
from crmpulse.operators.similar import joined_text, similar_texts
from crmpulse.operators.versions import latest_version
from crmpulse.plans.revenue import latest_deals
from crmpulse.session import WorkTables


def engagement_contact_state(links: DataFrame, stage_contacts: DataFrame) -> DataFrame:
    """Owner and lifecycle stage that each engaged contact had at the time of the engagement."""
    known = links.select("engagement_type", "engagement_id", F.col("contact_id").alias("_text"), F.expr("try_cast(contact_id AS bigint)").alias("contact_id"),
                         F.col("activity_ts").alias("activity_at")).where("_text = cast(contact_id AS string)").drop("_text")
    found = state_at(known, stage_contacts, "contact_id", "activity_at", "updated_at", ["owner_id", "lifecycle_stage"], "extracted_at")
    return found.withColumnsRenamed({"owner_id_then": "contact_owner_id", "lifecycle_stage_then": "lifecycle_stage"})


def deal_closing_curve(stage_deals: DataFrame, as_of: datetime) -> DataFrame:
    """Share of each pipeline's deals still open after so many days, by the product-limit estimate.

    Open deals count as long as they have been watched: they are at risk up to
    their age at ``as_of`` and never counted as closed.
    """
    now = F.lit(as_of)
    deals = latest_deals(stage_deals).select("pipeline_id", "deal_status", F.col("createdate").alias("opened"), F.col("closedate").alias("closed")).where(F.col("opened") <= now)
    is_open = F.col("deal_status") == "OPEN"
    deals = deals.where(is_open | (F.col("closed") >= F.col("opened")))
    unfinished = is_open | (F.col("closed") > now)
    end = F.when(unfinished, now).otherwise(F.col("closed"))
    days = F.floor((F.unix_micros(end) - F.unix_micros("opened")) / F.lit(MICROS_PER_DAY)).cast("int")
    counts = deals.groupBy("pipeline_id", days.alias("days")).agg(
        F.count(F.lit(1)).alias("deals"), count_where(~unfinished).alias("closed_count"))
    later = Window.partitionBy("pipeline_id").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk_count", F.sum("deals").over(later)).where("closed_count > 0")
    earlier = Window.partitionBy("pipeline_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("pipeline_id", "days", "at_risk_count", "closed_count",
                          F.product(1 - F.col("closed_count") / F.col("at_risk_count")).over(earlier).alias("open_share"))


def likely_duplicates(contacts: DataFrame, stage_companies: DataFrame, max_edit_share: float = 0.1) -> DataFrame:
    """Pairs of contacts, and of companies, whose names and addresses differ by few characters.

    Records with equal text are compared as one and paired afterwards.
    """
    companies = latest_version(stage_companies, "company_id", "updated_at_raw")
    parts, work = [], WorkTables(contacts.sparkSession, "likely-duplicates")
    for kind, records in (("contact", contacts.select(F.col("contact_id").alias("id"), joined_text("full_name", "email").alias("text"))),
                          ("company", companies.select(F.col("company_id").alias("id"), joined_text("name", "domain").alias("text")))):
        # Written once, as the payloads behind them would be parsed again for every use.
        records = work.write(records.where("id IS NOT NULL AND text IS NOT NULL"))
        alike = similar_texts(records.select("text").distinct(), max_edit_share)
        a, b = records.toDF("id_a", "text_a"), records.toDF("id_b", "text_b")
        same = a.join(b, a["text_a"] == b["text_b"]).where("id_a < id_b").select("id_a", "id_b", F.lit(0).alias("edits"))
        pairs = alike.join(a, "text_a").join(b, "text_b").select("id_a", "id_b", "edits").unionByName(same)
        parts.append(pairs.select(F.lit(kind).alias("record_type"), F.least("id_a", "id_b").alias("record_id"),
                                  F.greatest("id_a", "id_b").alias("duplicate_id"), "edits"))
    return parts[0].unionByName(parts[1])
