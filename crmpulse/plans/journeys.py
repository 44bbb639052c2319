"""How records move through time: contact timelines, deal stages, owner responses, ticket backlog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmpulse.functions.columns import MICROS_PER_DAY, month_start, typed
from crmpulse.operators.ranking import global_row_number, group_medians
from crmpulse.operators.versions import latest_by, latest_version

LIFECYCLE = {"CREATED": "created_at", "LEAD": "became_lead_at", "OPPORTUNITY": "became_opportunity_at",
             "CUSTOMER": "became_customer_at"}


def _events(*events: tuple[Column, Column]) -> Column:
    """Explode (type, time) pairs of a row into events."""
    return F.inline(F.array(*[F.struct(kind.alias("event_type"), at.alias("event_at")) for kind, at in events]))


def contact_timeline(contacts: DataFrame, links: DataFrame, stage_tickets: DataFrame, ticket_contacts: DataFrame,
                     submissions: DataFrame) -> DataFrame:
    """Every timed event of known contacts, numbered per contact in time order.

    Events are lifecycle steps, engagements, openings and closings of linked
    tickets, and form submissions under the contact's email (the smallest
    contact of those who share it).  Numbers come from one distributed sort,
    so a contact with very many events is spread over tasks.
    """
    known = contacts.where("contact_id IS NOT NULL")
    steps = known.select("contact_id", F.col("contact_id").cast("string").alias("source_id"),
                         _events(*[(F.lit(kind), F.col(at)) for kind, at in LIFECYCLE.items()]))

    ids = known.select("contact_id", F.col("contact_id").cast("string").alias("_id"))
    engaged = links.withColumnRenamed("contact_id", "_id").join(ids, "_id").select(
        "contact_id", F.col("engagement_id").alias("source_id"), F.col("engagement_type").alias("event_type"),
        F.col("activity_ts").alias("event_at"))

    tickets = latest_version(stage_tickets, "ticket_id", "updated_at").select("ticket_id", "created_at", "closed_date")
    linked = ticket_contacts.distinct().join(known.select("contact_id"), "contact_id").join(tickets, "ticket_id")
    supported = linked.select("contact_id", F.col("ticket_id").cast("string").alias("source_id"),
                              _events((F.lit("TICKET_OPENED"), F.col("created_at")), (F.lit("TICKET_CLOSED"), F.col("closed_date"))))

    by_email = known.groupBy(F.lower("email").alias("_email")).agg(F.min("contact_id").alias("contact_id"))
    submitted = submissions.withColumn("_email", F.lower("email")).join(by_email, "_email").select(
        "contact_id", F.col("submission_id").alias("source_id"), F.lit("FORM").alias("event_type"),
        F.col("submitted_at").alias("event_at"))

    events = (steps.unionByName(engaged).unionByName(supported).unionByName(submitted)
              .where("event_at IS NOT NULL").select("contact_id", "event_at", "event_type", "source_id"))
    ranked = global_row_number(events, [F.col(c).asc() for c in events.columns], "_place")
    firsts = ranked.groupBy("contact_id").agg(F.min("_place").alias("_first"))
    return ranked.join(firsts, "contact_id").select(
        "contact_id", (F.col("_place") - F.col("_first") + 1).alias("event_no"), "event_at", "event_type", "source_id")


def latest_stages(stages: DataFrame, dtype: str = "string") -> DataFrame:
    """The label of every pipeline stage from its latest landing, as _pipeline, _stage and stage_label."""
    read = (lambda c: F.col(c)) if dtype == "string" else (lambda c: typed(c, dtype))
    ids = stages.select(read("pipeline_id").alias("_pipeline"), read("stage_id").alias("_stage"), "stage_label", "extracted_at")
    return latest_by(ids, ["_pipeline", "_stage"], [F.col("extracted_at"), F.col("stage_label")]).drop("extracted_at")


def _with_neighbours(versions: DataFrame, key: str, updated: str) -> DataFrame:
    """One version per update time, with ``_next`` (the next update time) and ``_first`` (whether none is earlier).

    Versions without an update time stay only where a record has no others.
    """
    distinct = latest_by(versions, [key, updated], [F.col("extracted_at"), F.col("_pipeline_id"), F.col("_stage_id")])
    newest_first = Window.partitionBy(key).orderBy(F.col(updated).desc_nulls_first())
    return (distinct.withColumns({"_next": F.lag(updated).over(newest_first),
                                  "_first": F.lead(F.lit(1)).over(newest_first).isNull()})
            .where(F.col(updated).isNotNull() | F.col("_first")))


def deal_stage_durations(stage_deals: DataFrame, deal_stages: DataFrame, as_of: datetime) -> DataFrame:
    """Days every deal spent in each stage it held, up to ``as_of``.

    A version's stage holds from its update time until the next one.  The
    first stay begins with the record's creation if that is earlier.  A deal
    whose versions carry no update time gets its latest stage without times.
    """
    versions = stage_deals.select("deal_id", "updated_at_raw", "created_at_raw", "extracted_at",
                                  F.col("pipeline_id").alias("_pipeline_id"), F.col("deal_stage_id").alias("_stage_id"))
    updated = F.col("updated_at_raw")
    stays = _with_neighbours(versions, "deal_id", "updated_at_raw").select(
        "deal_id", F.col("_pipeline_id").alias("pipeline_id"), F.col("_stage_id").alias("deal_stage_id"),
        F.when(F.col("_first") & updated.isNotNull(), F.least("created_at_raw", updated)).otherwise(updated).alias("start"),
        F.least(F.coalesce("_next", F.lit(as_of)), F.lit(as_of)).alias("end"))
    micros = F.when(F.col("start").isNotNull(), F.greatest(F.lit(0), F.unix_micros("end") - F.unix_micros("start")))
    held = stays.groupBy("deal_id", "pipeline_id", "deal_stage_id").agg(
        F.min("start").alias("first_entered_at"), (F.sum(micros) / F.lit(float(MICROS_PER_DAY))).alias("days_in_stage"))
    labels = latest_stages(deal_stages)
    return held.join(labels, (held["pipeline_id"] == labels["_pipeline"]) & (held["deal_stage_id"] == labels["_stage"]), "left").select(
        "deal_id", "pipeline_id", "deal_stage_id", "stage_label", "first_entered_at", "days_in_stage")


def stage_duration_summary(durations: DataFrame) -> DataFrame:
    """Deals and their median days per pipeline and stage."""
    keys = ["pipeline_id", "deal_stage_id"]
    return group_medians(durations, keys, "days_in_stage", "deals_count", "median_days")


def owner_response_time(contacts: DataFrame, links: DataFrame, as_of: datetime) -> DataFrame:
    """Per contact owner and month of lead: leads, answered ones, and the median hours to the answer.

    A lead is answered by its owner's first engagement with it from the lead
    time up to ``as_of``.
    """
    leads = contacts.where("became_lead_at IS NOT NULL AND owner_id IS NOT NULL").select(
        F.col("contact_id").cast("string").alias("_contact"), "owner_id", "owner_email", "became_lead_at")
    engaged = links.where(F.col("activity_ts") <= F.lit(as_of)).select(
        F.col("contact_id").alias("_contact"), "owner_id", "activity_ts")
    answers = (leads.select("_contact", "owner_id", "became_lead_at").join(engaged, ["_contact", "owner_id"])
               .where("activity_ts >= became_lead_at").groupBy("_contact").agg(F.min("activity_ts").alias("_answer")))
    hours = (F.unix_micros("_answer") - F.unix_micros("became_lead_at")) / F.lit(3_600_000_000.0)
    timed = leads.join(answers, "_contact", "left").select(
        "owner_id", month_start("became_lead_at").alias("lead_month"), "owner_email", hours.alias("_hours"))
    keys = ["owner_id", "lead_month"]
    counts = timed.groupBy(*keys).agg(F.max("owner_email").alias("owner_email"), F.count(F.lit(1)).alias("leads_count"))
    medians = group_medians(timed.where("_hours IS NOT NULL"), keys, "_hours", "answered_leads_count", "median_response_hours")
    return counts.join(medians, keys, "left").select(
        "owner_id", "owner_email", "lead_month", "leads_count",
        F.coalesce("answered_leads_count", F.lit(0)).cast("bigint").alias("answered_leads_count"), "median_response_hours")


def ticket_backlog_daily(stage_tickets: DataFrame, ticket_stages: DataFrame, as_of: datetime) -> DataFrame:
    """Open tickets at the end of every UTC day that ended by ``as_of``, per stage they were in that day.

    Every ticket adds one to its stage on the day it enters and takes one away
    on the day it leaves or closes.  Summing these changes gives the backlog
    without a row for every ticket and day.
    """
    versions = stage_tickets.select("ticket_id", "updated_at", "created_at", "closed_date", "extracted_at",
                                    typed("pipeline_id", "bigint").alias("_pipeline_id"),
                                    typed("pipeline_stage_id", "bigint").alias("_stage_id"))
    stays = _with_neighbours(versions, "ticket_id", "updated_at")
    last = latest_version(versions.drop("_pipeline_id", "_stage_id"), "ticket_id", "updated_at").select(
        "ticket_id", F.to_date("created_at").alias("_opened"), F.to_date("closed_date").alias("_closed"))
    today = F.to_date(F.lit(as_of))
    # First day in the stage, and first day no longer in it or no longer open.
    enters = F.when(F.col("_first"), F.col("_opened")).otherwise(F.greatest("_opened", F.to_date("updated_at")))
    leaves = F.least(F.to_date("_next"), F.col("_closed"), today)
    spans = (stays.drop("created_at", "closed_date").join(last, stays["ticket_id"].eqNullSafe(last["ticket_id"]))
             .where("_opened IS NOT NULL")
             .select(F.col("_pipeline_id").alias("pipeline_id"), F.col("_stage_id").alias("pipeline_stage_id"),
                     enters.alias("enters"), leaves.alias("leaves")).where("enters < leaves"))
    change = F.inline(F.array(F.struct(F.col("enters").alias("day"), F.lit(1).alias("change")),
                              F.struct(F.col("leaves").alias("day"), F.lit(-1).alias("change"))))
    keys = ["pipeline_id", "pipeline_stage_id"]
    changes = spans.select(*keys, change).groupBy(*keys, "day").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    levels = changes.select(*keys, "day", F.sum("change").over(in_order).alias("open_tickets_count"),
                            F.lead("day").over(in_order).alias("until")).where("open_tickets_count > 0")
    days = levels.select(F.explode(F.sequence("day", F.date_sub("until", 1))).alias("backlog_date"), *keys, "open_tickets_count")
    labels = latest_stages(ticket_stages, "bigint")
    return days.join(labels, (days["pipeline_id"] == labels["_pipeline"]) & (days["pipeline_stage_id"] == labels["_stage"]), "left").select(
        "backlog_date", *keys, "stage_label", "open_tickets_count")
