"""Customer success: ticket mart, client mart and ticket KPIs.

Ticket-contact bridges come from every landed ticket version, so links
repeat.  Per-contact measures are therefore computed on (contact, ticket,
link rows) pairs: the bridge is reduced before joining, and distinct ticket
counts become plain counts of pairs.  A contact linked from everywhere stays
one partial aggregate per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.functions.columns import count_where, month_start, ratio

HIGH_SATISFACTION_DAYS = 1
MEDIUM_SATISFACTION_DAYS = 3


def satisfaction_proxy(is_closed, is_reopened, days):
    """HIGH within a day, MEDIUM within three, LOW otherwise (open, reopened or no duration)."""
    settled = is_closed & ~is_reopened
    return (F.when(settled & (days <= HIGH_SATISFACTION_DAYS), "HIGH")
            .when(settled & (days <= MEDIUM_SATISFACTION_DAYS), "MEDIUM")
            .otherwise("LOW"))


def _link_pairs(ticket_contacts: DataFrame) -> DataFrame:
    return ticket_contacts.groupBy("contact_id", "ticket_id").agg(F.count(F.lit(1)).alias("_links"))


#: Satisfaction classes and the columns that count tickets in them.
SATISFACTION_COUNTS = {"HIGH": "tickets_high_sat_count", "MEDIUM": "tickets_medium_sat_count", "LOW": "tickets_low_sat_count"}


def _ticket_measures(ticket_contacts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per linked contact: all ticket measures, satisfaction included, from one pass over tickets and links."""
    satisfaction = satisfaction_proxy(F.col("is_closed"), F.col("is_reopened"), F.col("time_to_close_days"))
    per_ticket = tickets.groupBy(F.col("ticket_id").alias("_t")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("is_closed").alias("_closed"),
        F.max("is_reopened").alias("_reopened"),
        F.min("created_at").alias("_created_min"),
        F.max("created_at").alias("_created_max"),
        F.sum(F.when(F.col("is_closed"), F.col("time_to_close_days"))).alias("_ttc_sum"),
        count_where(F.col("is_closed") & F.col("time_to_close_days").isNotNull()).alias("_ttc_rows"),
        *[count_where(satisfaction == c).alias(f"_{c}") for c in SATISFACTION_COUNTS],
    )
    pairs = _link_pairs(ticket_contacts)
    joined = pairs.join(per_ticket, pairs["ticket_id"] == per_ticket["_t"], "left")
    matched = F.col("_t").isNotNull()
    agg = joined.groupBy("contact_id").agg(
        count_where(matched).alias("tickets_count"),
        count_where(matched & F.col("_closed")).alias("tickets_closed_count"),
        count_where(matched & ~F.col("_closed")).alias("tickets_open_count"),
        F.min("_created_min").alias("first_ticket_created_at"),
        F.max("_created_max").alias("last_ticket_created_at"),
        count_where(matched & F.col("_reopened")).alias("tickets_reopened_count"),
        F.sum(F.col("_links") * F.col("_ttc_sum")).alias("_ttc_total"),
        F.sum(F.col("_links") * F.col("_ttc_rows")).alias("_ttc_weight"),
        *[F.sum(F.col("_links") * F.col(f"_{c}")).alias(name) for c, name in SATISFACTION_COUNTS.items()],
    )
    return agg.select(
        "contact_id", "tickets_count", "tickets_closed_count", "tickets_open_count",
        "first_ticket_created_at", "last_ticket_created_at", "tickets_reopened_count",
        ratio("_ttc_total", "_ttc_weight").alias("avg_time_to_close_days"),
        (F.col("tickets_count") > 1).alias("has_recurring_tickets"), *SATISFACTION_COUNTS.values(),
    )


def contact_ticket_rollup(ticket_contacts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per linked contact: distinct ticket counts by state, dates, mean close time and recurrence."""
    return _ticket_measures(ticket_contacts, tickets).drop(*SATISFACTION_COUNTS.values())


def cs_tickets(tickets: DataFrame, ticket_contacts: DataFrame, contacts: DataFrame) -> DataFrame:
    per_ticket = ticket_contacts.groupBy(F.col("ticket_id").alias("_t")).agg(
        F.count_distinct("contact_id").alias("contacts_count"),
        F.min("contact_id").alias("primary_contact_id"),
    )
    c = contacts.select(
        F.col("contact_id").alias("_c"),
        F.col("contact_pk").alias("primary_contact_pk"),
        F.col("email").alias("primary_contact_email"),
        F.col("full_name").alias("primary_contact_name"),
        F.col("lifecycle_stage").alias("primary_contact_lifecycle_stage"),
        F.col("became_customer_at").alias("primary_contact_became_customer_at"),
        F.col("became_lead_at").alias("primary_contact_became_lead_at"),
    )
    joined = tickets.join(per_ticket, tickets["ticket_id"] == per_ticket["_t"], "left")
    joined = joined.join(c, joined["primary_contact_id"] == c["_c"], "left")
    return joined.select(
        "ticket_id", "subject", "content", "source_type", "pipeline_id", "pipeline_label",
        "pipeline_stage_id", "stage_label", "ticket_state", "is_closed_stage", "stage_display_order",
        "is_closed", "is_reopened", "created_at", "updated_at", "closed_at", "last_closed_at",
        "time_to_close_ms", "time_to_close_days", "ticket_age_days", "note_count",
        "contacts_count", "primary_contact_id", "primary_contact_pk", "primary_contact_email",
        "primary_contact_name", "primary_contact_lifecycle_stage", "primary_contact_became_customer_at",
        "primary_contact_became_lead_at",
        F.col("primary_contact_became_customer_at").isNotNull().alias("is_customer_ticket"),
        satisfaction_proxy(F.col("is_closed"), F.col("is_reopened"), F.col("time_to_close_days"))
        .alias("satisfaction_proxy"),
        "extracted_at",
    )


def cs_clients(leads: DataFrame, ticket_contacts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every contact with ticket measures and satisfaction classes of linked tickets."""
    r = _ticket_measures(ticket_contacts, tickets).withColumnRenamed("contact_id", "_rc").withColumn("tickets_with_cs_count", F.col("tickets_count"))
    joined = leads.join(r, leads["contact_id"] == r["_rc"], "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return joined.select(
        "contact_pk", "contact_id", "email", "full_name", "lifecycle_stage", "is_customer",
        "became_customer_at", "became_customer_date", "owner_id", "owner_email", "owner_first_name",
        "owner_last_name",
        zero("tickets_count"), zero("tickets_closed_count"), zero("tickets_open_count"),
        zero("tickets_reopened_count"), "avg_time_to_close_days",
        F.coalesce("has_recurring_tickets", F.lit(False)).alias("has_recurring_tickets"),
        "first_ticket_created_at", "last_ticket_created_at",
        zero("tickets_with_cs_count"), zero("tickets_high_sat_count"), zero("tickets_medium_sat_count"),
        zero("tickets_low_sat_count"),
        ratio("tickets_high_sat_count", "tickets_with_cs_count").alias("high_satisfaction_ratio"),
    )


def recurring_ticket_clients(clients: DataFrame) -> DataFrame:
    return clients.select(
        "contact_pk", "contact_id", "email", "full_name", "lifecycle_stage", "is_customer",
        "became_customer_at", "owner_id", "owner_email", "owner_first_name", "owner_last_name",
        "tickets_count", "tickets_closed_count", "tickets_open_count", "tickets_reopened_count",
        "has_recurring_tickets", "first_ticket_created_at", "last_ticket_created_at",
    )


def satisfaction_proxy_global(tickets_mart: DataFrame) -> DataFrame:
    """One row of class counts and shares, overall and for customer tickets."""
    sat, cust = F.col("satisfaction_proxy"), F.col("is_customer_ticket")
    counts = []
    for suffix, scope in (("", F.lit(True)), ("_customers", cust)):
        counts += [
            count_where(scope).alias(f"tickets_total{suffix}"),
            count_where(scope & (sat == "HIGH")).alias(f"high_count{suffix}"),
            count_where(scope & (sat == "MEDIUM")).alias(f"medium_count{suffix}"),
            count_where(scope & (sat == "LOW")).alias(f"low_count{suffix}"),
        ]
    agg = tickets_mart.agg(*counts)
    cols = []
    for suffix in ("", "_customers"):
        total = f"tickets_total{suffix}"
        cols += [total, f"high_count{suffix}", f"medium_count{suffix}", f"low_count{suffix}"]
        cols += [ratio(f"{k}_count{suffix}", total).alias(f"{k}_ratio{suffix}") for k in ("high", "medium", "low")]
    return agg.select(*cols)


def ticket_resolution_monthly(tickets: DataFrame) -> DataFrame:
    """Tickets created and closed per month, from ticket rows with a creation time.

    Each row yields up to two events (its creation month, and its closing
    month when closed), so both series come from one pass and one
    aggregation instead of two aggregations aligned by a full outer join.
    Works on current tickets or the ticket mart, which has the same rows.
    """
    dated = tickets.where(F.col("created_at").isNotNull())
    events = dated.select(F.explode(F.array(
        F.struct(month_start("created_at").alias("month_start"), F.lit("created").alias("kind")),
        F.when(F.col("is_closed") & F.col("closed_at").isNotNull(),
               F.struct(month_start("closed_at").alias("month_start"), F.lit("closed").alias("kind"))),
    )).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    agg = events.groupBy("month_start").agg(
        count_where(F.col("kind") == "created").alias("tickets_created_count"),
        count_where(F.col("kind") == "closed").alias("tickets_closed_count"),
    )
    return agg.withColumn(
        "tickets_resolution_rate", ratio("tickets_closed_count", "tickets_created_count")
    ).orderBy("month_start")


def time_to_close_global(tickets_mart: DataFrame) -> DataFrame:
    closed = tickets_mart.where(F.col("is_closed") & F.col("time_to_close_days").isNotNull())
    return closed.agg(
        F.count(F.lit(1)).alias("tickets_closed_count"),
        F.avg("time_to_close_days").alias("avg_time_to_close_days"),
    )
