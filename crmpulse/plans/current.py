"""Current state: one row per CRM record, enriched with owners and stages.

Every function takes staged DataFrames and applies the latest-version rule
(:func:`crmpulse.operators.versions.latest_version`).  Owners are joined
without a broadcast hint: the owner dimension grows with the account, and
adaptive execution broadcasts it only when its measured size is under the
threshold.  Pipeline stages are a fixed, small dimension and are broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.functions.columns import days_between, joined_name, seconds_between, typed
from crmpulse.operators.versions import latest_version

OWNER_COLUMNS = ["owner_email", "owner_first_name", "owner_last_name", "owner_is_archived"]


def current_owners(owners_all: DataFrame, owners_archived: DataFrame) -> DataFrame:
    """Latest owner version over both streams.

    Archived owners enter twice: once from the union (flag from the stream)
    and once from the archived stream (flag from the payload).  Between tied
    candidates the archived one wins.
    """
    from_union = owners_all.select(
        "owner_id", "email", "first_name", "last_name",
        F.col("is_archived").alias("archived_flag"),
        "created_at", "updated_at", "user_id", "user_id_incl_inactive", "extracted_at",
    )
    from_archived = owners_archived.select(
        "owner_id", "email", "first_name", "last_name", "archived_flag",
        "created_at", "updated_at", F.lit(None).cast("bigint").alias("user_id"),
        "user_id_incl_inactive", "extracted_at",
    )
    return _pick_current_owner(from_union.unionByName(from_archived))


def current_owners_from_rows(rows: DataFrame) -> DataFrame:
    """:func:`current_owners` from both owner streams typed in one scan.

    Every row is a candidate with the archived flag taken from its stream;
    rows of the archived stream are a second candidate with the payload's
    flag and no user id.  Same result as the two-table form, one scan.
    """
    archived_stream = F.col("stream") == "owners_archived"
    candidate = F.array(
        F.struct(archived_stream.alias("archived_flag"),
                 F.when(~archived_stream, F.col("user_id")).alias("user_id")),
        F.when(archived_stream, F.struct(F.col("archived_flag").alias("archived_flag"),
                                         F.lit(None).cast("bigint").alias("user_id"))),
    )
    candidates = rows.select(
        "owner_id", "email", "first_name", "last_name", "created_at", "updated_at",
        "user_id_incl_inactive", "extracted_at", F.explode(candidate).alias("c"),
    ).where(F.col("c").isNotNull()).select(
        "owner_id", "email", "first_name", "last_name", F.col("c.archived_flag").alias("archived_flag"),
        "created_at", "updated_at", F.col("c.user_id").alias("user_id"), "user_id_incl_inactive", "extracted_at",
    )
    return _pick_current_owner(candidates)


def _pick_current_owner(candidates: DataFrame) -> DataFrame:
    latest = latest_version(candidates, "owner_id", "updated_at", prefer=[F.col("archived_flag")])
    return latest.select(
        "owner_id", "email", "first_name", "last_name",
        F.coalesce("archived_flag", F.lit(False)).alias("is_archived"),
        "created_at", "updated_at",
        F.coalesce("user_id", "user_id_incl_inactive").alias("user_id"),
        "extracted_at",
    )


def owner_lookup(owners: DataFrame) -> DataFrame:
    """Owner attributes keyed by ``owner_id``, prefixed for joining onto facts."""
    return owners.select(
        F.col("owner_id").alias("_owner_key"),
        F.col("email").alias("owner_email"),
        F.col("first_name").alias("owner_first_name"),
        F.col("last_name").alias("owner_last_name"),
        F.col("is_archived").alias("owner_is_archived"),
    )


def with_owner(df: DataFrame, owners: DataFrame | None, key: str = "owner_id") -> DataFrame:
    """Left-join owner attributes; unmatched rows keep NULLs.

    Without ``owners`` the columns are typed NULLs: reports that never read
    owner attributes skip the owner plan entirely.
    """
    if owners is None:
        return df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in zip(
            OWNER_COLUMNS, ["string", "string", "string", "boolean"])])
    lookup = owner_lookup(owners)
    return df.join(lookup, df[key] == lookup["_owner_key"], "left").drop("_owner_key")


def current_contacts(stage_contacts: DataFrame, owners: DataFrame | None) -> DataFrame:
    latest = latest_version(stage_contacts, "contact_id", "updated_at")
    joined = with_owner(latest, owners)
    return joined.select(
        F.col("contact_id").alias("contact_pk"),
        "contact_id", "email", "first_name", "last_name",
        joined_name("first_name", "last_name").alias("full_name"),
        "country", "owner_id", *OWNER_COLUMNS,
        "lifecycle_stage", "lead_status",
        F.col("marketable_status").alias("is_marketable"),
        "created_at", "updated_at",
        F.col("lifecyclestage_lead_date").alias("became_lead_at"),
        F.col("lifecyclestage_opportunity_date").alias("became_opportunity_at"),
        F.col("lifecyclestage_customer_date").alias("became_customer_at"),
        "analytics_source", "analytics_first_url", "analytics_first_referrer",
        "num_page_views", "num_visits",
        F.col("first_analytics_ts").alias("first_analytics_at"),
        F.col("last_analytics_ts").alias("last_analytics_at"),
        "first_touch_campaign", "last_touch_campaign", "companies_json", "extracted_at",
    )


def deal_status(is_won, is_lost, is_closed):
    return (F.when(is_won, "WON").when(is_lost, "LOST").when(is_closed, "CLOSED_OTHER").otherwise("OPEN"))


def current_deals(stage_deals: DataFrame, deal_stages: DataFrame, owners: DataFrame | None) -> DataFrame:
    """Latest deal version with its stage (every landed copy of the pipeline) and owner."""
    latest = latest_version(stage_deals, "deal_id", "updated_at_raw")
    stages = deal_stages.select(
        F.col("pipeline_id").alias("_pipeline"), F.col("stage_id").alias("_stage"),
        "pipeline_label", "stage_label", "is_closed_stage",
        F.col("display_order").alias("stage_display_order"),
        F.col("stage_probability").alias("pipeline_stage_probability"),
    )
    staged = latest.join(
        stages,
        (latest["pipeline_id"] == stages["_pipeline"]) & (latest["deal_stage_id"] == stages["_stage"]),
        "left",
    )
    joined = with_owner(staged, owners)
    created, closed = F.col("createdate"), F.col("closedate")
    return joined.select(
        F.col("deal_id").alias("deal_pk"), "deal_id", "deal_name", "deal_type", "currency",
        "owner_id", *OWNER_COLUMNS,
        "pipeline_id", "pipeline_label", "deal_stage_id", "stage_label", "is_closed_stage",
        "stage_display_order", "pipeline_stage_probability", "stage_probability",
        "stage_probability_shadow", "is_closed", "is_won", "is_lost",
        deal_status(F.col("is_won"), F.col("is_lost"), F.col("is_closed")).alias("deal_status"),
        "hs_acv", "hs_tcv", "amount_in_home_currency", "hs_closed_amount",
        "hs_closed_amount_in_home_currency",
        created.alias("created_at"), F.to_date(created).alias("created_date"),
        closed.alias("closed_at"), F.to_date(closed).alias("closed_date"),
        F.col("lastmodifieddate").alias("last_modified_at"), "owner_assigned_at",
        F.when(closed.isNotNull(), days_between(created, closed)).alias("sales_cycle_days"),
        "analytics_latest_source", "analytics_latest_source_ts", "analytics_source_data_1",
        "primary_company_id", "companies_json", "line_items_json",
        "created_at_raw", "updated_at_raw", "extracted_at",
    )


ENGAGEMENT_COLUMNS = [
    "engagement_id", "engagement_type", "created_at", "updated_at", "activity_timestamp",
    "activity_date", "owner_id", "status", "outcome", "direction", "duration_seconds",
    "subject", "body_text", "body_html", "is_completed",
    "contacts_json", "companies_json", "deals_json", "tickets_json", "extracted_at",
]


def engagement_versions(calls: DataFrame, emails: DataFrame, meetings: DataFrame,
                        notes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every staged engagement version of the five types in one schema."""
    none_s = F.lit(None).cast("string")

    def shape(df, kind, id_col, activity, status=none_s, outcome=none_s, direction=none_s,
              duration=None, subject=none_s, body_text=none_s, body_html=none_s, completed=None):
        return df.select(
            F.col(id_col).cast("string").alias("engagement_id"),
            F.lit(kind).alias("engagement_type"),
            F.col("created_at_raw").alias("created_at"),
            F.col("updated_at_raw").alias("updated_at"),
            activity.alias("activity_timestamp"),
            F.to_date(activity).alias("activity_date"),
            "owner_id",
            status.alias("status"), outcome.alias("outcome"), direction.alias("direction"),
            (duration if duration is not None else F.lit(None)).cast("double").alias("duration_seconds"),
            subject.alias("subject"), body_text.alias("body_text"), body_html.alias("body_html"),
            (completed if completed is not None else F.lit(None)).cast("boolean").alias("is_completed"),
            "contacts_json", "companies_json", "deals_json", "tickets_json", "extracted_at",
        )

    c = F.col
    parts = [
        shape(calls, "CALL", "call_id", c("call_timestamp"), status=c("status"), outcome=c("outcome"),
              direction=c("direction"), duration=c("duration_seconds")),
        shape(emails, "EMAIL", "email_id", c("email_timestamp"), status=c("status"),
              direction=c("direction"), subject=c("subject")),
        shape(meetings, "MEETING", "meeting_id", c("meeting_timestamp"),
              duration=seconds_between(c("start_time"), c("end_time")), subject=c("title"),
              body_text=c("body")),
        shape(notes, "NOTE", "note_id", c("created_at_raw"), body_text=c("body_text"),
              body_html=c("body_html")),
        shape(tasks, "TASK", "task_id", c("task_timestamp"), status=c("status"), subject=c("subject"),
              completed=c("is_completed") != 0),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def engagement_versions_parsed(parsed: DataFrame) -> DataFrame:
    """Every landed engagement version in one schema, from a single parse of the raw table.

    ``parsed`` holds ``stream``, the parsed payload ``j`` and ``extracted_at``
    (:func:`crmpulse.plans.staging.parsed_engagements`).  Type-specific
    fields are chosen by stream with conditional expressions, so the raw
    table is scanned and parsed once instead of once per engagement type.
    Typing follows the per-type staging tables.
    """
    stream = F.col("stream")

    def p(name):
        return F.col(f"j.properties.{name}")

    kind = (F.when(stream == "engagements_calls", "CALL").when(stream == "engagements_emails", "EMAIL")
            .when(stream == "engagements_meetings", "MEETING").when(stream == "engagements_notes", "NOTE")
            .when(stream == "engagements_tasks", "TASK"))
    typed_rows = parsed.select(kind.alias("engagement_type"), "j", "extracted_at").where(
        F.col("engagement_type").isNotNull())
    t = F.col("engagement_type")
    created = typed(F.col("j.createdAt"), "timestamp")
    activity = F.when(t == "NOTE", created).otherwise(typed(p("hs_timestamp"), "timestamp"))
    return typed_rows.select(
        typed(F.col("j.id"), "bigint").cast("string").alias("engagement_id"),
        t.alias("engagement_type"),
        created.alias("created_at"),
        typed(F.col("j.updatedAt"), "timestamp").alias("updated_at"),
        activity.alias("activity_timestamp"),
        F.to_date(activity).alias("activity_date"),
        typed(p("hubspot_owner_id"), "bigint").alias("owner_id"),
        F.when(t == "CALL", p("hs_call_status")).when(t == "EMAIL", p("hs_email_status"))
        .when(t == "TASK", p("hs_task_status")).alias("status"),
        F.when(t == "CALL", p("hs_call_outcome")).alias("outcome"),
        F.when(t == "CALL", p("hs_call_direction")).when(t == "EMAIL", p("hs_email_direction")).alias("direction"),
        F.when(t == "CALL", typed(p("hs_call_duration"), "int").cast("double"))
        .when(t == "MEETING", seconds_between(typed(p("hs_meeting_start_time"), "timestamp"),
                                              typed(p("hs_meeting_end_time"), "timestamp")))
        .alias("duration_seconds"),
        F.when(t == "EMAIL", p("hs_email_subject")).when(t == "TASK", p("hs_task_subject"))
        .when(t == "MEETING", p("hs_meeting_title")).alias("subject"),
        F.when(t == "MEETING", p("hs_meeting_body")).when(t == "NOTE", p("hs_body_preview")).alias("body_text"),
        F.when(t == "NOTE", p("hs_note_body")).alias("body_html"),
        F.when(t == "TASK", F.coalesce(typed(p("hs_task_is_completed"), "int"), F.lit(0)) != 0).alias("is_completed"),
        F.col("j.contacts").alias("contacts_json"),
        F.col("j.companies").alias("companies_json"),
        F.col("j.deals").alias("deals_json"),
        F.col("j.tickets").alias("tickets_json"),
        "extracted_at",
    )


def current_engagements(versions: DataFrame, owners: DataFrame | None) -> DataFrame:
    latest = latest_version(versions, ["engagement_type", "engagement_id"], "updated_at")
    return with_owner(latest, owners).select(*ENGAGEMENT_COLUMNS, *OWNER_COLUMNS)


def current_goals(stage_goals: DataFrame, owners: DataFrame) -> DataFrame:
    latest = latest_version(stage_goals, "goal_id", "updated_at_raw")
    joined = with_owner(latest, owners)
    start, end = F.col("start_datetime"), F.col("end_datetime")
    return joined.select(
        "goal_id", "goal_name", "goal_type", "status", "outcome",
        start.alias("start_at"), end.alias("end_at"),
        F.year(start).alias("start_year"), F.month(start).alias("start_month"),
        F.year(end).alias("end_year"), F.month(end).alias("end_month"),
        "assignee_user_id", "owner_id", *OWNER_COLUMNS,
        "target_amount", "target_amount_home_currency", "kpi_value", "kpi_progress_percent",
        "currency_code", "created_at_raw", "updated_at_raw", "extracted_at",
    )


def current_products(stage_products: DataFrame) -> DataFrame:
    latest = latest_version(stage_products, "product_id", "updated_at_raw")
    return latest.select(
        "product_id", F.col("name").alias("product_name"), "status", "price", "price_eur",
        F.col("createdate").alias("created_at"), F.col("lastmodifieddate").alias("last_modified_at"),
        "created_at_raw", "updated_at_raw", "extracted_at",
    )


def current_form_submissions(stage_submissions: DataFrame) -> DataFrame:
    """Latest submission version per conversion id (all NULL ids form one group)."""
    latest = latest_version(stage_submissions, "conversion_id", "updated_at")
    return latest.select(
        F.col("conversion_id").alias("submission_id"), "form_id", "page_url", "submitted_at",
        "updated_at", "extracted_at", "email", "first_name", "last_name", "values_json",
    )


def current_tickets(stage_tickets: DataFrame, ticket_stages: DataFrame, note_tickets: DataFrame | None,
                    as_of: datetime) -> DataFrame:
    """Latest ticket version with stage attributes, note count, close time and age.

    Without ``note_tickets`` there is no note count, and notes need not be read.
    """
    latest = latest_version(stage_tickets, "ticket_id", "updated_at").select(
        "*",
        typed("pipeline_id", "bigint").alias("_pipeline_num"),
        typed("pipeline_stage_id", "bigint").alias("_stage_num"),
    )
    stages = ticket_stages.select(
        typed("pipeline_id", "bigint").alias("_p"), typed("stage_id", "bigint").alias("_s"),
        "pipeline_label", "stage_label", "ticket_state", "is_closed_stage",
        F.col("display_order").alias("stage_display_order"),
    )
    joined = latest.join(stages, (latest["_pipeline_num"] == stages["_p"]) & (latest["_stage_num"] == stages["_s"]),
                         "left")
    note_count = []
    if note_tickets is not None:
        # Aggregate the note bridge before joining: one row per ticket.
        notes = note_tickets.groupBy(F.col("ticket_id").alias("_t")).agg(F.count(F.lit(1)).alias("_notes"))
        joined = joined.join(notes, joined["ticket_id"] == notes["_t"], "left")
        note_count = [F.coalesce(F.col("_notes"), F.lit(0)).cast("bigint").alias("note_count")]
    closed_at, last_closed = F.col("closed_date"), F.col("last_closed_date")
    return joined.select(
        "ticket_id", "subject", "content", "source_type",
        F.col("_pipeline_num").alias("pipeline_id"), "pipeline_label",
        F.col("_stage_num").alias("pipeline_stage_id"), "stage_label", "ticket_state",
        "is_closed_stage", "stage_display_order", "is_closed",
        F.coalesce(last_closed > closed_at, F.lit(False)).alias("is_reopened"),
        "created_at", "updated_at", closed_at.alias("closed_at"), last_closed.alias("last_closed_at"),
        "time_to_close_ms",
        F.when(F.col("is_closed") & F.col("time_to_close_ms").isNotNull(),
               F.col("time_to_close_ms") / F.lit(86_400_000.0)).alias("time_to_close_days"),
        F.when(~F.col("is_closed") & F.col("created_at").isNotNull(),
               days_between(F.col("created_at"), F.lit(as_of))).alias("ticket_age_days"),
        *note_count,
        "created_by_contact_id", "primary_company_id", "primary_company_name",
        "contacts_json", "extracted_at",
    )


def deal_line_items_enriched(line_items: DataFrame, deals: DataFrame) -> DataFrame:
    links = line_items.distinct()
    d = deals.select(
        F.col("deal_id").alias("_deal"), "deal_name", "owner_id", "created_date", "closed_date",
        "deal_status", "hs_closed_amount_in_home_currency",
    )
    return links.join(d, links["deal_id"] == d["_deal"], "left").select(
        "deal_id", "line_item_id", "deal_name", "owner_id", "created_date", "closed_date",
        "deal_status", "hs_closed_amount_in_home_currency",
    )
