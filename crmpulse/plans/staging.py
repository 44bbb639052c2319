"""Staging: landed JSON versions to typed columns and bridge tables.

Each function reads one raw table (or one stream of it), parses the payload
once with a declared schema and projects typed columns.  Nothing is removed:
every version, re-extraction and repeated landing stays, because the
current-state layer needs all of them.  Non-text fields turn blank text into
NULL and then cast strictly; text fields keep blanks unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmpulse.functions.columns import blank_to_null, epoch_millis, flag, money, ts, typed
from crmpulse.operators.arrays import bridge
from crmpulse.sources import payloads as P
from crmpulse.sources.raw import RawTables, parse_payload

ENGAGEMENT_STREAMS = {
    "CALL": "engagements_calls",
    "EMAIL": "engagements_emails",
    "MEETING": "engagements_meetings",
    "NOTE": "engagements_notes",
    "TASK": "engagements_tasks",
}


def _rows(raw: RawTables | DataFrame, table: str, stream: str | None = None) -> DataFrame:
    """Landed rows of ``table`` (and ``stream``) from a reader or an already loaded frame.

    Accepting a DataFrame lets the same staging run on a streaming micro-batch.
    """
    df = raw if isinstance(raw, DataFrame) else raw.table(table)
    return df if stream is None else df.where(F.col("stream") == F.lit(stream))


def _parsed(df: DataFrame, schema) -> DataFrame:
    """The payload as a struct ``j``; rows stored already parsed are used as they are."""
    if "j" in df.columns:
        return df.select("j", "extracted_at")
    return df.select(parse_payload(F.col("payload"), schema).alias("j"), "extracted_at")


def parsed_engagements(raw: RawTables | DataFrame, schema=P.ENGAGEMENT) -> DataFrame:
    """Every landed engagement row with its payload parsed once, keyed by stream.

    Written partitioned by stream, it lets the five engagement staging tables
    read their own partition instead of each scanning and parsing the whole
    raw table.
    """
    rows = _rows(raw, "raw_engagements")
    return rows.select("stream", parse_payload(F.col("payload"), schema).alias("j"), "extracted_at")


def _j(path: str):
    return F.col(f"j.{path}")


def _p(name: str):
    return F.col(f"j.properties.{name}")


def _links():
    return [
        _j("contacts").alias("contacts_json"),
        _j("companies").alias("companies_json"),
        _j("deals").alias("deals_json"),
        _j("tickets").alias("tickets_json"),
    ]


# ---------------------------------------------------------------- records


def stage_contacts(raw: RawTables) -> DataFrame:
    j = _parsed(_rows(raw, "raw_contacts"), P.CONTACT)
    text = blank_to_null
    return j.select(
        typed(_j("id"), "bigint").alias("contact_id"),
        text(_p("email")).alias("email"),
        text(_p("firstname")).alias("first_name"),
        text(_p("lastname")).alias("last_name"),
        text(_p("country")).alias("country"),
        text(_p("lifecyclestage")).alias("lifecycle_stage"),
        text(_p("hs_lead_status")).alias("lead_status"),
        text(_p("hs_marketable_status")).alias("marketable_status"),
        typed(_p("hubspot_owner_id"), "bigint").alias("owner_id"),
        F.coalesce(ts(_p("createdate")), ts(_j("createdAt"))).alias("created_at"),
        F.coalesce(ts(_p("hs_lastmodifieddate")), ts(_j("updatedAt"))).alias("updated_at"),
        ts(_p("hs_lifecyclestage_lead_date")).alias("lifecyclestage_lead_date"),
        ts(_p("hs_lifecyclestage_opportunity_date")).alias("lifecyclestage_opportunity_date"),
        ts(_p("hs_lifecyclestage_customer_date")).alias("lifecyclestage_customer_date"),
        text(_p("hs_analytics_source")).alias("analytics_source"),
        text(_p("hs_analytics_first_url")).alias("analytics_first_url"),
        text(_p("hs_analytics_first_referrer")).alias("analytics_first_referrer"),
        typed(_p("hs_analytics_num_page_views"), "int").alias("num_page_views"),
        typed(_p("hs_analytics_num_visits"), "int").alias("num_visits"),
        ts(_p("hs_analytics_first_timestamp")).alias("first_analytics_ts"),
        ts(_p("hs_analytics_last_timestamp")).alias("last_analytics_ts"),
        text(_p("hs_analytics_first_touch_converting_campaign")).alias("first_touch_campaign"),
        text(_p("hs_analytics_last_touch_converting_campaign")).alias("last_touch_campaign"),
        _j("companies").alias("companies_json"),
        "extracted_at",
    )


def stage_companies(raw: RawTables) -> DataFrame:
    j = _parsed(_rows(raw, "raw_companies"), P.COMPANY)
    return j.select(
        typed(_j("id"), "bigint").alias("company_id"),
        ts(_j("createdAt")).alias("created_at_raw"),
        ts(_j("updatedAt")).alias("updated_at_raw"),
        _p("name").alias("name"),
        blank_to_null(_p("domain")).alias("domain"),
        blank_to_null(_p("country")).alias("country"),
        blank_to_null(_p("industry")).alias("industry"),
        ts(_p("createdate")).alias("createdate"),
        ts(_p("hs_lastmodifieddate")).alias("lastmodifieddate"),
        "extracted_at",
    )


def stage_deals(raw: RawTables) -> DataFrame:
    j = _parsed(_rows(raw, "raw_deals"), P.DEAL)
    return j.select(
        typed(_j("id"), "bigint").alias("deal_id"),
        ts(_j("createdAt")).alias("created_at_raw"),
        ts(_j("updatedAt")).alias("updated_at_raw"),
        _p("dealname").alias("deal_name"),
        _p("pipeline").alias("pipeline_id"),
        _p("dealstage").alias("deal_stage_id"),
        blank_to_null(_p("dealtype")).alias("deal_type"),
        _p("deal_currency_code").alias("currency"),
        typed(_p("hubspot_owner_id"), "bigint").alias("owner_id"),
        typed(_p("hs_primary_associated_company"), "bigint").alias("primary_company_id"),
        money(_p("hs_acv")).alias("hs_acv"),
        money(_p("hs_tcv")).alias("hs_tcv"),
        money(_p("amount_in_home_currency")).alias("amount_in_home_currency"),
        money(_p("hs_closed_amount")).alias("hs_closed_amount"),
        money(_p("hs_closed_amount_in_home_currency")).alias("hs_closed_amount_in_home_currency"),
        flag(_p("hs_is_closed")).alias("is_closed"),
        flag(_p("hs_is_closed_won")).alias("is_won"),
        flag(_p("hs_is_closed_lost")).alias("is_lost"),
        typed(_p("hs_deal_stage_probability"), "double").alias("stage_probability"),
        typed(_p("hs_deal_stage_probability_shadow"), "double").alias("stage_probability_shadow"),
        _p("hs_analytics_latest_source").alias("analytics_latest_source"),
        ts(_p("hs_analytics_latest_source_timestamp")).alias("analytics_latest_source_ts"),
        blank_to_null(_p("hs_analytics_source_data_1")).alias("analytics_source_data_1"),
        ts(_p("createdate")).alias("createdate"),
        ts(_p("closedate")).alias("closedate"),
        ts(_p("hs_lastmodifieddate")).alias("lastmodifieddate"),
        ts(_p("hubspot_owner_assigneddate")).alias("owner_assigned_at"),
        _j("companies").alias("companies_json"),
        _j("line_items").alias("line_items_json"),
        "extracted_at",
    )


def stage_deal_line_items(deals: DataFrame) -> DataFrame:
    """Deal to line-item links from staged deals (every version).

    JSON null, empty and lone-quote elements are dropped; double quotes are
    removed from the rest before the strict cast.
    """
    items = deals.select("deal_id", F.explode("line_items_json").alias("item"))
    kept = items.where(F.col("item").isNotNull() & (F.col("item") != "") & (F.col("item") != '"'))
    return kept.select("deal_id", F.replace(F.col("item"), F.lit('"'), F.lit("")).cast("bigint").alias("line_item_id"))


def _pipelines(raw: RawTables, stream: str) -> DataFrame:
    return _parsed(_rows(raw, "raw_pipelines", stream), P.PIPELINE)


def stage_deal_stages(raw: RawTables) -> DataFrame:
    """One row per deal-pipeline stage; a pipeline without stages keeps one NULL row."""
    j = _pipelines(raw, "deal_pipelines").select(
        _j("id").alias("pipeline_id"), _j("label").alias("pipeline_label"),
        F.explode_outer(_j("stages")).alias("s"), "extracted_at",
    )
    return j.select(
        "pipeline_id",
        "pipeline_label",
        F.col("s.id").alias("stage_id"),
        F.col("s.label").alias("stage_label"),
        flag(F.col("s.metadata.isClosed")).alias("is_closed_stage"),
        typed(F.col("s.metadata.probability"), "double").alias("stage_probability"),
        typed(F.col("s.displayOrder"), "int").alias("display_order"),
        "extracted_at",
    )


def stage_ticket_stages(raw: RawTables) -> DataFrame:
    """One row per ticket-pipeline stage; a pipeline without stages gives no row."""
    j = _pipelines(raw, "ticket_pipelines").select(
        _j("id").alias("pipeline_id"), _j("label").alias("pipeline_label"),
        F.explode(_j("stages")).alias("s"), "extracted_at",
    )
    return j.select(
        "pipeline_id",
        "pipeline_label",
        F.col("s.id").alias("stage_id"),
        F.col("s.label").alias("stage_label"),
        flag(F.col("s.metadata.isClosed")).alias("is_closed_stage"),
        F.col("s.metadata.ticketState").alias("ticket_state"),
        typed(F.col("s.displayOrder"), "int").alias("display_order"),
        "extracted_at",
    )


def stage_tickets(raw: RawTables) -> DataFrame:
    j = _parsed(_rows(raw, "raw_tickets"), P.TICKET)
    closed = ts(_p("closed_date"))
    return j.select(
        typed(_j("id"), "bigint").alias("ticket_id"),
        F.coalesce(ts(_p("createdate")), ts(_j("createdAt"))).alias("created_at"),
        F.coalesce(ts(_p("hs_lastmodifieddate")), ts(_j("updatedAt"))).alias("updated_at"),
        _p("subject").alias("subject"),
        _p("content").alias("content"),
        _p("source_type").alias("source_type"),
        closed.alias("closed_date"),
        _p("hs_pipeline").alias("pipeline_id"),
        _p("hs_pipeline_stage").alias("pipeline_stage_id"),
        typed(_p("time_to_close"), "bigint").alias("time_to_close_ms"),
        typed(_p("created_by"), "bigint").alias("created_by_contact_id"),
        typed(_p("hs_primary_company_id"), "bigint").alias("primary_company_id"),
        _p("hs_primary_company_name").alias("primary_company_name"),
        ts(_p("hs_last_closed_date")).alias("last_closed_date"),
        closed.isNotNull().alias("is_closed"),
        _j("contacts").alias("contacts_json"),
        _j("companies").alias("companies_json"),
        "extracted_at",
    )


def stage_ticket_contacts(tickets: DataFrame) -> DataFrame:
    """Ticket to contact links from every staged ticket version."""
    return bridge(tickets, "ticket_id", "contacts_json", "ticket_id", "contact_id")


def stage_products(raw: RawTables) -> DataFrame:
    j = _parsed(_rows(raw, "raw_products"), P.PRODUCT)
    return j.select(
        typed(_j("id"), "bigint").alias("product_id"),
        ts(_j("createdAt")).alias("created_at_raw"),
        ts(_j("updatedAt")).alias("updated_at_raw"),
        _p("name").alias("name"),
        blank_to_null(_p("hs_status")).alias("status"),
        money(_p("price")).alias("price"),
        money(_p("hs_price_eur")).alias("price_eur"),
        ts(_p("createdate")).alias("createdate"),
        ts(_p("hs_lastmodifieddate")).alias("lastmodifieddate"),
        "extracted_at",
    )


def stage_forms(raw: RawTables) -> DataFrame:
    j = _parsed(_rows(raw, "raw_forms"), P.FORM)
    return j.select(
        _j("id").alias("form_id"),
        _j("name").alias("form_name"),
        _j("formType").alias("form_type"),
        ts(_j("createdAt")).alias("created_at"),
        ts(_j("updatedAt")).alias("updated_at"),
        _j("configuration.language").alias("language"),
        typed(_j("configuration.notifyContactOwner"), "boolean").alias("notify_contact_owner"),
        _j("configuration.postSubmitAction").alias("post_submit_action_json"),
        "extracted_at",
    )


def _first_answer(name: str):
    """Value of the first form answer whose name is exactly ``name``."""
    return F.get(F.filter(_j("values"), lambda a: a["name"] == F.lit(name)), 0)["value"]


def stage_form_submissions(raw: RawTables) -> DataFrame:
    j = _parsed(_rows(raw, "raw_form_submissions"), P.FORM_SUBMISSION)
    return j.select(
        _j("formId").alias("form_id"),
        _j("pageUrl").alias("page_url"),
        _j("conversionId").alias("conversion_id"),
        epoch_millis(_j("submittedAt")).alias("submitted_at"),
        epoch_millis(_j("updatedAt")).alias("updated_at"),
        _j("values").alias("values_json"),
        _first_answer("email").alias("email"),
        _first_answer("firstname").alias("first_name"),
        _first_answer("lastname").alias("last_name"),
        "extracted_at",
    )


def stage_goals(raw: RawTables) -> DataFrame:
    j = _parsed(_rows(raw, "raw_goals"), P.GOAL)
    return j.select(
        typed(_j("id"), "bigint").alias("goal_id"),
        ts(_j("createdAt")).alias("created_at_raw"),
        ts(_j("updatedAt")).alias("updated_at_raw"),
        _p("hs_goal_name").alias("goal_name"),
        _p("hs_goal_type").alias("goal_type"),
        _p("hs_status").alias("status"),
        _p("hs_outcome").alias("outcome"),
        ts(_p("hs_start_datetime")).alias("start_datetime"),
        ts(_p("hs_end_datetime")).alias("end_datetime"),
        typed(_p("hs_assignee_user_id"), "bigint").alias("assignee_user_id"),
        typed(_p("hubspot_owner_id"), "bigint").alias("owner_id"),
        money(_p("hs_target_amount")).alias("target_amount"),
        money(_p("hs_target_amount_in_home_currency")).alias("target_amount_home_currency"),
        money(_p("hs_kpi_value")).alias("kpi_value"),
        typed(_p("hs_kpi_progress_percent"), "double").alias("kpi_progress_percent"),
        _p("hs_goal_target_currency_code").alias("currency_code"),
        "extracted_at",
    )


# ------------------------------------------------------------------ owners


def _owner_cols(with_user_id: bool):
    cols = [
        typed(_j("id"), "bigint").alias("owner_id"),
        _j("email").alias("email"),
        _j("firstName").alias("first_name"),
        _j("lastName").alias("last_name"),
        typed(_j("archived"), "boolean").alias("archived_flag"),
        ts(_j("createdAt")).alias("created_at"),
        ts(_j("updatedAt")).alias("updated_at"),
    ]
    if with_user_id:
        cols.append(typed(_j("userId"), "bigint").alias("user_id"))
    cols += [typed(_j("userIdIncludingInactive"), "bigint").alias("user_id_incl_inactive"), F.col("extracted_at")]
    return cols


def owner_rows(raw: RawTables | DataFrame) -> DataFrame:
    """Both owner streams typed in one scan, keeping the stream and the payload's flag."""
    parsed = _rows(raw, "raw_owners").select(
        "stream", parse_payload(F.col("payload"), P.OWNER).alias("j"), "extracted_at")
    parsed = parsed.where(F.col("stream").isin("owners", "owners_archived"))
    return parsed.select("stream", *_owner_cols(True))


def stage_owners(raw: RawTables) -> DataFrame:
    return _parsed(_rows(raw, "raw_owners", "owners"), P.OWNER).select(*_owner_cols(True))


def stage_owners_archived(raw: RawTables) -> DataFrame:
    return _parsed(_rows(raw, "raw_owners", "owners_archived"), P.OWNER).select(*_owner_cols(False))


def stage_owners_all(owners: DataFrame, owners_archived: DataFrame) -> DataFrame:
    """Both owner streams; the archived flag comes from the stream, not the payload."""
    cols = ["owner_id", "email", "first_name", "last_name", "is_archived", "created_at", "updated_at",
            "user_id", "user_id_incl_inactive", "extracted_at"]
    active = owners.withColumn("is_archived", F.lit(False))
    archived = (owners_archived.withColumn("is_archived", F.lit(True))
                .withColumn("user_id", F.lit(None).cast("bigint")))
    return active.select(*cols).unionByName(archived.select(*cols))


# ------------------------------------------------------------- engagements


def _engagements(raw: RawTables, stream: str) -> DataFrame:
    return _parsed(_rows(raw, "raw_engagements", stream), P.ENGAGEMENT)


def _engagement_head(prefix: str):
    return [
        typed(_j("id"), "bigint").alias(f"{prefix}_id"),
        ts(_j("createdAt")).alias("created_at_raw"),
        ts(_j("updatedAt")).alias("updated_at_raw"),
    ]


def stage_calls(raw: RawTables) -> DataFrame:
    j = _engagements(raw, ENGAGEMENT_STREAMS["CALL"])
    return j.select(
        *_engagement_head("call"),
        ts(_p("hs_timestamp")).alias("call_timestamp"),
        typed(_p("hs_call_duration"), "int").alias("duration_seconds"),
        _p("hs_call_direction").alias("direction"),
        _p("hs_call_status").alias("status"),
        _p("hs_call_outcome").alias("outcome"),
        typed(_p("hubspot_owner_id"), "bigint").alias("owner_id"),
        *_links(),
        "extracted_at",
    )


def stage_emails(raw: RawTables) -> DataFrame:
    j = _engagements(raw, ENGAGEMENT_STREAMS["EMAIL"])
    return j.select(
        *_engagement_head("email"),
        ts(_p("hs_timestamp")).alias("email_timestamp"),
        _p("hs_email_subject").alias("subject"),
        _p("hs_email_status").alias("status"),
        _p("hs_email_direction").alias("direction"),
        typed(_p("hubspot_owner_id"), "bigint").alias("owner_id"),
        *_links(),
        "extracted_at",
    )


def stage_meetings(raw: RawTables) -> DataFrame:
    j = _engagements(raw, ENGAGEMENT_STREAMS["MEETING"])
    return j.select(
        *_engagement_head("meeting"),
        ts(_p("hs_timestamp")).alias("meeting_timestamp"),
        ts(_p("hs_meeting_start_time")).alias("start_time"),
        ts(_p("hs_meeting_end_time")).alias("end_time"),
        _p("hs_meeting_title").alias("title"),
        _p("hs_meeting_body").alias("body"),
        typed(_p("hubspot_owner_id"), "bigint").alias("owner_id"),
        *_links(),
        "extracted_at",
    )


def stage_notes(raw: RawTables) -> DataFrame:
    j = _engagements(raw, ENGAGEMENT_STREAMS["NOTE"])
    return j.select(
        *_engagement_head("note"),
        _p("hs_note_body").alias("body_html"),
        _p("hs_body_preview").alias("body_text"),
        typed(_p("hubspot_owner_id"), "bigint").alias("owner_id"),
        *_links(),
        "extracted_at",
    )


def stage_tasks(raw: RawTables) -> DataFrame:
    j = _engagements(raw, ENGAGEMENT_STREAMS["TASK"])
    return j.select(
        *_engagement_head("task"),
        _p("hs_task_subject").alias("subject"),
        _p("hs_task_type").alias("task_type"),
        _p("hs_task_family").alias("task_family"),
        _p("hs_task_status").alias("status"),
        _p("hs_task_priority").alias("priority"),
        F.coalesce(typed(_p("hs_task_is_completed"), "int"), F.lit(0)).alias("is_completed"),
        flag(_p("hs_task_is_overdue")).alias("is_overdue"),
        flag(_p("hs_task_missed_due_date")).alias("is_missed_due_date"),
        ts(_p("hs_timestamp")).alias("task_timestamp"),
        ts(_p("hs_task_last_sales_activity_timestamp")).alias("last_sales_activity_ts"),
        typed(_p("hubspot_owner_id"), "bigint").alias("owner_id"),
        *_links(),
        "extracted_at",
    )


def stage_meeting_contacts(meetings: DataFrame) -> DataFrame:
    """Meeting to contact links from every staged meeting version."""
    return bridge(meetings, "meeting_id", "contacts_json", "meeting_id", "contact_id")


def stage_meeting_companies(meetings: DataFrame) -> DataFrame:
    """Meeting to company links from every staged meeting version."""
    return bridge(meetings, "meeting_id", "companies_json", "meeting_id", "company_id")


def stage_note_tickets(notes: DataFrame) -> DataFrame:
    """Note to ticket links from every staged note version."""
    return bridge(notes, "note_id", "tickets_json", "note_id", "ticket_id")


# Staged tables parsed straight from a raw table: name -> builder(raw).
PARSED = {
    "stage_calls": stage_calls,
    "stage_emails": stage_emails,
    "stage_meetings": stage_meetings,
    "stage_notes": stage_notes,
    "stage_tasks": stage_tasks,
    "stage_tickets": stage_tickets,
    "stage_owners": stage_owners,
    "stage_owners_archived": stage_owners_archived,
    "stage_contacts": stage_contacts,
    "stage_companies": stage_companies,
    "stage_deals": stage_deals,
    "stage_deal_stages": stage_deal_stages,
    "stage_ticket_stages": stage_ticket_stages,
    "stage_products": stage_products,
    "stage_forms": stage_forms,
    "stage_form_submissions": stage_form_submissions,
    "stage_goals": stage_goals,
}

# Staged tables derived from other staged tables, so each payload is parsed
# once: name -> (builder, inputs).
DERIVED = {
    "stage_meeting_contacts": (stage_meeting_contacts, ("stage_meetings",)),
    "stage_meeting_companies": (stage_meeting_companies, ("stage_meetings",)),
    "stage_note_tickets": (stage_note_tickets, ("stage_notes",)),
    "stage_ticket_contacts": (stage_ticket_contacts, ("stage_tickets",)),
    "stage_owners_all": (stage_owners_all, ("stage_owners", "stage_owners_archived")),
    "stage_deal_line_items": (stage_deal_line_items, ("stage_deals",)),
}

STAGING = (
    "stage_calls", "stage_emails", "stage_meetings", "stage_notes", "stage_tasks",
    "stage_meeting_contacts", "stage_meeting_companies", "stage_note_tickets", "stage_tickets",
    "stage_ticket_contacts", "stage_owners", "stage_owners_archived", "stage_owners_all",
    "stage_contacts", "stage_companies", "stage_deals", "stage_deal_line_items", "stage_deal_stages",
    "stage_ticket_stages", "stage_products", "stage_forms", "stage_form_submissions", "stage_goals",
)


ENGAGEMENT_TABLES = ("stage_calls", "stage_emails", "stage_meetings", "stage_notes", "stage_tasks")

# Engagement bridges built straight from the raw export parse only the id and
# the one array they need: (stream, array, parent column, element column).
RAW_BRIDGES = {
    "stage_meeting_contacts": ("engagements_meetings", "contacts", "meeting_id", "contact_id"),
    "stage_meeting_companies": ("engagements_meetings", "companies", "meeting_id", "company_id"),
    "stage_note_tickets": ("engagements_notes", "tickets", "note_id", "ticket_id"),
}


def bridge_from_raw(raw: RawTables | DataFrame, name: str) -> DataFrame:
    """An engagement bridge from the raw export, parsing only the id and its array."""
    stream, array, parent_as, element_as = RAW_BRIDGES[name]
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField(array, P.IDS)])
    rows = _parsed(_rows(raw, "raw_engagements", stream), schema)
    ids = rows.select(typed(_j("id"), "bigint").alias("id"), _j(array).alias("arr"))
    return bridge(ids, "id", "arr", parent_as, element_as)


def build_staged(name: str, raw: RawTables, get) -> DataFrame:
    """Build staged table ``name`` from ``raw``; derived tables read their inputs through ``get``."""
    if name in PARSED:
        return PARSED[name](raw)
    builder, inputs = DERIVED[name]
    return builder(*[get(i) for i in inputs])


# Raw table and stream each staged table reads (stream None: the whole table).
STAGING_SOURCES = {
    "stage_calls": ("raw_engagements", "engagements_calls"),
    "stage_emails": ("raw_engagements", "engagements_emails"),
    "stage_meetings": ("raw_engagements", "engagements_meetings"),
    "stage_notes": ("raw_engagements", "engagements_notes"),
    "stage_tasks": ("raw_engagements", "engagements_tasks"),
    "stage_meeting_contacts": ("raw_engagements", "engagements_meetings"),
    "stage_meeting_companies": ("raw_engagements", "engagements_meetings"),
    "stage_note_tickets": ("raw_engagements", "engagements_notes"),
    "stage_tickets": ("raw_tickets", None),
    "stage_ticket_contacts": ("raw_tickets", None),
    "stage_owners": ("raw_owners", "owners"),
    "stage_owners_archived": ("raw_owners", "owners_archived"),
    "stage_owners_all": ("raw_owners", None),
    "stage_contacts": ("raw_contacts", None),
    "stage_companies": ("raw_companies", None),
    "stage_deals": ("raw_deals", None),
    "stage_deal_line_items": ("raw_deals", None),
    "stage_deal_stages": ("raw_pipelines", "deal_pipelines"),
    "stage_ticket_stages": ("raw_pipelines", "ticket_pipelines"),
    "stage_products": ("raw_products", None),
    "stage_forms": ("raw_forms", None),
    "stage_form_submissions": ("raw_form_submissions", None),
    "stage_goals": ("raw_goals", None),
}
