"""Declared JSON payload schemas of the raw CRM tables.

Every leaf is read as text: the CRM API sends ids, numbers, flags and dates
inside ``properties`` as strings, and a JSON number or boolean read into a
string field keeps its literal text.  Typing happens at staging with strict
casts (:func:`crmpulse.functions.columns.typed`), so bad text fails loudly
instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
IDS = T.ArrayType(S)


def _struct(*names: str, **nested: T.DataType) -> T.StructType:
    fields = [T.StructField(n, S) for n in names]
    fields += [T.StructField(n, t) for n, t in nested.items()]
    return T.StructType(fields)


def _record(properties: list[str], *root: str, **nested: T.DataType) -> T.StructType:
    """A CRM object: root id and dates, ``properties`` and association arrays."""
    return _struct("id", "createdAt", "updatedAt", "archived", *root,
                   properties=_struct(*properties), **nested)


CONTACT = _record(
    [
        "email", "firstname", "lastname", "country", "lifecyclestage",
        "hs_lead_status", "hs_marketable_status", "hubspot_owner_id",
        "createdate", "hs_lastmodifieddate",
        "hs_lifecyclestage_lead_date", "hs_lifecyclestage_opportunity_date",
        "hs_lifecyclestage_customer_date",
        "hs_analytics_source", "hs_analytics_first_url", "hs_analytics_first_referrer",
        "hs_analytics_num_page_views", "hs_analytics_num_visits",
        "hs_analytics_first_timestamp", "hs_analytics_last_timestamp",
        "hs_analytics_first_touch_converting_campaign",
        "hs_analytics_last_touch_converting_campaign",
    ],
    companies=IDS,
)

COMPANY = _record(["name", "domain", "country", "industry", "createdate", "hs_lastmodifieddate"])

DEAL = _record(
    [
        "dealname", "pipeline", "dealstage", "dealtype", "deal_currency_code",
        "hubspot_owner_id", "hs_primary_associated_company",
        "hs_acv", "hs_tcv", "amount", "amount_in_home_currency",
        "hs_closed_amount", "hs_closed_amount_in_home_currency",
        "hs_is_closed", "hs_is_closed_won", "hs_is_closed_lost",
        "hs_deal_stage_probability", "hs_deal_stage_probability_shadow",
        "hs_analytics_latest_source", "hs_analytics_latest_source_timestamp",
        "hs_analytics_source_data_1", "createdate", "closedate",
        "hs_lastmodifieddate", "hubspot_owner_assigneddate",
    ],
    companies=IDS,
    line_items=IDS,
)

# One schema covers the five engagement streams; each stream fills its own
# properties and leaves the others NULL.
ENGAGEMENT = _record(
    [
        "hubspot_owner_id", "hs_timestamp",
        "hs_call_duration", "hs_call_direction", "hs_call_status", "hs_call_outcome", "hs_call_title",
        "hs_email_subject", "hs_email_status", "hs_email_direction",
        "hs_meeting_start_time", "hs_meeting_end_time", "hs_meeting_title", "hs_meeting_body",
        "hs_meeting_outcome",
        "hs_note_body", "hs_body_preview",
        "hs_task_subject", "hs_task_type", "hs_task_family", "hs_task_status", "hs_task_priority",
        "hs_task_is_completed", "hs_task_is_overdue", "hs_task_missed_due_date",
        "hs_task_last_sales_activity_timestamp",
    ],
    contacts=IDS,
    companies=IDS,
    deals=IDS,
    tickets=IDS,
)

# The fields contact activity needs: JSON fields outside a declared schema
# are skipped by the parser instead of materialized (note bodies run to tens
# of kilobytes).
ENGAGEMENT_ACTIVITY = _record(
    ["hubspot_owner_id", "hs_timestamp", "hs_task_is_completed"],
    contacts=IDS,
)
# The fields activity links need.
ENGAGEMENT_LINKS = _record(["hubspot_owner_id", "hs_timestamp"], contacts=IDS, companies=IDS)

TICKET = _record(
    [
        "subject", "content", "source_type", "createdate", "hs_lastmodifieddate",
        "closed_date", "hs_pipeline", "hs_pipeline_stage", "time_to_close", "created_by",
        "hs_primary_company_id", "hs_primary_company_name", "hs_last_closed_date",
        "hs_ticket_priority",
    ],
    contacts=IDS,
    companies=IDS,
)

FORM_SUBMISSION = _struct(
    "formId", "conversionId", "pageUrl", "pageTitle", "submittedAt", "updatedAt",
    values=T.ArrayType(_struct("name", "value")),
)

FORM = _struct(
    "id", "name", "formType", "createdAt", "updatedAt", "archived",
    configuration=_struct("language", "notifyContactOwner", "postSubmitAction"),
)

GOAL = _record(
    [
        "hs_goal_name", "hs_goal_type", "hs_status", "hs_outcome",
        "hs_start_datetime", "hs_end_datetime", "hs_assignee_user_id", "hubspot_owner_id",
        "hs_target_amount", "hs_target_amount_in_home_currency", "hs_kpi_value",
        "hs_kpi_progress_percent", "hs_goal_target_currency_code",
    ]
)

OWNER = _struct(
    "id", "email", "firstName", "lastName", "archived", "createdAt", "updatedAt",
    "userId", "userIdIncludingInactive",
)

PRODUCT = _record(["name", "hs_status", "price", "hs_price_eur", "createdate", "hs_lastmodifieddate"])

PIPELINE = _struct(
    "id", "label", "displayOrder", "archived", "createdAt", "updatedAt",
    stages=T.ArrayType(
        _struct("id", "label", "displayOrder", metadata=_struct("isClosed", "probability", "ticketState"))
    ),
)

# Record id path of each raw table's payload, used by intake checks.
RECORD_ID = {
    "raw_form_submissions": "conversionId",
}

PAYLOAD_SCHEMAS = {
    "raw_contacts": CONTACT,
    "raw_companies": COMPANY,
    "raw_deals": DEAL,
    "raw_engagements": ENGAGEMENT,
    "raw_tickets": TICKET,
    "raw_form_submissions": FORM_SUBMISSION,
    "raw_forms": FORM,
    "raw_goals": GOAL,
    "raw_owners": OWNER,
    "raw_products": PRODUCT,
    "raw_pipelines": PIPELINE,
}
