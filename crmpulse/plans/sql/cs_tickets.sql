-- Per current ticket row: contacts, primary contact, customer flag and satisfaction class.
WITH stage_tickets AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS ticket_id,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at,
       (j -> 'properties' ->> 'subject') AS subject,
       (j -> 'properties' ->> 'content') AS content,
       (j -> 'properties' ->> 'source_type') AS source_type,
       CAST(NULLIF((j -> 'properties' ->> 'closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_date,
       (j -> 'properties' ->> 'hs_pipeline') AS pipeline_id,
       (j -> 'properties' ->> 'hs_pipeline_stage') AS pipeline_stage_id,
       CAST(NULLIF((j -> 'properties' ->> 'time_to_close'), '') AS BIGINT) AS time_to_close_ms,
       CAST(NULLIF((j -> 'properties' ->> 'created_by'), '') AS BIGINT) AS created_by_contact_id,
       CAST(NULLIF((j -> 'properties' ->> 'hs_primary_company_id'), '') AS BIGINT) AS primary_company_id,
       (j -> 'properties' ->> 'hs_primary_company_name') AS primary_company_name,
       CAST(NULLIF((j -> 'properties' ->> 'hs_last_closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_closed_date,
       CAST(NULLIF((j -> 'properties' ->> 'closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' IS NOT NULL AS is_closed,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_tickets) AS r
),
stage_ticket_stages AS (
SELECT j ->> 'id' AS pipeline_id, j ->> 'label' AS pipeline_label, s.value ->> 'id' AS stage_id,
       s.value ->> 'label' AS stage_label,
       coalesce(CAST(NULLIF(s.value -> 'metadata' ->> 'isClosed', '') AS BOOLEAN), false) AS is_closed_stage,
       s.value -> 'metadata' ->> 'ticketState' AS ticket_state,
       CAST(NULLIF(s.value ->> 'displayOrder', '') AS INTEGER) AS display_order, x_at AS extracted_at
FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_pipelines
      WHERE stream = 'ticket_pipelines') AS p, json_each(p.j -> 'stages') AS s
),
stage_note_tickets AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS note_id, CAST(e AS BIGINT) AS ticket_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_engagements WHERE stream = 'engagements_notes') AS r, UNNEST(from_json(j -> 'tickets', '["VARCHAR"]')) AS u(e)
),
stage_ticket_contacts AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS ticket_id, CAST(e AS BIGINT) AS contact_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_tickets ) AS r, UNNEST(from_json(j -> 'contacts', '["VARCHAR"]')) AS u(e)
),
stage_contacts AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS contact_id,
       NULLIF((j -> 'properties' ->> 'email'), '') AS email,
       NULLIF((j -> 'properties' ->> 'firstname'), '') AS first_name,
       NULLIF((j -> 'properties' ->> 'lastname'), '') AS last_name,
       NULLIF((j -> 'properties' ->> 'country'), '') AS country,
       NULLIF((j -> 'properties' ->> 'lifecyclestage'), '') AS lifecycle_stage,
       NULLIF((j -> 'properties' ->> 'hs_lead_status'), '') AS lead_status,
       NULLIF((j -> 'properties' ->> 'hs_marketable_status'), '') AS marketable_status,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at,
       CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_lead_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lifecyclestage_lead_date,
       CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_opportunity_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lifecyclestage_opportunity_date,
       CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_customer_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lifecyclestage_customer_date,
       NULLIF((j -> 'properties' ->> 'hs_analytics_source'), '') AS analytics_source,
       NULLIF((j -> 'properties' ->> 'hs_analytics_first_url'), '') AS analytics_first_url,
       NULLIF((j -> 'properties' ->> 'hs_analytics_first_referrer'), '') AS analytics_first_referrer,
       CAST(NULLIF((j -> 'properties' ->> 'hs_analytics_num_page_views'), '') AS INTEGER) AS num_page_views,
       CAST(NULLIF((j -> 'properties' ->> 'hs_analytics_num_visits'), '') AS INTEGER) AS num_visits,
       CAST(NULLIF((j -> 'properties' ->> 'hs_analytics_first_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS first_analytics_ts,
       CAST(NULLIF((j -> 'properties' ->> 'hs_analytics_last_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_analytics_ts,
       NULLIF((j -> 'properties' ->> 'hs_analytics_first_touch_converting_campaign'), '') AS first_touch_campaign,
       NULLIF((j -> 'properties' ->> 'hs_analytics_last_touch_converting_campaign'), '') AS last_touch_campaign,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_contacts) AS r
),
current_owners AS (
WITH parsed AS (
    SELECT stream, extracted_at AT TIME ZONE 'UTC' AS extracted_at, CAST(payload AS JSON) AS j
    FROM raw_owners
),
typed AS (
    SELECT
        stream,
        CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS owner_id,
        j ->> 'email' AS email,
        j ->> 'firstName' AS first_name,
        j ->> 'lastName' AS last_name,
        CAST(NULLIF(j ->> 'archived', '') AS BOOLEAN) AS payload_archived,
        CAST(NULLIF(j ->> 'createdAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
        CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
        CASE WHEN stream = 'owners' THEN CAST(NULLIF(j ->> 'userId', '') AS BIGINT) END AS user_id,
        CAST(NULLIF(j ->> 'userIdIncludingInactive', '') AS BIGINT) AS user_id_incl_inactive,
        extracted_at
    FROM parsed
    WHERE stream IN ('owners', 'owners_archived')
),
candidates AS (
    SELECT owner_id, email, first_name, last_name, stream = 'owners_archived' AS archived_flag,
           created_at, updated_at, user_id, user_id_incl_inactive, extracted_at
    FROM typed
    UNION ALL
    SELECT owner_id, email, first_name, last_name, payload_archived, created_at, updated_at,
           NULL, user_id_incl_inactive, extracted_at
    FROM typed WHERE stream = 'owners_archived'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY owner_id
        ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC, archived_flag DESC NULLS LAST) AS rn
    FROM candidates
)
SELECT owner_id, email, first_name, last_name, coalesce(archived_flag, false) AS is_archived,
       created_at, updated_at, coalesce(user_id, user_id_incl_inactive) AS user_id, extracted_at
FROM ranked WHERE rn = 1
),
contact_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC) AS rn FROM stage_contacts) WHERE rn = 1),
current_contacts AS (
    SELECT c.contact_id AS contact_pk, c.contact_id, c.email, c.first_name, c.last_name,
           trim(coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '')) AS full_name, c.country,
           c.owner_id, o.email AS owner_email, o.first_name AS owner_first_name, o.last_name AS owner_last_name, o.is_archived AS owner_is_archived, c.lifecycle_stage, c.lead_status,
           c.marketable_status AS is_marketable, c.created_at, c.updated_at,
           c.lifecyclestage_lead_date AS became_lead_at, c.lifecyclestage_opportunity_date AS became_opportunity_at,
           c.lifecyclestage_customer_date AS became_customer_at, c.analytics_source, c.analytics_first_url,
           c.analytics_first_referrer, c.num_page_views, c.num_visits, c.first_analytics_ts AS first_analytics_at,
           c.last_analytics_ts AS last_analytics_at, c.first_touch_campaign, c.last_touch_campaign,
           c.companies_json, c.extracted_at
    FROM contact_latest c LEFT JOIN current_owners o ON c.owner_id = o.owner_id
),
ticket_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC) AS rn FROM stage_tickets) WHERE rn = 1),
note_counts AS (SELECT ticket_id, count(*) AS n FROM stage_note_tickets GROUP BY ticket_id),
current_tickets AS (
    SELECT t.ticket_id, t.subject, t.content, t.source_type,
           CAST(NULLIF(t.pipeline_id, '') AS BIGINT) AS pipeline_id, s.pipeline_label,
           CAST(NULLIF(t.pipeline_stage_id, '') AS BIGINT) AS pipeline_stage_id, s.stage_label, s.ticket_state,
           s.is_closed_stage, s.display_order AS stage_display_order, t.is_closed,
           coalesce(t.last_closed_date > t.closed_date, false) AS is_reopened, t.created_at, t.updated_at,
           t.closed_date AS closed_at, t.last_closed_date AS last_closed_at, t.time_to_close_ms,
           CASE WHEN t.is_closed AND t.time_to_close_ms IS NOT NULL
                THEN CAST(t.time_to_close_ms AS DOUBLE) / 86400000 END AS time_to_close_days,
           CASE WHEN NOT t.is_closed AND t.created_at IS NOT NULL
                THEN date_diff('microsecond', t.created_at, (current_timestamp AT TIME ZONE 'UTC')) / 86400000000.0 END AS ticket_age_days,
           coalesce(n.n, 0) AS note_count, t.created_by_contact_id, t.primary_company_id, t.primary_company_name,
           t.contacts_json, t.extracted_at
    FROM ticket_latest t
    LEFT JOIN stage_ticket_stages s ON CAST(NULLIF(t.pipeline_id, '') AS BIGINT) = CAST(NULLIF(s.pipeline_id, '') AS BIGINT)
                                   AND CAST(NULLIF(t.pipeline_stage_id, '') AS BIGINT) = CAST(NULLIF(s.stage_id, '') AS BIGINT)
    LEFT JOIN note_counts n ON t.ticket_id = n.ticket_id
),
cs_tickets AS (
    SELECT t.* EXCLUDE (contacts_json, created_by_contact_id, primary_company_id, primary_company_name, extracted_at),
           p.contacts_count, p.primary_contact_id, c.contact_pk AS primary_contact_pk, c.email AS primary_contact_email,
           c.full_name AS primary_contact_name, c.lifecycle_stage AS primary_contact_lifecycle_stage,
           c.became_customer_at AS primary_contact_became_customer_at,
           c.became_lead_at AS primary_contact_became_lead_at,
           c.became_customer_at IS NOT NULL AS is_customer_ticket,
           CASE WHEN t.is_closed AND NOT t.is_reopened AND t.time_to_close_days <= 1 THEN 'HIGH'
                WHEN t.is_closed AND NOT t.is_reopened AND t.time_to_close_days <= 3 THEN 'MEDIUM'
                ELSE 'LOW' END AS satisfaction_proxy,
           t.extracted_at
    FROM current_tickets t
    LEFT JOIN (SELECT ticket_id, count(DISTINCT contact_id) AS contacts_count, min(contact_id) AS primary_contact_id
               FROM stage_ticket_contacts GROUP BY ticket_id) p ON t.ticket_id = p.ticket_id
    LEFT JOIN current_contacts c ON p.primary_contact_id = c.contact_id
)
SELECT * FROM cs_tickets
