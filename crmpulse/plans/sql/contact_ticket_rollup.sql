-- Per contact linked to tickets: distinct ticket counts by state, dates, mean close time, recurrence.
WITH owner_parsed AS (
    SELECT stream, extracted_at AT TIME ZONE 'UTC' AS extracted_at, CAST(payload AS JSON) AS j FROM raw_owners
),
owner_candidates AS (
    SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS owner_id, j ->> 'email' AS email, j ->> 'firstName' AS first_name,
           j ->> 'lastName' AS last_name, stream = 'owners_archived' AS archived_flag,
           CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
           CASE WHEN stream = 'owners' THEN CAST(NULLIF(j ->> 'userId', '') AS BIGINT) END AS user_id, extracted_at
    FROM owner_parsed WHERE stream IN ('owners', 'owners_archived')
    UNION ALL
    SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT), j ->> 'email', j ->> 'firstName', j ->> 'lastName',
           CAST(NULLIF(j ->> 'archived', '') AS BOOLEAN), CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL, extracted_at
    FROM owner_parsed WHERE stream = 'owners_archived'
),
current_owners AS (
    SELECT owner_id, email, first_name, last_name, coalesce(archived_flag, false) AS is_archived FROM (
        SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC,
                                     archived_flag DESC NULLS LAST) AS rn
        FROM owner_candidates) WHERE rn = 1
),
contact_versions AS (
    SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS contact_id,
           NULLIF((j -> 'properties' ->> 'email'), '') AS email,
           NULLIF((j -> 'properties' ->> 'firstname'), '') AS first_name, NULLIF((j -> 'properties' ->> 'lastname'), '') AS last_name,
           NULLIF((j -> 'properties' ->> 'lifecyclestage'), '') AS lifecycle_stage,
           CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
           coalesce(CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF(j ->> 'createdAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
           coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at,
           CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_lead_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS became_lead_at,
           CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_customer_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS became_customer_at,
           extracted_at
    FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS extracted_at FROM raw_contacts)
),
current_contacts AS (
    SELECT c.contact_id AS contact_pk, c.contact_id, c.email,
           trim(coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '')) AS full_name,
           c.lifecycle_stage, c.owner_id, o.email AS owner_email, c.created_at, c.became_lead_at,
           c.became_customer_at
    FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC NULLS FIRST,
                                       extracted_at DESC) AS rn FROM contact_versions) c
    LEFT JOIN current_owners o ON c.owner_id = o.owner_id
    WHERE c.rn = 1
),
ticket_versions AS (
    SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS ticket_id,
           coalesce(CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF(j ->> 'createdAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
           coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at,
           CAST(NULLIF((j -> 'properties' ->> 'closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_date,
           CAST(NULLIF((j -> 'properties' ->> 'hs_pipeline'), '') AS BIGINT) AS pipeline_num, CAST(NULLIF((j -> 'properties' ->> 'hs_pipeline_stage'), '') AS BIGINT) AS stage_num,
           CAST(NULLIF((j -> 'properties' ->> 'time_to_close'), '') AS BIGINT) AS time_to_close_ms, CAST(NULLIF((j -> 'properties' ->> 'hs_last_closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_closed_date,
           from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json, extracted_at
    FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS extracted_at FROM raw_tickets)
),
ticket_stage_rows AS (
    SELECT CAST(NULLIF(p.j ->> 'id', '') AS BIGINT) AS pipeline_num, CAST(NULLIF(s.value ->> 'id', '') AS BIGINT) AS stage_num
    FROM (SELECT CAST(payload AS JSON) AS j FROM raw_pipelines WHERE stream = 'ticket_pipelines') p,
         json_each(p.j -> 'stages') AS s
),
current_tickets AS (
    SELECT t.ticket_id, t.created_at, t.closed_date AS closed_at, t.closed_date IS NOT NULL AS is_closed,
           coalesce(t.last_closed_date > t.closed_date, false) AS is_reopened,
           CASE WHEN t.closed_date IS NOT NULL AND t.time_to_close_ms IS NOT NULL
                THEN CAST(t.time_to_close_ms AS DOUBLE) / 86400000 END AS time_to_close_days
    FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS FIRST,
                                       extracted_at DESC) AS rn FROM ticket_versions) t
    LEFT JOIN ticket_stage_rows s ON t.pipeline_num = s.pipeline_num AND t.stage_num = s.stage_num
    WHERE t.rn = 1
),
ticket_links AS (
    SELECT ticket_id, CAST(c AS BIGINT) AS contact_id FROM ticket_versions, UNNEST(contacts_json) AS u(c)
),
cs_tickets AS (
    SELECT t.*, p.primary_contact_id, c.became_customer_at IS NOT NULL AS is_customer_ticket,
           CASE WHEN t.is_closed AND NOT t.is_reopened AND t.time_to_close_days <= 1 THEN 'HIGH'
                WHEN t.is_closed AND NOT t.is_reopened AND t.time_to_close_days <= 3 THEN 'MEDIUM'
                ELSE 'LOW' END AS satisfaction_proxy
    FROM current_tickets t
    LEFT JOIN (SELECT ticket_id, min(contact_id) AS primary_contact_id FROM ticket_links GROUP BY 1) p
           ON t.ticket_id = p.ticket_id
    LEFT JOIN current_contacts c ON p.primary_contact_id = c.contact_id
)
SELECT l.contact_id,
       count(DISTINCT t.ticket_id) AS tickets_count,
       count(DISTINCT t.ticket_id) FILTER (WHERE t.is_closed) AS tickets_closed_count,
       count(DISTINCT t.ticket_id) FILTER (WHERE NOT t.is_closed) AS tickets_open_count,
       min(t.created_at) AS first_ticket_created_at, max(t.created_at) AS last_ticket_created_at,
       count(DISTINCT t.ticket_id) FILTER (WHERE t.is_reopened) AS tickets_reopened_count,
       avg(t.time_to_close_days) FILTER (WHERE t.is_closed) AS avg_time_to_close_days,
       count(DISTINCT t.ticket_id) > 1 AS has_recurring_tickets
FROM ticket_links l LEFT JOIN current_tickets t ON l.ticket_id = t.ticket_id
GROUP BY l.contact_id
