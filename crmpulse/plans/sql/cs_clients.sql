-- Per contact: ticket counts, mean close time, recurrence and satisfaction classes of linked tickets.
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
           c.lifecycle_stage, c.owner_id, o.email AS owner_email, o.first_name AS owner_first_name,
           o.last_name AS owner_last_name, c.created_at, c.became_lead_at,
           c.became_customer_at
    FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC NULLS FIRST,
                                       extracted_at DESC) AS rn FROM contact_versions) c
    LEFT JOIN current_owners o ON c.owner_id = o.owner_id
    WHERE c.rn = 1
),
engagement_raw AS (
    SELECT CASE stream WHEN 'engagements_calls' THEN 'CALL' WHEN 'engagements_emails' THEN 'EMAIL' WHEN 'engagements_meetings' THEN 'MEETING' WHEN 'engagements_notes' THEN 'NOTE' WHEN 'engagements_tasks' THEN 'TASK' END AS engagement_type, CAST(payload AS JSON) AS j,
           extracted_at AT TIME ZONE 'UTC' AS extracted_at
    FROM raw_engagements
),
engagement_versions AS (
    SELECT engagement_type,
           CAST(CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS VARCHAR) AS engagement_id,
           CAST(NULLIF(j ->> 'createdAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
           CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
           CASE WHEN engagement_type = 'NOTE' THEN CAST(NULLIF(j ->> 'createdAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE CAST(NULLIF((j -> 'properties' ->> 'hs_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END
               AS activity_timestamp,
           CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
           CASE engagement_type WHEN 'CALL' THEN (j -> 'properties' ->> 'hs_call_status') WHEN 'EMAIL' THEN (j -> 'properties' ->> 'hs_email_status')
                WHEN 'TASK' THEN (j -> 'properties' ->> 'hs_task_status') END AS status,
           CASE WHEN engagement_type = 'CALL' THEN (j -> 'properties' ->> 'hs_call_outcome') END AS outcome,
           CASE engagement_type WHEN 'CALL' THEN (j -> 'properties' ->> 'hs_call_direction')
                WHEN 'EMAIL' THEN (j -> 'properties' ->> 'hs_email_direction') END AS direction,
           CASE engagement_type
                WHEN 'CALL' THEN CAST(CAST(NULLIF((j -> 'properties' ->> 'hs_call_duration'), '') AS INTEGER) AS DOUBLE)
                WHEN 'MEETING' THEN date_diff('microsecond', CAST(NULLIF((j -> 'properties' ->> 'hs_meeting_start_time'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
                                              CAST(NULLIF((j -> 'properties' ->> 'hs_meeting_end_time'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') / 1000000.0 END AS duration_seconds,
           CASE engagement_type WHEN 'EMAIL' THEN (j -> 'properties' ->> 'hs_email_subject') WHEN 'TASK' THEN (j -> 'properties' ->> 'hs_task_subject')
                WHEN 'MEETING' THEN (j -> 'properties' ->> 'hs_meeting_title') END AS subject,
           CASE engagement_type WHEN 'MEETING' THEN (j -> 'properties' ->> 'hs_meeting_body')
                WHEN 'NOTE' THEN (j -> 'properties' ->> 'hs_body_preview') END AS body_text,
           CASE WHEN engagement_type = 'NOTE' THEN (j -> 'properties' ->> 'hs_note_body') END AS body_html,
           CASE WHEN engagement_type = 'TASK'
                THEN coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_is_completed'), '') AS INTEGER), 0) <> 0 END AS is_completed,
           from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
           from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
           from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
           from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
           extracted_at
    FROM engagement_raw
),
meeting_bridge AS (
    SELECT engagement_id AS meeting_id, CAST(CAST(c AS BIGINT) AS VARCHAR) AS contact_id
    FROM engagement_versions, UNNEST(contacts_json) AS t(c)
    WHERE engagement_type = 'MEETING'
),
all_links AS (
    SELECT engagement_type, engagement_id, c AS contact_id, activity_timestamp AS activity_ts,
           coalesce(is_completed, false) AS completed, owner_id, extracted_at
    FROM engagement_versions, UNNEST(contacts_json) AS t(c)
    WHERE engagement_type <> 'MEETING'
    UNION ALL
    SELECT v.engagement_type, v.engagement_id, b.contact_id, v.activity_timestamp, false, v.owner_id, v.extracted_at
    FROM engagement_versions v JOIN meeting_bridge b ON v.engagement_id = b.meeting_id
    WHERE v.engagement_type = 'MEETING'
),
links AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY engagement_type, engagement_id, contact_id
                                     ORDER BY activity_ts DESC NULLS FIRST, extracted_at DESC, completed DESC) AS rn
        FROM all_links) WHERE rn = 1
),
contact_activity AS (
    SELECT contact_id, min(activity_ts) AS first_engagement_at, max(activity_ts) AS last_engagement_at,
           count(*) AS total_engagements,
           count(*) FILTER (WHERE engagement_type = 'CALL') AS calls_count,
           count(*) FILTER (WHERE engagement_type = 'EMAIL') AS emails_count,
           count(*) FILTER (WHERE engagement_type = 'TASK') AS tasks_count,
           count(*) FILTER (WHERE engagement_type = 'MEETING') AS meetings_count,
           count(*) FILTER (WHERE engagement_type = 'NOTE') AS notes_count,
           count(*) FILTER (WHERE engagement_type = 'TASK') AS tasks_total_for_ratio,
           count(*) FILTER (WHERE engagement_type = 'TASK' AND completed) AS tasks_completed_for_ratio,
           coalesce(max(activity_ts) >= (current_timestamp AT TIME ZONE 'UTC') - INTERVAL 30 DAY, false) AS is_active_last_30d
    FROM links GROUP BY contact_id
),
leads AS (
    SELECT c.*, c.became_lead_at IS NOT NULL AS is_lead, c.became_customer_at IS NOT NULL AS is_customer,
           CAST(c.became_customer_at AS DATE) AS became_customer_date,
           a.first_engagement_at, a.last_engagement_at, a.total_engagements, a.calls_count, a.emails_count,
           a.tasks_count, a.meetings_count, a.notes_count, a.is_active_last_30d
    FROM current_contacts c LEFT JOIN contact_activity a ON CAST(c.contact_id AS VARCHAR) = a.contact_id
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
),
rollup AS (
    SELECT l.contact_id,
           count(DISTINCT t.ticket_id) AS tickets_count,
           count(DISTINCT t.ticket_id) FILTER (WHERE t.is_closed) AS tickets_closed_count,
           count(DISTINCT t.ticket_id) FILTER (WHERE NOT t.is_closed) AS tickets_open_count,
           count(DISTINCT t.ticket_id) FILTER (WHERE t.is_reopened) AS tickets_reopened_count,
           avg(t.time_to_close_days) FILTER (WHERE t.is_closed) AS avg_time_to_close_days,
           min(t.created_at) AS first_ticket_created_at, max(t.created_at) AS last_ticket_created_at
    FROM ticket_links l LEFT JOIN current_tickets t ON l.ticket_id = t.ticket_id
    GROUP BY l.contact_id
),
sat AS (
    SELECT l.contact_id, count(DISTINCT m.ticket_id) AS tickets_with_cs_count,
           count(*) FILTER (WHERE m.satisfaction_proxy = 'HIGH') AS high_n,
           count(*) FILTER (WHERE m.satisfaction_proxy = 'MEDIUM') AS medium_n,
           count(*) FILTER (WHERE m.satisfaction_proxy = 'LOW') AS low_n
    FROM ticket_links l JOIN cs_tickets m ON l.ticket_id = m.ticket_id
    GROUP BY l.contact_id
)
SELECT c.contact_pk, c.contact_id, c.email, c.full_name, c.lifecycle_stage, c.is_customer, c.became_customer_at,
       c.became_customer_date, c.owner_id, c.owner_email, c.owner_first_name, c.owner_last_name,
       coalesce(r.tickets_count, 0) AS tickets_count, coalesce(r.tickets_closed_count, 0) AS tickets_closed_count,
       coalesce(r.tickets_open_count, 0) AS tickets_open_count,
       coalesce(r.tickets_reopened_count, 0) AS tickets_reopened_count, r.avg_time_to_close_days,
       coalesce(r.tickets_count > 1, false) AS has_recurring_tickets,
       r.first_ticket_created_at, r.last_ticket_created_at,
       coalesce(s.tickets_with_cs_count, 0) AS tickets_with_cs_count, coalesce(s.high_n, 0) AS tickets_high_sat_count,
       coalesce(s.medium_n, 0) AS tickets_medium_sat_count, coalesce(s.low_n, 0) AS tickets_low_sat_count,
       CAST(s.high_n AS DOUBLE) / NULLIF(s.tickets_with_cs_count, 0) AS high_satisfaction_ratio
FROM leads c LEFT JOIN rollup r ON c.contact_id = r.contact_id LEFT JOIN sat s ON c.contact_id = s.contact_id
