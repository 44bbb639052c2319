-- Every timed activity version with one contact and company; meetings to all pairs.
WITH stage_calls AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS call_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       CAST(NULLIF((j -> 'properties' ->> 'hs_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS call_timestamp,
       CAST(NULLIF((j -> 'properties' ->> 'hs_call_duration'), '') AS INTEGER) AS duration_seconds,
       (j -> 'properties' ->> 'hs_call_direction') AS direction,
       (j -> 'properties' ->> 'hs_call_status') AS status,
       (j -> 'properties' ->> 'hs_call_outcome') AS outcome,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
       from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_engagements) AS r
WHERE stream = 'engagements_calls'
),
stage_emails AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS email_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       CAST(NULLIF((j -> 'properties' ->> 'hs_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS email_timestamp,
       (j -> 'properties' ->> 'hs_email_subject') AS subject,
       (j -> 'properties' ->> 'hs_email_status') AS status,
       (j -> 'properties' ->> 'hs_email_direction') AS direction,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
       from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_engagements) AS r
WHERE stream = 'engagements_emails'
),
stage_tasks AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS task_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       (j -> 'properties' ->> 'hs_task_subject') AS subject,
       (j -> 'properties' ->> 'hs_task_type') AS task_type,
       (j -> 'properties' ->> 'hs_task_family') AS task_family,
       (j -> 'properties' ->> 'hs_task_status') AS status,
       (j -> 'properties' ->> 'hs_task_priority') AS priority,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_is_completed'), '') AS INTEGER), 0) AS is_completed,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_is_overdue'), '') AS BOOLEAN), false) AS is_overdue,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_missed_due_date'), '') AS BOOLEAN), false) AS is_missed_due_date,
       CAST(NULLIF((j -> 'properties' ->> 'hs_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS task_timestamp,
       CAST(NULLIF((j -> 'properties' ->> 'hs_task_last_sales_activity_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_sales_activity_ts,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
       from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_engagements) AS r
WHERE stream = 'engagements_tasks'
),
stage_meetings AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS meeting_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       CAST(NULLIF((j -> 'properties' ->> 'hs_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS meeting_timestamp,
       CAST(NULLIF((j -> 'properties' ->> 'hs_meeting_start_time'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS start_time,
       CAST(NULLIF((j -> 'properties' ->> 'hs_meeting_end_time'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS end_time,
       (j -> 'properties' ->> 'hs_meeting_title') AS title,
       (j -> 'properties' ->> 'hs_meeting_body') AS body,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
       from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_engagements) AS r
WHERE stream = 'engagements_meetings'
),
stage_meeting_contacts AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS meeting_id, CAST(e AS BIGINT) AS contact_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_engagements WHERE stream = 'engagements_meetings') AS r, UNNEST(from_json(j -> 'contacts', '["VARCHAR"]')) AS u(e)
),
stage_meeting_companies AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS meeting_id, CAST(e AS BIGINT) AS company_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_engagements WHERE stream = 'engagements_meetings') AS r, UNNEST(from_json(j -> 'companies', '["VARCHAR"]')) AS u(e)
),
singles AS (
    SELECT call_id AS activity_id, 'call' AS activity_type, call_timestamp AS activity_ts, owner_id,
           contacts_json, companies_json, created_at_raw, updated_at_raw, extracted_at
    FROM stage_calls WHERE call_timestamp IS NOT NULL
    UNION ALL
    SELECT email_id, 'email', email_timestamp, owner_id, contacts_json, companies_json, created_at_raw,
           updated_at_raw, extracted_at FROM stage_emails WHERE email_timestamp IS NOT NULL
    UNION ALL
    SELECT task_id, 'task', task_timestamp, owner_id, contacts_json, companies_json, created_at_raw,
           updated_at_raw, extracted_at FROM stage_tasks WHERE task_timestamp IS NOT NULL
),
rows_ AS (
    SELECT activity_id, activity_type, activity_ts, owner_id,
           CAST(regexp_extract(CAST(to_json(contacts_json) AS VARCHAR), '[0-9]+') AS VARCHAR) AS c_txt,
           CAST(regexp_extract(CAST(to_json(companies_json) AS VARCHAR), '[0-9]+') AS VARCHAR) AS co_txt,
           created_at_raw, updated_at_raw, extracted_at
    FROM singles
)
SELECT activity_id, activity_type, activity_ts, CAST(date_trunc('month', activity_ts) AS DATE) AS activity_month,
       owner_id, CAST(NULLIF(c_txt, '') AS BIGINT) AS contact_id, CAST(NULLIF(co_txt, '') AS BIGINT) AS company_id,
       CAST(NULL AS BIGINT) AS deal_id, created_at_raw AS created_at, updated_at_raw AS updated_at, extracted_at
FROM rows_
UNION ALL
SELECT m.meeting_id, 'meeting', m.meeting_timestamp, CAST(date_trunc('month', m.meeting_timestamp) AS DATE),
       m.owner_id, c.contact_id, co.company_id, NULL, m.created_at_raw, m.updated_at_raw, m.extracted_at
FROM stage_meetings m
LEFT JOIN stage_meeting_contacts c ON c.meeting_id = m.meeting_id
LEFT JOIN stage_meeting_companies co ON co.meeting_id = m.meeting_id
WHERE m.meeting_timestamp IS NOT NULL
