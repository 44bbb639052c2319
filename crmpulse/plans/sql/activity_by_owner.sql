-- Per known owner: display name, email and zero-filled engagement counts by type.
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
current_engagement_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY engagement_type, engagement_id
                                     ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC) AS rn
        FROM engagement_versions) WHERE rn = 1
)
SELECT o.owner_id,
       coalesce(o.first_name, '') || CASE WHEN o.last_name IS NOT NULL AND o.last_name <> ''
                                         THEN ' ' || o.last_name ELSE '' END AS owner_full_name,
       o.email AS owner_email,
       count(e.engagement_id) AS total_engagements,
       count(e.engagement_id) FILTER (WHERE e.engagement_type = 'CALL') AS calls_count,
       count(e.engagement_id) FILTER (WHERE e.engagement_type = 'EMAIL') AS emails_count,
       count(e.engagement_id) FILTER (WHERE e.engagement_type = 'TASK') AS tasks_count,
       count(e.engagement_id) FILTER (WHERE e.engagement_type = 'MEETING') AS meetings_count,
       count(e.engagement_id) FILTER (WHERE e.engagement_type = 'NOTE') AS notes_count
FROM current_owners o LEFT JOIN current_engagement_rows e ON e.owner_id = o.owner_id
GROUP BY o.owner_id, o.first_name, o.last_name, o.email
ORDER BY total_engagements DESC
