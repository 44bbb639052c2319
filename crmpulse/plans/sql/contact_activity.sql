-- Per contact: first and last engagement, counts by type, task completion and 30-day activity.
WITH engagement_raw AS (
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
)
SELECT * FROM contact_activity
