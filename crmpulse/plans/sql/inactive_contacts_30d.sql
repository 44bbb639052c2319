-- Per contact: 30-day active and inactive flags and engagement totals.
WITH stage_contacts AS (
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
marketing_leads AS (
    SELECT c.contact_pk, c.contact_id, c.email, c.first_name, c.last_name, c.full_name, c.country, c.owner_id,
           c.owner_email, c.owner_first_name, c.owner_last_name, c.owner_is_archived, c.lifecycle_stage,
           c.lead_status, c.is_marketable, c.created_at, CAST(c.created_at AS DATE) AS created_date,
           c.became_lead_at, CAST(c.became_lead_at AS DATE) AS became_lead_date,
           c.became_opportunity_at, CAST(c.became_opportunity_at AS DATE) AS became_opportunity_date,
           c.became_customer_at, CAST(c.became_customer_at AS DATE) AS became_customer_date,
           c.became_lead_at IS NOT NULL AS is_lead, c.became_customer_at IS NOT NULL AS is_customer,
           c.analytics_source, c.analytics_first_url, c.analytics_first_referrer, c.num_page_views, c.num_visits,
           c.first_analytics_at, c.last_analytics_at, c.first_touch_campaign, c.last_touch_campaign,
           a.first_engagement_at, a.last_engagement_at, a.total_engagements, a.calls_count, a.emails_count,
           a.tasks_count, a.meetings_count, a.notes_count, a.tasks_total_for_ratio, a.tasks_completed_for_ratio,
           a.is_active_last_30d, c.extracted_at
    FROM current_contacts c LEFT JOIN contact_activity a ON CAST(c.contact_id AS VARCHAR) = a.contact_id
)
SELECT contact_pk, contact_id, email, full_name, coalesce(is_active_last_30d, false) AS is_active_last_30d,
       NOT coalesce(is_active_last_30d, false) AS is_inactive_last_30d,
       coalesce(total_engagements, 0) AS total_engagements, first_engagement_at, last_engagement_at
FROM marketing_leads
