-- Current state of every ticket with stage, notes, close time, reopen flag and age.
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
)
SELECT * FROM current_tickets
